"""License detection rules, labelled with lower-case SPDX identifiers where available.

Patterns are Java regular expressions matched against lower-cased words joined by single spaces,
so "Apache License, Version 2.0" becomes ``apache license version 2 0``. They must match whole
words. A rule's keyword must appear in every match and is used to prefilter texts.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Unlabelled rules only suppress; ``base`` rules are never suppressed."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


# Macros expanded in the patterns below.
_PATTERN_MACROS = {
    "<licence>": "licen[cs]e",
    "<v>": "(?:version |ver |v ?)?",
    "<later>": (
        "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
    ),
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(?:s|atives|ative works)",
    "<spdx>": "spdx license identifier",
    "<word>": "[^ ]+",
}

# Phrases that are always reported, regardless of overlapping matches.
_BASE = """
cc-by | cc | cc by
gpl | general | general public license
reserved | reserved | all rights reserved
"""

# Mentions of a license family or usage terms that do not identify a specific license.
_MENTIONS = """
gpl | gpl | gnu gpl|gpl licen[cs]ed?|under (?:the )?gpl
gpl | licence | general public licence
lgpl | lgpl | (?:gnu )?lgpl
lgpl | lesser | lesser (?:gnu )?(?:general public <licence>|gpl)
lgpl | library | library general public <licence>
agpl | agpl | (?:gnu )?agpl
agpl | affero | affero (?:gnu )?(?:general public <licence>|gpl)
gfdl | gfdl | gfdl
gfdl | documentation | (?:gnu )?free documentation <licence>
apache | apache | apache (?:software )?licen[cs]ed?
bsd | bsd | bsd (?:style |like )?licen[cs]ed?
mpl | mozilla | mozilla public <licence>
epl | eclipse | eclipse public <licence>
cddl | cddl | cddl
cddl | distribution | common development and distribution <licence>
eupl | eupl | eupl
eupl | european | european union public <licence>
artistic | artistic | artistic <licence>
afl | academic | academic free <licence>
osl | software | open software <licence>
lppl | latex | latex project public <licence>
ofl | font | open font <licence>
cecill | cecill | cecill
zpl | zope | zope public <licence>
ogl-uk | government | open government <licence>
cc | creative | creative commons(?: <licence>| lizenz)?
cc-by | attribution | creative commons attribution
cc-by-sa | sa | cc by sa
cc-by-nc | nc | cc by nc
cc-by-nd | cc | cc by nd
cc-by-nc-sa | nc | cc by nc sa
cc-by-nc-nd | nc | cc by nc nd
cc-by-sa | attribution | (?:creative commons )?attribution <sa>
cc-by-nc | attribution | (?:creative commons )?attribution <nc>
cc-by-nd | attribution | (?:creative commons )?attribution <nd>
cc-by-nc-sa | attribution | (?:creative commons )?attribution <nc> <sa>
cc-by-nc-nd | attribution | (?:creative commons )?attribution <nc> <nd>
cc-by | namensnennung | creative commons namensnennung
cc-by-sa | namensnennung | (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc | namensnennung | (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-nd | namensnennung | (?:creative commons )?namensnennung keine bearbeitung(?:en)?
cc-by-sa | partage | (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nc | commerciale | (?:creative commons )?attribution pas d.utilisation commerciale
cc-by-nd | modification | (?:creative commons )?attribution pas de modification
cc-by | atribución | creative commons atribución
cc-by-sa | atribución | (?:creative commons )?atribución compartir ?igual
cc-by-nc | atribución | (?:creative commons )?atribución no ?comercial
cc-by-nd | atribución | (?:creative commons )?atribución sin ?derivadas
public-domain | domain | (?:in|into|to) the public domain
public-domain | gemeinfrei | gemeinfrei
public-domain | domaine | dans le domaine public
public-domain | dominio | (?:de|en el|al) dominio público
reserved | vorbehalten | alle rechte vorbehalten
reserved | réservés | tous droits réservés
reserved | derechos | todos los derechos reservados
reserved | riservati | tutti i diritti (?:sono )?riservati
reserved | direitos | todos os direitos reservados
reserved | voorbehouden | alle rechten voorbehouden
copyright | copyright | copyright (?:c |© ?)?(?:19|20)[0-9]{2}
proprietary | proprietary | proprietary and confidential|confidential and proprietary
proprietary | agreement | end user <licence> agreement
non-commercial | only | for (?:personal (?:and )?)?<nc> (?:use|purposes) only
research-only | research | for (?:academic )?research (?:use|purposes) only
"""

# Names of specific licenses, including the version where several exist.
_NAMES = """
gpl-1.0 | general | general public <licence> <fsf><v>1(?: 0)?
gpl-2.0 | general | general public <licence> (?:gpl )?<fsf><v>2(?: 0)?
gpl-3.0 | general | general public <licence> (?:gpl )?<fsf><v>3(?: 0)?
gpl-2.0 | general | version 2 of the gnu general public <licence>
gpl-3.0 | general | version 3 of the gnu general public <licence>
gpl-2.0-or-later | general | general public <licence> <fsf><v>2(?: 0)? <later>
gpl-3.0-or-later | general | general public <licence> <fsf><v>3(?: 0)? <later>
gpl-2.0 | gpl | gpl <v>2(?: 0)?
gpl-3.0 | gpl | gpl <v>3(?: 0)?
gpl-2.0-or-later | gpl | gpl <v>2(?: 0)? <later>
gpl-3.0-or-later | gpl | gpl <v>3(?: 0)? <later>
gpl-2.0 | gplv2 | gplv2
gpl-3.0 | gplv3 | gplv3
gpl-2.0-or-later | gplv2 | gplv2 <later>
gpl-3.0-or-later | gplv3 | gplv3 <later>
lgpl-2.0 | library | library general public <licence> <fsf><v>2(?: 0)?(?: <later>)?
lgpl-2.1 | lesser | lesser general public <licence> <fsf><v>2 1
lgpl-3.0 | lesser | lesser general public <licence> <fsf><v>3(?: 0)?
lgpl-2.1-or-later | lesser | lesser general public <licence> <fsf><v>2 1 <later>
lgpl-3.0-or-later | lesser | lesser general public <licence> <fsf><v>3(?: 0)? <later>
lgpl-2.1 | lgpl | lgpl <v>2 1
lgpl-3.0 | lgpl | lgpl <v>3(?: 0)?
lgpl-2.1 | lgplv2 | lgplv2 1
lgpl-3.0 | lgplv3 | lgplv3
agpl-3.0 | affero | affero general public <licence> <fsf><v>3(?: 0)?
agpl-3.0-or-later | affero | affero general public <licence> <fsf><v>3(?: 0)? <later>
agpl-3.0 | agpl | agpl <v>3(?: 0)?
agpl-3.0 | agplv3 | agplv3
gfdl-1.2 | documentation | free documentation <licence> <v>1 2
gfdl-1.3 | documentation | free documentation <licence> <v>1 3
apache-1.1 | apache | apache (?:software )?(?:<licence> )?<v>1 1
apache-2.0 | apache | apache (?:software )?<licence> <v>2(?: 0)?
apache-2.0 | apache | apache <v>2(?: 0)? licen[cs]ed?|(?:under|<licence>) (?:the )?apache 2 0
mit | mit | (?:the )?mit (?:x11 )?licen[cs]ed?|<licence> mit|licen[cs]ed under mit
mit | expat | expat <licence>
mit-0 | attribution | mit no attribution
x11 | x11 | x11 <licence>
isc | isc | isc licen[cs]ed?|<licence> isc
0bsd | 0bsd | 0bsd
0bsd | bsd | zero clause bsd|bsd zero clause
bsd-2-clause | bsd | bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd <licence>
bsd-2-clause | freebsd | freebsd <licence>
bsd-3-clause | bsd | bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause | bsd | (?:new|modified|revised) bsd <licence>
bsd-3-clause-clear | bsd | clear bsd <licence>|bsd 3 clause clear
bsd-4-clause | bsd | bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <licence>
mpl-1.1 | mozilla | mozilla public <licence> <v>1 1
mpl-2.0 | mozilla | mozilla public <licence> <v>2(?: 0)?
mpl-1.1 | mpl | mpl <v>1 1
mpl-2.0 | mpl | mpl <v>2(?: 0)?
epl-1.0 | eclipse | eclipse public <licence> <v>1 0
epl-2.0 | eclipse | eclipse public <licence> <v>2 0
epl-1.0 | epl | epl <v>1 0
epl-2.0 | epl | epl <v>2 0
cddl-1.0 | cddl | cddl <v>1 0
cddl-1.1 | cddl | cddl <v>1 1
cpl-1.0 | common | common public <licence>(?: <v>1 0)?
cpal-1.0 | attribution | common public attribution <licence>
eupl-1.1 | eupl | eupl <v>1 1
eupl-1.2 | eupl | eupl <v>1 2
artistic-1.0 | artistic | artistic (?:<licence> )?<v>1 0
artistic-2.0 | artistic | artistic (?:<licence> )?<v>2 0
afl-3.0 | academic | academic free <licence> (?:afl )?<v>3 0
osl-3.0 | software | open software <licence> (?:osl )?<v>3 0
ecl-2.0 | educational | educational community <licence> <v>2 0
lppl-1.3c | latex | latex project public <licence> (?:either )?<v>1 3c?
ofl-1.1 | font | (?:sil )?open font <licence> <v>1 1
cecill-2.1 | cecill | cecill (?:<licence> )?<v>2 1
cecill-b | cecill | cecill b
cecill-c | cecill | cecill c
zpl-2.1 | zope | zope public <licence> (?:zpl )?<v>2 1
bsl-1.0 | boost | boost software <licence>(?: <v>1 0)?
busl-1.1 | business | business source <licence>(?: <v>1 1)?
sspl-1.0 | server | server side public <licence>
elastic-2.0 | elastic | elastic <licence> <v>2(?: 0)?
ms-pl | microsoft | microsoft public <licence>
ms-rl | microsoft | microsoft reciprocal <licence>
apsl-2.0 | apple | apple public source <licence>
ipl-1.0 | ibm | ibm public <licence>
npl-1.1 | netscape | netscape public <licence>
upl-1.0 | permissive | universal permissive <licence>
ncsa | ncsa | (?:university of illinois )?ncsa open source <licence>
psf-2.0 | python | python software foundation <licence>
php-3.01 | php | php <licence> <v>3 01|version 3 01 of the php <licence>
ruby | ruby | ruby (?:s )?<licence>
postgresql | postgresql | postgresql <licence>
openssl | openssl | openssl <licence>
zlib | zlib | zlib (?:libpng )?<licence>
vim | vim | vim <licence>
w3c | w3c | w3c (?:software (?:and document )?|document )?(?:notice and )?<licence>
unicode-3.0 | unicode | unicode <licence> <v>3
sleepycat | sleepycat | sleepycat (?:public )?<licence>
mulanpsl-2.0 | mulan | mulan (?:permissive software <licence>|psl) <v>2
blueoak-1.0.0 | oak | blue oak model <licence>
polyform-noncommercial-1.0.0 | polyform | polyform <nc>(?: <licence>)?
polyform-small-business-1.0.0 | polyform | polyform small business(?: <licence>)?
hippocratic-2.1 | hippocratic | hippocratic <licence>
commons-clause | commons | commons clause
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
beerware | beer | beer ware <licence>
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?
odbl-1.0 | database | open database <licence>
odbl-1.0 | odbl | odbl
odc-by-1.0 | commons | open data commons attribution <licence>
pddl-1.0 | dedication | public domain dedication and <licence>
cdla-permissive | permissive | (?:community data <licence> agreement|cdla) permissive
cdla-sharing | sharing | (?:community data <licence> agreement|cdla) sharing
ogl-uk-3.0 | government | open government <licence> <v>3(?: 0)?
etalab-2.0 | ouverte | licence ouverte (?:open licence )?(?:etalab )?<v>2 0
dl-de-by-2.0 | datenlizenz | datenlizenz deutschland (?:– )?namensnennung
lal-1.3 | art | licence art libre|free art <licence>
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1 0)?
cc0-1.0 | zero | creative commons zero
cc-pdm-1.0 | mark | public domain mark
cc-by-2.0 | cc | cc by 2 0
cc-by-2.5 | cc | cc by 2 5
cc-by-3.0 | cc | cc by 3 0
cc-by-4.0 | cc | cc by 4 0
cc-by-sa-2.0 | cc | cc by sa 2 0
cc-by-sa-2.5 | cc | cc by sa 2 5
cc-by-sa-3.0 | cc | cc by sa 3 0
cc-by-sa-4.0 | cc | cc by sa 4 0
cc-by-nc-3.0 | nc | cc by nc 3 0
cc-by-nc-4.0 | nc | cc by nc 4 0
cc-by-nd-3.0 | cc | cc by nd 3 0
cc-by-nd-4.0 | cc | cc by nd 4 0
cc-by-nc-sa-3.0 | nc | cc by nc sa 3 0
cc-by-nc-sa-4.0 | nc | cc by nc sa 4 0
cc-by-nc-nd-3.0 | nc | cc by nc nd 3 0
cc-by-nc-nd-4.0 | nc | cc by nc nd 4 0
cc-by-3.0 | attribution | commons attribution (?:<licence> )?3 0|attribution 3 0 unported
cc-by-4.0 | attribution | commons attribution (?:<licence> )?4 0|attribution 4 0 international
cc-by-sa-3.0 | attribution | attribution <sa> (?:<licence> )?3 0
cc-by-sa-4.0 | attribution | attribution <sa> (?:<licence> )?4 0
cc-by-nc-4.0 | attribution | attribution <nc> (?:<licence> )?4 0
cc-by-nd-4.0 | attribution | attribution <nd> (?:<licence> )?4 0
cc-by-nc-sa-4.0 | attribution | attribution <nc> <sa> (?:<licence> )?4 0
cc-by-nc-nd-4.0 | attribution | attribution <nc> <nd> (?:<licence> )?4 0
"""

# License URLs and distinctive phrases from license texts.
_TERMS = """
cc-by | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by-sa | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-nc | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
cc-pdm-1.0 | creativecommons | creativecommons org publicdomain mark 1 0
apache-2.0 | apache | apache org licenses license 2 0
mit | opensource | opensource org licenses? mit
isc | opensource | opensource org licenses? isc
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
gpl-2.0 | gnu | gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0 | gnu | gnu org licenses gpl 3 0
lgpl-3.0 | gnu | gnu org licenses lgpl 3 0
agpl-3.0 | gnu | gnu org licenses agpl 3 0
mpl-2.0 | mozilla | mozilla org mpl 2 0
epl-2.0 | eclipse | eclipse org legal epl (?:2 0|v20)
bsl-1.0 | boost | boost org license 1 0 txt
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization
ofl-1.1 | font | free of charge to any person obtaining a copy of the font software
isc | hereby | distribute this software for any purpose with or without fee is hereby granted
postgresql | hereby | without fee and without a written agreement is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without
bsd-3-clause | endorse | neither the name of (?:<word> ){1,20}may be used to endorse or promote
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software
apache-2.0 | contributor | apache software foundation asf under one or more contributor
zlib | misrepresented | the origin of this software must not be misrepresented
unlicense | unencumbered | free and unencumbered software released into the public domain
json | evil | the software shall be used for good not evil
beerware | beer | you can buy me a beer in return
blessing | blessing | in place of a legal notice here is a blessing
artistic-1.0-perl | perl | under the same terms as perl itself
fsfap | royalty | are permitted in any medium without royalty provided the copyright notice
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
classpath-exception-2.0 | classpath | classpath exception
llvm-exception | llvm | llvm exceptions?
us-government-work | government | (?:a )?work of the (?:united states|u s) (?:federal )?government
proprietary | reproduced | no part of this (?:<word> ){1,3}may be reproduced
proprietary | prohibited | unauthori[sz]ed (?:copying|reproduction) (?:<word> ){0,10}prohibited
no-ai-training | train | may not be used to train (?:<word> ){0,3}(?:models|ai|systems)
no-ai-training | mining | text and data mining (?:<word> ){0,6}(?:prohibited|reserved)
"""

# Machine-readable SPDX tags.
_TAGS = """
mit | spdx | <spdx> mit(?! 0 )
mit-0 | spdx | <spdx> mit 0
isc | spdx | <spdx> isc
zlib | spdx | <spdx> zlib
apache-2.0 | spdx | <spdx> apache 2 0
bsd-2-clause | spdx | <spdx> bsd 2 clause
bsd-3-clause | spdx | <spdx> bsd 3 clause(?! clear )
bsl-1.0 | spdx | <spdx> bsl 1 0
busl-1.1 | spdx | <spdx> busl 1 1
gpl-2.0 | spdx | <spdx> gpl 2 0(?! or later )
gpl-3.0 | spdx | <spdx> gpl 3 0(?! or later )
gpl-2.0-or-later | spdx | <spdx> gpl 2 0 or later
gpl-3.0-or-later | spdx | <spdx> gpl 3 0 or later
lgpl-2.1-or-later | spdx | <spdx> lgpl 2 1 or later
lgpl-3.0-or-later | spdx | <spdx> lgpl 3 0 or later
agpl-3.0-or-later | spdx | <spdx> agpl 3 0 or later
mpl-2.0 | spdx | <spdx> mpl 2 0
ofl-1.1 | spdx | <spdx> ofl 1 1
"""

# Phrases that mention a license without granting it. Each overlaps the name to suppress it.
_DENIALS = """
- | not | not (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?(?:gnu )?<word>
- | not | not (?:covered by|subject to|governed by) (?:the |an? )?(?:gnu )?<word>
- | not | not (?:yet )?in the public domain
- | longer | no longer (?:licen[cs]ed|released|available) under (?:the |an? )?(?:gnu )?<word>
- | compatible | compatible with (?:the )?(?:gnu )?<word>
- | incompatible | incompatible with (?:the )?(?:gnu )?<word>
"""


def _parse_rules(
    table: str, priority: int, confidence: float, base: bool = False
) -> list[Rule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    return [
        Rule(
            None if label == "-" else label,
            keyword,
            pattern,
            priority,
            confidence,
            base,
        )
        for label, keyword, pattern in (
            line.split(" | ") for line in table.strip().splitlines()
        )
    ]


RULES = (
    *_parse_rules(_DENIALS, 5, 0.0),
    *_parse_rules(_TAGS, 4, 1.0),
    *_parse_rules(_TERMS, 3, 0.95),
    *_parse_rules(_NAMES, 2, 0.85),
    *_parse_rules(_MENTIONS, 1, 0.6),
    *_parse_rules(_BASE, 0, 0.5, base=True),
)
