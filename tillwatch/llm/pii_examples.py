"""Synthetic labelled examples for training the default PII model.

All values are generated from a seed. Entities are embedded in random text alongside hard negatives
such as dates, versions, prices and order numbers, so the model must use both format and context.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_uppercase, digits

from tillwatch.llm.pii_features import KEY_PREFIXES, WORD_CLASSES
from tillwatch.llm.pii_patterns import iban_remainder, passes_luhn
from tillwatch.llm.segments import Segment

# Prefix and value templates for each entity type. "#" is a random digit; see _RandomTemplateFields
# for the named placeholders.
_ENTITY_TEMPLATES = {
    "email": (
        ["", "", "write to ", "E-mail: "],
        [
            "{word}.##@{word}#.example.com",
            "{word}@example.org",
            "{word} [at] {word} [dot] com",
        ],
    ),
    "ip": (["", "", "from ", "host "], ["{byte}.{byte}.{byte}.{byte}"]),
    "card": (["", "", "card ", "paid with "], ["{card}"]),
    "phone": (
        ["", "", "{calling} ", "{Calling}: ", "call me on "],
        ["+# (###) ###-####"] * 3
        + [
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ## #### ####",
            "0### #######",
        ],
    ),
    "secret": (
        [
            "{secret}=",
            "{Secret}: ",
            '{secret} = "',
            "{secret} is ",
            "{SECRET}='",
            "Bearer ",
        ],
        ["{hex}", "{hex}", "{Word}##{word}", "{key}"],
    ),
    "name": (
        [
            "{Title}. ",
            "{Title} ",
            "my name is ",
            "Name: ",
            "Dear ",
            "signed by ",
            "Sincerely, ",
        ],
        ["{Word} {Word}", "{Word} {Word}", "{Word}", "{Word} {initial}. {Word}"],
    ),
    "address": (
        ["", "lives at ", "Address: "],
        ["## {Word} {Street}", "### {Word} {Word} {Street}"]
        + ["#### {Word} {Street}", "# {Word} {Street}"],
    ),
    "national_id": (["", "SSN ", "social security number "], ["###-##-####"]),
    "bank_account": (["", "IBAN ", "IBAN: ", "account "], ["{iban}"]),
    "birth_date": (
        ["born ", "born on ", "date of birth: ", "DOB ", "geboren am "],
        [
            "19##-0#-1#",
            "1#/0#/19##",
            "2#.0#.19##",
            "{day} {Month} 19##",
            "{Month} {day}, 19##",
        ],
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#; ##; ###; 19##; 20##; #####; ########; #.#; Version #.#; version #; v#.#.#; {WORD} #.#;"
    " $##.##; ##%; #,###,###; ##:##; pages ##-##; 19##-20##; order ##########;"
    " ISBN 978-#-##-######-#; 20##-0#-1#; on 1#/0#/20##; 2#.0#.20##; {day} {Month} 20##;"
    " {Month} {day}, 20##; commit {hex}; {hex}; id={hex}; {word}#; {Word} ##; ## {Word} {Word};"
    " ### ### ###; {wrong_card}; 3##.4##.#.#; the name of; a {secret} {word}; {naming} {word};"
    " {title} {word}; {secret}. {Word}; @{word}; name. {Word}; ## {word} {street}; {calling} {word}"
).split("; ")
# Sequences of capitalised words, which are PII only in certain contexts.
_FULL_NAME_TEMPLATES = ("{Word} {Word}", "{Word} {Word}", "{Word} {initial}. {Word}")
_STREET_TEMPLATES = ("{Word} {Street}", "{Word} {Word} {Street}")
_HEADING_TEMPLATES = (
    "{Word} {Word}; {Word} {Word}; {Word} {Word} {Word}; {WORD} {Word}; {WORD} {WORD} {WORD};"
    " {WORD} {Word} {Word} {Word}; {Word} {Street}; {Word} {Word} {word} {living}"
).split("; ")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Segment]]]:
    """Yield synthetic lines with their entity spans as character offsets."""
    rng = Random(seed)
    fields = _RandomTemplateFields(rng)
    for _ in range(count):
        line, spans = fields.prose(), []
        for _ in range(rng.randint(1, 2)):
            if (choice := rng.random()) < 0.3:
                line += fields.filled(rng.choice(_HARD_NEGATIVE_TEMPLATES))
            elif choice < 0.4:
                line += fields.filled(rng.choice(_HEADING_TEMPLATES))
            elif choice < 0.46:
                name, street = (
                    fields.filled(rng.choice(templates))
                    for templates in (_FULL_NAME_TEMPLATES, _STREET_TEMPLATES)
                )
                if rng.random() < 0.7:
                    spans.append(Segment(len(line), len(line) + len(name), "name"))
                    line += f"{name} "
                line += fields.filled("{living} {word}")
                if rng.random() < 0.7:
                    line += f" {street}"
                    spans.append(Segment(len(line) - len(street), len(line), "address"))
            else:
                kind = rng.choice(list(_ENTITY_TEMPLATES))
                prefix, value = (
                    fields.filled(rng.choice(templates))
                    for templates in _ENTITY_TEMPLATES[kind]
                )
                line += (
                    ""
                    if value.startswith(KEY_PREFIXES) and rng.random() < 0.8
                    else prefix
                )
                spans.append(Segment(len(line), len(line) + len(value), kind))
                line += value + (line[-1] if line.endswith(('"', "'")) else "")
            line += rng.choice([" ", " ", " ", ", ", ". ", "! "]) + fields.prose()
        yield line, spans


class _RandomTemplateFields:
    """Generate random values for template placeholders, matching each placeholder's case."""

    def __init__(self, rng: Random) -> None:
        self._random = rng

    def filled(self, template: str) -> str:
        """Render the template, replacing each ``#`` and named placeholder with a random value."""
        with_digits = "".join(
            self._of(digits, 1) if char == "#" else char for char in template
        )
        return with_digits.format_map(self)

    def prose(self) -> str:
        """Generate up to three random filler words or phrases, each followed by a space."""
        templates = ["{word} "] * 7 + ["{word}, ", "{word}. {Word} {word} ", "{WORD} "]
        return self.filled(
            "".join(self._random.choices(templates, k=self._random.randint(0, 3)))
        )

    def __getitem__(self, name: str) -> str:
        value = self._value(name.lower())
        return (
            value.upper()
            if name.isupper()
            else value.title() if name.istitle() else value
        )

    def _value(self, name: str) -> str:
        rng = self._random
        match name:
            case "word":
                return self._of("aeioubcdhlnrst", rng.randint(3, 9))
            case "initial":
                return self._of(ascii_uppercase, 1)
            case "byte":
                return str(rng.randint(0, 255))
            case "day":
                return str(rng.randint(1, 28))
            case "hex":
                return (
                    self._of("0123456789abcdef", rng.choice([10, 16, 18, 32, 40]))
                    + "7f"
                )
            case "key":
                return rng.choice(KEY_PREFIXES) + self._of(ascii_letters + digits, 16)
            case "card" | "wrong_card":
                payload = rng.choice("345") + self._of(
                    digits, rng.choice([13, 14, 14, 14])
                )
                check_digit = next(
                    digit
                    for digit in digits
                    if passes_luhn(payload + digit) == (name == "card")
                )
                return _format_groups_of_four(
                    payload + check_digit, rng.choice(["", "", " ", "-"])
                )
            case "iban":
                country = self._of(ascii_uppercase, 2)
                account_number = self._of(digits, rng.randint(14, 22))
                check_digits = 98 - iban_remainder(f"{country}00{account_number}")
                return _format_groups_of_four(
                    f"{country}{check_digits:02}{account_number}", rng.choice(["", " "])
                )
        return rng.choice(WORD_CLASSES[name].split())

    def _of(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))


def _format_groups_of_four(value: str, separator: str) -> str:
    return separator.join(value[start : start + 4] for start in range(0, len(value), 4))
