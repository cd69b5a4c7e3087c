"""Scanning texts for licences with ordered signature rules.

Only built-in functions are used, and nothing is shuffled. The rules are a constant of the plan,
keyed by keyword, so a text runs only the few expressions whose keyword it has.
"""

import json
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    array_remove,
    col,
    concat_ws,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    map_keys,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillwatch.llm.frames import (
    with_columns_computed_once,
    let,
    alias_columns,
    unwrap,
    wrap,
)
from tillwatch.llm.license_rules import RULES, Rule
from tillwatch.llm.text import ascii_lower

# Digits, a to z, and everything beyond ASCII.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# What stands between words, listed character by character. Java looks such a class up in a table,
# which is several times faster than trying ranges in turn.
_SEPARATORS = [
    rf"\x{code:02X}" for code in range(128) if not re.match(LICENSE_WORD, chr(code))
]
_SEPARATOR_PATTERN = f"[{''.join(_SEPARATORS)}]+"

_RULE_SCHEMA = "struct<label: string, pattern: string, priority: int, confidence: double, base: boolean>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] = RULES, *, text: str = "text"
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the detections that stand, in text order.

    A detection has a ``start`` and an exclusive ``end`` in words from 0, and its rule's
    ``priority``, ``label``, ``confidence`` and ``base``. Unless it is a base one, it is suppressed
    by an overlapping detection of higher priority, or by one of equal priority that properly
    contains it. Detections that tie in both stand together.

    A null or empty text has no words and no detections. Repeated rows each get their result. For
    given rules the work is linear in a text's length.
    """
    words = array_remove(split(ascii_lower("text"), _SEPARATOR_PATTERN), "")

    def scanned(words: Column) -> Column:
        found = let(
            _candidate_rules(words, rules), lambda gated: _detect_licenses(words, gated)
        )
        return struct(*alias_columns(n_words=size(words).cast("long"), licenses=found))

    rows = with_columns_computed_once(
        wrap(documents, text=col(text)), scan=let(words, scanned)
    )
    return unwrap(rows, n_words=col("scan.n_words"), licenses=col("scan.licenses"))


def _candidate_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """The rules whose keyword is among the words."""
    by_keyword = defaultdict(list)
    for rule in rules:
        whole_words = rule._replace(pattern=f"(?<= )(?:{rule.pattern})(?= )")
        by_keyword[rule.keyword].append(whole_words._asdict())
    table = from_json(
        lit(json.dumps(by_keyword)), f"map<string, array<{_RULE_SCHEMA}>>"
    )
    keywords = array_intersect(words, map_keys(table))
    return flatten(transform(keywords, lambda keyword: table[keyword]))


def _detect_licenses(words: Column, gated: Column) -> Column:
    def search(line: Column) -> Column:
        matching = F.filter(gated, lambda rule: regexp_like(line, rule["pattern"]))
        return sort_array(
            flatten(transform(matching, lambda rule: _find_matches(line, rule)))
        )

    line = concat_ws(" ", lit(""), words, lit(""))
    standing = let(
        let(line, search), lambda found: _drop_suppressed(found, size(gated))
    )
    return when(size(gated) > 0, standing).otherwise(array())


def _find_matches(line: Column, rule: Column) -> Column:
    """Bracket the rule's matches, with characters that no word has, and see where they fall."""

    def places(marked: Column, bracket: str) -> Column:
        numbers = transform(
            marked, lambda word, number: when(word.contains(bracket), number)
        )
        return array_compact(numbers)

    def detection(first: Column, last: Column) -> Column:
        traits = {
            name: rule[name] for name in ("priority", "label", "confidence", "base")
        }
        return struct(
            *alias_columns(
                start=(first - 1).cast("long"), end=last.cast("long"), **traits
            )
        )

    return let(
        split(regexp_replace(line, rule["pattern"], lit("<$0>")), " "),
        lambda marked: zip_with(places(marked, "<"), places(marked, ">"), detection),
    )


def _drop_suppressed(found: Column, n_rules: Column) -> Column:
    """No rule starts twice at a word, so overlapping detections lie near each other in order."""

    def suppresses(other: Column, own: Column) -> Column:
        overlaps = (other["start"] < own["end"]) & (own["start"] < other["end"])
        contains = (other["start"] <= own["start"]) & (own["end"] <= other["end"])
        return when(other["priority"] > own["priority"], overlaps).otherwise(
            (other["priority"] == own["priority"])
            & contains
            & (_length(other) > _length(own))
        )

    def within(reach: Column) -> Column:
        def stands(own: Column, place: Column) -> Column:
            first = greatest(place - reach, lit(0))
            last = least(place + reach, size(found) - 1)
            beaten = exists(
                sequence(first, last), lambda n: suppresses(get(found, n), own)
            )
            return own["base"] | (own["label"].isNotNull() & ~beaten)

        return F.filter(found, stands)

    return let((n_rules * array_max(transform(found, _length))).cast("int"), within)


def _length(detection: Column) -> Column:
    return detection["end"] - detection["start"]
