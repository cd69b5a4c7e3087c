"""Tests for license scanning, checked against a brute-force run of every rule on every text."""

import re
from random import Random

from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    make_df,
    records,
    with_conflicting_columns,
)
from tillwatch.llm.license_rules import RULES
from tillwatch.llm.licenses import LICENSE_WORD, scan_licenses
from tillwatch.llm.queries import license_findings

NOTICES = {
    "Released under the MIT License.": {"mit"},
    "Er kam mit dem Zug.": set(),
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "Licensed under CC BY-NC-SA 4.0.": {"cc-by", "cc-by-nc-sa-4.0"},
    "GNU Lesser General Public License, version 3": {"gpl", "lgpl-3.0"},
    "GNU General Public License v2 or (at your option) any later version": {
        "gpl",
        "gpl-2.0-or-later",
    },
    "// SPDX-License-Identifier: MIT-0": {"mit-0"},
    "See https://creativecommons.org/licenses/by-nd/4.0/": {"cc-by-nd"},
    "This is not licensed under the MIT License. ALL RIGHTS\nRESERVED": {"reserved"},
    "Dual: BSD 3-Clause or MPL-2.0. Tous droits réservés.": {
        "bsd-3-clause",
        "mpl-2.0",
        "reserved",
    },
    "Creative Commons Attribution-ShareAlike 4.0 International": {"cc-by-sa-4.0"},
    "acc by, cc byte, general public licensed, all rights reservedé": set(),
}


def brute_force(text: str | None) -> tuple[int, list[tuple]]:
    words = re.findall(LICENSE_WORD, (text or "").encode().lower().decode())
    line = f" {' '.join(words)} "
    matches = [
        (start := line.count(" ", 0, match.start()), start + match[0].count(" "), rule)
        for rule in RULES
        for match in re.finditer(f" (?:{rule.pattern})(?= )", line)
    ]

    def is_suppressed(start: int, end: int, priority: int) -> bool:
        return any(
            (rule.priority > priority and other_start < end and start < other_end)
            or (
                rule.priority == priority
                and set(range(start, end)) < set(range(other_start, other_end))
            )
            for other_start, other_end, rule in matches
        )

    return len(words), sorted(
        (start, end, rule.label, rule.base, rule.confidence)
        for start, end, rule in matches
        if rule.base or (rule.label and not is_suppressed(start, end, rule.priority))
    )


def detections(row: dict) -> tuple[int, list[tuple]]:
    fields = ("start", "end", "label", "base", "confidence")
    return row["n_words"], sorted(
        tuple(match[name] for name in fields) for match in row["licenses"]
    )


def test_report_matches_brute_force(spark, data_dir, documents):
    for row, document in zip(
        records(license_findings(spark, data_dir)), documents, strict=True
    ):
        n_words, matches = brute_force(document["text"])
        base_matches = [match for match in matches if match[3]]
        assert row == {
            "doc_id": document["doc_id"],
            "n_words": n_words,
            "n_base": len(base_matches),
            "first_word": base_matches[0][0] if base_matches else None,
            "last_word": base_matches[-1][0] if base_matches else None,
            "base_labels": ",".join(sorted({match[2] for match in base_matches})),
            "labels": ",".join(sorted({match[2] for match in matches})),
            "score": max((match[4] for match in matches), default=0.0),
        }


def test_detects_common_notices(spark):
    rows = records(scan_licenses(make_corpus(spark, NOTICES)))
    assert {
        row["text"]: {match["label"] for match in row["licenses"]} for row in rows
    } == NOTICES


def test_prefilter_and_suppression_on_dense_and_edge_case_texts(spark):
    rng = Random(1)
    phrases = [re.sub(r"\(\?:[^()]*\)\?|\[c|[\]?]", "", rule.pattern) for rule in RULES]
    phrases += NOTICES
    texts = [
        *EDGE_CASE_TEXTS,
        *phrases,
        *(" ".join(rng.choices(phrases, k=12)) for _ in range(40)),
    ]
    actual = [
        detections(row) for row in records(scan_licenses(make_corpus(spark, texts)))
    ]
    assert actual == [brute_force(text) for text in texts]


def test_tokenization_avoids_regex_character_ranges(spark, data_dir, capsys):
    license_findings(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert r"\x00" in plan and not re.search(r"\\x[0-9A-F]{2}-\\x", plan)
    assert "regexp_extract_all" not in plan and "Exchange" not in plan


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    characters = [*map(chr, range(256)), "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}", "😀"]
    texts = [f"{char}CC{char}BY{char}{char}4{char}0{char}" for char in characters]
    texts += [
        "TOUS DROITS RÉSERVÉS",
        "TOUS DROITS RéSERVéS",
        "Public Domain Mar\N{KELVIN SIGN}",
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    actual = [
        detections(row) for row in records(scan_licenses(make_corpus(spark, texts)))
    ]
    assert actual == [brute_force(text) for text in texts]


def test_invalid_utf8_affects_only_the_containing_word(spark):
    # These corrupted texts are synthetic test data.
    texts = [
        b"\xff MIT License",
        b"MIT License\x80",
        b"CC BY \xc3",
        b"\xe2 CC BY",
        b"\xc3CC BY",
    ]
    raw_df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, raw binary")
    scanned_df = scan_licenses(
        raw_df.select("doc_id", col("raw").cast("string").alias("text"))
    )
    actual = [detections(row) for row in records(scanned_df.drop("text"))]
    assert actual == [brute_force(text.decode(errors="replace")) for text in texts]


def test_many_notices_in_long_duplicate_rows(spark):
    rows = [(None, "CC BY-SA 4.0\n" * 10_000, None)] * 2
    scanned = records(
        scan_licenses(with_conflicting_columns(make_df(spark, rows), "licenses"))
    )
    assert [len(row["licenses"]) for row in scanned] == [20_000, 20_000]
    assert_conflicting_columns_preserved(scanned)


def test_empty_table(spark):
    assert records(scan_licenses(make_corpus(spark, []))) == []


def test_every_pattern_alternative_contains_the_keyword():
    for rule in RULES:
        required = rule.pattern
        while "(" in required:
            required = re.sub(r"\([^()]*\)(\?|\{[0-9,]+\})?", " ", required)
        assert all(
            rule.keyword in alternative.split() for alternative in required.split("|")
        ), rule
