"""Tests for PII detection. All names, numbers and credentials are synthetic test data."""

import re
import tracemalloc
from functools import cache
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    make_df,
    prose,
    records,
    with_conflicting_columns,
)
from tillwatch.llm.pii import default_model, find_personal_data, fit_model, model_spans
from tillwatch.llm.pii_examples import generate_synthetic_examples
from tillwatch.llm.pii_patterns import pattern_spans
from tillwatch.llm.queries import personal_data
from tillwatch.llm.segments import Candidate, Segment, SegmentModel

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [*"a_@.-+ ()1", "0255", "256", "1.1.", "4111111111111111", "b@c.d"]
MASKING_CASES = {
    "Ask Dr. Ada Quill or ada@example.org.": "Ask Dr. [NAME] or [EMAIL].",
    "😀 from 10.0.0.1\ncard 4111 1111 1111 1111": "😀 from [IP]\ncard [CARD]",
    "call (202) 555-0143, SSN 078-05-1120": "call [PHONE], SSN [NATIONAL_ID]",
    "born on 12 March 1984 at 42 Mill Road": "born on [BIRTH_DATE] at [ADDRESS]",
    "pay to DE89 3704 0044 0532 0130 00 today": "pay to [BANK_ACCOUNT] today",
    'set token = "9f86d081884c7d659a2feaa0c55ad015"': 'set token = "[SECRET]"',
    "use 4111111111111111 13.80.53.99 now": "use [CARD] [IP] now",
}
NON_PII_TEXTS = (
    "Apache License, Version 2.0, of January 2004.",
    "On 12 March 2021 the name of the firm changed, and 1,250,000 shares sold at $19.99.",
    "A password must have 12 characters. See pages 10-12.",
)


def reference_spans(text: str) -> list[Segment]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(char) for char in reversed(match) if char.isdigit()]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        Segment(*match.span(), kind)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_report_includes_base_spans_and_secrets_and_ignores_clean_texts(
    spark, data_dir, documents
):
    for row, document in zip(
        records(personal_data(spark, data_dir)), documents, strict=True
    ):
        text, spans = document["text"], set(filter(None, row["spans"].split(",")))
        base_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in reference_spans(text)
        ]
        secrets = re.finditer(
            r'(?i)(?<=password=)\w+|(?<=token = ")\w+|\bAKIA\w{16}', text
        )
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert spans >= {
            *base_spans,
            *(f"secret:{match.start()}:{match.end()}" for match in secrets),
        }
        assert not spans or re.search(r"@|AKIA|[0-9].*[0-9].*[0-9]", text)
        for kind in REFERENCE_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_precision_and_recall_on_held_out_lines():
    labeled, predicted = set(), set()
    for index, (line, spans) in enumerate(generate_synthetic_examples(600, seed=99)):
        labeled |= {(index, span) for span in spans}
        predicted |= {(index, span) for span in model_spans(line, default_model())}
    assert len(labeled & predicted) >= 0.95 * max(len(labeled), len(predicted))


@pytest.mark.parametrize("seed", range(20))
def test_decoding_finds_optimal_segmentation(seed):
    rng = np.random.default_rng(seed)
    ends = (1, 2, 3, 4, 6, 21, 22)
    spans = [(start, end) for end in ends for start in range(max(end - 3, 0), end)]
    feature_index = {str(span): index for index, span in enumerate(spans, 1)}
    weights = rng.normal(-2, 3, (len(spans) + 1, 2))
    transitions = rng.normal(0, seed / 10, (3, 3))

    @cache
    def find_best_path(pos: int, prev_label: int) -> tuple[float, list[Segment]]:
        if pos == 23:
            return 0.0, []
        score, suffix = find_best_path(pos + 1, 0)
        paths = [(score + transitions[prev_label, 0], suffix)]
        for span in (span for span in spans if span[0] == pos):
            for label, kind in enumerate("xy", 1):
                score, suffix = find_best_path(span[1], label)
                score += (
                    transitions[prev_label, label]
                    + weights[feature_index[str(span)], label - 1]
                )
                paths.append((score, [Segment(*span, kind), *suffix]))
        return max(paths)

    model = SegmentModel(("x", "y"), feature_index, weights, transitions)
    assert (
        model.decode(Candidate(*span, [str(span)]) for span in spans)
        == find_best_path(0, 0)[1]
    )


def test_masking_of_typical_edge_case_and_very_long_texts(spark):
    long_text = prose(1, 100_000)
    char_runs = f"{'a' * 200_000}@ {'1' * 200_000}."
    expected = MASKING_CASES | {
        text: text for text in (*NON_PII_TEXTS, *EDGE_CASE_TEXTS, char_runs)
    }
    expected[f"{long_text} ada@example.org"] = f"{long_text} [EMAIL]"
    rows = records(find_personal_data(make_corpus(spark, expected)))
    for row in rows:
        assert row["masked_text"] == expected[row["text"]]
    assert rows[1]["pii"][0] == {"kind": "ip", "start": 7, "end": 15, "base": True}


def test_masks_names_and_streets_on_lines_without_digits_or_context_cues(spark):
    expected = {
        "Ada Quill lives on Mill Road": "[NAME] lives on [ADDRESS]",
        "Hello\nÉmile Öst lives in town": "Hello\n[NAME] lives in town",
        "Sincerely,\nAda Quill": "Sincerely,\n[NAME]",
        "Sincerely\r\n\r\nAda\r\n": "Sincerely\r\n\r\n[NAME]\r\n",
        "See the General Public License": "See the General Public License",
    }
    rows = records(find_personal_data(make_corpus(spark, expected)))
    assert {row["text"]: row["masked_text"] for row in rows} == expected


def test_model_learns_entities_without_anchor_tokens(spark):
    examples = [("thanks, ada!", [Segment(8, 11, "name")]), ("all is well, then", [])]
    pii_df = find_personal_data(
        make_corpus(spark, ["fine\nthanks, bob!"]), fit_model(examples * 100)
    )
    assert records(pii_df)[0]["masked_text"] == "fine\nthanks, [NAME]!"


def test_fit_model_logs_skipped_examples(caplog):
    long_number = "1 2 3 4 5 6 7 8 9"
    examples = [
        ("Dr. Quill", [Segment(4, 9, "name")]),
        (long_number, [Segment(0, len(long_number), "phone")]),
    ]
    model = fit_model(examples)
    assert "left out" in caplog.text and "[1]" in caplog.text
    assert not model.every_span


def test_peak_memory_is_bounded_on_long_numeric_line():
    line = "7; " * 3000 + "ada@example.org"
    model = default_model()
    tracemalloc.start()
    spans = model_spans(line, model)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert spans == [(9000, len(line), "email")] and peak < 300 * len(line)


def test_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_df(spark, [(None, "a@example.org", None)] * 2), "pii"
    )
    rows = records(find_personal_data(docs_df))
    assert [row["masked_text"] for row in rows] == ["[EMAIL]"] * 2
    assert_conflicting_columns_preserved(rows)


def test_empty_table(spark):
    assert records(find_personal_data(make_corpus(spark, []))) == []
