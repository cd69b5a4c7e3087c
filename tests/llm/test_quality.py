"""Tests for the quality rules, checked against a pure-Python reference implementation."""

import re
from collections import Counter, defaultdict

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    make_df,
    prose,
    records,
    with_conflicting_columns,
    words,
)
from tillwatch.llm.quality import MEASURES, QualityRules, assess_quality
from tillwatch.llm.queries import document_quality


def measures_of(text: str | None) -> list[int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    covered = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    ]


def expected_removed_words(documents: list[dict], rules: QualityRules) -> list[int]:
    def get_line_keys(row: dict) -> list[tuple]:
        normalized = re.sub("[0-9]+", "0", row["text"].lower()).split("\n")
        return [(row["source"], *words(line)) for line in normalized]

    texts_by_key = defaultdict(set)
    for row in documents:
        for key in (row["source"], *get_line_keys(row)):
            texts_by_key[key].add(row["text"])

    def get_threshold(host: str, *line_words: str) -> float:
        share = rules.max_line_share if len(line_words) <= rules.short_line_words else 0
        return max(rules.max_line_documents, share * len(texts_by_key[host]))

    return [
        sum(
            len(key) - 1
            for key in get_line_keys(row)
            if len(texts_by_key[key]) > get_threshold(*key)
        )
        for row in documents
    ]


def test_report_matches_brute_force(spark, data_dir, documents):
    report = records(document_quality(spark, data_dir))
    removed_counts = expected_removed_words(documents, QualityRules())
    assert any(removed_counts)
    for row, document, n_removed in zip(report, documents, removed_counts, strict=True):
        n_words, *_, n_repeated = expected = measures_of(document["text"])
        assert [row[name] for name in MEASURES] == expected
        assert row["base_failed"] == (n_words < 20 or 100 * n_repeated > 30 * n_words)
        assert row["n_removed_words"] == n_removed
        assert row["kept"] == (
            not row["base_failed"] and n_words - n_removed >= max(20, n_words / 4)
        )


def test_metrics_for_edge_case_and_very_long_texts(spark):
    long_text = prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a\n a\na\n \n \n<#>",
        long_text + " " + long_text[:5000],
    ]
    rows = records(assess_quality(make_corpus(spark, texts)))
    assert [[row[name] for name in MEASURES] for row in rows] == [
        *map(measures_of, texts)
    ]
    assert [row["kept"] for row in rows] == [False] * (len(texts) - 1) + [True]
    assert [row["clean_text"] for row in rows] == [text or "" for text in texts]


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    footer = prose("footer", 30)
    rows = [
        (n, f"{prose(n, 40)}\n{footer}  Page {n}\n\nend{'x' * n}", None)
        for n in range(6)
    ]
    rows += [
        (6, f"{footer.upper()} page 77\nhi", None),
        (7, f"{footer} page 1", "other"),
    ]
    assessed = records(assess_quality(make_df(spark, rows)))
    assert assessed[2]["clean_text"] == f"{prose(2, 40)}\n\nendxx"
    assert [row["n_removed_lines"] for row in assessed] == [1] * 7 + [0]
    assert [row["kept"] for row in assessed] == [True] * 6 + [False, True]
    assert not assessed[6]["base_failed"]


def test_removes_footers_at_any_host_size_and_short_lines_only_above_share_threshold(
    spark,
):
    endings = ["All rights reserved"] * 6 + ["Said only five times"] * 5
    endings += ["Thank you"] * 8 + ["Log in"] * 9
    texts = [
        f"{prose(n, 25)}\n{ending}" for n, ending in enumerate(endings + [""] * 4000)
    ]
    assessed = records(
        assess_quality(make_df(spark, [(*row, "web") for row in enumerate(texts)]))
    )
    assert [row["n_removed_lines"] for row in assessed] == [1] * 6 + [0] * 13 + [
        1
    ] * 9 + [0] * 4000


def test_duplicate_documents_are_not_treated_as_boilerplate(spark):
    rows = [(doc_id, prose(1, 30), "web") for doc_id in (None, 1, 1, *range(2, 20))]
    assessed = records(
        assess_quality(with_conflicting_columns(make_df(spark, rows), "KEPT"))
    )
    assert [row["kept"] for row in assessed] == [True] * len(rows)
    assert_conflicting_columns_preserved(assessed)


def test_empty_table(spark):
    assert records(assess_quality(make_corpus(spark, []))) == []
