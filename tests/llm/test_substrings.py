"""Tests for substring deduplication, checked against brute-force n-gram counting."""

from collections import Counter
from random import Random

import pytest

from tests.compare import assert_same_table, connect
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
from tests.test_lost_tasks import fail_first_task_attempts
from tillwatch.definitions import sql_for
from tillwatch.llm import hashing, postings
from tillwatch.llm.queries import repeated_passages
from tillwatch.llm.substrings import remove_repeated_passages


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    def get_ngrams(tokens: list[str]) -> list[str]:
        return [
            " ".join(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(words(text)))
    results = []
    for tokens in map(words, texts):
        removed = {
            pos + n
            for pos, ngram in enumerate(get_ngrams(tokens))
            if counts[ngram] > 1
            for n in range(window)
        }
        retained_words = [word for pos, word in enumerate(tokens) if pos not in removed]
        results.append((len(tokens), len(removed), retained_words))
    return results


def collect_dedup_results(spark, texts: list[str | None], window: int) -> list[tuple]:
    rows = records(remove_repeated_passages(make_corpus(spark, texts), window))
    return [(row["n_words"], row["n_removed"], words(row["kept_text"])) for row in rows]


def test_report_matches_reference_sql(spark, data_dir):
    with connect(data_dir) as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql_for("repeated_passages")).to_arrow_table()
    assert_same_table(repeated_passages(spark, data_dir), expected)


def test_all_alignments_frequent_passages_duplicates_and_edge_case_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        prose("long", 50_000),
        prose("long", 300),
    ]
    for offset in range(20):
        for length in (34, 35):
            passage = prose(f"{offset} {length}", length)
            texts += [
                f"{prose(offset, offset)} {passage} x",
                f"{prose(-1, 7)} y {passage}",
            ]
    texts += [f"{prose(n + 100, n % 23)} {prose('common', 50)} {n}" for n in range(200)]
    texts += [prose("copied", 80)] * 50 + [f"z {prose('copied', 40)}", "short", "short"]
    assert collect_dedup_results(spark, texts, 35) == brute_force(texts, 35)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 9000), (4, 12), (9, 3)])
def test_random_repeats_with_varying_window_sizes(spark, window, vocabulary):
    rng = Random(window)
    texts = [
        " ".join(str(rng.randrange(vocabulary)) for _ in range(n % 60))
        for n in range(200)
    ]
    assert collect_dedup_results(spark, texts, window) == brute_force(texts, window)


def test_results_unaffected_by_small_slices_many_fragments_and_task_retries(
    spark, monkeypatch
):
    monkeypatch.setattr(hashing, "SLICE_BYTES", 4000)
    monkeypatch.setattr(postings, "POSTINGS_PER_FRAGMENT", 1000)
    texts = [f"{prose(n % 150, n % 25)} {prose(n % 3 == 0, 40)}" for n in range(200)]
    rows = records(
        remove_repeated_passages(fail_first_task_attempts(make_corpus(spark, texts)))
    )
    assert [row["n_removed"] for row in rows] == [
        n_removed for _, n_removed, _ in brute_force(texts, 35)
    ]


def test_preserves_whitespace_and_empties_duplicate_texts(spark):
    rows = [
        (None, "é\n\na b  c\td ", None),
        (1, "a b c", None),
        *[(2, "x y z", None)] * 2,
    ]
    deduplicated = records(
        remove_repeated_passages(
            with_conflicting_columns(make_df(spark, rows), "repeats"), 3
        )
    )
    assert [row["kept_text"] for row in deduplicated] == ["é\n\nd ", "", "", ""]
    assert deduplicated[0]["repeats"] == [{"start": 1, "end": 4}]
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("texts", [[], [None, ""], [prose(1, 100)]])
def test_tables_without_repeats(spark, texts):
    assert collect_dedup_results(spark, texts, 35) == brute_force(texts, 35)
