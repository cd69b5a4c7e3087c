"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    make_df,
    reference_component_ids,
    prose,
    records,
    with_conflicting_columns,
    words,
)
from tillwatch.llm import jaccard
from tillwatch.llm.jaccard import (
    Similarity,
    cluster_near_duplicates,
    drop_near_duplicates,
    similar_pairs,
)
from tillwatch.llm.queries import cluster_near_duplicate_documents


def ngram_hashes(text: str | None, width: int = 5) -> set[int]:
    tokens = [word.encode().lower() for word in words(text)]
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {hash(tuple(tokens[start : start + width])) for start in starts}


def is_similar(left: set[int], right: set[int], threshold_percent: int = 75) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(left) + len(right) - overlap
    )


def brute_force(
    texts: list[str | None], similarity: Similarity = Similarity()
) -> list[tuple]:
    shingles = [ngram_hashes(text, similarity.width) for text in texts]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(shingles[a], shingles[b], similarity.percent)
    ]
    return list(
        zip(map(len, shingles), reference_component_ids(range(len(shingles)), edges))
    )


def collect_cluster_results(clustered_df) -> list[tuple]:
    return [(row["n_shingles"], row["component_id"]) for row in records(clustered_df)]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    tokens = text.split()
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = rng.choice(["", "x", str(rng.random())])
    return " ".join(tokens)


def test_query_matches_brute_force(spark, data_dir, documents):
    expected = brute_force([row["text"] for row in documents])
    assert (
        collect_cluster_results(cluster_near_duplicate_documents(spark, data_dir))
        == expected
    )


def test_handles_transitive_matches_at_threshold_casing_and_edge_case_texts(spark):
    tokens = prose(1, 400).split()
    long_text = prose(2, 60_000)
    chain = [" ".join(tokens[start : start + 74]) for start in (0, 10, 20, 30, 41)]
    extra_texts = [
        "a b",
        "A\tB",
        "a b c",
        "Ä",
        "ä",
        None,
        "",
        long_text,
        long_text + " more",
    ]
    texts = [*chain, *EDGE_CASE_TEXTS, *extra_texts]
    actual = collect_cluster_results(cluster_near_duplicates(make_corpus(spark, texts)))
    assert [component for _, component in actual[:5]] == [0, 0, 0, 0, 4]
    assert actual == brute_force(texts)


@pytest.mark.parametrize("similarity", [Similarity(1, 75), Similarity(2, 50)])
def test_dense_graph_with_non_hub_edges_matches_brute_force(
    spark, similarity, monkeypatch
):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 7)
    rng = Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=1 + n % 9)) for n in range(600)]
    actual = collect_cluster_results(
        cluster_near_duplicates(make_corpus(spark, texts), similarity)
    )
    assert actual == brute_force(texts, similarity)


def test_large_near_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    rng = Random(4)
    comparison_counts = []
    original_links = jaccard._links

    def links_spy(pairs_df, *args):
        comparison_counts.append(pairs_df.distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    texts = [
        apply_random_edits(prose(5, 150), rng.randint(0, 8), rng) for _ in range(900)
    ]
    assert collect_cluster_results(
        cluster_near_duplicates(make_corpus(spark, texts))
    ) == brute_force(texts)
    assert sum(comparison_counts) < 15 * len(texts)


def test_similar_pairs_returns_all_matches_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 7)
    rng = Random(6)
    texts = [
        apply_random_edits(prose(n % 5, 80), rng.randint(0, 3), rng) for n in range(150)
    ]
    shingles = [ngram_hashes(text) for text in texts]
    expected = [
        (
            a,
            b,
            len(shingles[a] & shingles[b]),
            len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]),
        )
        for a, b in combinations(sorted(set(map(texts.index, texts))), 2)
        if is_similar(shingles[a], shingles[b])
    ]
    assert (
        sorted(similar_pairs(make_corpus(spark, [*texts, None])).collect()) == expected
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "a b", None), (4, "a b", None), (4, "a b", None), (5, "A b", None)]
    rows += [(6, None, None), (7, "", None), (None, "c", None)]
    documents_df = with_conflicting_columns(make_df(spark, rows), "n_shingles")
    clustered = records(cluster_near_duplicates(documents_df))
    components = {row["text"]: row["component_id"] for row in clustered}
    assert len(clustered) == len(rows)
    assert components == {"a b": 4, "A b": 4, None: 6, "": 7, "c": None}
    deduplicated = records(drop_near_duplicates(documents_df))
    assert [row["text"] for row in deduplicated] == ["c", "a b", None, ""]
    assert_conflicting_columns_preserved(clustered + deduplicated)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_blank_texts(spark, texts):
    assert collect_cluster_results(
        cluster_near_duplicates(make_corpus(spark, texts))
    ) == brute_force(texts)
