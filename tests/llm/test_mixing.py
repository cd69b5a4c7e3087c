"""Tests for source mixing, checked against iteratively computed target sizes."""

from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    make_df,
    records,
    with_conflicting_columns,
    words,
)
from tillwatch.llm.mixing import (
    cycling_weights,
    draw_mixture,
    explode_copies,
    named_weights,
)
from tillwatch.llm.queries import source_mixture
from tillwatch.llm.text import word_count


def expected_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 2 * sizes[source])
    return targets


def assert_meets_targets(rows: list[dict]) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        group = by_source[source]
        assert abs(sum(row["taken"] for row in group) - target) <= max(
            row["size"] for row in group
        )
        for row in group:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row["taken"] == row["copies"] * row["size"] and row["copies"] <= 2
            assert (
                abs(row["copies"] - (target / sizes[source] if row["size"] else 0)) < 1
            )


def draw_test_mixture(docs_df, **options):
    return draw_mixture(
        docs_df, word_count("text"), cycling_weights([3, 1, 2]), **options
    )


def test_report_meets_targets(spark, data_dir, documents):
    rows = records(source_mixture(spark, data_dir))
    assert [row["size"] for row in rows] == [
        len(words(row["text"])) for row in documents
    ]
    assert_meets_targets(rows)


def test_edge_case_and_duplicate_rows(spark):
    rows = [(n, text, "é") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a b", None)
    ] * 9
    rows += [(20, "a b c", "Z")] * 30 + [(21, None, "void"), (22, "w " * 100_000, "")]
    sampled = records(
        draw_test_mixture(
            with_conflicting_columns(make_df(spark, rows), "size", "weight")
        )
    )
    assert len(sampled) == len(rows)
    assert_meets_targets(sampled)
    assert_conflicting_columns_preserved(sampled)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(
        spark, [(n, "w " * (1 + n % 3), "ab"[n % 9 == 0]) for n in range(3000)]
    )
    sampled = records(draw_test_mixture(docs_df))
    assert_meets_targets(sampled)
    assert sampled == records(draw_test_mixture(docs_df.repartition(7)))
    assert sampled != records(draw_test_mixture(docs_df, seed=1))


def test_high_cardinality_sources(spark):
    rows = [(n, "w " * (1 + n % 7), f"host-{n % 100_000}") for n in range(120_000)]
    assert_meets_targets(records(draw_test_mixture(make_df(spark, rows))))


def test_named_weights_and_exploded_copies(spark):
    docs_df = make_df(spark, [(n, "a b", "xyz"[n % 3]) for n in range(300)])
    mixed_df = draw_mixture(
        docs_df, word_count("text"), named_weights({"x": 5, "y": 1}), budget=1
    )
    copies = Counter(
        (row["source"], row["copy"]) for row in records(explode_copies(mixed_df))
    )
    assert copies == {("x", 0): 100, ("x", 1): 100, ("y", 0): 100}


def test_empty_table(spark):
    assert records(explode_copies(draw_test_mixture(make_corpus(spark, [])))) == []
