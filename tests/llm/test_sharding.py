"""Tests that shards have balanced row counts and preserve the overall source distribution."""

import zlib
from collections import Counter, defaultdict
from datetime import datetime
from operator import itemgetter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_corpus,
    make_df,
    records,
    with_conflicting_columns,
)
from tillwatch.llm.queries import document_shards
from tillwatch.llm.sharding import interleave_shards, write_shards


def assert_balanced_and_shuffled(rows: list[dict], n_shards: int) -> None:
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row["shard"]].append(row)
    assert set(by_shard) <= set(range(n_shards))
    source_totals = Counter(row["source"] for row in rows)
    for shard_rows in (by_shard[shard] for shard in range(n_shards)):
        assert abs(len(shard_rows) - len(rows) / n_shards) < 1
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        source_counts = Counter(row["source"] for row in shard_rows)
        for source, total in source_totals.items():
            assert abs(source_counts[source] - total / n_shards) <= 2 + len(
                source_totals
            ) * total / len(rows)


def test_report(spark, data_dir, documents):
    rows = records(document_shards(spark, data_dir))
    assert_balanced_and_shuffled(rows, 40)
    for row, document in zip(rows, documents, strict=True):
        content = document["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        assert (row["law"], row["grown_shard"]) == ("rows", None)


def test_order_depends_on_seed_not_partitioning(spark):
    docs_df = make_df(spark, [(n, "same", "aaaaaabbbc"[n // 500]) for n in range(5000)])
    rows = records(interleave_shards(docs_df, 7))
    assert_balanced_and_shuffled(rows, 7)
    assert len({row["shard"] for row in rows[:100]}) == 7
    assert rows == records(interleave_shards(docs_df.repartition(5), 7))
    assert rows != records(interleave_shards(docs_df, 7, seed=1))


def test_edge_case_rows_round_trip_through_parquet(spark, tmp_path):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "x", ""), (9, "y", "a")] * 3
    write_shards(
        interleave_shards(with_conflicting_columns(make_df(spark, rows), "slot"), 4),
        f"{tmp_path}/out",
    )
    stored = records(spark.read.parquet(f"{tmp_path}/out"))
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in stored
    ) == Counter(rows)
    assert_balanced_and_shuffled(stored, 4)
    assert_conflicting_columns_preserved(stored)


def test_many_duplicate_rows_and_ids(spark):
    rows = [(1, "same", "a")] * 2500 + [
        (None, f"text {n}", "ab"[n % 2]) for n in range(2000)
    ]
    docs_df = make_df(spark, rows)
    sharded = sorted(
        records(interleave_shards(docs_df, 7)), key=itemgetter("shard", "slot")
    )
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in sharded
    ) == Counter(rows)
    assert_balanced_and_shuffled(sharded, 7)
    repartitioned = records(interleave_shards(docs_df.repartition(5), 7))
    assert sharded == sorted(repartitioned, key=itemgetter("shard", "slot"))


def test_near_duplicate_rows_remain_distinct(spark):
    noon = datetime(2026, 3, 2, 12)
    base_row = ("web", "x", None, [1, None], {"k": noon})
    overrides = [
        {},
        {1: None, 2: "x"},
        {3: [None, 1]},
        {4: {"k": noon.replace(microsecond=1)}},
    ]
    rows = [
        [override.get(n, value) for n, value in enumerate(base_row)]
        for override in overrides
    ]
    schema = "source string, a string, b string, list array<int>, times map<string, timestamp>"
    docs_df = spark.createDataFrame(rows, schema)
    sharded_df = interleave_shards(docs_df, 2).drop("shard", "slot")
    assert sorted(map(repr, sharded_df.collect())) == sorted(
        map(repr, docs_df.collect())
    )


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_shuffled(
        records(interleave_shards(make_corpus(spark, "abc"), 40)), 40
    )
    assert records(interleave_shards(make_corpus(spark, []), 40)) == []
