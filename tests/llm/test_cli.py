"""Tests for the corpus CLI, chaining each command's output table into the next."""

from itertools import count

import pytest

from tests.llm.corpora import make_corpus, prose, records
from tillwatch.llm.cli import main


@pytest.fixture
def run(spark, tmp_path):
    path_counter = count()

    def run_command(df, command: str, *options: str):
        source, target = (f"{tmp_path}/{next(path_counter)}" for _ in range(2))
        df.write.parquet(source)
        main([command, source, target, *options])
        return spark.read.parquet(target)

    return run_command


def test_end_to_end_from_pages_to_shards_and_sequences(spark, run):
    # The pages and the email address are synthetic.
    passage = prose("passage", 40)
    texts = [f"{prose(0, 60)} {passage}", f"{prose(1, 60)} {passage}", "too short"]
    texts += [f"{prose(3, 60)} ada@example.org CC BY"] * 2
    rows = [
        (n, f"https://Example.org/{n}", f"<p>{text}") for n, text in enumerate(texts)
    ]
    documents_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    for command in ("extract", "clean", "dedup", "cut-repeats", "mask", "licenses"):
        documents_df = run(documents_df, command)
    actual = records(documents_df)
    expected = [f"{prose(0, 60)} ", f"{prose(1, 60)} ", f"{prose(3, 60)} [EMAIL] CC BY"]
    assert [(row["source"], row["text"]) for row in actual] == [
        ("example.org", t) for t in expected
    ]
    assert "cc-by" in [match["label"] for match in actual[-1]["licenses"]]

    mixed_df = run(documents_df, "mix", "--weight", "example.org=3", "--budget", "2")
    sharded = records(run(mixed_df, "shard", "--shards", "2"))
    assert [row["doc_id"] for row in sharded] == [0, 0, 1, 1, 3, 3]
    assert sorted(row["shard"] for row in sharded) == [0, 0, 0, 1, 1, 1]
    sequences = records(run(mixed_df, "pack"), "sequence_id")
    assert sorted(doc_id for row in sequences for doc_id in row["doc_ids"]) == [
        0,
        0,
        1,
        1,
        3,
        3,
    ]


def test_dedup_vectors_keeps_one_vector_per_cluster(spark, run):
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.5], 0), (3, [0.0, 1.0], 0)]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    deduplicated = records(
        run(vectors_df, "dedup-vectors", "--cosine", "0.85"), "vec_id"
    )
    assert [row["vec_id"] for row in deduplicated] == [1, 3]


def test_invalid_argument_exits_with_error_message(spark, run, capsys):
    with pytest.raises(SystemExit):
        run(make_corpus(spark, ["a"]), "shard", "--shards", "0")
    assert "at least one shard" in capsys.readouterr().err
