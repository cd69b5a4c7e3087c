"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_df,
    prose,
    records,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.sources.workspace import materialize

OUTPUT_COLUMNS = "kept clean_text pii masked_text size copies copy component_id".split()


def test_each_stage_applies_its_transformation(spark, tmp_path):
    # The email address is synthetic test data.
    texts = [f"{prose(n, 60)}\nFollow us on the web" for n in range(10)]
    texts += [
        "too short",
        "spam " * 99,
        prose(0, 59),
        f"{prose(20, 59)} ada@example.org",
    ]
    docs_df = make_corpus(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        stage_outputs.append(records(docs_df))
    cleaned, deduplicated, masked, mixed = stage_outputs

    assert [row["doc_id"] for row in cleaned] == [*range(10), 12, 13]
    assert cleaned[0]["text"] == prose(0, 60)
    assert [row["doc_id"] for row in deduplicated] == [*range(10), 13]
    assert masked[:-1] == deduplicated[:-1] and masked[-1]["text"].endswith(" [EMAIL]")
    assert len(mixed) in (16, 17) and all(row in masked for row in mixed)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)
    pieces = records(corpus_pipeline.run(spark, str(tmp_path)))
    packed_counts = Counter(piece["doc_id"] for piece in pieces if piece["start"] == 0)
    assert packed_counts == Counter(row["doc_id"] for row in mixed)


@pytest.mark.parametrize(
    ("place", "n_rows"), [(0, 4), (1, 8), (2, 11), (3, 12), (4, 25)]
)
def test_stages_handle_edge_case_rows_conflicting_columns_and_empty_tables(
    spark, place, n_rows
):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, prose(1, 30), None)
    ] * 4
    docs_df = with_conflicting_columns(make_df(spark, rows), *OUTPUT_COLUMNS)
    _, stage = corpus_pipeline.STAGES[place]
    result_df = stage(spark, docs_df, "")
    result_rows = records(result_df)
    assert len(result_rows) == n_rows
    if stage is not corpus_pipeline.pack:
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[name] == name for row in result_rows for name in docs_df.columns[3:]
        )
    assert stage(spark, make_corpus(spark, []), "").collect() == []


@pytest.mark.parametrize(
    "name",
    ["document_quality", "source_mixture", "document_shards", "license_findings"],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, data_dir, name, capsys
):
    getattr(queries, name)(spark, data_dir).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
