"""Helpers for building and checking small synthetic corpora."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "key",
    "id",
    "group",
    "count",
    "rank",
    "node",
    "original",
    "_slice",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "ÄÖ   😀 x\x00y",
    "w" * 30_000,
    "\n\na\n\n",
)


def words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int | str, num_words: int) -> str:
    """Generate ``num_words`` random words that share no word sequence with other seeds."""
    rng = Random(seed)
    lengths = (rng.randint(3, 11) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices("bcfgjklquvxz", k=length)) for length in lengths
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows spread across three partitions."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a single-source corpus with sequential document IDs starting at 0."""
    return make_df(spark, ((doc_id, text, "web") for doc_id, text in enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal column names, each holding its name as its value."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


def assert_conflicting_columns_preserved(rows: Sequence[dict]) -> None:
    """Assert that the default columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def records(df: DataFrame, sort_by: str = "doc_id") -> list[dict]:
    """Collect rows as dicts ordered by ``sort_by``, nulls first."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[sort_by] is not None, row[sort_by]),
    )


def reference_component_ids(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the minimum ID in each node's connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return [min(components[node]) for node in ids]
