"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve their input
columns. :func:`run` materializes each result to shared storage and reads it back, so losing an
executor never causes an earlier stage to be recomputed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from tillwatch.llm.jaccard import drop_near_duplicates
from tillwatch.llm.mixing import cycling_weights, draw_mixture, explode_copies
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii import find_personal_data
from tillwatch.llm.quality import assess_quality
from tillwatch.llm.queries import SOURCE_WEIGHTS, read_corpus
from tillwatch.llm.text import word_count
from tillwatch.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop null, short, repetitive or boilerplate-heavy documents."""
    filtered_df = assess_quality(_wrap_documents(docs, "source")).filter("kept")
    return _unwrap_documents(filtered_df, "clean_text")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest ID) per near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. All rows are kept and null text stays null."""
    return _unwrap_documents(find_personal_data(_wrap_documents(docs)), "masked_text")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, one row per copy. Drop documents with no words."""
    wrapped_df = _wrap_documents(docs, "doc_id", "source")
    sampled_df = draw_mixture(
        wrapped_df, word_count("text"), cycling_weights(SOURCE_WEIGHTS)
    )
    return _unwrap_documents(explode_copies(sampled_df), "text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token IDs of every row into sequences, including duplicate and empty rows."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents and return the packed segments."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _wrap_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and ``columns``, nesting the rest in a struct to avoid name collisions."""
    original_struct = struct("*").withField("text", lit("")).alias("original")
    return docs.select("text", *columns, original_struct)


def _unwrap_documents(df: DataFrame, text_col: str) -> DataFrame:
    """Undo :func:`_wrap_documents`, deriving ``text`` and ``n_chars`` from ``text_col``."""
    updates = {"text": col(text_col), "n_chars": length(text_col).cast("long")}
    columns = df.schema["original"].dataType.names
    return df.select(
        [updates.get(name, col("original")[name]).alias(name) for name in columns]
    )
