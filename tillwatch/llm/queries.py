"""Queries that run each corpus operator on a full snapshot table with production settings.

Each query returns a report of counts and checksums derived from the operator's output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    transform,
)

from tillwatch.llm.embeddings import cluster_embeddings
from tillwatch.llm.extraction import extract_main_text
from tillwatch.llm.frames import alias_columns
from tillwatch.llm.jaccard import cluster_near_duplicates
from tillwatch.llm.licenses import scan_licenses
from tillwatch.llm.mixing import cycling_weights, draw_mixture
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.pii import find_personal_data
from tillwatch.llm.pii_patterns import PATTERN_KINDS
from tillwatch.llm.quality import MEASURES, assess_quality
from tillwatch.llm.sharding import interleave_shards
from tillwatch.llm.substrings import remove_repeated_passages
from tillwatch.llm.text import null_to_empty, word_count, split_words
from tillwatch.sources.snapshot import table_path
from tillwatch.sources.workspace import materialize

SOURCE_WEIGHTS = (3, 1, 2)
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table from a snapshot."""
    return spark.read.parquet(table_path(data_dir, table))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition measures, boilerplate counts and quality flags."""
    return assess_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *MEASURES, "base_failed", "kept", "n_removed_lines", "n_removed_words"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus(spark, data_dir)).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32")),
        *("doc_tokens", "sequence_id", "offset"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a weighted 1.5-epoch mixture."""
    size = word_count("text").alias("size")
    sizes_df = materialize(
        read_corpus(spark, data_dir).select("doc_id", "source", size), "sizes"
    )
    sampled_df = draw_mixture(sizes_df, col("size"), cycling_weights(SOURCE_WEIGHTS))
    return sampled_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def cluster_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    clustered_df = cluster_near_duplicates(read_corpus(spark, data_dir))
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def cluster_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster among embeddings with the same label."""
    clustered_df = cluster_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return clustered_df.select("vec_id", "n_links", "component_id", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by row count and source mixture."""
    text_bytes = null_to_empty("text").cast("binary")
    return interleave_shards(read_corpus(spark, data_dir), SHARDS).select(
        "doc_id",
        *alias_columns(
            size=length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES,
            text_crc32=crc32(text_bytes),
            law=lit("rows"),
        ),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the highest confidence score."""
    base_matches = F.filter("licenses", lambda match: match["base"])

    def format_labels(matches: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(matches["label"])))

    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        *alias_columns(
            n_base=F.size(base_matches).cast("long"),
            first_word=array_min(base_matches["start"]),
            last_word=array_max(base_matches["start"]),
            base_labels=format_labels(base_matches),
            labels=format_labels(col("licenses")),
            score=coalesce(array_max("licenses.confidence"), lit(0.0)),
        ),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus and return per-document word counts and checksums."""
    digest = sha2(concat_ws(" ", split_words("kept_text")), 256)
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and regex match counts by entity type."""
    base_spans = F.filter("pii", lambda span: span["base"])

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        *alias_columns(
            base_sha256=sha2(format_spans(base_spans), 256),
            spans=format_spans(col("pii")),
        ),
    )
