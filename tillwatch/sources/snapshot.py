"""Snapshot readers. A snapshot stores each input table as a ``<name>.parquet`` file or directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.schemas import INPUT_TABLES

# Default as-of time for the named queries.
SNAPSHOT_TIME = datetime(2026, 3, 5, tzinfo=UTC)

# About a million rows. With this limit, a batch's cache and state size scale with the cluster
# rather than with the backlog.
BATCH_BYTES_PER_CORE = 64 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the snapshot directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def batch_bytes(spark: SparkSession) -> int:
    """Return the target number of Parquet bytes to read per micro-batch."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_files(
    spark: SparkSession, path: str, schema: StructType, *, whole_backlog: bool = False
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory, oldest first.

    Micro-batches are bounded in size. With ``whole_backlog`` a batch reads all pending files, so
    file order cannot cause a row to be treated as late.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if not whole_backlog:
        reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
    # Spark accepts a single file as a streaming source only if the path is a glob pattern.
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream an input table in place, for jobs that do not depend on row order."""
    return stream_files(spark, table_path(data_dir, name), INPUT_TABLES[name])
