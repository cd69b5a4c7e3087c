"""Snapshot readers shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.ledger.payments import conform, keep_latest_versions
from tillwatch.sources.payment_messages import Registry, load_registry
from tillwatch.sources.snapshot import read_table


def read_all_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and conform all payment rows, including duplicates and superseded versions."""
    return conform(read_table(spark, data_dir, "payments"))


def current_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of each payment."""
    return keep_latest_versions(read_all_payments(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the registry of payment schema versions."""
    return load_registry(read_table(spark, data_dir, "payload_schemas"))
