"""Deduplicate archives and reconcile them against the payment table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from tillwatch.functions.clock import utc_hour
from tillwatch.functions.money import money_sum
from tillwatch.plans.audit.archives import EVOLVED_COLUMNS
from tillwatch.schemas import AUDIT_ROW
from tillwatch.sources.files import Location, write_dataset

# Archives have no transaction id, so these columns serve as a payment's natural key.
ENTRY_KEY = ("event_time", "user_id", "merchant_id", "amount")


def deduplicate_archives(archived: DataFrame) -> DataFrame:
    """Return one row per entry key, filling each column from a duplicate where it is non-null."""
    return (
        archived.groupBy(*ENTRY_KEY)
        .agg(
            *(F.max(name).alias(name) for name in EVOLVED_COLUMNS),
            count("*").alias("copies"),
            count_distinct("archive_name").alias("archives"),
        )
        .select(*AUDIT_ROW.names, "copies", "archives")
    )


def write_merged(archived: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir/merged.parquet`` with :func:`deduplicate_archives` and return it.

    ``output_dir`` should not be the archive folder, or audits would count the output as an archive.
    """
    spark = archived.sparkSession
    merged = deduplicate_archives(archived)
    name = "merged.parquet"
    write_dataset(merged.write, Location(spark, output_dir), name)
    return spark.read.schema(merged.schema).parquet(f"{output_dir}/{name}")


def hourly_coverage(payments: DataFrame, archived: DataFrame) -> DataFrame:
    """Count each hour's entries by source: the payment table, the archives or both."""
    entries = payments.select(*ENTRY_KEY, lit(True).alias("is_live")).unionByName(
        archived.select(*ENTRY_KEY, lit(False).alias("is_live")).dropna()
    )
    in_live = col("live")
    in_archive = col("on_file")
    return (
        entries.groupBy(*ENTRY_KEY)
        .agg(
            bool_or("is_live").alias("live"), bool_or(~col("is_live")).alias("on_file")
        )
        .groupBy(utc_hour("event_time").alias("hour_start"))
        .agg(
            count_if(in_live & in_archive).alias("in_both"),
            count_if(~in_archive).alias("live_only"),
            count_if(~in_live).alias("archive_only"),
            money_sum(when(~in_archive, col("amount"))).alias("live_only_amount"),
        )
    )
