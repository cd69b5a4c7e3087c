"""Hourly totals per merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tillwatch.functions.clock import utc_day, utc_hour
from tillwatch.functions.money import money_sum
from tillwatch.schemas import (
    BINARY,
    DATE,
    LONG,
    MERCHANT_HOUR,
    STRING,
    TIMESTAMP,
    record,
)
from tillwatch.sources.tables import KeyedTable, Table

ROLLUP_KEY = ("merchant_id", "hour_start")

# 2**12 registers: at most 4 KB per merchant and hour, and a standard error of 1.6%.
REACH_SKETCH_BITS = 12


def as_partials(payments: DataFrame) -> DataFrame:
    """Convert each payment to a partial aggregate for its merchant and hour."""
    return payments.select(
        "merchant_id",
        utc_hour("event_time").alias("hour_start"),
        col("amount").alias("total_amount"),
        lit(1).alias("transaction_count"),
    )


def hourly_totals(payments: DataFrame) -> DataFrame:
    """Sum and count payments per merchant and hour; pass current payments to exclude duplicates."""
    return merge_partials(as_partials(payments))


def merge_partials(partials: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum partial aggregates per merchant and hour. The merge is associative."""
    return partials.groupBy(*ROLLUP_KEY, *extra_keys).agg(
        money_sum("total_amount").alias("total_amount"),
        F.sum("transaction_count").alias("transaction_count"),
    )


class RollupTable(KeyedTable):
    """Table of hourly merchant totals. Loads increment the existing totals."""

    schema = record(MERCHANT_HOUR, hour_date=DATE)
    order = ROLLUP_KEY

    def partition_value(self) -> Column:
        return utc_day("hour_start")

    def fold(self, df: DataFrame) -> DataFrame:
        return merge_partials(df, "hour_date").select(*self.schema.names)


class ReachTable(Table):
    """Table of the user sketches produced by :func:`hourly_reach`."""

    schema = record(
        merchant_id=STRING,
        hour_start=TIMESTAMP,
        transaction_count=LONG,
        user_sketch=BINARY,
        hour_date=DATE,
    )
    order = ROLLUP_KEY

    def partition_value(self) -> Column:
        return utc_day("hour_start")


def hourly_reach(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per merchant and hour.

    Unlike distinct counts, sketches can be merged. Ids are hashed first because the sketch ignores
    empty strings.
    """
    return payments.groupBy(
        "merchant_id", utc_hour("event_time").alias("hour_start")
    ).agg(
        count("*").alias("transaction_count"),
        hll_sketch_agg(xxhash64("user_id"), REACH_SKETCH_BITS).alias("user_sketch"),
    )


def reach_by_period(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate each merchant's distinct users per day and for ``all`` time from hourly sketches."""
    period = explode(array(utc_day("hour_start").cast("string"), lit("all")))
    return (
        hourly_sketches.withColumn("period", period)
        .groupBy("merchant_id", "period")
        .agg(
            F.sum("transaction_count").alias("transaction_count"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
        )
    )
