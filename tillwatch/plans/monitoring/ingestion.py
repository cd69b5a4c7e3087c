"""Payment ingestion metrics: throughput, late arrivals and key skew."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.clock import ceil_div, seconds_between, utc_hour
from tillwatch.operators.measures import Measure, max_measure, total
from tillwatch.operators.ordered import sampled_slices, with_running_aggregates
from tillwatch.plans.risk.windows import WINDOW_MINUTES, event_minute

# Producers flush after this many rows. Block duration is clamped to at least one millisecond.
BLOCK_ROWS = 5000
MIN_BLOCK_SECONDS = 0.001

# Fields used as partition or grouping keys in logs and tables.
KEY_FIELDS = ("user_id", "merchant_id", "device_fingerprint")


def _with_running_aggregates_by_arrival(
    payments: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    order_by = ["insert_seq"]
    return with_running_aggregates(
        payments, [], order_by, sampled_slices(payments, [], order_by), measures
    )


def block_rates(payments: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Compute rows per second for each block of consecutive inserts."""
    blocks = (
        _with_running_aggregates_by_arrival(payments, {"position": total(lit(1))})
        .groupBy(ceil_div(col("position"), block_rows).alias("block_number"))
        .agg(
            count("*").alias("block_rows"),
            F.max("position").alias("produced"),
            F.min("inserted_at").alias("first_at"),
            F.max("inserted_at").alias("ended_at"),
        )
    )
    # Emit each block under the next block number too, to get previous_end without a global sort.
    is_current_block = col("ahead") == 0
    with_previous_end = (
        blocks.withColumn("ahead", explode(lit([0, 1])))
        .groupBy((col("block_number") + col("ahead")).alias("number"))
        .agg(
            F.max(when(is_current_block, struct(*blocks.columns))).alias("block"),
            F.max(when(~is_current_block, col("ended_at"))).alias("previous_end"),
        )
        .filter(col("block").isNotNull())
        .select("block.*", "previous_end")
    )
    elapsed = seconds_between(coalesce("previous_end", "first_at"), "ended_at")
    return (
        with_previous_end.withColumn(
            "elapsed_s", greatest(elapsed, lit(MIN_BLOCK_SECONDS))
        )
        .withColumn("rows_per_s", col("block_rows") / col("elapsed_s"))
        .drop("first_at", "previous_end")
    )


def missed_windows_by_delay(
    payments: DataFrame, delays: Sequence[int] = (1, 5, 10, 30, 60)
) -> DataFrame:
    """Count the windows late rows would miss, per arrival hour and watermark delay in minutes.

    The watermark is the latest event time seen so far minus the delay. A row misses one window for
    every minute it is behind the watermark.
    """

    def clamp(minutes: Column, upper_bound: int) -> Column:
        return least(greatest(minutes, lit(0)), lit(upper_bound))

    lateness = clamp(
        col("newest_minute") - event_minute(), max(delays) + WINDOW_MINUTES
    )
    missed_windows = clamp(col("behind") - col("delay_minutes"), WINDOW_MINUTES)
    row_count = col("count")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    return (
        _with_running_aggregates_by_arrival(
            payments, {"newest_minute": max_measure(event_minute())}
        )
        .groupBy(utc_hour("inserted_at").alias("hour_start"), lateness.alias("behind"))
        .count()
        .withColumn("delay_minutes", explode(lit(list(delays))))
        .groupBy("delay_minutes", "hour_start")
        .agg(
            F.sum(row_count).alias("arrived"),
            count_rows_where(missed_windows.between(1, WINDOW_MINUTES - 1)).alias(
                "partly_lost"
            ),
            count_rows_where(missed_windows == WINDOW_MINUTES).alias("fully_lost"),
            F.sum(missed_windows * row_count).alias("missed_windows"),
        )
    )


def heavy_hitters(
    payments: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_support: float = 0.01
) -> DataFrame:
    """Find values with a relative frequency of at least ``min_support``.

    To avoid counting every distinct value, a first pass keeps ``2 / min_support`` counters per
    field, which guarantees no false negatives. A second pass counts those candidates exactly to
    remove false positives.
    """
    candidates = payments.freqItems(list(fields), min_support / 2).first()
    min_count = math.ceil(Fraction(str(min_support)) * payments.count())
    candidate_columns = [
        when(col(field).isin(values), col(field)).alias(field)
        for field, values in zip(fields, candidates)
    ]
    return (
        payments.select(*candidate_columns)
        .unpivot([], list(fields), "field_name", "field_value")
        .filter(col("field_value").isNotNull())
        .groupBy("field_name", "field_value")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") >= min_count)
    )
