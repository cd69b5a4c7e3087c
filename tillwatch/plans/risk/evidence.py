"""Trace alerting windows back to the payments they contain.

``payments`` holds the latest version of each payment. ``inserts`` holds conformed rows, including
superseded versions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from tillwatch.functions import risk
from tillwatch.functions.clock import MINUTE, period_number, period_start
from tillwatch.functions.money import money_sum
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.ledger.payments import keep_latest_versions
from tillwatch.plans.risk import windows
from tillwatch.schemas import PAYMENT_KEY


def find_structuring_payments(inserts: DataFrame) -> DataFrame:
    """Return payments in structuring windows, with window count, earliest start and peak total."""
    runs = windows.window_runs(
        keep_latest_versions(inserts), count_devices=False
    ).filter(risk.is_structuring())
    flagged_minutes = (
        windows.explode_covered_minutes(runs)
        .groupBy("user_id", "minute")
        .agg(
            F.sum(windows.run_length()).cast("int").alias("windows"),
            period_start(F.min("first_start"), MINUTE).alias("first_window_start"),
            F.max("total_amount").alias("peak_total"),
        )
    )
    # All versions of a payment share a minute, so deduplicate after the join, when few rows remain.
    return keep_latest_versions(
        windows.join_on_user_minute(inserts, flagged_minutes, "inner")
    ).select(
        "insert_seq",
        "transaction_id",
        "user_id",
        "event_time",
        "amount",
        "windows",
        "first_window_start",
        "peak_total",
    )


def merchant_exposure(
    payments: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate payment volume per merchant, overall and within its customers' alerting windows."""
    runs = windows.window_runs(payments).filter(risk.is_alerting(thresholds))
    flagged_minutes = (
        windows.explode_covered_minutes(runs).select("user_id", "minute").distinct()
    )
    alerted = col("alerted")
    return (
        windows.join_on_user_minute(
            payments, flagged_minutes.withColumn("alerted", lit(True)), "left"
        )
        .groupBy("merchant_id")
        .agg(
            count("*").alias("payment_count"),
            money_sum("amount").alias("total_amount"),
            count_if(alerted).alias("alerted_count"),
            money_sum(when(alerted, col("amount"))).alias("alerted_amount"),
            count_distinct(when(alerted, col("user_id"))).alias("alerted_users"),
        )
    )


def _rows_near_duplicates(inserts: DataFrame) -> DataFrame:
    """Return a superset of the rows that share a window with a duplicated payment."""
    time_bucket = col("block")
    bucketed = inserts.withColumn(
        "block", period_number("event_time", windows.WINDOW_MINUTES * MINUTE)
    )
    affected_buckets = (
        bucketed.groupBy(*PAYMENT_KEY, time_bucket)
        .count()
        .filter(col("count") > 1)
        .select(
            "user_id",
            explode(sequence(time_bucket - 1, time_bucket + 1)).alias("block"),
        )
        .distinct()
    )
    return lookup_join(bucketed, affected_buckets, ["user_id", "block"])


def alerts_changed_by_duplicates(
    inserts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return windows that alert only before (``raised``) or only after (``hidden``) deduplication.

    Versions of a payment share an event time, so the raw and deduplicated data have the same runs
    and can be compared run by run. A window without duplicates is identical in both, even if only
    some of its rows are read.
    """
    candidates = _rows_near_duplicates(inserts)
    combined = candidates.withColumn("side", lit("raw")).unionByName(
        keep_latest_versions(candidates).withColumn("side", lit("current"))
    )
    comparison_exprs = {
        "count": col("transaction_count"),
        "total": col("total_amount"),
        "alerts": risk.is_alerting(thresholds),
    }
    changed_runs = (
        windows.window_runs(combined, ["user_id", "side"])
        .groupBy("user_id", "first_start", "last_start")
        .agg(
            *(
                F.max(when(col("side") == side, expr)).alias(f"{side}_{name}")
                for side in ("raw", "current")
                for name, expr in comparison_exprs.items()
            )
        )
        .filter(col("raw_alerts") != col("current_alerts"))
    )
    return windows.explode_windows(changed_runs).select(
        "user_id",
        "window_start",
        when(col("raw_alerts"), "raised").otherwise("hidden").alias("effect"),
        "raw_count",
        "raw_total",
        "current_count",
        "current_total",
    )
