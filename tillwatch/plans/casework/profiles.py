"""User risk profiles, both overall and as of each payment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from tillwatch.functions.clock import HOUR, MICROS, ceil_div
from tillwatch.functions.money import money_sum
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import max_measure
from tillwatch.operators.ordered import as_of_join
from tillwatch.operators.trailing import aggregate_trailing_at_events

# How long after an alert a payment still counts as a post-alert payment.
POST_ALERT_WINDOW_SECONDS = HOUR


def build_user_overview(
    payments: DataFrame, alerts: DataFrame, archived: DataFrame
) -> DataFrame:
    """Return one row per user found in any input. Inputs are aggregated by user before joining."""
    payment_stats = payments.groupBy("user_id").agg(
        count("*").alias("payment_count"),
        money_sum("amount").alias("total_amount"),
        count_distinct("merchant_id").alias("merchants"),
        count_distinct("device_fingerprint").alias("devices"),
        F.max("event_time").alias("last_payment_at"),
    )
    alert_stats = alerts.groupBy("user_id").agg(
        count_distinct("window_start").alias("alert_windows"),
        F.max("risk_score").alias("peak_score"),
    )
    archive_stats = (
        archived.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("archived_rows"),
            F.min("event_time").alias("first_archived_at"),
        )
    )
    return (
        payment_stats.join(alert_stats, "user_id", "full")
        .join(archive_stats, "user_id", "full")
        .fillna(0, ["payment_count", "total_amount", "merchants", "devices"])
        .fillna(0, ["alert_windows", "archived_rows"])
    )


def with_latest_alert(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add the user's latest stored alert as of each payment, however old, and its age, or nulls."""
    alert_events = alerts.select(
        "user_id",
        col("calculated_at").alias("event_time"),
        struct("calculated_at", "window_start", "risk_score", "reason").alias("alert"),
    )
    alert_age = unix_seconds("event_time") - unix_seconds("alert.calculated_at")
    return as_of_join(
        payments, alert_events, ["user_id"], "event_time", "insert_seq", "alert"
    ).select(
        *payments.columns,
        "alert.calculated_at",
        "alert.risk_score",
        "alert.reason",
        alert_age.alias("alert_age_s"),
    )


def filter_payments_after_alert(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return payments made within an hour after an alert for their user, with alert aggregates.

    A direct join of payments and alerts would explode for high-volume users. Instead, alerts are
    aggregated over a trailing one-hour window, evaluated at each second that has a payment.
    """
    timeline = alerts.withColumn("event_time", col("calculated_at")).unionByName(
        payments.select("user_id", "event_time"), allowMissingColumns=True
    )
    measures = {
        "peak_score": max_measure(col("risk_score")),
        "last_alert_at": max_measure(col("calculated_at")),
    }
    event_second = ceil_div(unix_micros("event_time"), MICROS)
    alert_stats = (
        aggregate_trailing_at_events(
            timeline,
            ["user_id"],
            event_second,
            POST_ALERT_WINDOW_SECONDS,
            measures,
            "window_start",
        )
        .filter(col("distinct_values") > 0)
        .select(
            "user_id",
            timestamp_seconds("tick").alias("event_time"),
            col("distinct_values").alias("alert_windows"),
            *measures,
        )
    )
    return lookup_join(payments, alert_stats, ["user_id", "event_time"])
