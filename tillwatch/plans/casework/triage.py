"""Aggregate the alert table into episodes, review queues and workload reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
    unix_seconds,
    when,
)

from tillwatch.functions.clock import DAY, period_number, utc_day, utc_hour
from tillwatch.operators.ranking import top_per_key


def build_episodes(alerts: DataFrame) -> DataFrame:
    """Merge each user's overlapping alerts into episodes. Merely adjacent windows stay separate.

    Duplicate windows are aggregated first, then windows are merged within each day, and finally
    episodes are merged across midnight.
    """
    peak = struct((-col("risk_score")).alias("minus_score"), "window_start", "reason")
    per_window = alerts.groupBy(
        "user_id", col("window_start").alias("episode_start")
    ).agg(
        F.max("window_end").alias("episode_end"),
        count("*").alias("alert_rows"),
        lit(1).alias("windows"),
        F.min(peak).alias("peak"),
    )
    with_day = per_window.withColumn("day", period_number("episode_start", DAY))
    return _merge_overlapping_intervals(
        _merge_overlapping_intervals(with_day, ["user_id", "day"]), ["user_id"]
    ).select(
        "user_id",
        "episode_start",
        "episode_end",
        "alert_rows",
        "windows",
        (-col("peak.minus_score")).alias("peak_score"),
        col("peak.reason").alias("peak_reason"),
    )


def _merge_overlapping_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("episode_start")
    max_previous_end = F.max("episode_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", when(max_previous_end > col("episode_start"), 0).otherwise(1)
        )
        .withColumn("episode", F.sum("opens").over(window_spec))
        .groupBy(*keys, "episode")
        .agg(
            F.min("episode_start").alias("episode_start"),
            F.max("episode_end").alias("episode_end"),
            F.sum("alert_rows").alias("alert_rows"),
            F.sum("windows").alias("windows"),
            F.min("peak").alias("peak"),
        )
    )


def alert_volume_by_reason(alerts: DataFrame) -> DataFrame:
    """Aggregate alerts, users and scores by hour and reason, with each reason's hourly share."""
    by_reason = alerts.groupBy(
        utc_hour("window_start").alias("hour_start"), "reason"
    ).agg(
        count("*").alias("alerts"),
        count_distinct("user_id").alias("users"),
        avg("risk_score").alias("mean_score"),
        F.max("risk_score").alias("max_score"),
    )
    hourly_total = F.sum("alerts").over(Window.partitionBy("hour_start"))
    return by_reason.withColumn("share_of_hour", col("alerts") / hourly_total)


def build_daily_review_queue(alerts: DataFrame, top_n: int = 50) -> DataFrame:
    """Rank each day's top users by peak score, then window count, using each window's last score."""
    latest_score = F.max(struct("calculated_at", "risk_score"))["risk_score"]
    daily_user_stats = (
        alerts.groupBy("user_id", "window_start")
        .agg(latest_score.alias("risk_score"))
        .groupBy(utc_day("window_start").alias("alert_date"), "user_id")
        .agg(F.max("risk_score").alias("peak_score"), count("*").alias("windows"))
    )
    sort_order = [desc("peak_score"), desc("windows"), asc("user_id")]
    return top_per_key(
        daily_user_stats, ["alert_date"], sort_order, top_n, "queue_rank"
    ).select("alert_date", "queue_rank", "user_id", "peak_score", "windows")


def delays_by_hour(alerts: DataFrame) -> DataFrame:
    """Compute exact hourly percentiles of the delay from window end to an alert's first write.

    Percentiles come from a histogram with one-second bins, which avoids sorting an hour's alerts.
    """
    delay = unix_seconds(F.min("calculated_at")) - unix_seconds("window_end")
    histogram = (
        alerts.groupBy("user_id", "window_start", "window_end")
        .agg(delay.alias("delay_s"), count("*").alias("copies"))
        .groupBy(utc_hour("window_end").alias("hour_start"), "delay_s")
        .agg(
            count("*").alias("alerts"),
            count_if(col("copies") > 1).alias("stored_again"),
        )
    )
    hour_window = Window.partitionBy("hour_start")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("alerts").over(hour_window.orderBy("delay_s")),
            "of": F.sum("alerts").over(hour_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("of") * percent, col("delay_s")))

    return cumulative.groupBy("hour_start").agg(
        F.sum("alerts").alias("alerts"),
        F.sum("stored_again").alias("stored_again"),
        percentile(50).alias("p50_s"),
        percentile(95).alias("p95_s"),
        F.max("delay_s").alias("max_s"),
    )
