"""Datasets for the operations dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, format_number, lit

from tillwatch.functions.clock import HOUR, MINUTE, seconds_before, format_utc
from tillwatch.plans.monitoring.scrapes import GAUGES
from tillwatch.plans.serving.lookups import newest_alerts, newest_hours

CHART_POINTS = 24


def throughput(payments: DataFrame, alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute a single row of KPIs from deduplicated payments and all stored alerts."""
    in_last_minute = col("event_time") >= seconds_before(as_of, MINUTE)
    recent_alerts = alerts.filter(col("calculated_at") >= seconds_before(as_of, HOUR))
    combined = payments.select("event_time").unionByName(
        recent_alerts.select("calculated_at"), allowMissingColumns=True
    )
    return combined.agg(
        count("event_time").alias("transactions_total"),
        count_if(in_last_minute).alias("transactions_last_minute"),
        count("calculated_at").alias("anomalies_last_hour"),
        format_utc(F.max("event_time")).alias("latest_event_time"),
    )


def build_gauges(kpis: DataFrame) -> DataFrame:
    """Unpivot the :func:`throughput` counts into rows of ``metric`` and ``value``."""
    return kpis.unpivot([], list(GAUGES), "metric", "value")


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Format the :func:`throughput` row as four labeled KPI cards."""
    cards = {
        "Transactions": format_number("transactions_total", 0),
        "Last minute": format_number("transactions_last_minute", 0),
        "Alerts last hour": format_number("anomalies_last_hour", 0),
        "Latest event": coalesce("latest_event_time", lit("No events")),
    }
    return kpis.withColumns(cards).unpivot([], list(cards), "card", "display")


def build_merchant_charts(
    partials: DataFrame, max_points: int = CHART_POINTS
) -> DataFrame:
    """Return each merchant's latest active hours, indexed from oldest to newest."""
    return _with_point_index(newest_hours(partials, max_points), "merchant_id").select(
        "merchant_id", "point", "hour_start", "total_amount", "transaction_count"
    )


def build_user_timelines(
    alerts: DataFrame, max_points: int = CHART_POINTS
) -> DataFrame:
    """Return each user's latest alerts, indexed from oldest to newest."""
    return _with_point_index(newest_alerts(alerts, max_points), "user_id").select(
        "user_id", "point", "calculated_at", "window_start", "risk_score", "reason"
    )


def _with_point_index(ranked: DataFrame, key: str) -> DataFrame:
    max_rank = F.max("recency_rank").over(Window.partitionBy(key))
    return ranked.withColumn("point", max_rank - col("recency_rank") + 1)
