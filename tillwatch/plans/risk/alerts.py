"""Alert generation from window measures, and the alert table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, timestamp_seconds, unix_seconds

from tillwatch.functions import risk
from tillwatch.functions.clock import utc_day
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.plans.risk.windows import explode_windows, window_runs
from tillwatch.schemas import ALERT, DATE, STORED_ALERT, record
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import cached


class AlertTable(Table):
    """Stored alerts, including duplicates, partitioned by window start date."""

    schema = record(STORED_ALERT, window_date=DATE)
    order = ("user_id", "window_start", "calculated_at")

    def partition_value(self) -> Column:
        return utc_day("window_start")


def with_calculated_at(alerts: DataFrame) -> DataFrame:
    """Add ``calculated_at``, the current timestamp truncated to seconds."""
    now = timestamp_seconds(unix_seconds(current_timestamp()))
    return alerts.withColumn("calculated_at", now)


def apply_risk_rules(
    measures: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Filter to windows or runs that trigger a rule, and add ``risk_score`` and ``reason``."""
    return measures.filter(risk.is_alerting(thresholds)).withColumns(
        {
            "risk_score": risk.risk_score(thresholds),
            "reason": risk.alert_reason(thresholds),
        }
    )


def as_alerts(windows: DataFrame) -> DataFrame:
    """Rename and select the columns of scored windows to match the alert schema."""
    measure_cols = ("total_amount", "transaction_count", "distinct_devices")
    return windows.withColumnsRenamed(
        {name: f"{name}_60s" for name in measure_cols}
    ).select(ALERT.names)


def risk_alerts(
    payments: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one alert per user and ten-minute window that triggers a rule."""
    return as_alerts(
        explode_windows(apply_risk_rules(window_runs(payments), thresholds))
    )


def backfill(
    payments: DataFrame, table: AlertTable, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Rescore ``payments`` and overwrite ``table`` with the resulting alerts."""
    # Cache to avoid scoring every window twice: the table samples its input before writing.
    with cached(risk_alerts(payments, thresholds)) as alerts:
        table.replace(with_calculated_at(alerts))
