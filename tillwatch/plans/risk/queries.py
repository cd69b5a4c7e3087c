"""Risk scoring queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.plans.inputs import read_all_payments, current_payments
from tillwatch.plans.risk import alerts, evidence, tuning, windows
from tillwatch.schemas import ALERT
from tillwatch.sources.snapshot import read_table
from tillwatch.sources.workspace import new_scratch_path

_MEASURE_COLUMNS = (
    "total_amount",
    "transaction_count",
    "distinct_devices",
    "max_single_amount",
)


def risk_alerts_backfill(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Rescore the full payment history and write the alerts partitioned by day.

    Run this after an outage or a threshold change. Unlike live scoring, it deduplicates payments,
    includes all late arrivals and also scores the most recent windows.
    """
    table = alerts.AlertTable(spark, new_scratch_path(spark, "alerts"))
    alerts.backfill(current_payments(spark, data_dir), table, thresholds)
    return table.read().select(*ALERT.names)


def user_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all risk measures for every non-empty user window, whether or not it alerts.

    Use this to analyze or change the rules. Each deduplicated payment falls in ten windows.
    Amounts are summed without currency conversion, and distinct device counts are exact.
    """
    return windows.explode_windows(
        windows.window_runs(current_payments(spark, data_dir))
    ).select(
        "user_id",
        "window_start",
        "window_end",
        *_MEASURE_COLUMNS,
        "latitude_spread",
        "longitude_spread",
        "time_spread_sec",
        "geo_spread_km",
        "velocity_kmh",
        "is_structuring",
    )


def approx_window_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices per user window using bounded-size sketches.

    This shows the counts scoring would use without exact device sets. Payments are not
    deduplicated. The estimate is exact up to 512 devices, with a standard error under 5% above that.
    """
    runs = windows.sketched_device_runs(read_all_payments(spark, data_dir))
    return windows.explode_windows(runs).select(
        "user_id", "window_start", "transaction_count", "distinct_devices"
    )


def trailing_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time measures for each payment over a trailing ten-minute window.

    The window spans the payment's own second and the preceding 599 seconds, so it includes the
    payment itself and no later events.
    """
    return windows.with_trailing_measures(current_payments(spark, data_dir)).select(
        "insert_seq",
        "user_id",
        "event_time",
        *_MEASURE_COLUMNS,
        "geo_spread_km",
        "time_spread_sec",
    )


def structuring_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments in each structuring finding for compliance review.

    Small amounts and refunds in a structuring window are included. Each row has the number of
    structuring windows containing the payment, their earliest start and their maximum total.
    """
    return evidence.find_structuring_payments(read_all_payments(spark, data_dir))


def merchant_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each merchant's payment volume falls within alerting windows.

    A user's windows span all merchants. A payment in several alerting windows is counted once.
    """
    return evidence.merchant_exposure(current_payments(spark, data_dir))


def duplicate_caused_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alerts that are raised or suppressed solely by duplicate payment deliveries.

    Live scoring counts every delivery while a backfill counts only the latest, so this explains
    discrepancies between them. A duplicate refund can suppress an alert.
    """
    return evidence.alerts_changed_by_duplicates(read_all_payments(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume for each of 27 threshold combinations.

    The amount, count and device thresholds each take three values. The travel and structuring rules
    are fixed and apply to every combination.
    """
    return tuning.sweep_thresholds(current_payments(spark, data_dir))


def approx_threshold_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the window measures for threshold calibration.

    Each estimate is an observed value with a rank error of at most 0.01% of the window count.
    """
    return tuning.measure_quantiles(current_payments(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix for each rule against the fraud labels.

    Only payments with a verdict are evaluated, but all payments contribute to the window measures.
    """
    labels = read_table(spark, data_dir, "fraud_labels")
    return tuning.backtest(read_all_payments(spark, data_dir), labels)
