"""Serving queries over a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.audit import history
from tillwatch.plans.inputs import read_all_payments
from tillwatch.plans.serving import dashboard, lookups, requests
from tillwatch.schemas import PAYMENT_KEY
from tillwatch.sources.snapshot import SNAPSHOT_TIME, read_table
from tillwatch.sources.workspace import new_scratch_path


def _read_lookups_and_report_rejected(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    batch = read_table(spark, data_dir, "lookups")
    requests.write_rejected_lookups(
        batch, kind, new_scratch_path(spark, "refused-lookups")
    )
    return batch


def lookup_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation outcome and effective row limit for each request.

    The outcome is the first of ``unknown_kind``, ``bad_limit`` and ``bad_id`` that applies, or
    ``ok``.
    """
    validated = requests.validate_lookups(read_table(spark, data_dir, "lookups"))
    return validated.select("lookup_id", "outcome", "effective_limit")


def merchant_stats_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for a merchant's latest hourly totals, and report rejected requests.

    The limit defaults to 24 hours and can range from 1 to 168. Hours without payments are skipped.
    """
    batch = _read_lookups_and_report_rejected(spark, data_dir, "merchant_stats")
    return lookups.lookup_merchant_stats(
        batch, read_table(spark, data_dir, "merchant_partials")
    )


def risk_score_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve all requests for a user's latest alerts, and report rejected requests.

    The limit defaults to 20 alerts and can range from 1 to 100. Duplicates count toward the limit.
    """
    batch = _read_lookups_and_report_rejected(spark, data_dir, "risk_scores")
    return lookups.lookup_risk_scores(
        batch, read_table(spark, data_dir, "stored_alerts")
    )


def user_history_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived history once per requested user, and report rejected requests.

    Audit lookups have no row limit and preserve duplicates from overlapping archives.
    """
    batch = _read_lookups_and_report_rejected(spark, data_dir, "user_history")
    users = requests.filter_valid_lookups(batch, "user_history").withColumnRenamed(
        "subject_id", "user_id"
    )
    return history.get_user_histories(
        read_table(spark, data_dir, "archive_rows"), users
    )


def realtime_throughput(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return total and last-minute payment counts, last-hour alert count and latest event time.

    Payments are deduplicated. Those dated after ``as_of`` are included in the last-minute count.
    """
    payments = read_all_payments(spark, data_dir).select(*PAYMENT_KEY).distinct()
    return dashboard.throughput(
        payments, read_table(spark, data_dir, "stored_alerts"), as_of
    )


def health_gauges(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the current values of the three health gauges, formatted for a metrics exporter."""
    return dashboard.build_gauges(realtime_throughput(spark, data_dir, as_of))


def kpi_cards(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the four formatted KPI cards shown on the dashboard."""
    return dashboard.build_kpi_cards(realtime_throughput(spark, data_dir, as_of))


def merchant_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a chart series of each merchant's latest 24 active hours, indexed oldest first."""
    return dashboard.build_merchant_charts(
        read_table(spark, data_dir, "merchant_partials")
    )


def risk_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a timeline of each user's latest 24 alerts, indexed oldest first."""
    return dashboard.build_user_timelines(read_table(spark, data_dir, "stored_alerts"))
