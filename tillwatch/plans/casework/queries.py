"""Analyst reports over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.casework import links, profiles, triage
from tillwatch.plans.inputs import read_all_payments, current_payments
from tillwatch.plans.ledger.payments import keep_latest_versions
from tillwatch.schemas import PAYMENT_KEY
from tillwatch.sources.snapshot import read_table


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one episode for each burst of overlapping alerts.

    A single burst triggers alerts in many overlapping windows. Each episode reports its time range,
    its alert counts and the score and reason of its highest-scoring alert.
    """
    return triage.build_episodes(read_table(spark, data_dir, "stored_alerts"))


def alerts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly alert volume by reason.

    Shows which rules drive analyst workload. Overlapping and duplicate alerts are all counted.
    """
    return triage.alert_volume_by_reason(read_table(spark, data_dir, "stored_alerts"))


def riskiest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 users to review for each day.

    Users are ranked by peak score, then by number of alert windows.
    """
    return triage.build_daily_review_queue(read_table(spark, data_dir, "stored_alerts"))


def alert_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert latency by hour.

    Latency runs from the end of the window to the alert's first write, so it includes the ten
    minutes that scoring waits for late payments. The percentiles are exact.
    """
    return triage.delays_by_hour(read_table(spark, data_dir, "stored_alerts"))


def user_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's payments, alerts and archived history in one row.

    Users that appear in only one of the three tables are included.
    """
    return profiles.build_user_overview(
        current_payments(spark, data_dir),
        read_table(spark, data_dir, "stored_alerts"),
        read_table(spark, data_dir, "archive_rows"),
    )


def risk_at_payment_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its user's latest alert as of the payment time.

    Only alerts already stored by then are considered, so the result is point-in-time correct.
    """
    payments = read_all_payments(spark, data_dir).select("insert_seq", *PAYMENT_KEY)
    enriched = profiles.with_latest_alert(
        payments, read_table(spark, data_dir, "stored_alerts")
    )
    # A payment's versions get the same alert. Deduplicating last lets the join sample a plain scan.
    return keep_latest_versions(enriched).drop("transaction_id")


def device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ring of accounts that each user is connected to through shared devices.

    Detects device fan-out spread over several accounts. Links are transitive, empty fingerprints
    are ignored, and a user with no links forms a single-member ring.
    """
    return links.find_device_rings(read_table(spark, data_dir, "payments"))


def fraud_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared-device hops from each user to confirmed fraud.

    A user with a payment labeled as fraud is at distance 0. The distance is unbounded, and is null
    if no such user is reachable.
    """
    return links.distance_to_fraud(
        read_table(spark, data_dir, "payments"),
        read_table(spark, data_dir, "fraud_labels"),
    )
