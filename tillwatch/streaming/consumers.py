"""The end-to-end pipeline: payment ingestion, merchant rollup, scoring and alert ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwatch.functions.clock import utc_hour
from tillwatch.functions.money import money_sum
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.sources.logs import MessageLog
from tillwatch.sources.payment_messages import RegistrySource
from tillwatch.streaming.ingest import start_alert_ingest, start_payment_ingest
from tillwatch.streaming.running import Run, stopping, await_queries
from tillwatch.streaming.scoring import ScoringJob
from tillwatch.warehouse import Warehouse


def run_consumers(
    payment_log: MessageLog,
    alert_log: MessageLog,
    registry: RegistrySource,
    warehouse: Warehouse,
    run_config: Run,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    scoring_log: MessageLog | None = None,
) -> None:
    """Run all consumers, each from its own checkpoint, until they finish or one fails.

    Scoring and ingestion read the payment log independently. Pass ``scoring_log`` if scoring should
    read the same log with different options, such as starting from the latest offset. This function
    is safe to rerun.
    """
    scoring_job = ScoringJob(
        scoring_log or payment_log,
        registry,
        alert_log,
        warehouse.unscored_payments,
        run_config.part("scoring"),
        thresholds,
    )
    payment_query = start_payment_ingest(
        payment_log,
        registry,
        warehouse.payments,
        warehouse.unstored_payments,
        run_config.part("payment-ingest"),
        warehouse.rollup,
    )
    with stopping(payment_query):
        # In catch-up mode, score first so that the alert consumer sees this run's alerts.
        if run_config.until_caught_up:
            scoring_job.catch_up()
        alert_query = start_alert_ingest(
            alert_log,
            warehouse.alerts,
            warehouse.unstored_alerts,
            run_config.part("alert-ingest"),
        )
        with stopping(alert_query):
            scoring_queries = (
                [] if run_config.until_caught_up else [scoring_job.follow()]
            )
            await_queries(payment_query, alert_query, *scoring_queries)


def summarize_tables_by_hour(warehouse: Warehouse) -> DataFrame:
    """Return hourly payment, rollup and alert totals for reconciliation after a recovery."""
    payments = warehouse.payments.read().groupBy(
        utc_hour("event_time").alias("hour_start")
    )
    alerts = warehouse.alerts.read().groupBy(
        utc_hour("window_start").alias("hour_start")
    )
    rollup = (
        warehouse.rollup.scan()
        .groupBy("hour_start")
        .agg(
            F.sum("transaction_count").alias("rollup_count"),
            money_sum("total_amount").alias("rollup_amount"),
        )
    )
    return (
        payments.agg(count("*").alias("stored_payments"))
        .join(rollup, "hour_start", "full")
        .join(alerts.agg(count("*").alias("alert_count")), "hour_start", "full")
        .fillna(0)
    )
