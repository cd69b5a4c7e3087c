"""Streaming ingestion into the payment, rollup and alert tables. Late rows are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwatch.plans.ledger.payments import PaymentTable
from tillwatch.plans.ledger.rollup import RollupTable, as_partials
from tillwatch.plans.risk.alerts import AlertTable, with_calculated_at
from tillwatch.sources.alert_messages import decode_alerts, extract_valid_alerts
from tillwatch.sources.logs import MessageLog
from tillwatch.sources.payment_messages import (
    RegistrySource,
    decode_payments,
    extract_valid_payments,
)
from tillwatch.sources.quarantine import (
    Quarantine,
    filter_rejected,
    clear_decoded_payloads,
)
from tillwatch.sources.workspace import cached
from tillwatch.streaming.running import Batch, Run


def start_payment_ingest(
    source: MessageLog,
    registry: RegistrySource,
    table: PaymentTable,
    quarantine: Quarantine,
    run_config: Run,
    rollup: RollupTable | None = None,
) -> StreamingQuery:
    """Upsert valid payments, add them to ``rollup`` if given, and quarantine invalid messages.

    The schema registry is reloaded for every batch, so new schema versions need no restart.
    """

    def write_batch(batch: Batch) -> None:
        with cached(
            clear_decoded_payloads(decode_payments(batch.rows, registry()))
        ) as decoded_df:
            batch.store(quarantine, filter_rejected(decoded_df))
            batch.store(table, extract_valid_payments(decoded_df))
            if rollup:
                batch.store(rollup, as_partials(extract_valid_payments(decoded_df)))

    return run_config.each_batch(source.stream(run_config.checkpoint), write_batch)


def start_rollup(
    payments: DataFrame, rollup: RollupTable, run_config: Run
) -> StreamingQuery:
    """Add each batch's hourly totals to the rollup exactly once, without rereading old payments."""
    return run_config.each_batch(
        as_partials(payments), lambda batch: batch.store(rollup, batch.rows)
    )


def start_alert_ingest(
    source: MessageLog, table: AlertTable, quarantine: Quarantine, run_config: Run
) -> StreamingQuery:
    """Append valid alerts with an ingestion timestamp and quarantine invalid messages."""

    def write_batch(batch: Batch) -> None:
        with cached(clear_decoded_payloads(batch.rows)) as decoded_df:
            batch.store(quarantine, filter_rejected(decoded_df))
            batch.store(table, with_calculated_at(extract_valid_alerts(decoded_df)))

    return run_config.each_batch(
        decode_alerts(source.stream(run_config.checkpoint)), write_batch
    )
