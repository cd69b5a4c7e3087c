"""Streaming risk scoring that reads the payment log and publishes to the alert log."""

import logging
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import MICROS
from tillwatch.functions.money import money_sum
from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.plans.risk.alerts import as_alerts, apply_risk_rules
from tillwatch.plans.risk.windows import WINDOW_MINUTES, explode_windows, event_minute
from tillwatch.session import partitions_at_least
from tillwatch.sources.alert_messages import encode_alerts
from tillwatch.sources.loads import Load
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
from tillwatch.streaming.open_minutes import DELAY_MINUTES, OpenWindowBuffer
from tillwatch.streaming.progress import ProgressTable
from tillwatch.streaming.running import Batch, Run, await_queries

logger = logging.getLogger(__name__)

# Each window aggregation task holds its partition in memory, with up to ten rows per payment.
PAYMENTS_PER_TASK = 100_000


class ScoringJob:
    """Publishes an alert for each closed user window that violates a risk rule.

    Each message is decoded once, using the schemas registered at the time, and quarantined if
    decoding fails. Payments are not deduplicated. Each window is emitted once and then evicted
    from state. Both :meth:`catch_up` and :meth:`follow` resume from the checkpoint in ``run``.
    """

    def __init__(
        self,
        source: MessageLog,
        registry: RegistrySource,
        sink: MessageLog,
        quarantine: Quarantine,
        run: Run,
        thresholds: Thresholds = DEFAULT_THRESHOLDS,
        progress: ProgressTable | None = None,
    ) -> None:
        self._source = source
        self._registry = registry
        self._sink = sink
        self._quarantine, self._run = quarantine, run
        self._thresholds = thresholds
        self._progress = progress
        self._open = OpenWindowBuffer(
            quarantine.spark, f"{run.checkpoint}/open-minutes"
        )

    def catch_up(self) -> None:
        """Score the current backlog in batches of bounded size, then return.

        Windows close only after the last batch, so batch boundaries never make backlog data late.
        """
        query = self._start(live=False)
        await_queries(query, meanwhile=lambda: self.record(query))
        self._open.close(self._publish)

    def follow(self) -> StreamingQuery:
        """Process the backlog, then start a live query that closes due windows after each batch."""
        self.catch_up()
        return self._start(live=True)

    def record(self, query: StreamingQuery) -> None:
        """Record completed batches in the progress table, if one is configured."""
        if self._progress:
            self._progress.record(query)

    def _start(self, *, live: bool) -> StreamingQuery:
        def process_batch(batch: Batch) -> None:
            stats = self._take_in(batch)
            if live:
                self._open.close(self._publish)
            self._report(batch, stats)

        if self._open.was_closing():
            self._open.close(self._publish)
        messages = self._source.stream(self._run.checkpoint, whole_backlog=live)
        run = replace(self._run.part("messages"), until_caught_up=not live)
        return run.each_batch(messages, process_batch)

    def _take_in(self, batch: Batch) -> Row:
        with cached(
            clear_decoded_payloads(decode_payments(batch.rows, self._registry()))
        ) as decoded:
            batch.store(self._quarantine, filter_rejected(decoded))
            payments = extract_valid_payments(decoded)
            stats = payments.agg(
                unix_seconds(F.max("event_time")).alias("newest_event"),
                unix_seconds(F.max("log_time")).alias("newest_arrival"),
                count_if(event_minute() < self._open.first_open).alias("too_late"),
            ).first()
            if stats.newest_event is not None:
                self._open.add(payments, stats.newest_event, batch.load)
        return stats

    def _publish(self, window_runs: DataFrame, load: Load) -> None:
        alerts = as_alerts(
            explode_windows(apply_risk_rules(window_runs, self._thresholds))
        )
        self._sink.append(encode_alerts(alerts), load)

    def _report(self, batch: Batch, stats: Row) -> None:
        watermark = self._open.watermark
        lead_seconds = (
            None if stats.newest_arrival is None else watermark - stats.newest_arrival
        )
        if lead_seconds is not None and lead_seconds > 0:
            logger.warning(
                "a sender's clock has put the watermark %d s ahead of the log; until the log gets"
                " there, punctual payments miss their windows (%d in this batch)",
                lead_seconds,
                stats.too_late,
            )
        if self._progress:
            self._progress.note(
                batch.load.number,
                watermark=None if watermark is None else watermark * MICROS,
                watermark_lead_s=lead_seconds,
                state_rows=self._open.rows(),
                state_bytes=self._open.size(),
                rows_dropped_late=stats.too_late,
            )


def aggregate_closed_windows(payments: DataFrame) -> DataFrame:
    """Aggregate payment count and amount per user and window, emitted once when the window closes.

    Repartitioning first prevents the task that reads a file from holding all of its windows.
    Including the minute in the partition key spreads a high-volume user across all tasks.
    """
    window = F.window("event_time", f"{WINDOW_MINUTES} minutes", "1 minute")
    return (
        payments.withWatermark("event_time", f"{DELAY_MINUTES} minutes")
        .repartition("user_id", event_minute())
        .groupBy(window, "user_id")
        .agg(
            count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(
            "user_id", "window_start", "window_end", "transaction_count", "total_amount"
        )
    )


def start_window_totals(
    payments: DataFrame, path: str, run: Run, batch_rows: int = 0
) -> StreamingQuery:
    """Start a query that appends the output of :func:`aggregate_closed_windows` to ``path``.

    Written windows are never updated. The partition count is sized for ``batch_rows`` payments per
    batch. Pass the largest expected batch size, because Spark fixes the number of state partitions
    in the checkpoint on the first run.
    """
    with partitions_at_least(
        payments.sparkSession, ceil(batch_rows / PAYMENTS_PER_TASK)
    ):
        return run.into_files(aggregate_closed_windows(payments), path)
