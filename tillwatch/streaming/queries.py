"""Entry points that run each streaming job to completion over a snapshot and return its output.

Order-independent jobs read their source table in place. For the others, the table is replayed in
``deliveries`` equal arrival-time intervals, one batch each; use more for a longer history.
Tables and checkpoints are written to a new directory under ``spark.checkpoint.dir``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis, unix_seconds

from tillwatch.functions.risk import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.plans.inputs import read_all_payments, registry
from tillwatch.plans.ledger.payments import PaymentTable, conform, with_event_time
from tillwatch.plans.ledger.rollup import RollupTable
from tillwatch.plans.risk.alerts import AlertTable
from tillwatch.schemas import ALERT, MERCHANT_HOUR, PAYMENT
from tillwatch.sources.alert_messages import decode_alerts, extract_valid_alerts
from tillwatch.sources.logs import ALERT_LOG_PARTITIONS, FolderLog
from tillwatch.sources.payment_messages import decoded_payment
from tillwatch.sources.quarantine import Quarantine
from tillwatch.sources.replay import Replay, equal_width_bucket, max_batch_size
from tillwatch.sources.snapshot import read_table, stream_table, table_path
from tillwatch.sources.workspace import new_scratch_path
from tillwatch.streaming import (
    consumers,
    ingest,
    repeats,
    request_rate,
    scoring,
    suppression,
    travel,
    user_risk,
    watchlist,
)
from tillwatch.streaming.progress import ProgressTable
from tillwatch.streaming.running import Run, stopping, await_queries
from tillwatch.warehouse import Warehouse

NUM_REPLAY_BATCHES = 3


def _new_run(spark: SparkSession, *, endless: bool = False) -> tuple[str, Run]:
    """Return a new scratch path and a run config that checkpoints under it."""
    folder = new_scratch_path(spark, "stream")
    return folder, Run(f"{folder}/checkpoint", until_caught_up=not endless)


def _open_alert_log(spark: SparkSession, folder: str) -> FolderLog:
    return FolderLog(spark, f"{folder}/alert-log", ALERT_LOG_PARTITIONS)


def _quarantine(spark: SparkSession, folder: str) -> Quarantine:
    return Quarantine(spark, f"{folder}/quarantine")


def _read_published_alerts(log: FolderLog) -> DataFrame:
    return extract_valid_alerts(decode_alerts(log.read())).select(*ALERT.names)


def risk_alert_stream(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Score the payment log and publish an alert for every user window with suspected fraud.

    This is the main job. The log is processed as a backlog, so no rows count as late. The result is
    read back from the alert log. Windows that end within ten minutes of the latest payment remain
    open.
    """
    folder, run_config = _new_run(spark)
    source = FolderLog(spark, table_path(data_dir, "payment_topic"))
    load_registry = partial(registry, spark, data_dir)
    sink = _open_alert_log(spark, folder)
    scoring.ScoringJob(
        source, load_registry, sink, _quarantine(spark, folder), run_config, thresholds
    ).catch_up()
    return _read_published_alerts(sink)


def _replay_and_score(
    spark: SparkSession, data_dir: str, deliveries: int
) -> tuple[FolderLog, ProgressTable]:
    """Replay the stored messages through the live scoring job, restarting it for each batch."""
    folder, run_config = _new_run(spark, endless=True)
    messages = read_table(spark, data_dir, "payment_topic")
    replay = Replay(
        messages, equal_width_bucket(messages, unix_millis("log_time"), deliveries)
    )
    source = FolderLog(spark, replay.inbox, from_latest=True)
    sink = _open_alert_log(spark, folder)
    load_registry = partial(registry, spark, data_dir)
    quarantine = _quarantine(spark, folder)
    progress = ProgressTable(spark, f"{folder}/progress", waiting_rows=messages.count())

    for bucket in replay.parts:
        job = scoring.ScoringJob(
            source, load_registry, sink, quarantine, run_config, progress=progress
        )
        query = job.follow()
        with stopping(query):
            replay.deliver(bucket)
            query.processAllAvailable()
        job.record(query)
    return sink, progress


def risk_alert_live_tail(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Simulate live scoring by replaying the log in arrival order, and return the published alerts.

    This is the same long-running job that ``tillwatch score`` runs against a broker. It initially
    starts from the latest offset, and is restarted from its checkpoint after each replay batch.
    Payments that arrive after their windows have closed are dropped.
    """
    sink, _ = _replay_and_score(spark, data_dir, deliveries)
    return _read_published_alerts(sink)


def stream_progress_report(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Report throughput, backlog, state size and late rows for each live scoring batch."""
    _, progress = _replay_and_score(spark, data_dir, deliveries)
    return progress.read().drop("query_id", progress.partition)


def payment_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment log into a new payment table, keeping the latest message per payment."""
    folder, run_config = _new_run(spark)
    source = FolderLog(spark, table_path(data_dir, "payment_topic"))
    table = PaymentTable(spark, f"{folder}/table")
    quarantine = _quarantine(spark, folder)
    load_registry = partial(registry, spark, data_dir)
    await_queries(
        ingest.start_payment_ingest(
            source, load_registry, table, quarantine, run_config
        )
    )
    return table.read().select(*PAYMENT.names, "event_time", "event_date")


def merchant_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all inserts, including duplicates and late rows, into a new hourly merchant rollup."""
    folder, run_config = _new_run(spark)
    table = RollupTable(spark, f"{folder}/table")
    await_queries(
        ingest.start_rollup(
            conform(stream_table(spark, data_dir, "payments")), table, run_config
        )
    )
    return table.read().select(*MERCHANT_HOUR.names)


def alert_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert log into a new alert table, adding an ingestion timestamp to each alert."""
    folder, run_config = _new_run(spark)
    source = FolderLog(spark, table_path(data_dir, "alert_topic"))
    table = AlertTable(spark, f"{folder}/table")
    quarantine = _quarantine(spark, folder)
    await_queries(ingest.start_alert_ingest(source, table, quarantine, run_config))
    return table.read().select(*ALERT.names, "window_date", "calculated_at")


def end_to_end_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: stop all consumers halfway through the log, resume, and summarize.

    The log is split by event time so that the restart does not make any message late. The result
    contains hourly totals for the payment, rollup and alert tables, and must match an uninterrupted
    run.
    """
    folder, run_config = _new_run(spark)
    messages = read_table(spark, data_dir, "payment_topic")
    load_registry = partial(registry, spark, data_dir)
    event_time_ms = decoded_payment(load_registry())["timestamp_ms"]
    replay = Replay(
        messages,
        equal_width_bucket(messages, unix_millis("log_time"), 2, event_time_ms),
    )
    payment_log = FolderLog(spark, replay.inbox)
    alert_log = _open_alert_log(spark, folder)
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    for _ in replay.deliveries():
        consumers.run_consumers(
            payment_log, alert_log, load_registry, warehouse, run_config
        )
    return consumers.summarize_tables_by_hour(warehouse)


def late_tolerant_windows_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Aggregate per-user windows over the inserts in arrival order, with a ten-minute watermark.

    Inserts are replayed in equal ranges of ``insert_seq``, and the job restarts from its checkpoint
    for each range. A window is written once, when it closes, and excludes any rows that arrive
    later.
    """
    folder, run_config = _new_run(spark)
    inserts = read_table(spark, data_dir, "payments")
    bucket = equal_width_bucket(inserts, col("insert_seq"), deliveries)
    replay = Replay(
        inserts.select("insert_seq", "user_id", "timestamp_ms", "amount"), bucket
    )
    payments = with_event_time(replay.stream())
    batch_size = max_batch_size(inserts, bucket)
    for _ in replay.deliveries():
        await_queries(
            scoring.start_window_totals(
                payments, f"{folder}/windows", run_config, batch_size
            )
        )
    schema = scoring.aggregate_closed_windows(payments).schema
    return spark.read.schema(schema).parquet(f"{folder}/windows")


def dedup_payments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of inserts, dropping redeliveries and keeping all corrections."""
    folder, run_config = _new_run(spark)
    table = repeats.DistinctPayments(spark, f"{folder}/table")
    payments = conform(stream_table(spark, data_dir, "payments"))
    await_queries(repeats.start_payment_dedup(payments, table, run_config))
    return table.read().select(*PAYMENT.names)


def request_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second from the log, in one-minute windows sliding every ten seconds."""
    folder, run_config = _new_run(spark)
    table = request_rate.RequestWindows(spark, f"{folder}/table")
    dedup_table = request_rate.CountedRequests(spark, f"{folder}/counted")
    request_log = stream_table(spark, data_dir, "api_requests")
    await_queries(
        request_rate.start_request_rate(request_log, table, dedup_table, run_config)
    )
    return table.rates()


def latest_user_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored alerts into a serving table with the latest alert for each user."""
    folder, run_config = _new_run(spark)
    table = user_risk.UserRiskTable(spark, f"{folder}/table")
    await_queries(
        user_risk.start_user_risk(
            stream_table(spark, data_dir, "stored_alerts"), table, run_config
        )
    )
    latest_alert_columns = ("calculated_at", "window_start", "risk_score", "reason")
    return table.read().select(
        "user_id", *latest_alert_columns, "alert_rows", "peak_score"
    )


def alert_suppression_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Stream the stored alerts into analyst notifications, one per burst instead of per window."""
    folder, run_config = _new_run(spark)
    stored_alerts = read_table(spark, data_dir, "stored_alerts")
    arrival_time = unix_seconds("calculated_at")
    event_time = unix_seconds("window_start")
    bucket = equal_width_bucket(stored_alerts, arrival_time, deliveries, event_time)
    replay = Replay(
        stored_alerts.select("user_id", "window_start", "risk_score"), bucket
    )
    alerts = replay.stream()
    for _ in replay.deliveries():
        await_queries(
            suppression.start_alert_suppression(alerts, f"{folder}/notices", run_config)
        )
    return spark.read.schema(
        suppression.suppress_overlapping_alerts(alerts).schema
    ).parquet(f"{folder}/notices")


def impossible_travel_stream(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Compare each user's consecutive payments and store hops with an impossible travel speed."""
    folder, run_config = _new_run(spark)
    hops = travel.HopTable(spark, f"{folder}/hops")
    positions = travel.LastPositions(spark, f"{folder}/positions")
    inserts = read_all_payments(spark, data_dir)
    bucket = equal_width_bucket(
        inserts, unix_millis("inserted_at"), deliveries, col("timestamp_ms")
    )
    replay = Replay(inserts.select(*travel.POSITION.names), bucket)
    for _ in replay.deliveries():
        await_queries(
            travel.start_impossible_travel_detection(
                replay.stream(), hops, positions, run_config
            )
        )
    return hops.read().drop(hops.partition)


def payments_after_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the payment and alert streams to find users who pay within an hour after an alert."""
    folder, run_config = _new_run(spark)
    tables = watchlist.Watchlist(spark, folder)
    payments = with_event_time(stream_table(spark, data_dir, "payments"))
    alerts = stream_table(spark, data_dir, "stored_alerts")
    await_queries(watchlist.start_watchlist(payments, alerts, tables, run_config))
    return tables.matches.read().drop(tables.matches.partition)
