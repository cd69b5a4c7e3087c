"""Test window finalization, late data handling and checkpoint recovery in live scoring."""

from collections import defaultdict
from datetime import timedelta
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import EPOCH, NOON, REGISTRY, add_file, at, framed, message, payment
from tests.compare import assert_matches_sql, sorted_rows
from tillwatch.definitions import sql_for
from tillwatch.session import partitions_at_least
from tillwatch.sources import payment_messages, snapshot
from tillwatch.sources.alert_messages import decode_alerts, extract_valid_alerts
from tillwatch.sources.logs import FolderLog
from tillwatch.sources.quarantine import Quarantine
from tillwatch.sources.snapshot import table_path
from tillwatch.streaming import scoring
from tillwatch.streaming.open_minutes import OpenWindowBuffer
from tillwatch.streaming.progress import ProgressTable
from tillwatch.streaming.queries import (
    late_tolerant_windows_stream,
    risk_alert_live_tail,
)
from tillwatch.streaming.running import Run, stopping
from tillwatch.streaming.scoring import ScoringJob


class ScoringHarness:
    """Test harness that connects a scoring job to a payment source log and an alert sink log."""

    def __init__(self, spark, base_dir) -> None:
        self.spark, self.folder = spark, base_dir
        self.sink = FolderLog(spark, str(base_dir / "alerts"), partitions=3)
        self.quarantine = Quarantine(spark, base_dir / "quarantine")
        self.progress = ProgressTable(spark, base_dir / "progress")

    def send(self, *payments: dict) -> None:
        """Append the payments to the log, followed by one synthetic malformed message."""
        values = [*map(framed, payments), b"noise"]
        add_file(self.folder, "payment_topic", list(map(message, values)))

    def job(self, *, from_latest: bool = False) -> ScoringJob:
        """Create a new scoring job instance, as a restarted process would."""
        log_path = table_path(self.folder, "payment_topic")
        source = FolderLog(self.spark, log_path, from_latest=from_latest)
        run_config = Run(str(self.folder / "job"))
        return ScoringJob(
            source,
            REGISTRY.copy,
            self.sink,
            self.quarantine,
            run_config,
            progress=self.progress,
        )

    def alerts(self) -> list[tuple]:
        """Return (user, window start in minutes from noon, payment count) for each alert."""
        alerts_df = extract_valid_alerts(decode_alerts(self.sink.read()))
        rows = sorted_rows(
            alerts_df, "user_id", "window_start", "transaction_count_60s"
        )
        return [
            (user, (start - NOON) // timedelta(minutes=1), n) for user, start, n in rows
        ]


@pytest.fixture
def site(spark, tmp_path) -> ScoringHarness:
    return ScoringHarness(spark, tmp_path)


@pytest.mark.parametrize("published", [False, True])
def test_windows_emit_exactly_once_and_late_rows_update_only_open_windows(
    site, monkeypatch, published
):
    site.send(payment("ann", NOON, 9000), payment("clock", at(12)))
    query = site.job().follow()
    initial_alerts = [("ann", -9, 1), ("ann", -8, 1)]
    original_append = FolderLog.append

    def failing_append(log, *args):
        if published or log is not site.sink:
            original_append(log, *args)
        if log is site.sink:
            raise RuntimeError("stopped on purpose")

    with stopping(query), monkeypatch.context() as patch:
        assert site.alerts() == initial_alerts
        patch.setattr(FolderLog, "append", failing_append)
        site.send(payment("ann", at(seconds=30), 9000), payment("clock", at(15, 59)))
        with pytest.raises(StreamingQueryException, match="on purpose"):
            query.processAllAvailable()

    site.send(payment("clock", at(60)))
    site.job().catch_up()
    assert site.alerts() == initial_alerts + [
        ("ann", start, 2) for start in range(-7, 1)
    ]
    assert set(sorted_rows(site.sink.read(), "msg_key")) == {(b"ann",)}
    assert sorted_rows(site.quarantine.read(), "cause") == [("bad_frame",)] * 3
    assert (
        OpenWindowBuffer(site.spark, site.folder / "job" / "open-minutes").rows() == 1
    )


def test_live_job_starts_from_latest_offset_and_resumes_from_checkpoint(site):
    site.send(payment("before the first start", NOON, 9000))
    with stopping(query := site.job(from_latest=True).follow()):
        site.send(payment("while running", NOON, 9000))
        query.processAllAvailable()

    site.send(payment("while stopped", NOON, 9000), payment("clock", at(11)))
    with stopping(query := site.job(from_latest=True).follow()):
        site.send(payment("an hour late", at(-60), 9000))
        query.processAllAvailable()
        site.progress.record(query)
    site.progress.record(query)

    assert site.alerts() == [("while running", -9, 1), ("while stopped", -9, 1)]
    metric_columns = ("batch_id", "state_rows", "rows_dropped_late", "watermark")
    assert sorted_rows(site.progress.read(), *metric_columns)[-2:] == [
        (2, 3, 0, at(1)),
        (3, 3, 1, at(1)),
    ]


def test_backlog_is_decoded_once_in_bounded_batches_without_dropping_late_rows(
    site, monkeypatch
):
    decoded_count = site.spark.sparkContext.accumulator(0)
    original_decode = payment_messages.decode_bodies
    original_batch_bytes = snapshot.batch_bytes

    def spy_decode(schema_ids, bodies, registry):
        decoded_count.add(
            sum(b"counted" in (body or b"") for body in bodies.to_pylist())
        )
        return original_decode(schema_ids, bodies, registry)

    site.spark = small_batch_session = site.spark.newSession()
    monkeypatch.setattr(payment_messages, "decode_bodies", spy_decode)
    monkeypatch.setattr(
        snapshot,
        "batch_bytes",
        lambda session: (
            1 if session is small_batch_session else original_batch_bytes(session)
        ),
    )
    for minute in (600, 300, 0):
        site.send(payment("counted", at(minute), 9000))
    site.job().catch_up()

    assert [start for _, start, _ in site.alerts()] == [*range(-9, 1), *range(291, 301)]
    assert sorted_rows(site.progress.read(), "input_rows") == [(2,)] * 3
    assert decoded_count.value == 3
    assert len(list((site.folder / "job" / "open-minutes").iterdir())) == 1


def test_future_event_time_is_reported_as_watermark_lead(site, caplog):
    with stopping(query := site.job().follow()):
        for event_time in (NOON, at(1440), NOON):
            payment_message = message(framed(payment(time=event_time)), log_time=NOON)
            add_file(site.folder, "payment_topic", [payment_message])
            query.processAllAvailable()
    site.progress.record(query)
    batches = sorted_rows(
        site.progress.read(), "batch_id", "watermark_lead_s", "rows_dropped_late"
    )
    assert batches == [(0, -600, 0), (1, 85_800, 0), (2, 85_800, 1)]
    assert "85800 s ahead" in caplog.text


def test_live_scoring_of_ordered_log_matches_reference_sql(spark, tmp_path):
    sorted_payments = sorted(
        awkward.tables()["payments"], key=itemgetter("timestamp_ms")
    )
    add_file(
        tmp_path, "payment_topic", [message(framed(row)) for row in sorted_payments]
    )
    add_file(tmp_path, "payload_schemas", awkward.tables()["payload_schemas"])
    alerts_df = risk_alert_live_tail(spark, str(tmp_path))
    assert_matches_sql(alerts_df, sql_for("risk_alert_stream"), tmp_path)


def test_progress_report_tracks_remaining_backlog(results):
    report = results("stream_progress_report", "awkward")
    remaining_rows = len(awkward.tables()["payment_topic"])
    for _, input_rows, backlog_rows in sorted_rows(
        report, "batch_id", "input_rows", "backlog_rows"
    ):
        remaining_rows -= input_rows
        assert backlog_rows == remaining_rows
    assert remaining_rows == 0


def test_window_totals_drop_only_late_rows(results):
    rows_by_window, max_event_time_s = defaultdict(list), 0
    for row in sorted(awkward.tables()["payments"], key=itemgetter("insert_seq")):
        event_time_s = row["timestamp_ms"] // 1000
        for offset in range(10):
            rows_by_window[row["user_id"], event_time_s // 60 - offset].append(
                (row["amount"], max_event_time_s - event_time_s)
            )
        max_event_time_s = max(max_event_time_s, event_time_s)

    output_rows = sorted_rows(results("late_tolerant_windows_stream", "awkward"))
    totals = {
        (row[0], (row[1] - EPOCH) // timedelta(minutes=1)): row[3:]
        for row in output_rows
    }
    closed_windows = {
        (user, start)
        for user, start in rows_by_window
        if (start + 20) * 60 <= max_event_time_s
    }
    assert len(totals) == len(output_rows) and totals.keys() <= closed_windows
    for window in closed_windows:
        # A window includes only the rows that arrive before it closes.
        count, total_amount = totals.get(window, (0, 0))
        included, dropped = (
            rows_by_window[window][:count],
            rows_by_window[window][count:],
        )
        assert (count, total_amount) == (
            len(included),
            round(sum(amount for amount, _ in included), 2),
        )
        assert all(lateness_s > 600 for _, lateness_s in dropped)


def test_window_totals_scale_task_count_with_batch_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    started_queries = []
    original_start = scoring.start_window_totals

    def spy_start(*args):
        started_queries.append(original_start(*args))
        return started_queries[-1]

    monkeypatch.setattr(scoring, "PAYMENTS_PER_TASK", 10)
    monkeypatch.setattr(scoring, "start_window_totals", spy_start)
    small_batch = [payment("ann", NOON, 5) | {"insert_seq": 0}]
    large_batch = [
        payment("ann", at(n), 5) | {"insert_seq": 100 + n} for n in range(1, 46)
    ]
    add_file(tmp_path, "payments", small_batch + large_batch)
    totals_df = late_tolerant_windows_stream(session, str(tmp_path), deliveries=2)

    expected_counts = {at(minute): min(minute + 10, 10) for minute in range(-9, 26)}
    assert sorted_rows(
        totals_df, "window_start", "transaction_count", "total_amount"
    ) == [(window, count, 5.0 * count) for window, count in expected_counts.items()]
    tracker = spark.sparkContext.statusTracker()
    job = tracker.getJobInfo(min(tracker.getJobIdsForGroup(started_queries[-1].runId)))
    # One task scans the file, five aggregate the windows, and five maintain their state.
    assert [tracker.getStageInfo(stage).numTasks for stage in sorted(job.stageIds)] == [
        1,
        5,
        5,
    ]


@pytest.mark.parametrize(("own", "used"), [(None, "300"), ("3", "300"), ("400", "400")])
def test_partitions_at_least_applies_minimum_and_restores_session_config(
    spark, own, used
):
    session = spark.newSession()
    config_key = "spark.sql.shuffle.partitions"
    session.conf.unset(config_key)
    if own:
        session.conf.set(config_key, own)
    with partitions_at_least(session, 300):
        assert session.conf.get(config_key) == used
    assert session.conf.get(config_key, None) == own
