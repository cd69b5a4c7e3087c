"""Tests that streaming results are independent of input batching, failures and restarts."""

from collections.abc import Callable
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests import awkward
from tests.builders import (
    REGISTRY,
    add_file,
    again,
    at,
    framed,
    split_rows,
    message,
    payment,
)
from tests.compare import assert_matches_sql, sorted_rows
from tillwatch.catalog import QUERIES
from tillwatch.definitions import sql_for
from tillwatch.plans.ledger.payments import PaymentTable, conform
from tillwatch.plans.ledger.recovery import replay_quarantine
from tillwatch.plans.ledger.rollup import RollupTable
from tillwatch.plans.risk.alerts import AlertTable
from tillwatch.schemas import PAYMENT
from tillwatch.sources import snapshot
from tillwatch.sources.logs import FolderLog
from tillwatch.sources.quarantine import Quarantine
from tillwatch.sources.replay import equal_width_bucket
from tillwatch.sources.snapshot import stream_table, table_path
from tillwatch.streaming import (
    ingest,
    repeats,
    request_rate,
    suppression,
    travel,
    user_risk,
    watchlist,
)
from tillwatch.streaming.running import Batch, Run, stopping, await_queries

TABLES = awkward.tables()


class Trial:
    """Writes input in batches and runs a streaming job from its checkpoint after each one."""

    def __init__(self, spark, work_dir, data_dir, monkeypatch) -> None:
        self.spark, self.folder = spark, work_dir
        self.run = Run(
            str(work_dir / "checkpoint"), until_caught_up=True, compact_every=2
        )
        self._snapshot = data_dir
        self._monkeypatch = monkeypatch

    def table(self, table_cls):
        return table_cls(self.spark, self.folder / table_cls.__name__)

    def stream(self, name: str):
        return stream_table(self.spark, self.folder, name)

    def log(self, name: str) -> FolderLog:
        return FolderLog(self.spark, table_path(self.folder, name))

    def feed(self, start_query: Callable, fail_after=None, **batches_by_source) -> None:
        """Run the job per batch. The second batch fails once, just after writing to ``fail_after``."""
        for batch_index, source_rows in enumerate(zip(*batches_by_source.values())):
            for name, rows in zip(batches_by_source, source_rows):
                add_file(self.folder, name, rows)
            if batch_index == 1 and fail_after:
                self._fail_once(start_query, fail_after)
            await_queries(query := start_query())
            # Spark adds a batch's rows to numInputRows again each time they are rescanned.
            rows_read = sum(progress.numInputRows for progress in query.recentProgress)
            assert rows_read <= sum(map(len, source_rows))

    def _fail_once(self, start_query: Callable, fail_after) -> None:
        original_store = Batch.store

        def store_and_fail(batch, table, df):
            original_store(batch, table, df)
            if table is fail_after:
                raise RuntimeError("stopped on purpose")

        with self._monkeypatch.context() as patch:
            patch.setattr(Batch, "store", store_and_fail)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                await_queries(start_query())

    def expect(self, result_df, query_name: str) -> None:
        assert_matches_sql(result_df, sql_for(query_name), self._snapshot)


@pytest.fixture
def trial(spark, tmp_path, snapshots, monkeypatch) -> Trial:
    return Trial(spark, tmp_path, snapshots["awkward"], monkeypatch)


def test_payment_ingest(trial):
    table = trial.table(PaymentTable)
    quarantine = trial.table(Quarantine)
    log = trial.log("payment_topic")
    trial.feed(
        lambda: ingest.start_payment_ingest(
            log, REGISTRY.copy, table, quarantine, trial.run
        ),
        fail_after=quarantine,
        payment_topic=split_rows(TABLES["payment_topic"]),
    )
    stored_df = table.read().select(*PAYMENT.names, "event_time", "event_date")
    trial.expect(stored_df, "payment_ingest_stream")
    rejected_df = quarantine.read().selectExpr(
        "log_partition",
        "log_offset",
        "cause",
        "bigint(length(msg_value)) AS value_bytes",
    )
    trial.expect(rejected_df, "payment_message_rejects")


def test_ingest_picks_up_new_schema_at_runtime_without_data_loss(trial):
    table = trial.table(PaymentTable)
    quarantine = trial.table(Quarantine)
    registry = {7: REGISTRY[7]}
    log = trial.log("payment_topic")
    run_config = Run(trial.run.checkpoint)
    query = ingest.start_payment_ingest(
        log, registry.copy, table, quarantine, run_config
    )
    with stopping(query):
        for user in ("before", "since"):
            add_file(trial.folder, "payment_topic", [message(framed(payment(user)))])
            query.processAllAvailable()
            registry[12] = REGISTRY[12]
    assert sorted_rows(table.read(), "user_id") == [("since",)]
    assert replay_quarantine(quarantine, registry, table) == 1
    assert sorted_rows(table.read(), "user_id", "recovered") == [
        ("before", True),
        ("since", None),
    ]
    assert quarantine.read().isEmpty()


def test_alert_ingest(trial):
    table = trial.table(AlertTable)
    quarantine = trial.table(Quarantine)
    trial.feed(
        lambda: ingest.start_alert_ingest(
            trial.log("alert_topic"), table, quarantine, trial.run
        ),
        fail_after=table,
        alert_topic=split_rows(TABLES["alert_topic"]),
    )
    stored_rows = sorted_rows(table.read().dropna(), "user_id", "window_date")
    valid_alerts = TABLES["stored_alerts"][::5]
    assert stored_rows == sorted(
        (a["user_id"], a["window_start"].date()) for a in valid_alerts
    )
    assert quarantine.read().count() == len(TABLES["alert_topic"]) - len(valid_alerts)


def test_payment_dedup(trial):
    table = trial.table(repeats.DistinctPayments)
    trial.feed(
        lambda: repeats.start_payment_dedup(
            conform(trial.stream("payments")), table, trial.run
        ),
        fail_after=table,
        payments=split_rows(TABLES["payments"]),
    )
    trial.expect(table.read().drop("event_date"), "dedup_payments_stream")


def test_payment_dedup_drops_late_duplicate_without_state_store(trial):
    table = trial.table(repeats.DistinctPayments)
    old = payment("old")
    new = payment("new", at(5 * 1440))
    for rows in ([old], [new], [again(old), again(old, amount=2.0), payment("late")]):
        add_file(trial.folder, "payments", rows)
        await_queries(
            repeats.start_payment_dedup(
                conform(trial.stream("payments")), table, trial.run
            )
        )
    stored_rows = sorted_rows(table.read(), "user_id", "amount")
    assert stored_rows == [("late", 1), ("new", 1), ("old", 1), ("old", 2)]
    assert not (trial.folder / "checkpoint" / "state").exists()


@pytest.mark.parametrize("fail_after", [0, 1])
def test_request_rate(trial, fail_after):
    tables = trial.table(request_rate.RequestWindows), trial.table(
        request_rate.CountedRequests
    )
    trial.feed(
        lambda: request_rate.start_request_rate(
            trial.stream("api_requests"), *tables, trial.run
        ),
        fail_after=tables[fail_after],
        api_requests=[*split_rows(TABLES["api_requests"]), TABLES["api_requests"]],
    )
    trial.expect(tables[0].rates(), "request_rate_stream")
    assert not (trial.folder / "checkpoint" / "state").exists()


def test_user_risk(trial):
    table = trial.table(user_risk.UserRiskTable)
    trial.feed(
        lambda: user_risk.start_user_risk(
            trial.stream("stored_alerts"), table, trial.run
        ),
        fail_after=table,
        stored_alerts=split_rows(TABLES["stored_alerts"]),
    )
    latest_alert_columns = ("calculated_at", "window_start", "risk_score", "reason")
    result_df = table.read().select(
        "user_id", *latest_alert_columns, "alert_rows", "peak_score"
    )
    trial.expect(result_df, "latest_user_risk_stream")


def test_alert_suppression(trial):
    path = str(trial.folder / "notices")
    batches = [[], [], []]
    for row in TABLES["stored_alerts"]:
        batches[
            sum(row["window_start"] >= cutoff for cutoff in (at(-20), at(-13)))
        ].append(row)
    # An alert redelivered after its window has been processed must not change the output.
    batches[2].append(batches[1][0])
    trial.feed(
        lambda: suppression.start_alert_suppression(
            trial.stream("stored_alerts"), path, trial.run
        ),
        stored_alerts=batches,
    )
    trial.expect(trial.spark.read.parquet(path), "alert_suppression_stream")


@pytest.mark.parametrize("fail_after", [travel.HopTable, travel.LastPositions])
def test_impossible_travel_detection(trial, fail_after):
    tables = {
        table_cls: trial.table(table_cls)
        for table_cls in (travel.HopTable, travel.LastPositions)
    }

    def start_query():
        payments_df = conform(trial.stream("payments"))
        return travel.start_impossible_travel_detection(
            payments_df, *tables.values(), trial.run
        )

    sorted_payments = sorted(
        TABLES["payments"], key=itemgetter("timestamp_ms", "insert_seq")
    )
    trial.feed(start_query, tables[fail_after], payments=split_rows(sorted_payments))
    trial.expect(
        tables[travel.HopTable].read().drop("event_date"), "impossible_travel_stream"
    )


def test_watchlist_join_is_independent_of_arrival_order(trial):
    tables = trial.table(watchlist.Watchlist)

    def start_query():
        streams = conform(trial.stream("payments")), trial.stream("stored_alerts")
        return watchlist.start_watchlist(*streams, tables, trial.run)

    early, late = split_rows(TABLES["payments"], 2)
    alerts = split_rows(TABLES["stored_alerts"], 2)
    trial.feed(
        start_query,
        tables.matches,
        payments=[early, late, []],
        stored_alerts=[[], *alerts],
    )
    trial.expect(tables.matches.read().drop("day"), "payments_after_alert_stream")


def test_outlier_timestamps_are_clamped_to_first_and_last_bucket(spark):
    df = spark.range(10, 40).withColumn(
        "clock", expr("IF(id = 20, NULL, (id - 25) * 4 + 25)")
    )
    buckets = sorted_rows(
        df.select("id", equal_width_bucket(df, df["id"], 3, df["clock"]))
    )
    assert [bucket for _, bucket in buckets] == [0] * 14 + [1] * 3 + [2] * 13


@pytest.mark.parametrize(
    "name", ["alert_suppression_stream", "impossible_travel_stream"]
)
def test_result_is_independent_of_batch_count(spark, snapshots, name):
    data_dir = str(snapshots["awkward"])
    assert_matches_sql(
        QUERIES[name](spark, data_dir, deliveries=1), sql_for(name), data_dir
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("risk_alert_stream", ()),
        ("risk_alert_live_tail", ()),
        ("late_tolerant_windows_stream", ()),
        ("alert_suppression_stream", ()),
        ("impossible_travel_stream", ()),
        ("payments_after_alert_stream", ()),
        (
            "stream_progress_report",
            ("batch_id", "input_rows", "rows_dropped_late", "state_rows"),
        ),
    ],
)
def test_result_is_independent_of_batch_size(
    spark, snapshots, results, monkeypatch, name, columns
):
    small_batch_spark = spark.newSession()
    original_batch_bytes = snapshot.batch_bytes
    monkeypatch.setattr(
        snapshot,
        "batch_bytes",
        lambda session: (
            1 if session is small_batch_spark else original_batch_bytes(session)
        ),
    )
    small_batch_df = QUERIES[name](small_batch_spark, str(snapshots["awkward"]))
    assert sorted_rows(small_batch_df, *columns) == sorted_rows(
        results(name, "awkward"), *columns
    )
