"""Tests for point lookups, request validation and audit archives."""

from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    AS_OF,
    NOON,
    alert,
    at,
    conformed_payments,
    make_df,
    merchant_partial,
    payment,
)
from tests.compare import sorted_rows
from tillwatch.plans.audit.archives import ArchiveFolder
from tillwatch.plans.audit.consolidation import write_merged
from tillwatch.plans.serving import dashboard, lookups, requests
from tillwatch.schemas import AUDIT_ROW, INPUT_TABLES, MERCHANT_HOUR, STORED_ALERT


def test_merchant_stats_are_aggregated_and_sorted_newest_first(spark):
    rows = [
        merchant_partial("mall", at(60 * hour), 0.1)
        for hour in range(30)
        for _ in range(3)
    ]
    partials_df = make_df(
        spark, [*rows, merchant_partial("Mall", at(6000))], MERCHANT_HOUR
    )
    assert lookups.merchant_stats(partials_df, "mall", 2).collect() == [
        ("mall", "2026-03-04 17:00:00", 0.3, 3),
        ("mall", "2026-03-04 16:00:00", 0.3, 3),
    ]
    assert lookups.merchant_stats(partials_df, "mall").count() == 24


def test_risk_scores_break_ties_by_window_start(spark):
    alerts = [alert("ann", at(minute), calculated_at=at(90)) for minute in range(25)]
    latest_alerts = lookups.risk_scores(
        make_df(spark, alerts, STORED_ALERT), "ann"
    ).collect()
    expected_starts = [f"2026-03-03 12:{minute:02d}:00" for minute in range(24, 4, -1)]
    assert [row.window_start for row in latest_alerts] == expected_starts


# The SQL injection string is synthetic test data.
@pytest.mark.parametrize(
    "subject", ["", "a b", "ann\n", "é", "x" * 81, "' OR 1=1 --", None]
)
def test_rejects_malformed_ids(spark, tmp_path, subject):
    with pytest.raises(ValueError, match="malformed id"):
        lookups.risk_scores(make_df(spark, [], STORED_ALERT), subject)
    with pytest.raises(ValueError, match="malformed id"):
        ArchiveFolder(spark, tmp_path).history(subject)


@pytest.mark.parametrize("limit", [0, -1, 169, 2.5])
def test_rejects_out_of_range_limits(spark, limit):
    with pytest.raises(ValueError, match="from 1 to 168"):
        lookups.merchant_stats(make_df(spark, [], MERCHANT_HOUR), "mall", limit)


def test_rejected_lookups_are_written_with_reason(spark, tmp_path):
    lookup_requests = [
        (1, "risk_scores", "ann", 100),
        (2, "risk_scores", "ann", 101),
        (3, "risk_scores", "ann ", None),
        (4, "merchant_stats", "", None),
    ]
    rows = [dict(zip(INPUT_TABLES["lookups"].names, row)) for row in lookup_requests]
    path = str(tmp_path / "refused")
    assert (
        requests.write_rejected_lookups(
            make_df(spark, rows, "lookups"), "risk_scores", path
        )
        == 2
    )
    report = sorted_rows(spark.read.parquet(path), "lookup_id", "outcome")
    assert report == [(2, "bad_limit"), (3, "bad_id")]


def test_kpi_cards_use_thousands_separators(spark):
    payments_df = spark.range(1_234_567).selectExpr(
        "timestamp_seconds(id) AS event_time"
    )
    metrics_df = dashboard.throughput(
        payments_df, make_df(spark, [], STORED_ALERT), AS_OF
    )
    assert dict(sorted_rows(dashboard.build_kpi_cards(metrics_df))) == {
        "Transactions": "1,234,567",
        "Last minute": "0",
        "Alerts last hour": "0",
        "Latest event": "1970-01-15 06:56:06",
    }


def test_archive_is_sorted_newest_first_and_overwrites_only_same_name(spark, tmp_path):
    ages = {"ahead": -5, "now": 0, "on the edge": 1800, "too old": 1800.001}
    inserts = [
        payment(user, AS_OF - timedelta(seconds=age)) for user, age in ages.items()
    ]
    archives = ArchiveFolder(spark, tmp_path)
    payments_df = conformed_payments(spark, reversed(inserts))

    assert archives.add_recent(payments_df, AS_OF).records == 4
    result = archives.add_recent(payments_df, AS_OF, 30)
    assert (Path(result.path).name, result.minutes) == (
        "transactions_last_30m.parquet",
        30,
    )
    assert pq.read_table(result.path)["user_id"].to_pylist() == list(ages)[:3]

    assert archives.add_recent(payments_df, AS_OF + timedelta(days=1), 30).records == 0
    assert spark.read.parquet(result.path).schema == AUDIT_ROW
    assert archives.read().count() == 4


@pytest.mark.parametrize("minutes", [0, 1441])
def test_rejects_out_of_range_archive_minutes(spark, tmp_path, minutes):
    with pytest.raises(ValueError, match="from 1 to 1440"):
        ArchiveFolder(spark, tmp_path).add_recent(
            conformed_payments(spark, []), AS_OF, minutes
        )


def test_history_reads_external_archives_by_column_name(spark, tmp_path):
    external_data = {
        "event_time": [NOON],
        "note": ["?"],
        "amount": pa.array([7], pa.int32()),
    }
    for name in ("one", "copy"):
        pq.write_table(
            pa.table(external_data | {"user_id": ["ann"]}), tmp_path / f"{name}.parquet"
        )
    archives = ArchiveFolder(spark, tmp_path)
    archives.write(
        "own", conformed_payments(spark, [payment("ann", at(1)), payment("bob")])
    )

    columns = ("recency_rank", "event_time", "amount", "currency")
    latest = (1, "2026-03-03T12:01:00", 1, "EUR")
    older = (2, "2026-03-03T12:00:00", 7, None)
    assert sorted_rows(archives.history("ann"), *columns) == [latest, older, older]
    assert sorted_rows(archives.history("ann", distinct=True), *columns) == [
        latest,
        older,
    ]


def test_sample_archive_is_written_only_if_absent(spark, tmp_path):
    archives = ArchiveFolder(spark, tmp_path)
    archives.add_starter()
    files = sorted(tmp_path.rglob("*"))
    archives.add_starter()
    assert sorted(tmp_path.rglob("*")) == files
    assert archives.read().count() == 3


def test_rerunning_archive_merge_overwrites_output(spark, tmp_path):
    duplicates = [
        {"archive_name": name, "user_id": "ann"} for name in ("old", "new", "new")
    ]
    for _ in range(2):
        merged_df = write_merged(
            make_df(spark, duplicates, "archive_rows"), str(tmp_path)
        )
    assert sorted_rows(merged_df, "user_id", "copies", "archives") == [("ann", 3, 2)]
