"""End-to-end CLI tests, from publishing payments to querying them."""

import json

import pytest

from tests.builders import NOON, add_file, again, at, payment
from tests.compare import sorted_rows
from tillwatch.catalog import QUERIES
from tillwatch.cli import main
from tillwatch.plans.risk.alerts import AlertTable
from tillwatch.sources.logs import FolderLog
from tillwatch.streaming.progress import ProgressTable


@pytest.fixture
def tillwatch(spark, capsys):
    def run_cli(*args) -> list[dict]:
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


@pytest.fixture
def inserts(tmp_path):
    large_payment = payment("ann", NOON, 4500)
    add_file(
        tmp_path,
        "payments",
        [large_payment, again(large_payment), payment("bob", at(30))],
    )
    return tmp_path / "payments.parquet"


@pytest.fixture
def store(tmp_path) -> list:
    return ["--warehouse", tmp_path / "warehouse"]


@pytest.fixture
def consumer(tillwatch, inserts, store, tmp_path) -> list:
    """Publish the test payments to a log and return the CLI arguments for consuming it."""
    log_args = ["--payment-log", tmp_path / "payment-log", "--schema-id", 3]
    tillwatch("publish", inserts, *log_args, "--load", "morning")
    path_args = [
        "--alert-log",
        tmp_path / "alert-log",
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    return [*log_args, *path_args, *store, "--until-caught-up"]


def test_new_warehouse_is_queryable(tillwatch, store):
    tillwatch("init", *store)
    assert tillwatch("throughput", *store)[0]["latest_event_time"] is None
    locations = [row["location"] for row in tillwatch("history", "demo-ada", *store)]
    assert locations == ["Porto", "Lisbon"]


def test_consume_and_query_end_to_end(tillwatch, consumer, store):
    tillwatch("consume", *consumer, "--from-beginning")
    tillwatch("compact", *store)

    assert tillwatch("throughput", *store, "--as-of", at(31)) == [
        {
            "transactions_total": 2,
            "transactions_last_minute": 1,
            "anomalies_last_hour": 10,
            "latest_event_time": "2026-03-03 12:30:00",
        }
    ]
    (hourly_stats,) = tillwatch("merchant-stats", "bakery", *store)
    assert (hourly_stats["total_amount"], hourly_stats["transaction_count"]) == (
        9001,
        3,
    )
    (latest,) = tillwatch("risk-scores", "ann", *store, "--limit", 1)
    assert (latest["window_start"], latest["reason"]) == (
        "2026-03-03 12:00:00",
        "high_amount",
    )

    (summary,) = tillwatch("archive", *store, "--as-of", at(31), "--minutes", 5)
    assert (summary["records"], summary["minutes"]) == (1, 5)
    (archived,) = tillwatch("history", "bob", *store)
    assert archived["event_time"] == "2026-03-03T12:30:00"


def test_consumers_ingest_backlog_but_score_from_latest_offset(
    tillwatch, consumer, store
):
    tillwatch("consume", *consumer)
    (metrics,) = tillwatch("throughput", *store, "--as-of", at(31))
    assert (metrics["transactions_total"], metrics["anomalies_last_hour"]) == (2, 0)


def test_quarantined_payments_are_replayed_and_archived(tillwatch, consumer, store):
    tillwatch("consume", *consumer, "--schema-id", 4)
    assert tillwatch("replay", *store, "--schema-id", 3) == [{"recovered": 3}]
    assert tillwatch("retain", *store, "--before", "2026-03-04") == [
        {"moved_days": ["2026-03-03"]}
    ]
    assert tillwatch("throughput", *store)[0]["transactions_total"] == 0
    assert [row["amount"] for row in tillwatch("history", "ann", *store)] == [4500]


def test_standalone_scoring_records_progress(spark, tillwatch, consumer, tmp_path):
    tillwatch("score", *consumer, "--from-beginning")
    assert FolderLog(spark, str(tmp_path / "alert-log")).read().count() == 10
    progress = ProgressTable(spark, tmp_path / "warehouse" / "scoring_progress")
    assert sorted_rows(progress.read(), "batch_id", "input_rows") == [(0, 3)]


def test_bulk_load_and_rescoring(spark, tillwatch, inserts, store, tmp_path):
    for _ in range(2):
        tillwatch("load", inserts, *store, "--load", "history")
    assert tillwatch("merchant-stats", "bakery", *store)[0]["transaction_count"] == 3

    tillwatch("rescore", tmp_path / "rescored", *store, "--amount", 4000)
    alerts_df = AlertTable(spark, tmp_path / "rescored").read()
    assert sorted_rows(alerts_df, "user_id", "total_amount_60s") == [("ann", 4500)] * 10


def test_named_query_accepts_as_of_time(spark, tillwatch, inserts, tmp_path):
    output = tmp_path / "result"
    tillwatch(
        "run", "merchant_freshness", tmp_path, "--as-of", at(31), "--output", output
    )
    assert sorted_rows(spark.read.parquet(str(output))) == [
        ("bakery", at(30), 60_000, 1800)
    ]


def test_lists_every_query_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_invalid_arguments_exit_with_error_message(tillwatch, store, tmp_path, capsys):
    error_cases = {
        "malformed id": ["risk-scores", "a b", *store],
        "takes no thresholds": ["run", "request_counts", tmp_path, "--count", 2],
        "must be positive": ["run", "risk_alerts_backfill", tmp_path, "--count", 0],
    }
    for expected_error, args in error_cases.items():
        with pytest.raises(SystemExit, match="2"):
            tillwatch(*args)
        assert expected_error in capsys.readouterr().err
