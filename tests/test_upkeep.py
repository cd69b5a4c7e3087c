"""Tests for partition archival and quarantine replay, including recovery from interruptions."""

from datetime import date
from itertools import count
from pathlib import Path
from shutil import copytree

import pytest

from tests.builders import (
    NOON,
    REGISTRY,
    again,
    at,
    conformed_payments,
    make_df,
    framed,
    message,
    payment,
)
from tests.compare import sorted_rows
from tests.stops import completes_within_renames
from tillwatch.plans.audit.archives import RetainedPayments
from tillwatch.plans.audit.retention import archive_old_partitions
from tillwatch.plans.ledger.payments import merge_backlog
from tillwatch.plans.ledger.recovery import replay_quarantine
from tillwatch.schemas import MESSAGE
from tillwatch.sources.loads import Load
from tillwatch.warehouse import Warehouse

CUTOFF = date(2026, 3, 4)


def partition_files(table, day: str) -> list[Path]:
    return sorted(Path(table.path).glob(f"*={day}/*.parquet"))


def retain(tables: Warehouse) -> list[str]:
    return archive_old_partitions(tables.payments, tables.archives, CUTOFF)


def replay(tables: Warehouse) -> int:
    return replay_quarantine(
        tables.unstored_payments, REGISTRY, tables.payments, tables.rollup
    )


def recovered_warehouses(spark, base_dir: Path, job, step: int):
    """Yield warehouse copies with ``job`` interrupted at successively later points, then rerun."""
    for renames in count(0, step):
        copy_dir = copytree(base_dir / "start", base_dir / f"stopped-{renames}")
        tables = Warehouse(spark, str(copy_dir))
        if completes_within_renames(lambda: job(tables), renames, copy_dir):
            return
        job(tables)
        yield tables


@pytest.fixture
def tables(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "start"))


@pytest.fixture
def three_days(spark, tables) -> list[dict]:
    inserts = [payment("ann", at(1440 * day), amount=day + 3) for day in (-1, 0, 1)]
    tables.payments.merge(conformed_payments(spark, inserts), Load("first"))
    return inserts


def test_late_and_corrected_payments_are_merged_into_archived_partition(
    spark, tables, three_days
):
    live_files = partition_files(tables.payments, "2026-03-04")
    assert retain(tables) == ["2026-03-02", "2026-03-03"]
    archived_files = partition_files(tables.archives.retained(), "2026-03-02")
    late_payments = [
        again(three_days[1], amount=7.0),
        payment("ann", at(1), 8),
        three_days[1],
    ]
    tables.payments.merge(conformed_payments(spark, late_payments), Load("later"))
    assert (retain(tables), retain(tables)) == (["2026-03-03"], [])

    assert sorted_rows(tables.user_history("ann"), "amount") == [(2,), (7,), (8,)]
    assert tables.payments.partitions() == ["2026-03-04"]
    assert partition_files(tables.payments, "2026-03-04") == live_files
    assert partition_files(tables.archives.retained(), "2026-03-02") == archived_files


def test_partition_is_not_dropped_if_archive_is_incomplete(
    tables, three_days, monkeypatch
):
    class LossyArchive(RetainedPayments):
        def fold(self, df):
            return df.filter("amount != 3")

    lossy_archive = LossyArchive(tables.payments.spark, f"{tables.archives.path}/lossy")
    monkeypatch.setattr(tables.archives, "retained", lambda: lossy_archive)
    with pytest.raises(RuntimeError, match="lacks payments"):
        retain(tables)
    assert tables.payments.read().count() == 3


def test_retention_recovers_from_interruptions(spark, tmp_path, three_days):
    for tables in recovered_warehouses(spark, tmp_path, retain, step=1):
        assert sorted_rows(tables.archives.read(), "amount") == [(2,), (3,)]
        assert sorted_rows(tables.payments.read(), "amount") == [(4,)]


@pytest.fixture
def quarantined(spark, tables) -> None:
    """Quarantine three messages with an unregistered schema and one synthetic malformed message."""
    ann, bob = payment("ann"), payment("bob")
    payloads = [
        framed(ann, 7),
        framed(ann | {"amount": 2.0}),
        framed(bob | {"amount": 3.0}),
    ]
    payloads += [framed(bob, 7), framed(payment("cy", NOON, 4))]
    payloads += [framed(payment("di", at(1440)), 7), b"?"]
    messages_df = make_df(spark, map(message, payloads), MESSAGE)
    registry = {7: REGISTRY[7]}
    merge_backlog(
        messages_df, registry, tables.payments, tables.unstored_payments, Load("log")
    )


def assert_recovered_once(tables: Warehouse) -> None:
    stored_rows = sorted_rows(tables.payments.scan(), "user_id", "amount", "recovered")
    assert stored_rows == [
        ("ann", 2, True),
        ("bob", 1, None),
        ("cy", 4, True),
        ("di", 1, None),
    ]
    assert sorted_rows(tables.rollup.read(), "total_amount", "transaction_count") == [
        (9, 3)
    ]
    assert sorted_rows(tables.unstored_payments.read(), "msg_value") == [(b"?",)]


def test_replay_preserves_log_order_and_is_idempotent(tables, quarantined):
    unaffected_files = partition_files(tables.payments, "2026-03-04")
    assert (replay(tables), replay(tables)) == (3, 0)
    assert_recovered_once(tables)
    assert partition_files(tables.payments, "2026-03-04") == unaffected_files


def test_replay_recovers_from_interruptions(spark, tmp_path, quarantined):
    for tables in recovered_warehouses(spark, tmp_path, replay, step=2):
        assert_recovered_once(tables)
