"""Tests that tables apply each load exactly once, wherever the write is interrupted."""

from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from tests.builders import (
    NOON,
    REGISTRY,
    again,
    at,
    conformed_payments,
    make_df,
    framed,
    message,
    merchant_partial,
    payment,
)
from tests.compare import sorted_rows
from tests.stops import completes_within_renames
from tillwatch.plans.audit.archives import ArchiveFolder
from tillwatch.plans.ledger.payments import (
    PaymentTable,
    load_inserts,
    merge_backlog,
    merge_action,
)
from tillwatch.plans.ledger.rollup import RollupTable
from tillwatch.schemas import MERCHANT_HOUR, MESSAGE, PAYMENT_KEY
from tillwatch.sources.files import IncompleteWriteError
from tillwatch.sources.loads import Load
from tillwatch.sources.quarantine import Quarantine

NEXT_DAY = at(1440)


def data_files(path: Path | str) -> list[Path]:
    return sorted(Path(path).glob("*=*/*.parquet"))


def make_two_day_df(spark):
    return make_df(
        spark,
        [merchant_partial("mall", NOON), merchant_partial("mall", NEXT_DAY)],
        MERCHANT_HOUR,
    )


def counts(df) -> list[int]:
    return [
        payment_count
        for _, payment_count in sorted_rows(df, "hour_start", "transaction_count")
    ]


def test_duplicate_load_is_skipped_even_after_compaction(spark, tmp_path):
    table = RollupTable(spark, tmp_path)
    assert counts(table.read()) == []
    assert table.append(make_two_day_df(spark), Load("stream", 0))
    assert table.append(make_two_day_df(spark), Load("stream", 1))
    assert not table.append(make_two_day_df(spark), Load("stream", 1))
    assert (counts(table.scan()), counts(table.read())) == ([1, 1, 1, 1], [2, 2])

    table.compact()
    assert not table.append(make_two_day_df(spark), Load("stream", 0))
    assert counts(table.scan()) == [2, 2]


def test_merge_interrupted_before_any_rename_can_be_retried(spark, tmp_path):
    table = RollupTable(spark, tmp_path)
    table.append(make_two_day_df(spark), Load("stream", 0))
    for renames in count():
        load = Load("stream", renames + 1)
        if completes_within_renames(
            lambda: table.merge(make_two_day_df(spark), load), renames, tmp_path
        ):
            break
        assert counts(RollupTable(spark, tmp_path).read()) in (
            [renames + 1] * 2,
            [renames + 2] * 2,
        )
        RollupTable(spark, tmp_path).merge(make_two_day_df(spark), load)
        assert counts(table.scan()) == [load.number + 1] * 2
    assert renames >= 10


def test_look_ahead_merge_is_atomic_and_idempotent_when_interrupted(spark, tmp_path):
    def merge(table: RollupTable) -> None:
        table.merge(make_two_day_df(spark), Load("stream", 1), look_ahead=True)

    for renames in count():
        table = RollupTable(spark, tmp_path / str(renames))
        table.append(
            make_df(spark, [merchant_partial("mall", NOON)], MERCHANT_HOUR),
            Load("stream", 0),
        )
        completed = completes_within_renames(lambda: merge(table), renames, tmp_path)
        assert counts(table.read()) in ([1], [2, 1])
        merge(table)
        assert counts(table.scan()) == [2, 1]
        if completed:
            break
    assert renames >= 5


def test_read_after_interrupted_overwrite_returns_complete_data_or_raises(
    spark, tmp_path
):
    table = RollupTable(spark, tmp_path / "table")
    archives = ArchiveFolder(spark, tmp_path / "old")
    cases = [
        (
            lambda: table.replace(make_two_day_df(spark)),
            lambda: RollupTable(spark, tmp_path / "table"),
        ),
        (lambda: archives.write("last", make_two_day_df(spark)), lambda: archives),
    ]
    for write, get_reader in cases:
        write()
        assert not completes_within_renames(write, 0, tmp_path)
        assert get_reader().read().count() == 2
        for renames in (1, 2):
            assert not completes_within_renames(write, renames, tmp_path)
            with pytest.raises(IncompleteWriteError):
                get_reader().read()
            write()
            assert get_reader().read().count() == 2


def test_overwrite_preserves_old_data_until_write_completes(spark, tmp_path):
    table = RollupTable(spark, tmp_path)
    table.replace(make_two_day_df(spark))
    failing_df = make_two_day_df(spark).withColumn(
        "total_amount", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert counts(table.read()) == [1, 1]

    old_file_names = {file.name for file in data_files(table.path)}
    table.replace(
        make_df(spark, [merchant_partial("mall", NOON, payments=5)], MERCHANT_HOUR)
    )
    assert counts(table.read()) == [5]
    assert {
        file.name for file in (tmp_path / "_replaced").rglob("*.parquet")
    } == old_file_names


def test_payment_files_are_sorted_and_do_not_overlap(spark, tmp_path):
    inserts = [payment(f"user{n * 7 % 13}", at(n * 37 % 2000)) for n in range(200)]
    table = PaymentTable(spark, tmp_path)
    load_inserts(make_df(spark, inserts + list(map(again, inserts)), "payments"), table)

    stored_keys = [
        (file.parent.name, *row.values())
        for file in data_files(table.path)
        for row in pq.ParquetFile(file).read(list(PAYMENT_KEY)).to_pylist()
    ]
    assert len(stored_keys) == 200 and stored_keys == sorted(stored_keys)


def test_backlog_merge_leaves_other_partitions_untouched(spark, tmp_path):
    unchanged = payment("ann", NOON)
    corrected = payment("bob", NEXT_DAY)
    table = PaymentTable(spark, tmp_path / "table")
    quarantine = Quarantine(spark, tmp_path / "bad")
    load_inserts(make_df(spark, [unchanged, corrected], "payments"), table)
    first_partition_file = data_files(table.path)[0]

    payloads = [
        framed(corrected | {"amount": 2.0}),
        framed(payment("cy", NEXT_DAY, 3), 7),
        b"?",
    ]
    backlog_df = make_df(spark, map(message, payloads), MESSAGE)
    for _ in range(2):
        merge_backlog(backlog_df, REGISTRY, table, quarantine, Load("backlog"))

    assert sorted_rows(
        table.scan().select("user_id", "amount", "currency", merge_action())
    ) == [
        ("ann", 1, "EUR", "kept"),
        ("bob", 2, "EUR", "replaced"),
        ("cy", 3, "USD", "inserted"),
    ]
    assert data_files(table.path)[0] == first_partition_file
    assert sorted_rows(
        quarantine.read(), "msg_key", "msg_value", "cause", "log_date"
    ) == [(b"key", b"?", "bad_frame", date(2026, 3, 3))]


@pytest.mark.parametrize("times", [[NOON], [NOON, NEXT_DAY], [NEXT_DAY], []])
def test_backlog_is_written_only_once(spark, tmp_path, times):
    table = PaymentTable(spark, tmp_path / "table")
    quarantine = Quarantine(spark, tmp_path / "bad")
    load_inserts(make_df(spark, [payment("ann", NOON)], "payments"), table)
    backlog_df = make_df(
        spark, [message(framed(payment("bob", time))) for time in times], MESSAGE
    )
    merge_backlog(backlog_df, REGISTRY, table, quarantine, Load("backlog"))

    written_user_ids = [
        user
        for file in (tmp_path / "table").rglob("*.parquet")
        for user in pq.ParquetFile(file).read()["user_id"].to_pylist()
    ]
    assert written_user_ids.count("bob") == len(times)
    assert sorted_rows(table.scan(), "user_id") == [("ann",)] + [("bob",)] * len(times)
    assert table.last_applied("backlog") == 0


def test_backlog_merge_handles_null_keys_duplicates_and_outlier_timestamps(
    spark, tmp_path
):
    null_user = payment(None, NOON, 1)
    null_timestamp = payment("ann", NOON, 2, timestamp_ms=None)
    redelivered = payment("bob", NOON, 3)
    streamed = payment("cy", NOON, 4)
    outliers = [
        payment("dee", timestamp_ms=epoch_ms) for epoch_ms in (-(10**15), 10**15)
    ]
    table = PaymentTable(spark, tmp_path / "table")
    quarantine = Quarantine(spark, tmp_path / "bad")
    inserts = [
        null_user,
        again(null_user, amount=5.0),
        null_timestamp,
        redelivered,
        *outliers,
    ]
    load_inserts(make_df(spark, inserts, "payments"), table)
    table.append(
        conformed_payments(spark, [streamed, again(redelivered)]), Load("stream")
    )

    backlog_rows = [
        redelivered,
        redelivered,
        redelivered | {"amount": 6.0},
        *[payment("", NEXT_DAY, 7)] * 2,
    ]
    backlog_rows += [row | {"user_id": "eve"} for row in outliers]
    backlog_df = make_df(
        spark, map(message, [*map(framed, backlog_rows), None]), MESSAGE
    )
    merge_backlog(backlog_df, REGISTRY, table, quarantine, Load("backlog"))

    assert sorted_rows(table.scan().select("user_id", "amount", merge_action())) == [
        ("", 7, "inserted"),
        ("ann", 2, "kept"),
        ("bob", 6, "replaced"),
        ("cy", 4, "kept"),
        *[("dee", 1, "kept")] * 2,
        *[("eve", 1, "inserted")] * 2,
        (None, 5, "kept"),
    ]


@pytest.mark.parametrize("name", ["", "../up", "_hidden", "a/b"])
def test_load_name_must_be_safe_path_component(name):
    with pytest.raises(ValueError):
        Load(name)
