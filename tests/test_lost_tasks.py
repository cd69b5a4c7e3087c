"""Test that tasks that fail mid-write are retried without leaving partial output."""

from pyspark import TaskContext

from tests.builders import add_file, at, payment
from tests.compare import sorted_rows
from tillwatch.plans.ledger.payments import conform
from tillwatch.sources.files import Location, write_dataset
from tillwatch.sources.snapshot import stream_table
from tillwatch.streaming.repeats import DistinctPayments
from tillwatch.streaming.running import Run, await_queries


def fail_first_task_attempts(df):
    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_partially_written_files_are_not_committed(spark, tmp_path):
    df = fail_first_task_attempts(spark.range(100_000))
    write_dataset(df.write, Location(spark, tmp_path), "numbers")
    written_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert written_df.count() == written_df.distinct().count() == 100_000


def test_rows_from_failed_task_attempts_are_not_treated_as_duplicates(spark, tmp_path):
    table = DistinctPayments(spark, tmp_path / "table")
    run_config = Run(str(tmp_path / "checkpoint"), until_caught_up=True)
    payments = [payment(f"user{n}", at(n)) for n in range(20)]

    def write_batch(batch):
        with table.unseen(batch.rows) as new_df:
            batch.store(table, fail_first_task_attempts(new_df))

    for batch_rows in (payments[:12], payments[8:]):
        add_file(tmp_path, "payments", batch_rows)
        await_queries(
            run_config.each_batch(
                conform(stream_table(spark, tmp_path, "payments")), write_batch
            )
        )
    assert sorted_rows(table.read(), "user_id") == sorted(
        (row["user_id"],) for row in payments
    )
