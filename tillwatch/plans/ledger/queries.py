"""Ledger jobs over a snapshot. Jobs that write a table return the written rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.plans.inputs import read_all_payments, current_payments, registry
from tillwatch.plans.ledger import payments, reconciliation, rollup
from tillwatch.schemas import MERCHANT_HOUR, PAYMENT
from tillwatch.sources.loads import Load
from tillwatch.sources.quarantine import Quarantine
from tillwatch.sources.snapshot import read_table
from tillwatch.sources.workspace import materialize, new_scratch_path


def conform_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every insert with defaults applied, its event time and id validity flags.

    No rows are dropped. Only nulls are replaced: an empty or lowercase currency is left unchanged.
    """
    return payments.conformance_report(read_table(spark, data_dir, "payments"))


def payments_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each payment, sorted within each date partition.

    The deduplication key is user, event time in seconds and transaction id. A retry in a different
    second counts as a separate payment.
    """
    table = payments.PaymentTable(spark, new_scratch_path(spark, "payments"))
    payments.load_inserts(read_table(spark, data_dir, "payments"), table)
    return table.scan().select("insert_seq", *PAYMENT.names, "event_time", "event_date")


def payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the payment table, upsert the payment log into it and report each row's outcome.

    A message always replaces the stored version of its payment. Undecodable messages are
    quarantined, and date partitions without messages are not rewritten.
    """
    base_path = new_scratch_path(spark, "upsert")
    table = payments.PaymentTable(spark, f"{base_path}/payments")
    payments.load_inserts(read_table(spark, data_dir, "payments"), table)
    payments.merge_backlog(
        read_table(spark, data_dir, "payment_topic"),
        registry(spark, data_dir),
        table,
        Quarantine(spark, f"{base_path}/quarantine"),
        Load("backlog"),
    )
    return table.scan().select(
        *PAYMENT.names, "event_time", payments.merge_action().alias("outcome")
    )


def merchant_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the hourly merchant totals from current payments to avoid counting duplicates."""
    return rollup.hourly_totals(current_payments(spark, data_dir))


def _build_rollup_table(spark: SparkSession, data_dir: str) -> rollup.RollupTable:
    table = rollup.RollupTable(spark, new_scratch_path(spark, "rollup"))
    table.replace(read_table(spark, data_dir, "merchant_partials"))
    return table


def rollup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup, compacting partial aggregates into one row per merchant and hour.

    Identical rows come from different insert blocks, so they are not deduplicated.
    """
    return _build_rollup_table(spark, data_dir).scan().select(*MERCHANT_HOUR.names)


def rollup_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup, merge payments into it and report the count added per merchant and hour.

    The table records the load, so retrying after a failure cannot double-count it.
    """
    table = _build_rollup_table(spark, data_dir)
    delta = materialize(
        rollup.hourly_totals(read_all_payments(spark, data_dir)), "rollup-load"
    )
    table.merge(delta, Load("payments"))
    added_counts = delta.select(
        *rollup.ROLLUP_KEY, col("transaction_count").alias("added_count")
    )
    merged = table.scan().select(*MERCHANT_HOUR.names)
    return merged.join(added_counts, list(rollup.ROLLUP_KEY), "left").fillna(
        {"added_count": 0}
    )


def rollup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where duplicates inflate the insert-time rollup, with the adjustments to fix it.

    A correction that changes the merchant leaves an orphaned row under the original merchant.
    """
    return reconciliation.compute_rollup_adjustments(read_all_payments(spark, data_dir))


def daily_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, retained, redelivered and corrected payment rows per event date.

    A row identical to its previous version is a redelivery; one that differs is a correction.
    """
    return reconciliation.duplicates_by_day(read_all_payments(spark, data_dir))


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly user sketches, then estimate daily and all-time distinct users per merchant.

    Hourly distinct counts are not additive, but their sketches can be merged without rescanning
    the payments. The standard error is 1.6%.
    """
    table = rollup.ReachTable(spark, new_scratch_path(spark, "reach"))
    table.replace(rollup.hourly_reach(read_all_payments(spark, data_dir)))
    return rollup.reach_by_period(table.read())
