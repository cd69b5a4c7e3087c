"""Archive jobs over a snapshot."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from tillwatch.functions.clock import utc_day
from tillwatch.plans.audit import consolidation
from tillwatch.plans.audit.archives import (
    ARCHIVE_MINUTES,
    ArchiveFolder,
    filter_recent_payments,
)
from tillwatch.plans.audit.retention import archive_old_partitions
from tillwatch.plans.inputs import read_all_payments, current_payments
from tillwatch.plans.ledger.payments import PaymentTable, keep_latest_versions
from tillwatch.schemas import PAYMENT
from tillwatch.sources.loads import Load
from tillwatch.sources.snapshot import SNAPSHOT_TIME, read_table
from tillwatch.sources.workspace import new_scratch_path

logger = logging.getLogger(__name__)

RETENTION_CUTOFFS = (date(2026, 3, 3), date(2026, 3, 4))


def archive_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    minutes: int = ARCHIVE_MINUTES.default,
) -> DataFrame:
    """Archive the latest version of each payment from the last ``minutes``, newest first.

    The archive is named after its lookback and overwrites an earlier one with the same lookback.
    """
    payments = keep_latest_versions(
        filter_recent_payments(read_all_payments(spark, data_dir), as_of, minutes)
    )
    archives = ArchiveFolder(spark, new_scratch_path(spark, "archives"))
    receipt = archives.add_recent(payments, as_of, minutes)
    logger.info("archived %s", receipt)
    return archives.read(receipt.path)


def payments_retention(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = RETENTION_CUTOFFS
) -> DataFrame:
    """Load a live table, archive its old partitions, and return each payment's storage tier.

    Retention runs once for each of the ascending ``cutoffs``. Each run sees the rows inserted
    before its cutoff, and the last run sees all rows. ``moved_in_run`` is 1-based and is null for
    live payments.
    """
    base_path = new_scratch_path(spark, "retention")
    live = PaymentTable(spark, f"{base_path}/live")
    archives = ArchiveFolder(spark, f"{base_path}/archives")
    missed_cutoffs = (
        (utc_day("inserted_at") >= cutoff).cast("int") for cutoff in cutoffs[:-1]
    )
    assigned_run = sum(missed_cutoffs, lit(1))
    for run, cutoff in enumerate(cutoffs, 1):
        live.append(
            read_all_payments(spark, data_dir).filter(assigned_run == run),
            Load("inserts", run),
        )
        archive_old_partitions(live, archives, cutoff)
    all_payments = (
        archives.retained().read().unionByName(live.read(), allowMissingColumns=True)
    )
    return all_payments.select(
        "insert_seq",
        *PAYMENT.names,
        "event_time",
        when(col("cutoff").isNull(), "live").otherwise("archive").alias("tier"),
        array_position(lit(list(cutoffs)), col("cutoff"))
        .cast("int")
        .alias("moved_in_run"),
    )


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archives into one deduplicated archive, filling nulls from duplicate rows.

    Archives have no transaction id, so rows with the same user, merchant, amount and time are
    treated as duplicates.
    """
    archived = read_table(spark, data_dir, "archive_rows")
    return consolidation.write_merged(
        archived, new_scratch_path(spark, "merged-archive")
    )


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per hour that are only in the live table, only in the archives, or in both.

    A payment corrected after it was archived counts as both live-only and archive-only.
    """
    archived = read_table(spark, data_dir, "archive_rows")
    return consolidation.hourly_coverage(current_payments(spark, data_dir), archived)
