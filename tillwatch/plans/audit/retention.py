"""Limit the size of the live payment table by moving old partitions to the audit archive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillwatch.plans.audit.archives import ArchiveFolder
from tillwatch.plans.ledger.payments import VERSION_COLUMNS, PaymentTable
from tillwatch.schemas import PAYMENT_KEY


def archive_old_partitions(
    live: PaymentTable, folder: ArchiveFolder, cutoff: date
) -> list[str]:
    """Move all live partitions before ``cutoff`` to the archive and return their dates.

    Payments are upserted: late arrivals are added to archived partitions, and newer versions
    replace older ones. Live partitions are dropped only after the archive has been read back and
    verified. Other partitions of both tables are untouched, and a rerun after any failure is safe.
    """
    archive = folder.retained()
    live.recover()
    archive.recover()
    expired = live.read().filter(col(live.partition) < cutoff)
    if not (
        partitions := live.partitions_of(
            live.scan().filter(col(live.partition) < cutoff)
        )
    ):
        return []
    to_archive = expired.withColumn("cutoff", lit(cutoff))
    archive.rewrite(
        partitions,
        archive.scan().filter(archive.lies_in(partitions)).unionByName(to_archive),
    )
    if not _find_unarchived_payments(
        expired, archive.scan().filter(archive.lies_in(partitions))
    ).isEmpty():
        raise RuntimeError(
            f"{archive.path} lacks payments of {partitions}, so they stay in {live.path}"
        )
    live.rewrite(partitions, expired.limit(0))
    return partitions


def _find_unarchived_payments(payments: DataFrame, archived: DataFrame) -> DataFrame:
    """Return payments that are missing from the archive or newer than their archived version."""

    def select_versions(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*PAYMENT_KEY, struct(*VERSION_COLUMNS).alias(alias))

    joined = select_versions(payments, "live").join(
        select_versions(archived, "held"), list(PAYMENT_KEY), "left"
    )
    return joined.filter(col("held").isNull() | (col("held") < col("live")))
