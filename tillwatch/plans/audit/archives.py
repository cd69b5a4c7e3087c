"""A folder of audit archives: overlapping Parquet datasets with differing schemas."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, unix_date

from tillwatch.functions.clock import (
    MICROS,
    MINUTE,
    epoch_micros,
    seconds_before,
    utc_day,
)
from tillwatch.operators.ranking import keep_latest
from tillwatch.plans.audit.history import user_history
from tillwatch.plans.ledger.payments import VERSION_COLUMNS, PaymentTable
from tillwatch.plans.serving.requests import Limit
from tillwatch.schemas import AUDIT_ROW, DATE, PAYMENT_KEY, record
from tillwatch.sources.files import (
    Location,
    require_safe_name,
    require_no_pending_writes,
    write_dataset,
)

ARCHIVE_MINUTES = Limit(default=60, highest=1440)

# Audit columns that are missing from older archives.
EVOLVED_COLUMNS = ("currency", "location", "latitude", "longitude")

_RETAINED = "retained"

# Sample payments so that a new installation has data to query.
_SEED_ROWS_SQL = """
    VALUES
      ('demo-ada', 'demo-bakery', 6.4D, 'EUR', 'Lisbon', 38.7223D, -9.1393D,
       TIMESTAMP '2026-01-05 08:10:00Z'),
      ('demo-ada', 'demo-rail', 31.0D, 'EUR', 'Porto', 41.1579D, -8.6291D,
       TIMESTAMP '2026-01-05 17:45:00Z'),
      ('demo-kim', 'demo-books', 18.25D, 'USD', 'Chicago', 41.8781D, -87.6298D,
       TIMESTAMP '2026-01-06 14:00:00Z')
"""


@dataclass(frozen=True)
class ArchiveReceipt:
    """The path, record count and lookback in minutes of a written archive."""

    path: str
    records: int
    minutes: int


def filter_recent_payments(
    payments: DataFrame, as_of: datetime, minutes: int
) -> DataFrame:
    """Return payments at or after ``as_of`` minus ``minutes``, pruning earlier date partitions."""
    start = seconds_before(as_of, minutes * MINUTE)
    if "event_date" in payments.columns:
        payments = payments.filter(col("event_date") >= utc_day(start))
    # Also filter on timestamp_ms, which is pushed down to Parquet even when event_time is derived.
    start_ms = (epoch_micros(as_of) // MICROS - minutes * MINUTE) * 1000
    return payments.filter(
        (col("timestamp_ms") >= start_ms) & (col("event_time") >= start)
    )


class RetainedPayments(PaymentTable):
    """Payments moved out of the live table, each with the ``cutoff`` that first archived it."""

    schema = record(PaymentTable.schema[:-1], cutoff=DATE, event_date=DATE)

    def fold(self, df: DataFrame) -> DataFrame:
        prioritized = df.withColumn("earliness", -unix_date("cutoff"))
        return keep_latest(
            prioritized, PAYMENT_KEY, [*VERSION_COLUMNS, "earliness"]
        ).drop("earliness")


class ArchiveFolder:
    """A folder holding one ``<name>.parquet`` dataset per archive, plus the retention table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the folder, creating it if it does not exist."""
        self.spark, self.path = spark, str(path)
        self._folder = Location(spark, path)
        self._folder.make_folder()

    def read(self, dataset: str | None = None) -> DataFrame:
        """Read all archives, or only ``dataset``. Columns match by name; missing ones are null."""
        require_no_pending_writes(self._folder)
        names = self._folder.names()
        require_no_pending_writes(self._folder)
        paths = (
            [dataset]
            if dataset
            else [f"{self._folder}/{n}" for n in names if n != _RETAINED]
        )
        df = self.spark.read.schema(AUDIT_ROW).parquet(
            *paths, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        if dataset or _RETAINED not in names:
            return df
        return df.unionByName(self.retained().read().select(*AUDIT_ROW.names))

    def retained(self) -> RetainedPayments:
        """Return the retention table, creating it if it does not exist."""
        return RetainedPayments(self.spark, str(self._folder / _RETAINED))

    def history(self, user_id: str, *, distinct: bool = False) -> DataFrame:
        """Return all archived rows for one user. A malformed id is rejected."""
        return user_history(self.read(), user_id, distinct=distinct)

    def write(self, name: str, df: DataFrame) -> str:
        """Write the audit columns present in ``df``, overwriting only the named archive."""
        audit_columns = [column for column in AUDIT_ROW.names if column in df.columns]
        dataset = f"{require_safe_name(name)}.parquet"
        write_dataset(df.select(*audit_columns).write, self._folder, dataset)
        return str(self._folder / dataset)

    def add_recent(
        self, payments: DataFrame, as_of: datetime, minutes: int | None = None
    ) -> ArchiveReceipt:
        """Archive the last ``minutes`` of payments, newest first, named after that lookback."""
        minutes = ARCHIVE_MINUTES.resolve(minutes)
        # Sorting by id as well lets a high-volume second be split across several files.
        recent = filter_recent_payments(payments, as_of, minutes).orderBy(
            desc("event_time"), "transaction_id"
        )
        dataset = self.write(f"transactions_last_{minutes}m", recent)
        return ArchiveReceipt(dataset, self.read(dataset).count(), minutes)

    def add_starter(self) -> None:
        """Write the seed archive if it does not already exist."""
        if not (self._folder / "starter.parquet").exists():
            self.write("starter", self.spark.sql(_SEED_ROWS_SQL).toDF(*AUDIT_ROW.names))
