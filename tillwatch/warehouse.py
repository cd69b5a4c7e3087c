"""A deployment's warehouse tables, stored under one directory, and their serving queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.audit.archives import ArchiveFolder, ArchiveReceipt
from tillwatch.plans.ledger.payments import PaymentTable
from tillwatch.plans.ledger.rollup import RollupTable
from tillwatch.plans.risk.alerts import AlertTable
from tillwatch.plans.serving import dashboard, lookups
from tillwatch.sources.quarantine import Quarantine


class Warehouse:
    """Provides access to the warehouse tables, creating any missing ones on initialization."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.payments = PaymentTable(spark, f"{path}/payments")
        self.rollup = RollupTable(spark, f"{path}/rollup")
        self.alerts = AlertTable(spark, f"{path}/alerts")
        self.archives = ArchiveFolder(spark, f"{path}/archives")
        # Tables are single-writer, so each consumer has its own quarantine table.
        self.unstored_payments = Quarantine(
            spark, f"{path}/quarantine/unstored_payments"
        )
        self.unscored_payments = Quarantine(
            spark, f"{path}/quarantine/unscored_payments"
        )
        self.unstored_alerts = Quarantine(spark, f"{path}/quarantine/unstored_alerts")

    def throughput(self, as_of: datetime) -> DataFrame:
        """Return total and last-minute payment counts, last-hour alert count and latest event."""
        return dashboard.throughput(self.payments.read(), self.alerts.read(), as_of)

    def merchant_stats(self, merchant_id: str, limit: int | None = None) -> DataFrame:
        """Return a merchant's latest hourly totals (default 24, maximum 168)."""
        return lookups.merchant_stats(self.rollup.scan(), merchant_id, limit)

    def risk_scores(self, user_id: str, limit: int | None = None) -> DataFrame:
        """Return a user's latest alerts (default 20, maximum 100)."""
        return lookups.risk_scores(self.alerts.read(), user_id, limit)

    def user_history(self, user_id: str, *, distinct: bool = False) -> DataFrame:
        """Return a user's records from all archives, newest first."""
        return self.archives.history(user_id, distinct=distinct).orderBy("recency_rank")

    def archive_recent(
        self, as_of: datetime, minutes: int | None = None
    ) -> ArchiveReceipt:
        """Copy the last ``minutes`` minutes of payments to an archive (default 60, maximum 1440)."""
        return self.archives.add_recent(self.payments.read(), as_of, minutes)

    def compact(self) -> None:
        """Compact the small files written by the consumers. Stop the consumers first."""
        for table in (self.payments, self.rollup, self.alerts):
            table.compact()
