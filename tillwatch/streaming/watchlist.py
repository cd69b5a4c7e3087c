"""Track payments made within an hour after an alert for the same user.

A stream-stream join would emit every payment-alert pair for a high-volume user, and aggregating the
pairs would delay the latest results until the watermark passes. Instead, both sides are stored in
tables by ``hour``, and each batch is joined against its own and adjacent hours.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    unix_date,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import DAY, period_number, utc_day
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import keep_latest
from tillwatch.plans.casework.profiles import (
    POST_ALERT_WINDOW_SECONDS,
    filter_payments_after_alert,
)
from tillwatch.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, record
from tillwatch.sources.tables import KeyedTable, Table
from tillwatch.sources.workspace import cached
from tillwatch.streaming.running import Batch, Run

_PAYMENT = record(insert_seq=LONG, user_id=STRING, event_time=TIMESTAMP, amount=DOUBLE)
_ALERT = record(
    user_id=STRING, window_start=TIMESTAMP, risk_score=DOUBLE, calculated_at=TIMESTAMP
)
_ALERT_SUMMARY = record(alert_windows=LONG, peak_score=DOUBLE, last_alert_at=TIMESTAMP)
_JOIN_KEYS = ("user_id", "hour")


class SeenPayments(Table):
    """Payment history, retained for matching against late-arriving alerts."""

    schema = record(_PAYMENT, hour=LONG, second=LONG, day=DATE)
    order = ("hour", "second")

    def partition_value(self) -> Column:
        return utc_day("event_time")


class SeenAlerts(Table):
    """Alert history, retained for matching against payments."""

    schema = record(_ALERT, hour=LONG, day=DATE)
    order = ("hour",)

    def partition_value(self) -> Column:
        return utc_day("calculated_at")


class MatchedPayments(KeyedTable):
    """Payments matched to alerts. Summary values never decrease, so the greatest are the latest."""

    schema = record(_PAYMENT, _ALERT_SUMMARY, day=DATE)
    order = ("insert_seq",)

    def partition_value(self) -> Column:
        return utc_day("event_time")

    def fold(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, ["insert_seq", "day"], _ALERT_SUMMARY.names)


class Watchlist:
    """The watchlist job's output and state tables, stored under one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.matches = MatchedPayments(spark, f"{path}/matches")
        self.payments = SeenPayments(spark, f"{path}/payments")
        self.alerts = SeenAlerts(spark, f"{path}/alerts")


def start_watchlist(
    payments: DataFrame, alerts: DataFrame, watchlist: Watchlist, run: Run
) -> StreamingQuery:
    """Start a query that upserts each payment with a matching alert, in either arrival order."""

    def to_hour_bucket(timestamp_col: str) -> Column:
        return period_number(timestamp_col, POST_ALERT_WINDOW_SECONDS).alias("hour")

    events = payments.select(*_PAYMENT.names, to_hour_bucket("event_time")).unionByName(
        alerts.select(*_ALERT.names, to_hour_bucket("calculated_at")),
        allowMissingColumns=True,
    )

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows):
            _match_batch(batch, watchlist)

    epoch_seconds = unix_seconds(coalesce("event_time", "calculated_at"))
    return run.each_batch(events.withColumn("second", epoch_seconds), process_batch)


def _match_batch(batch: Batch, watchlist: Watchlist) -> None:
    """Match new payments to alerts, and reprocess stored payments that new alerts may affect."""
    is_alert = col("calculated_at").isNotNull()
    new_alerts = batch.rows.filter(is_alert)
    new_payments = batch.rows.filter(~is_alert)
    batch.store(watchlist.alerts, new_alerts)

    # Safe to collect: the result has one row per hour, regardless of data volume.
    batch_hours = (
        batch.rows.groupBy("hour").agg(F.min(when(is_alert, col("second")))).collect()
    )
    first_alert_by_hour = {
        hour: second for hour, second in batch_hours if second is not None
    }
    affected_hours = {
        hour + offset for hour in first_alert_by_hour for offset in (0, 1)
    }
    payment_hours = affected_hours | {hour for hour, _ in batch_hours}
    alerts = _scan_hours(
        watchlist.alerts, payment_hours | {hour - 1 for hour in payment_hours}
    )

    since_first_alert = col("second") >= min(first_alert_by_hour.values(), default=0)
    stored_payments = _scan_hours(watchlist.payments, affected_hours).filter(
        since_first_alert
    )
    candidates = _filter_candidate_payments(stored_payments, new_alerts).unionByName(
        new_payments.select(*_PAYMENT.names, "hour")
    )
    with cached(_filter_candidate_payments(candidates, alerts)) as payments:
        alert_keys = (
            _replicate_to_adjacent_hour(payments, -1).select(*_JOIN_KEYS).distinct()
        )
        matched = filter_payments_after_alert(
            payments, lookup_join(alerts, alert_keys, _JOIN_KEYS)
        )
        batch.store(watchlist.matches, matched)
    batch.store(watchlist.payments, new_payments)


def _scan_hours(table: Table, hours: Collection[int]) -> DataFrame:
    days = {hour * POST_ALERT_WINDOW_SECONDS // DAY for hour in hours}
    return table.scan().filter(unix_date("day").isin(*days) & col("hour").isin(*hours))


def _replicate_to_adjacent_hour(df: DataFrame, step: int) -> DataFrame:
    """Explode each row into two, one for ``hour`` and one for ``hour + step``."""
    return df.withColumn("hour", explode(array("hour", col("hour") + step)))


def _filter_candidate_payments(payments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return payments made at or after an alert for that user in the same or previous hour."""
    first_alert_time = F.min("calculated_at").alias("since")
    first_alerts = (
        _replicate_to_adjacent_hour(alerts, 1)
        .groupBy(*_JOIN_KEYS)
        .agg(first_alert_time)
    )
    return (
        lookup_join(payments, first_alerts, _JOIN_KEYS)
        .filter(col("event_time") >= col("since"))
        .select(*_PAYMENT.names, "hour")
    )
