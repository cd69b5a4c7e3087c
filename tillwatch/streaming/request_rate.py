"""Streaming API request rate metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import utc_day
from tillwatch.plans.monitoring.api import (
    filter_completed_requests,
    window_counts,
    with_rate,
)
from tillwatch.schemas import DATE, INT, LONG, STRING, TIMESTAMP, record
from tillwatch.sources.tables import KeyedTable
from tillwatch.sources.workspace import cached
from tillwatch.streaming.repeats import DeduplicatedTable
from tillwatch.streaming.running import Batch, Run


class RequestWindows(KeyedTable):
    """Request counts by one-minute sliding window, path and status. Loads increment the counts."""

    schema = record(
        window_end=TIMESTAMP, path=STRING, status_code=INT, requests=LONG, day=DATE
    )
    order = ("window_end", "path", "status_code")

    def partition_value(self) -> Column:
        return utc_day("window_end")

    def fold(self, df: DataFrame) -> DataFrame:
        return df.groupBy("day", *self.order).agg(F.sum("requests").alias("requests"))

    def rates(self) -> DataFrame:
        """Return each window with its rate in requests per second."""
        return with_rate(self.read().drop("day"))


class CountedRequests(DeduplicatedTable):
    """Requests that have already been counted, with timestamps in microseconds."""

    schema = record(
        requested_us=LONG, request_id=LONG, path=STRING, status_code=INT, day=DATE
    )
    order = ("requested_us",)

    def partition_value(self) -> Column:
        return utc_day(timestamp_micros("requested_us"))


def start_request_rate(
    request_log: DataFrame,
    table: RequestWindows,
    dedup_table: CountedRequests,
    run_config: Run,
) -> StreamingQuery:
    """Count each request exactly once. Windows never close, so late requests still update them.

    Counts are written before ``dedup_table``, so on a retry either the batch's counts are already
    stored or its requests are not yet marked as counted.
    """

    def write_batch(batch: Batch) -> None:
        with dedup_table.unseen(batch.rows) as unseen_df, cached(unseen_df) as new_df:
            requests = new_df.withColumn(
                "requested_at", timestamp_micros("requested_us")
            )
            batch.store(table, window_counts(requests))
            batch.store(dedup_table, new_df)

    requests = filter_completed_requests(request_log).withColumn(
        "requested_us", unix_micros("requested_at")
    )
    return run_config.each_batch(
        requests.select(dedup_table.schema.names[:-1]), write_batch
    )
