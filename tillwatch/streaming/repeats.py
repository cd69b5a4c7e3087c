"""Exact stream deduplication without streaming state.

Duplicates share a timestamp, so each batch is compared only with stored rows in the days and time
ranges it covers. A duplicate is detected no matter how long after the original it arrives.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.clock import utc_day, truncate_to_second
from tillwatch.schemas import DATE, PAYMENT, record
from tillwatch.sources.tables import Table
from tillwatch.sources.workspace import cached
from tillwatch.streaming.running import Batch, Run


class DeduplicatedTable(Table):
    """A deduplicated table partitioned by day. ``order`` must start with an integer timestamp."""

    @contextmanager
    def unseen(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield the distinct rows of ``df`` not yet stored. Duplicates are combined map-side first."""
        self.recover()
        columns = self.schema.names[:-1]
        join_condition = [
            col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in columns
        ]
        with cached(df.select(columns).distinct()) as distinct_df:
            new_df = distinct_df.alias("new")
            if (existing_df := self._at_times_of(distinct_df)) is None:
                yield new_df
            else:
                # Semi-join first so Spark can broadcast a small batch and not shuffle stored rows.
                yield new_df.join(
                    existing_df.alias("old").join(new_df, join_condition, "left_semi"),
                    join_condition,
                    "left_anti",
                )

    def _at_times_of(self, df: DataFrame) -> DataFrame | None:
        time_col = self.order[0]
        day = self.partition_value().cast("string")
        existing_days = set(self.partitions())
        time_ranges = df.groupBy(day).agg(F.min(time_col), F.max(time_col)).collect()
        filters_by_day = {
            day: f"{time_col} BETWEEN {min_time}L AND {max_time}L"
            for day, min_time, max_time in time_ranges
            if day in existing_days
        }
        if not filters_by_day:
            return None
        return (
            self.scan()
            .filter(self.lies_in(filters_by_day))
            .filter(" OR ".join(filters_by_day.values()))
        )


class DistinctPayments(DeduplicatedTable):
    """Payment records with redeliveries removed."""

    schema = record(PAYMENT, event_date=DATE)
    order = ("timestamp_ms",)

    def partition_value(self) -> Column:
        return utc_day(truncate_to_second("timestamp_ms"))


def start_payment_dedup(
    payments: DataFrame, table: DistinctPayments, run_config: Run
) -> StreamingQuery:
    """Append each conformed record once. Records that differ in any field are kept as corrections."""

    def write_batch(batch: Batch) -> None:
        with table.unseen(batch.rows) as new_df:
            batch.store(table, new_df)

    return run_config.each_batch(payments.select(*PAYMENT.names), write_batch)
