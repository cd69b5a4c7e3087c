"""A table of per-batch streaming query metrics for monitoring throughput and lag."""

from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillwatch.functions.clock import utc_day
from tillwatch.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, record
from tillwatch.sources.loads import Load
from tillwatch.sources.tables import Table

BATCH_PROGRESS = record(
    query_id=STRING,
    batch_id=LONG,
    started_at=TIMESTAMP,
    duration_ms=LONG,
    input_rows=LONG,
    rows_per_second=DOUBLE,
    backlog_rows=LONG,
    watermark=TIMESTAMP,
    watermark_lead_s=LONG,
    state_rows=LONG,
    state_bytes=LONG,
    rows_dropped_late=LONG,
)


class ProgressTable(Table):
    """One row per batch, including the watermark and state size at the end of the batch.

    ``rows_dropped_late`` counts payments that arrived after all their windows had closed.
    ``watermark_lead_s`` is the watermark minus the batch's latest arrival time. It is normally
    about -600, and turns positive when a producer's clock runs far enough ahead that on-time
    payments are dropped.
    """

    schema = record(BATCH_PROGRESS, day=DATE)
    order = ("query_id", "batch_id")

    def __init__(
        self, spark: SparkSession, table_dir: str, waiting_rows: int | None = None
    ) -> None:
        """Count the backlog down from ``waiting_rows``, or use the source's metrics if omitted.

        Kafka reports the lag of the partition that is furthest behind.
        """
        super().__init__(spark, table_dir)
        self._waiting_rows = waiting_rows
        self._notes: dict[int, dict[str, int | None]] = {}

    def partition_value(self) -> Column:
        return utc_day("started_at")

    def note(self, batch_id: int, **metrics: int | None) -> None:
        """Buffer job-supplied metrics until the batch is recorded. Timestamps are in microseconds."""
        self._notes[batch_id] = metrics

    def record(self, query: StreamingQuery) -> None:
        """Append progress for new batches. Call often, as Spark retains only the last 100."""
        last_recorded_id = self.last_applied(query.id)
        rows = [
            self._line(progress)
            for progress in query.recentProgress
            if progress.batchId > last_recorded_id and "addBatch" in progress.durationMs
        ]
        if rows:
            latest_id = rows[-1]["batch_id"]
            arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(BATCH_PROGRESS))
            self.append(
                self.spark.createDataFrame(arrow_table), Load(query.id, latest_id)
            )
            if (latest_id + 1) // self.compact_every > (
                last_recorded_id + 1
            ) // self.compact_every:
                self.compact()

    def _line(self, progress: StreamingQueryProgress) -> dict[str, object]:
        if self._waiting_rows is None:
            offset_lag = progress.sources[0].metrics.get("maxOffsetsBehindLatest")
            backlog = offset_lag and int(offset_lag)
        else:
            backlog = self._waiting_rows = self._waiting_rows - progress.numInputRows
        return {
            "query_id": str(progress.id),
            "batch_id": progress.batchId,
            "started_at": datetime.fromisoformat(progress.timestamp),
            "duration_ms": progress.batchDuration,
            "input_rows": progress.numInputRows,
            "rows_per_second": float(progress.processedRowsPerSecond),
            "backlog_rows": backlog,
            **self._notes.pop(progress.batchId, {}),
        }
