"""Helpers for starting and awaiting streaming queries and writing micro-batches idempotently."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.session import unless_set
from tillwatch.sources.loads import Load
from tillwatch.sources.tables import Table

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Batch:
    """A micro-batch and its idempotency key, ``load``, which is stable across Spark retries."""

    rows: DataFrame
    load: Load
    compact_every: int | None = None

    def store(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table`` idempotently for this batch, and compact the table if due."""
        table.append(df, self.load)
        if (self.load.number + 1) % (self.compact_every or table.compact_every) == 0:
            table.compact()


@dataclass(frozen=True)
class Run:
    """Checkpoint, trigger and compaction settings for a streaming job.

    With ``until_caught_up``, the job processes the input available at startup and then stops.
    Otherwise it runs indefinitely, triggering a batch every ``interval``. Either mode can resume
    from the other's checkpoint. If set, ``compact_every`` is the number of batches between
    compactions and overrides each table's own setting.
    """

    checkpoint: str
    until_caught_up: bool = False
    interval: str = "0 seconds"
    compact_every: int | None = None

    def part(self, name: str) -> Self:
        """Return a copy with its own checkpoint subdirectory, for jobs with multiple queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def each_batch(
        self, stream: DataFrame, handler: Callable[[Batch], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` on each micro-batch of a stateless stream."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(Batch(batch_df, Load(query_id, batch_id), self.compact_every))

        return self._start(stream, stream.writeStream.foreachBatch(process_batch))

    def into_files(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends to a Parquet directory via Spark's exactly-once file sink."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", str(path))
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"availableNow": True}
            if self.until_caught_up
            else {"processingTime": self.interval}
        )
        # RocksDB spills to disk, whereas the default state store fills the heap. Catch-up runs
        # write full snapshots because their large changelogs would be slow to replay on restart.
        use_changelog = "false" if self.until_caught_up else "true"
        state_store_conf = {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": use_changelog,
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        }
        with unless_set(stream.sparkSession, state_store_conf):
            return writer.trigger(**trigger).start(
                checkpointLocation=str(self.checkpoint)
            )


@contextmanager
def stopping(*queries: StreamingQuery) -> Iterator[None]:
    """Stop any of the given queries that are still active when the context exits."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()


def await_queries(
    *queries: StreamingQuery, meanwhile: Callable[[], None] = lambda: None
) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    The ``meanwhile`` callback runs every few seconds, and once more after all queries finish.
    """
    active_queries = list(queries)
    with stopping(*queries):
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
            meanwhile()
