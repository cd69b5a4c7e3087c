"""Replay stored rows as a stream, for jobs whose result depends on arrival order."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit

from tillwatch.sources.files import Location
from tillwatch.sources.snapshot import stream_files
from tillwatch.sources.workspace import new_scratch_path


class Replay:
    """Deliver rows unchanged to the ``inbox`` directory, in order of their integer ``batch_id``.

    Batching depends only on the data, never on the file layout or the cluster.
    """

    def __init__(self, df: DataFrame, batch_id: Column) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        scratch_dir = Location(self._spark, new_scratch_path(self._spark, "replay"))
        self._waiting = scratch_dir / "waiting"
        self._inbox = scratch_dir / "inbox"
        partitioned_df = df.withColumn("part", batch_id).hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(str(self._waiting))
        self._inbox.make_folder()
        self.parts = sorted(
            int(name.removeprefix("part=")) for name in self._waiting.names()
        )

    @property
    def inbox(self) -> str:
        """The path of the stream's input directory."""
        return str(self._inbox)

    def stream(self) -> DataFrame:
        """Stream the rows as they arrive, one micro-batch per delivery."""
        return stream_files(self._spark, self.inbox, self._schema, whole_backlog=True)

    def deliver(self, batch_id: int) -> None:
        """Move one of the batches listed in ``parts`` into the input directory."""
        (self._waiting / f"part={batch_id}").move_to(
            self._inbox / f"delivery-{batch_id}"
        )

    def deliveries(self) -> Iterator[None]:
        """Deliver one batch per iteration, yielding at least once even if there are no rows."""
        if not self.parts:
            yield
        for batch_id in self.parts:
            yield self.deliver(batch_id)


def max_batch_size(df: DataFrame, batch_id: Column) -> int:
    """Return the row count of the largest batch when grouping by ``batch_id``."""
    return df.groupBy(batch_id).count().agg(F.max("count")).first()[0] or 0


def equal_width_bucket(
    df: DataFrame, arrival: Column, num_buckets: int, bucket_by: Column | None = None
) -> Column:
    """Split the range of the integer ``arrival`` into equal-width buckets and return each row's.

    If given, ``bucket_by`` (such as the event time) determines the bucket instead. Nulls go to the
    first bucket and other values are clamped to the range, so outliers do not widen the buckets.
    """
    if num_buckets < 1:
        raise ValueError("there must be at least one delivery")
    lower, upper = (
        bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
    )
    clamped = least(
        greatest(arrival if bucket_by is None else bucket_by, lit(lower)), lit(upper)
    )
    return call_function(
        "div", clamped - lower, lit((upper - lower) // num_buckets + 1)
    )
