"""Impossible travel detection. A hop is a pair of consecutive payments by the same user."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions import risk
from tillwatch.functions.clock import utc_day, truncate_to_second
from tillwatch.operators.ordered import sampled_slices, with_previous_row
from tillwatch.operators.ranking import keep_latest
from tillwatch.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP, record
from tillwatch.sources.tables import Table, UserTable
from tillwatch.sources.workspace import cached
from tillwatch.streaming.running import Batch, Run

_ORDER_COLUMNS = ("timestamp_ms", "insert_seq")
POSITION = record(
    user_id=STRING,
    timestamp_ms=LONG,
    insert_seq=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
)


class LastPositions(UserTable):
    """Each user's latest payment location and time. Compacted often since every batch reads it."""

    schema = record(POSITION, bucket=INT)
    buckets = 32
    compact_every = 25

    def fold(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, ["user_id"], _ORDER_COLUMNS)


class HopTable(Table):
    """Stores the output of :func:`detect_impossible_hops`."""

    schema = record(
        insert_seq=LONG,
        previous_seq=LONG,
        user_id=STRING,
        event_time=TIMESTAMP,
        distance_km=DOUBLE,
        elapsed_s=LONG,
        velocity_kmh=DOUBLE,
        event_date=DATE,
    )
    order = ("user_id", "event_time")

    def partition_value(self) -> Column:
        return utc_day("event_time")


def detect_impossible_hops(positions: DataFrame) -> DataFrame:
    """Return payments that imply an impossible travel speed from the user's previous payment."""
    slicing = sampled_slices(positions, ["user_id"], _ORDER_COLUMNS)
    hops = with_previous_row(
        positions, ["user_id"], _ORDER_COLUMNS, slicing, ["latitude", "longitude"]
    )
    event_time = truncate_to_second("timestamp_ms")
    previous_time = truncate_to_second("previous.timestamp_ms")
    distance_km = risk.distance_km(
        col("latitude") - col("previous.latitude"),
        col("longitude") - col("previous.longitude"),
    )
    return (
        hops.select(
            "insert_seq",
            col("previous.insert_seq").alias("previous_seq"),
            "user_id",
            event_time.alias("event_time"),
            distance_km.alias("distance_km"),
            (unix_seconds(event_time) - unix_seconds(previous_time)).alias("elapsed_s"),
            *positions.drop(*POSITION.names).columns,
        )
        .withColumn(
            "velocity_kmh", risk.speed_kmh(col("distance_km"), col("elapsed_s"))
        )
        .filter(col("velocity_kmh") >= risk.IMPOSSIBLE_KMH)
    )


def start_impossible_travel_detection(
    payments: DataFrame, hops: HopTable, positions: LastPositions, run: Run
) -> StreamingQuery:
    """Start a query that appends each impossible hop to ``hops`` exactly once.

    Batches must arrive in ``timestamp_ms`` order. The latest positions are stored in a table
    because keyed state would route all of a high-volume user's payments through one task. Hops are
    written before positions, so on retry either the hops are already committed or the positions
    are still unchanged.
    """

    def process_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df, cached(
            keep_latest(batch_df, ["user_id"], _ORDER_COLUMNS)
        ) as updates:
            stored = positions.scan().filter(
                positions.lies_in(positions.partitions_of(updates))
            )
            with cached(
                positions.fold(stored.join(updates, "user_id", "left_semi"))
            ) as previous:
                combined = batch_df.unionByName(previous, allowMissingColumns=True)
                is_new = col(positions.partition).isNull()
                batch.store(hops, detect_impossible_hops(combined).filter(is_new))
            batch.store(positions, updates)

    return run.each_batch(payments.select(*POSITION.names), process_batch)
