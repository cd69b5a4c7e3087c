"""Partitioned message logs, backed by a Kafka topic or a directory of Parquet files.

Both backends are read as :data:`tillwatch.schemas.MESSAGE`, so every job runs on either.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import DataType

from tillwatch.schemas import MESSAGE, record
from tillwatch.sources.files import Location, write_dataset
from tillwatch.sources.loads import Load
from tillwatch.sources.snapshot import stream_files
from tillwatch.sources.workspace import cached

PAYMENT_LOG_PARTITIONS = 12
ALERT_LOG_PARTITIONS = 3

KAFKA_BATCH_MESSAGES_PER_CORE = 1_000_000

# monotonically_increasing_id() stores the row index within a task in its lower 33 bits.
_IDS_PER_TASK = 2**33


class MessageLog(Protocol):
    """Interface for producing to and consuming from a message log."""

    def stream(self, checkpoint: str, *, whole_backlog: bool = False) -> DataFrame:
        """Stream messages for the consumer that tracks its progress in ``checkpoint``.

        A backlog is read in bounded micro-batches. With ``whole_backlog`` it is read as a single
        batch, so none of its messages is treated as late.
        """

    def append(
        self, messages: DataFrame, load: Load, sequence: str | None = None
    ) -> bool:
        """Append ``msg_key`` and ``msg_value``, partitioned by key.

        Extra columns are written as headers. If ``sequence`` names a unique integer column among
        them, each key's messages are stored in that order. Return False if the load is skipped as
        a duplicate.
        """


@dataclass(frozen=True)
class FolderLog:
    """A directory-backed log. Each load is committed atomically and idempotently as one segment.

    Offsets increase within a partition but are not contiguous: gapless numbering would send each
    partition, hot keys included, through a single task. With ``from_latest``, a new consumer skips
    existing messages.
    """

    spark: SparkSession
    path: str
    partitions: int = PAYMENT_LOG_PARTITIONS
    from_latest: bool = False

    def read(self, **headers: DataType) -> DataFrame:
        """Read all existing messages, including the requested header columns."""
        reader = self.spark.read.schema(record(MESSAGE, **headers))
        return reader.parquet(str(self._folder()), recursiveFileLookup=True)

    def stream(self, checkpoint: str, *, whole_backlog: bool = False) -> DataFrame:
        """Stream messages as they arrive."""
        log_dir = str(self._folder())
        messages = stream_files(
            self.spark, log_dir, MESSAGE, whole_backlog=whole_backlog
        )
        if not self.from_latest:
            return messages
        last_skipped_offset = col("skipped_until")
        return (
            messages.join(self._starting_offsets(checkpoint), "log_partition", "left")
            .filter(
                last_skipped_offset.isNull() | (col("log_offset") > last_skipped_offset)
            )
            .select(*MESSAGE.names)
        )

    def append(
        self, messages: DataFrame, load: Load, sequence: str | None = None
    ) -> bool:
        """Write ``segment-<next offset>-<load>``, unless this load already has a segment."""
        root = self._folder()
        segments = [
            name.split("-", 2) for name in root.names() if name.startswith("segment-")
        ]
        if any(load_id == str(load) for *_, load_id in segments):
            return False
        start_offset = max(
            (int(end_offset) for _, end_offset, _ in segments), default=0
        )
        partition = coalesce(crc32("msg_key"), lit(0)) % self.partitions
        partitioned_df = messages.withColumns(
            {"log_partition": partition, "partition": partition}
        )
        observation = Observation()
        with _with_offsets(
            partitioned_df, start_offset, sequence
        ) as segment_df, root.draft() as temp_dir:
            (
                segment_df.withColumn("log_time", current_timestamp())
                .observe(observation, F.max("log_offset").alias("last"))
                .sortWithinPartitions("partition", "log_offset")
                .write.partitionBy("partition")
                .parquet(str(temp_dir))
            )
            if temp_dir.names():
                temp_dir.move_to(
                    root / f"segment-{observation.get['last'] + 1:019d}-{load}"
                )
        return True

    def _folder(self) -> Location:
        root = Location(self.spark, self.path)
        root.make_folder()
        return root

    def _starting_offsets(self, checkpoint: str) -> DataFrame:
        """Return each partition's latest offset as checkpointed on the consumer's first start."""
        checkpoint_dir = Location(self.spark, checkpoint)
        name = "starting_offsets"
        offsets_df = (
            self.read()
            .groupBy("log_partition")
            .agg(F.max("log_offset").alias("skipped_until"))
        )
        if not (checkpoint_dir / name).exists():
            write_dataset(offsets_df.write, checkpoint_dir, name)
        return self.spark.read.schema(offsets_df.schema).parquet(
            str(checkpoint_dir / name)
        )


@contextmanager
def _with_offsets(
    messages: DataFrame, first: int, sequence: str | None
) -> Iterator[DataFrame]:
    """Assign ``log_offset`` starting at ``first``, from ``sequence`` or else by numbering the rows.

    Rows are rebalanced before numbering, so a small load produces few files. Rebalancing on key and
    value distributes a large load across tasks even if it has few partitions or keys.
    """
    if sequence:
        relative_offset = (
            col(sequence).cast("long") - messages.select(F.min(sequence)).scalar()
        )
        yield messages.withColumn("log_offset", first + relative_offset)
        return
    partition_id = spark_partition_id()
    with cached(messages.hint("rebalance", "msg_key", "msg_value")) as rebalanced_df:
        counts = dict(
            rebalanced_df.select(partition_id.alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
        preceding_counts = (
            counts.get(index, 0) for index in range(max(counts, default=0))
        )
        base_offsets = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_counts, initial=first)
        )
        relative_offset = monotonically_increasing_id() % _IDS_PER_TASK
        yield rebalanced_df.withColumn(
            "log_offset", expr(f"array({base_offsets})")[partition_id] + relative_offset
        )


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    Spark's Kafka sink is at-least-once, so a retried load may produce duplicates. Consumers can
    deduplicate on the message value and ``load`` header. ``options`` are passed through to the
    connector, for example ``maxOffsetsPerTrigger`` or security settings.
    """

    spark: SparkSession
    servers: str
    topic: str
    from_latest: bool = False
    options: Mapping[str, str] = field(default_factory=dict)

    def consumer_options(self, *, whole_backlog: bool = False) -> dict[str, str]:
        """Return the Kafka source options. Starting offsets apply only on the first start."""
        starting_offsets = "latest" if self.from_latest else "earliest"
        options = {"subscribe": self.topic, "startingOffsets": starting_offsets}
        if not whole_backlog:
            cores = self.spark.sparkContext.defaultParallelism
            options["maxOffsetsPerTrigger"] = str(KAFKA_BATCH_MESSAGES_PER_CORE * cores)
        return options | self._connection()

    def stream(self, checkpoint: str, *, whole_backlog: bool = False) -> DataFrame:
        """Stream messages as they arrive. The connector checkpoints its own offsets."""
        options = self.consumer_options(whole_backlog=whole_backlog)
        return from_kafka(self.spark.readStream.load(format="kafka", **options))

    def append(
        self, messages: DataFrame, load: Load, sequence: str | None = None
    ) -> bool:
        """Produce the messages to the topic.

        Brokers order by arrival, so with ``sequence`` each key is written by a single task.
        """
        if sequence:
            messages = messages.repartition("msg_key").sortWithinPartitions(sequence)
        writer = to_kafka(messages, load).write
        writer.save(
            format="kafka", mode="append", topic=self.topic, **self._connection()
        )
        return True

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema."""
    return records.select(
        col("timestamp").alias("log_time"),
        col("partition").cast("long").alias("log_partition"),
        col("offset").alias("log_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame, load: Load) -> DataFrame:
    """Convert messages to Kafka sink rows, with extra columns and the load ID as text headers."""
    messages = messages.withColumn("load", lit(str(load)))
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.drop(*MESSAGE.names).columns
    ]
    return messages.select(
        col("msg_key").alias("key"),
        col("msg_value").alias("value"),
        array(*headers)
        .cast("array<struct<key: string, value: binary>>")
        .alias("headers"),
    )


def open_log(
    spark: SparkSession, address: str, num_partitions: int, from_latest: bool = False
) -> MessageLog:
    """Open a log at ``kafka://host:port[,host:port]/topic[?option=value]`` or a directory path."""
    if not address.startswith("kafka://"):
        return FolderLog(spark, address, num_partitions, from_latest)
    _, servers, path, query, _ = urlsplit(address)
    if not servers or not path.strip("/"):
        raise ValueError(f"expected kafka://host:port/topic, not {address!r}")
    return KafkaLog(
        spark, servers, path.strip("/"), from_latest, dict(parse_qsl(query))
    )
