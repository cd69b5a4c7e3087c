"""Partitioned Parquet tables with exactly-once writes per load.

Spark may retry a batch after a failure, and Parquet directories are not transactional. Each load is
therefore written in full to a hidden staging directory, renamed into place, and then marked as
applied. The rename step is idempotent, and the next write completes an interrupted load. Until
then, readers get the rest of that load from staging, so they see either complete data or an error,
never a partial load.

A table supports one writer at a time and requires storage with atomic directory renames.
"""

import time
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tillwatch.sources.files import (
    Location,
    commit_pending_writes,
    require_no_pending_writes,
    write_dataset,
)
from tillwatch.sources.loads import Load

# Marks a partition that contains files from multiple loads. Removed when the partition is rewritten.
_FRAGMENTED_MARKER = "_FRAGMENTED"

# Loads from this source overwrite their partitions instead of appending to them.
_COMPACTION = "table-compaction"

# Subdirectory of a staged rewrite that records which load was merged into it.
_INCLUDED = "_included"

_MAX_WAIT_SECONDS = 1.0


class Table:
    """An append-only table.

    Subclasses define the ``schema``, whose last column is the partition column, the
    :meth:`partition_value` expression, and the sort ``order`` within each file. Streaming jobs
    compact the table every ``compact_every`` batches.
    """

    schema: ClassVar[StructType]
    order: ClassVar[tuple[str, ...]]
    compact_every: ClassVar[int] = 500

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        """Open the table in ``table_dir``, creating it if it does not exist."""
        self.spark, self.partition = spark, self.schema.names[-1]
        self._folder = Location(spark, table_dir)
        self._data = self._folder / "data"
        self._staged = self._data / "_staged"
        self._data.make_folder()

    @property
    def path(self) -> str:
        """The path of the Parquet dataset, for external readers."""
        return str(self._data)

    def partition_value(self) -> Column:
        """Return the expression that computes a row's partition value."""
        raise NotImplementedError

    def scan(self) -> DataFrame:
        """Return the rows as stored, retrying the file listing after a concurrent write."""
        reader = self.spark.read.schema(self.schema)
        while True:
            pending, last_compaction = self._stalled(), self.last_applied(_COMPACTION)
            staged_dfs = {
                load: reader.parquet(str(self._staged / str(load))) for load in pending
            }
            df = reader.parquet(self.path)
            if (self._pending(), self.last_applied(_COMPACTION)) == (
                pending,
                last_compaction,
            ):
                break
        for load, staged_df in staged_dfs.items():
            if load.source == _COMPACTION:
                df = df.filter(~self.lies_in(pending[load]))
            df = df.unionByName(staged_df)
        return df

    def partitions(self) -> list[str]:
        """Return the table's partition values as strings."""
        return sorted(
            set(_parse_partition_values(self._data.names())).union(
                *self._pending().values()
            )
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as strings."""
        values = df.select(self.partition_value().cast("string")).distinct().collect()
        return sorted(value for (value,) in values)

    def lies_in(self, partitions: Iterable[str]) -> Column:
        """Return a predicate that prunes a scan to the given partitions."""
        return col(self.partition).cast("string").isin(list(partitions))

    def read(self) -> DataFrame:
        """Return the contents of the table."""
        return self.scan()

    def last_applied(self, source: str) -> int:
        """Return the number of the last load applied from ``source``, or -1 if there is none."""
        return max(map(int, (self._data / f"_applied/{source}").names()), default=-1)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df`` and clear the record of applied loads."""
        write_dataset(
            self._writer(self._in_ranges(self._as_stored(df))), self._folder, "data"
        )

    def append(self, df: DataFrame, load: Load) -> bool:
        """Append ``df`` as new files. Return False if the load was already applied.

        The cost depends only on ``df``, not on the size of the table.
        """
        self.recover()
        if load.number <= self.last_applied(load.source):
            return False
        self._commit(self._gathered(self._as_stored(df)), load)
        return True

    def compact(self) -> None:
        """Rewrite partitions that contain files from multiple loads, preserving their contents."""
        self.recover()
        if fragmented := self._fragmented():
            self.rewrite(fragmented, self.scan().filter(self.lies_in(fragmented)))

    def rewrite(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        *,
        added: DataFrame | None = None,
        included: Load | None = None,
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, dropping any that end up empty.

        The same commit writes ``added`` as :meth:`append` would and marks the ``included`` load as
        applied. All rows in ``added`` must belong to new partitions.
        """
        self.recover()
        load = Load(_COMPACTION, self.last_applied(_COMPACTION) + 1)
        output_df = self._in_ranges(self._as_stored(df))
        if added is not None:
            output_df = output_df.unionByName(self._gathered(self._as_stored(added)))
        self._commit(output_df, load, partitions, included)

    def recover(self) -> None:
        """Complete any load that was fully staged but not fully published."""
        commit_pending_writes(self._folder)
        for load in self._pending():
            self._publish(load)

    def _pending(self) -> dict[Load, list[str]]:
        """Map each staged but unapplied load to its unpublished partitions."""
        require_no_pending_writes(self._folder)
        return {
            load: _parse_partition_values((self._staged / str(load)).names())
            for load in map(Load.parse, self._staged.names())
            if load.number > self.last_applied(load.source)
        }

    def _stalled(self) -> dict[Load, list[str]]:
        """Return the loads still pending after briefly waiting for an active writer to finish."""
        deadline = time.monotonic() + _MAX_WAIT_SECONDS
        while (pending := self._pending()) and time.monotonic() < deadline:
            time.sleep(_MAX_WAIT_SECONDS / 20)
        return pending

    def _commit(
        self,
        df: DataFrame,
        load: Load,
        partitions: Iterable[str] = (),
        included: Load | None = None,
    ) -> None:
        with self._staged.draft() as temp_dir:
            self._writer(df).parquet(str(temp_dir))
            for value in partitions:
                (temp_dir / f"{self.partition}={value}").make_folder()
            if included:
                (temp_dir / f"{_INCLUDED}/{included}").touch()
            temp_dir.move_to(self._staged / str(load))
        self._publish(load)
        (self._staged / str(load)).discard()

    def _publish(self, load: Load) -> None:
        staging_dir = self._staged / str(load)
        for partition in staging_dir.names():
            if load.source == _COMPACTION:
                self._folder.retire(f"data/{partition}")
            if load.source != _COMPACTION or (staging_dir / partition).names():
                _move_files(staging_dir / partition, self._data / partition)
        for included in map(Load.parse, (staging_dir / _INCLUDED).names()):
            if included.number > self.last_applied(included.source):
                self._note_applied(included)
        self._note_applied(load)

    def _note_applied(self, load: Load) -> None:
        """Mark ``load`` as applied by naming its source's single marker file after its number."""
        marker_dir = self._data / f"_applied/{load.source}"
        if markers := marker_dir.names():
            (marker_dir / markers[0]).move_to(marker_dir / str(load.number))
        else:
            (marker_dir / str(load.number)).touch()

    def _fragmented(self) -> list[str]:
        """Return the partitions that contain, or are about to contain, files from multiple loads."""
        marked = _parse_partition_values(self._data.folders_holding(_FRAGMENTED_MARKER))
        return sorted(set(marked).union(*self._pending().values()))

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, self.partition_value()).to(self.schema)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Distribute a load across write tasks. The default implementation does not shuffle."""
        return df

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition into balanced, non-overlapping files so that lookups read few of them."""
        return df.repartitionByRange(self.partition, *self.order)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sorted_df = df.sortWithinPartitions(self.partition, *self.order)
        return sorted_df.write.partitionBy(self.partition)


class KeyedTable(Table):
    """A table with one row per key, where each load is an upsert.

    Each load is reduced by key before it is written. Merge-on-read is therefore needed only for
    partitions with files from multiple loads, and only until :meth:`compact` rewrites them.
    """

    def fold(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to one row per key. Must also work on partially reduced results."""
        raise NotImplementedError

    def read(self) -> DataFrame:
        df = self.scan()
        if not (partitions := self._fragmented()):
            return df
        is_fragmented = self.lies_in(partitions)
        return df.filter(~is_fragmented).unionByName(
            self.fold(df.filter(is_fragmented))
        )

    def merge(self, df: DataFrame, load: Load, *, look_ahead: bool = False) -> None:
        """Upsert ``df`` into the stored files, leaving partitions without new data untouched.

        By default, rows are appended and then compacted if their partition already had data. With
        ``look_ahead``, the affected partitions are computed first and each row is written once.
        This takes extra passes over ``df``, so it works best on cached input, and it requires
        non-null partition values.
        """
        self.recover()
        if load.number > self.last_applied(load.source):
            affected_partitions = set(self.partitions_of(df) if look_ahead else ())
            if overlapping := sorted(
                affected_partitions.intersection(self.partitions())
            ):
                existing_df = self.scan().filter(self.lies_in(overlapping))
                added = None
                if affected_partitions.difference(overlapping):
                    is_overlapping = (
                        self.partition_value().cast("string").isin(overlapping)
                    )
                    df, added = df.filter(is_overlapping), df.filter(~is_overlapping)
                combined_df = existing_df.unionByName(df, allowMissingColumns=True)
                self.rewrite(overlapping, combined_df, added=added, included=load)
            else:
                self.append(df, load)
        self.compact()

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return self.fold(super()._as_stored(df)).select(*self.schema.names)


class UserTable(KeyedTable):
    """A table keyed by ``user_id`` and hashed into a few buckets, each with any number of files."""

    order = ("user_id",)
    buckets: ClassVar[int] = 4

    def partition_value(self) -> Column:
        return pmod(F.hash("user_id"), lit(self.buckets))

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by bucket so that tasks do not each write a small file to every bucket."""
        return df.hint("rebalance", self.partition)


def _parse_partition_values(dir_names: Iterable[str]) -> list[str]:
    return [name.partition("=")[2] for name in dir_names]


def _move_files(source_dir: Location, partition_dir: Location) -> None:
    if not partition_dir.exists():
        source_dir.move_to(partition_dir)
        return
    (partition_dir / _FRAGMENTED_MARKER).touch()
    for name in source_dir.names():
        (source_dir / name).move_to(partition_dir / name)
