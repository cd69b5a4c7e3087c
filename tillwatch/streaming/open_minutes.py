"""Scoring state: one row per user, device and minute that still belongs to an open window.

A sliding-window streaming aggregation would keep each payment in ten state rows. Instead, each
batch writes its per-minute aggregates once, as an immutable Parquet segment next to the checkpoint,
and windows are computed from them only when they close. Including the device in the key spreads a
high-volume user across tasks.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, greatest, least, lit

from tillwatch.functions.clock import MINUTE
from tillwatch.plans.risk.windows import (
    WINDOW_MINUTES,
    minute_measures,
    window_runs_from_minutes,
)
from tillwatch.sources.files import Location
from tillwatch.sources.loads import Load

# Watermark delay: a window closes once the latest event is this far past its end.
# Rows that arrive after that are ignored for that window.
DELAY_MINUTES = 10

_MIN_MINUTE = -(2**62)

# Marker files in the segment whose latest event closes windows, written before and after publishing.
_CLOSING, _CLOSED = "_CLOSING", "_CLOSED"


class _Segment(NamedTuple):
    newest_second: int
    rows: int
    load: Load

    def __str__(self) -> str:
        return f"{self.load}_{self.newest_second}_{self.rows}"

    @classmethod
    def parse(cls, name: str) -> Self:
        load, max_event_second, row_count = name.rsplit("_", 2)
        return cls(int(max_event_second), int(row_count), Load.parse(load))

    @property
    def first_open(self) -> int:
        """The start minute of the earliest window that this segment's events leave open."""
        return self.newest_second // MINUTE - DELAY_MINUTES - WINDOW_MINUTES + 1


class OpenWindowBuffer:
    """Manages the segments in ``state_dir``. Windows starting before ``first_open`` are closed."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self._spark = spark
        self._folder = Location(spark, state_dir)
        self._folder.make_folder()
        committed_segments = map(_Segment.parse, self._folder.folders_holding(_CLOSED))
        self.first_open = max(
            (s.first_open for s in committed_segments), default=_MIN_MINUTE
        )
        self._segments = [
            *filter(self._is_open, map(_Segment.parse, self._folder.names()))
        ]
        self._written: set[_Segment] = set()

    @property
    def watermark(self) -> int | None:
        """The event-time watermark in epoch seconds, or None before the first payment."""
        return (
            self._newest().newest_second - DELAY_MINUTES * MINUTE
            if self._segments
            else None
        )

    def rows(self) -> int:
        """Return the total row count of the active segments."""
        return sum(segment.rows for segment in self._segments)

    def size(self) -> int:
        """Return the total size of the active segments in bytes."""
        return sum(self._location(segment).size() for segment in self._segments)

    def add(self, payments: DataFrame, max_event_second: int, load: Load) -> None:
        """Buffer a batch's payments, dropping those with no open window. Idempotent per load."""
        if max_event_second // MINUTE < self.first_open or any(
            s.load == load for s in self._segments
        ):
            return
        minutes_df = minute_measures(payments).filter(col("minute") >= self.first_open)
        observation = Observation()
        with self._folder.draft() as temp_dir:
            observed_df = minutes_df.observe(observation, count("*").alias("rows"))
            observed_df.sortWithinPartitions("minute").write.parquet(str(temp_dir))
            segment = _Segment(max_event_second, observation.get["rows"], load)
            temp_dir.move_to(self._location(segment))
        self._segments.append(segment)
        self._written.add(segment)

    def was_closing(self) -> bool:
        """Return whether :meth:`close` was interrupted and must be rerun before the next batch."""
        return (
            bool(self._segments)
            and (self._location(self._newest()) / _CLOSING).exists()
        )

    def close(self, publish: Callable[[DataFrame, Load], None]) -> None:
        """Pass the window runs finalized by the watermark to ``publish`` and evict expired state.

        If interrupted, a retry calls ``publish`` with the same windows and the same load.
        """
        if (
            not self._segments
            or (latest := self._newest()).first_open <= self.first_open
        ):
            return
        (self._location(latest) / _CLOSING).touch()
        publish(self._runs(self.first_open, latest.first_open - 1), latest.load)
        (self._location(latest) / _CLOSED).touch()

        self.first_open = latest.first_open
        self._segments = [*filter(self._is_open, self._segments)]
        # Expired segments written by an earlier run are no longer read, but are not deleted.
        for segment in self._written.difference(self._segments):
            self._location(segment).discard()
            self._written.remove(segment)

    def _runs(self, first_start: int, last_start: int) -> DataFrame:
        paths = (str(self._location(segment)) for segment in self._segments)
        in_range = col("minute").between(first_start, last_start + WINDOW_MINUTES - 1)
        clamped_bounds = {
            "first_start": greatest("first_start", lit(first_start)),
            "last_start": least("last_start", lit(last_start)),
        }
        runs = window_runs_from_minutes(
            self._spark.read.parquet(*paths).filter(in_range)
        )
        return runs.withColumns(clamped_bounds).filter(
            col("first_start") <= col("last_start")
        )

    def _newest(self) -> _Segment:
        return max(self._segments, key=lambda s: (s.newest_second, -s.load.number))

    def _is_open(self, segment: _Segment) -> bool:
        return segment.newest_second // MINUTE >= self.first_open

    def _location(self, segment: _Segment) -> Location:
        return self._folder / str(segment)
