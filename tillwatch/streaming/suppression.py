"""Alert suppression that emits one notice per burst of overlapping alerts.

Whether an alert is emitted depends on which earlier alerts were emitted. Windows and aggregations
cannot express this, so it is implemented as a custom stateful operator.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.clock import MICROS, MINUTE
from tillwatch.plans.risk.windows import WINDOW_MINUTES
from tillwatch.schemas import DOUBLE, LONG, STRING, record
from tillwatch.streaming.running import Run

SUPPRESSION_MICROS = WINDOW_MINUTES * MINUTE * MICROS

_ALERT = record(user_id=STRING, window_start=LONG, risk_score=DOUBLE)
_NOTICE = record(_ALERT, notice_number=LONG, suppressed_before=LONG)
_NOTICE_COLUMNS = pd.Index(_NOTICE.names)
_STATE = record(last_alert=LONG, last_notice=LONG, notices=LONG, suppressed=LONG)

# Number of rows a map task buffers and pre-aggregates at a time before the shuffle.
_COMBINE_ROWS = 1_000_000


def suppress_overlapping_alerts(alerts: DataFrame) -> DataFrame:
    """Emit a notice for each alert whose window does not overlap that of the user's last notice.

    Batches must arrive in ``window_start`` order, as the scoring job emits them. Rows at or before
    the user's last processed window are dropped as duplicates. Null windows are also dropped.
    """
    return (
        alerts.select(
            "user_id", unix_micros("window_start").alias("window_start"), "risk_score"
        )
        .where(col("window_start").isNotNull())
        .mapInArrow(_combine_duplicates, _ALERT)
        .groupBy("user_id")
        .applyInPandasWithState(
            _suppress_user_alerts,
            _NOTICE,
            _STATE,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("window_start", timestamp_micros("window_start"))
    )


def start_alert_suppression(alerts: DataFrame, path: str, run: Run) -> StreamingQuery:
    """Start a query that appends the output of :func:`suppress_overlapping_alerts` to ``path``."""
    return run.into_files(suppress_overlapping_alerts(alerts), path)


def _combine_duplicates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate map-side to reduce shuffle skew, keeping the max score per user and window."""

    def deduplicate(record_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(record_batches)
        grouped = table.group_by(["user_id", "window_start"], use_threads=False)
        return (
            grouped.aggregate([("risk_score", "max")])
            .rename_columns(_ALERT.names)
            .to_batches()
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _COMBINE_ROWS:
            yield from deduplicate(buffer)
            buffer = []
    if buffer:
        yield from deduplicate(buffer)


def _max_scores_by_window(
    chunks: Iterable[pd.DataFrame],
) -> tuple[list[int], list[float]]:
    """Return the distinct window starts in ascending order and the maximum score for each.

    Uses NumPy because most users have few rows, so pandas aggregation overhead would dominate.
    """
    window_starts = np.empty(0, np.int64)
    max_scores = np.empty(0)
    for chunk in chunks:
        window_starts = np.concatenate(
            [window_starts, chunk["window_start"].to_numpy()]
        )
        scores = np.concatenate([max_scores, chunk["risk_score"].to_numpy()])
        sort_indices = window_starts.argsort()
        window_starts, group_offsets = np.unique(
            window_starts[sort_indices], return_index=True
        )
        max_scores = np.fmax.reduceat(scores[sort_indices], group_offsets)
    return window_starts.tolist(), max_scores.tolist()


def _suppress_user_alerts(
    key: tuple[str], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one user's suppression state and yield their notices for the batch.

    Keeps one score in memory per minute of the batch, regardless of the user's row count.
    """
    last_alert, last_notice, notice_count, suppressed_count = state.getOption or (
        -math.inf,
        -math.inf,
        0,
        0,
    )
    notices = []
    for window_start, score in zip(*_max_scores_by_window(chunks), strict=True):
        if window_start <= last_alert:
            continue
        last_alert = window_start
        if window_start - last_notice >= SUPPRESSION_MICROS:
            notice_count += 1
            notices.append((*key, window_start, score, notice_count, suppressed_count))
            last_notice, suppressed_count = window_start, 0
        else:
            suppressed_count += 1
    state.update((last_alert, last_notice, notice_count, suppressed_count))
    if notices:
        # Use object dtype to skip per-user type inference; Spark converts many users' rows at once.
        yield pd.DataFrame(
            np.array(notices, dtype=object), columns=_NOTICE_COLUMNS, dtype=object
        )
