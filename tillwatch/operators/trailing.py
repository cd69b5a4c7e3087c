"""Exact sliding-window aggregates, including distinct counts, over integer time.

Time is measured in *ticks*, such as minutes or seconds, and a window is ``span`` ticks long.
Exploding each event into every window that contains it would multiply the shuffle size by the
span. A window changes only when a tick enters or leaves it, so each tick is needed just twice.

Task size is independent of key skew. Events are pre-aggregated to one row per tick with map-side
combining, and time is split into independent *buckets* (``_stretch``) of a few dozen spans.

Distinct counts are not additive across ticks, but their deltas are. A value is *gained* when an
occurrence enters a window that has no other, and *lost* when its last occurrence leaves.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
    zeroifnull,
)

from tillwatch.functions.clock import floor_div
from tillwatch.operators.measures import Measure, merge_aggregates, partial_aggregates

# Events in the last span of a bucket (about 1 in 24) are replicated to the next bucket.
SPANS_PER_BUCKET = 24


def aggregate_trailing_runs(
    events: DataFrame,
    keys: Sequence[str],
    tick: Column,
    span: int,
    measures: Mapping[str, Measure],
    distinct_col: str | None = None,
) -> DataFrame:
    """Aggregate each key's trailing ``span`` ticks at every tick, including ticks without events.

    The aggregates are constant over the *run* of ticks between two changes. Returns one row per
    non-empty run, with the keys, ``first_tick``, ``last_tick`` and the measures. If
    ``distinct_col`` is given, ``distinct_values`` counts its distinct non-null values.

    Spark rescans a sliding frame whenever it moves, so ``span`` should be only a few ticks.
    """
    is_entry = col("_enters")
    bucket_window = Window.partitionBy(*keys, "_stretch").orderBy("_at")
    trailing_window = bucket_window.rangeBetween(1 - span, 0)
    aggs = {
        name: measure.merge(when(is_entry, col(name))).over(trailing_window)
        for name, measure in measures.items()
    }
    if distinct_col:
        distinct_delta = when(is_entry, col("_gained")).otherwise(-col("_lost"))
        aggs["distinct_values"] = F.sum(distinct_delta).over(bucket_window)

    bucket_size = span * SPANS_PER_BUCKET
    bucket_start = col("_stretch") * bucket_size
    runs = _window_change_events(
        events, keys, tick, span, measures, distinct_col
    ).select(
        *keys,
        greatest("_at", bucket_start).alias("first_tick"),
        (least(lead("_at").over(bucket_window), bucket_start + bucket_size) - 1).alias(
            "last_tick"
        ),
        F.sum(when(is_entry, 1).otherwise(-1)).over(bucket_window).alias("_held"),
        *(agg.alias(name) for name, agg in aggs.items()),
    )
    is_valid_range = col("first_tick") <= col("last_tick")
    return runs.filter(is_valid_range & (col("_held") > 0)).drop("_held")


def aggregate_trailing_at_events(
    events: DataFrame,
    keys: Sequence[str],
    tick: Column,
    span: int,
    measures: Mapping[str, Measure],
    distinct_col: str,
) -> DataFrame:
    """Aggregate each key's trailing ``span`` ticks at every tick that has an event.

    Returns the keys, ``tick``, the measures and ``distinct_values``, the number of distinct
    non-null values in ``distinct_col``.

    The work per tick is constant, regardless of ``span``. Within a block of ``span`` ticks, the
    window contains the ticks that have entered so far and those that have yet to leave. Both are
    running aggregates, one computed forwards and the other backwards.
    """
    is_entry = col("_enters")
    change_tick = col("_at")
    block_window = Window.partitionBy(*keys, "_stretch", "_block")
    prefix_window = block_window.orderBy(change_tick)
    suffix_window = block_window.orderBy(change_tick.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def value_on_exit(name: str) -> Column:
        return when(~is_entry, col(name))

    exit_aggs = {
        f"_rest_{name}": measure.merge(value_on_exit(name)).over(suffix_window)
        for name, measure in measures.items()
    }
    exit_aggs["_to_lose"] = F.sum(value_on_exit("_lost")).over(suffix_window)
    exit_aggs["_to_keep"] = F.sum(value_on_exit("_handed_on")).over(full_window)
    aggs = [
        measure.combine(
            col(f"_rest_{name}"), measure.merge(col(name)).over(prefix_window)
        ).alias(name)
        for name, measure in measures.items()
    ]
    distinct_count = (
        zeroifnull("_to_lose")
        + zeroifnull("_to_keep")
        + F.sum("_gained").over(prefix_window)
    )
    return (
        _window_change_events(events, keys, tick, span, measures, distinct_col)
        .filter(col("_stretch") == _time_bucket(change_tick, span))
        .withColumn("_block", floor_div(change_tick, span))
        .withColumns(exit_aggs)
        .filter(is_entry)
        .select(
            *keys,
            change_tick.alias("tick"),
            *aggs,
            distinct_count.alias("distinct_values"),
        )
    )


def _time_bucket(tick: Column, span: int) -> Column:
    return floor_div(tick, span * SPANS_PER_BUCKET)


def _window_change_events(
    events: DataFrame,
    keys: Sequence[str],
    tick: Column,
    span: int,
    measures: Mapping[str, Measure],
    distinct_col: str | None,
) -> DataFrame:
    """Emit each tick's aggregates twice: when it enters the window and when it leaves.

    ``_enters`` flags the entry row, and ``_at`` is the tick at which the change takes effect.
    """
    group_cols = [*keys, "_stretch"]
    event_tick = col("_tick")
    buckets = sequence(
        _time_bucket(event_tick, span), _time_bucket(event_tick + span - 1, span)
    )
    bucketed = events.withColumn("_tick", tick).withColumn("_stretch", explode(buckets))
    if distinct_col:
        ticks = _ticks_with_distinct_deltas(
            bucketed, group_cols, span, measures, distinct_col
        )
    else:
        ticks = bucketed.groupBy(*group_cols, event_tick).agg(
            *partial_aggregates(measures)
        )
    return (
        ticks.repartition(*group_cols)
        .withColumn("_enters", explode(lit([True, False])))
        .withColumn("_at", event_tick + when(col("_enters"), 0).otherwise(span))
    )


def _ticks_with_distinct_deltas(
    bucketed: DataFrame,
    group_cols: list[str],
    span: int,
    measures: Mapping[str, Measure],
    distinct_col: str,
) -> DataFrame:
    """Aggregate per tick, counting distinct values ``_gained`` on entry and ``_lost`` on exit.

    ``_handed_on`` counts values whose next occurrence is in the next block and less than ``span``
    ticks later, so they stay in the window.
    """
    tick = col("_tick")
    prev_tick = col("_last")
    next_tick = col("_next")
    value_window = Window.partitionBy(*group_cols, distinct_col).orderBy(tick)

    def is_within_span(gap: Column) -> Column:
        return coalesce(gap < span, lit(False))

    def count_values_if(condition: Column) -> Column:
        return count_if(col(distinct_col).isNotNull() & condition)

    crosses_block = floor_div(next_tick, span) > floor_div(tick, span)
    return (
        bucketed.groupBy(*group_cols, distinct_col, tick)
        .agg(*partial_aggregates(measures))
        .withColumns(
            {
                "_last": lag(tick).over(value_window),
                "_next": lead(tick).over(value_window),
            }
        )
        .groupBy(*group_cols, tick)
        .agg(
            *merge_aggregates(measures),
            count_values_if(~is_within_span(tick - prev_tick)).alias("_gained"),
            count_values_if(~is_within_span(next_tick - tick)).alias("_lost"),
            count_values_if(is_within_span(next_tick - tick) & crosses_block).alias(
                "_handed_on"
            ),
        )
    )
