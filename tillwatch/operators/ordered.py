"""Skew-tolerant running aggregates, lags and as-of joins.

A plain window sorts all rows of a key in one task. Here a hot key is range-partitioned into slices
that are sorted independently, and the aggregates of preceding slices are joined in from a table
with one row per slice. Slice boundaries affect only load balancing, never the result.

Keys must not be null; wrap nullable keys in a struct. With no keys, the ordering is global.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    from_json,
    lag,
    lit,
    struct,
    transform,
    try_element_at,
    unix_micros,
    when,
)

from tillwatch.operators.measures import Measure, max_measure, partial_aggregates

SAMPLES_PER_SLICE = 20
SLICES_PER_PARTITION = 4
MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class Slicing:
    """Assignment of rows to slices.

    ``number`` is non-decreasing in a key's sort order. ``is_split`` marks keys with multiple slices.
    """

    number: Column
    is_split: Column


def fixed_slices(slice_number: Column) -> Slicing:
    """Use caller-defined slices, such as days for rows that are unique per key and second."""
    return Slicing(slice_number, lit(True))


def sampled_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Slicing:
    """Split keys that are too large for one task into slices of roughly equal size.

    ``order_by`` must name non-null integer columns. Boundaries are computed eagerly from a bounded
    sample and embedded in the plan as literals, so slicing is deterministic across task retries.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        num_partitions * SLICES_PER_PARTITION * SAMPLES_PER_SLICE, MAX_SAMPLE_ROWS
    )
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys) or 0})"
    sort_key = [expr(key_hash), *(col(name).cast("long") for name in order_by)]
    sample = df.select(*sort_key).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    boundaries = [
        boundary
        for _, key_samples in groupby(
            sorted(map(tuple, sample.collect())), itemgetter(0)
        )
        for boundary in list(key_samples)[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]
    if not boundaries:
        return Slicing(lit(0), lit(False))
    split_keys = ", ".join(
        f"{value}L" for value in sorted({boundary[0] for boundary in boundaries})
    )
    is_split = expr(f"{key_hash} IN ({split_keys})")
    return Slicing(
        when(is_split, _search_boundaries(sort_key, boundaries)).otherwise(0), is_split
    )


def _search_boundaries(
    sort_key: list[Column], boundaries: list[tuple[int, ...]]
) -> Column:
    """Count the sorted ``boundaries`` at or before ``sort_key`` using binary search.

    The boundaries are a single literal and the search is a single loop, so the plan stays small
    however many boundaries a large cluster needs.
    """
    names = [f"part{index}" for index in range(len(sort_key))]
    fields_ddl = ", ".join(f"{name}: bigint" for name in names)
    boundaries_json = json.dumps(
        [dict(zip(names, boundary)) for boundary in boundaries]
    )
    boundary_array = from_json(lit(boundaries_json), f"array<struct<{fields_ddl}>>")
    strides = lit([2**bit for bit in reversed(range(len(boundaries).bit_length()))])

    def search(target: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            probe = acc + stride
            return when(
                try_element_at(boundary_array, probe) <= target, probe
            ).otherwise(acc)

        return aggregate(strides, lit(0), advance)

    # Wrap the sort key in an array so it is evaluated once instead of at every search step.
    key_struct = struct(*(column.alias(name) for column, name in zip(sort_key, names)))
    return transform(array(key_struct), search)[0]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slicing: Slicing,
    measures: Mapping[str, Measure],
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each measure, up to and including the current row.

    The input is scanned twice, once for the per-slice aggregates. If it is expensive to compute,
    pass ``projected_df`` for that scan: the same rows with only the columns referenced here.
    """
    running_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_aggs = [
        measure.combine(
            col("_carried")[name], measure.start.over(running_window)
        ).alias(name)
        for name, measure in measures.items()
    ]
    return _with_prior_slice_aggregates(
        df, keys, slicing, measures, projected_df
    ).select(*df.columns, *running_aggs)


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slicing: Slicing,
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with ``order_by`` and ``value_cols`` from the key's prior row."""
    current = struct(*order_by, *value_cols)
    previous = coalesce(
        lag(current).over(_slice_window(keys, order_by)), "_carried.last"
    )
    return _with_prior_slice_aggregates(
        df, keys, slicing, {"last": max_measure(current)}
    ).select(*df.columns, previous.alias("previous"))


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_slice").orderBy(*order_by)


def _with_prior_slice_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    slicing: Slicing,
    measures: Mapping[str, Measure],
    projected_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``_slice`` and a ``_carried`` struct of the measures over the key's preceding slices."""
    group_cols = [*keys, "_slice"]
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggs = [
        measure.merge(col(name)).over(prior_slices).alias(name)
        for name, measure in measures.items()
    ]
    prior_aggregates = (
        (df if projected_df is None else projected_df)
        .withColumn("_slice", slicing.number)
        .filter(slicing.is_split)
        .groupBy(*group_cols)
        .agg(*partial_aggregates(measures))
        .select(*group_cols, struct(*aggs).alias("_carried"))
    )
    return df.withColumn("_slice", slicing.number).join(
        prior_aggregates, group_cols, "left"
    )


def as_of_join(
    df: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    value_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` among the key's facts at or before each row's ``time_col``.

    To get the latest fact, make ``value_col`` a struct whose first field is the timestamp. Both
    sides are unioned into one ordered sequence, which avoids a range join. The integer column
    ``id_col`` lets rows with the same timestamp be distributed across tasks.
    """
    order_by = ["_instant", "_is_row", "_tie"]

    def with_sort_columns(
        side: DataFrame, is_row: int, tiebreaker: Column
    ) -> DataFrame:
        return side.withColumns(
            dict(zip(order_by, [unix_micros(time_col), lit(is_row), tiebreaker]))
        )

    def union_with_facts(fact_side: DataFrame) -> DataFrame:
        return with_sort_columns(df, 1, col(id_col)).unionByName(
            with_sort_columns(fact_side, 0, lit(0)), allowMissingColumns=True
        )

    slicing = sampled_slices(
        union_with_facts(facts.select(*keys, time_col)), keys, order_by
    )
    combined = union_with_facts(
        facts.groupBy(*keys, time_col).agg(F.max(value_col).alias("_fact"))
    )
    filled = with_running_aggregates(
        combined, keys, order_by, slicing, {value_col: max_measure(col("_fact"))}
    )
    return filled.filter(col("_is_row") == 1).select(*df.columns, value_col)
