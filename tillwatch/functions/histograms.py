"""Cumulative latency histograms and quantile estimation."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    get,
    lit,
    struct,
    transform,
    when,
)

# Upper bounds of the latency buckets in seconds, matching the defaults of metrics clients.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
    math.inf,
)


def bound_label(bound: float) -> str:
    """Format a bucket's upper bound as its ``le`` label."""
    return "+Inf" if math.isinf(bound) else str(bound)


def bucket(bound: Column, count: Column) -> Column:
    """Build a bucket struct from its upper bound and the observation count at or below it."""
    return struct(
        bound.cast("double").alias("bound"), count.cast("double").alias("reached")
    )


def bucket_quantile(buckets: Column, total: Column, quantile: float) -> Column:
    """Interpolate a quantile within the first bucket whose cumulative count reaches its rank.

    ``buckets`` must be an array of :func:`bucket` structs sorted by ascending bound, and ``total``
    must be positive. The first bucket starts at 0. A quantile in the unbounded bucket is reported
    as the last finite bound.
    """
    if not 0 < quantile <= 1:
        raise ValueError(f"quantile must be above 0 and at most 1, not {quantile!r}")
    rank = quantile * total
    position = array_position(transform(buckets, lambda x: x["reached"] >= rank), True)
    upper = get(buckets, (position - 1).cast("int"))
    lower = coalesce(get(buckets, (position - 2).cast("int")), bucket(lit(0), lit(0)))
    width = when(upper["bound"] == math.inf, 0.0).otherwise(
        upper["bound"] - lower["bound"]
    )
    count_in_bucket = upper["reached"] - lower["reached"]
    return lower["bound"] + width * (rank - lower["reached"]) / count_in_bucket
