"""Mergeable aggregates that support partial aggregation."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    theta_sketch_agg,
    theta_union,
    theta_union_agg,
    xxhash64,
)


@dataclass(frozen=True)
class Measure:
    """An aggregate that can be computed from partial results.

    ``start`` aggregates input rows, ``merge`` aggregates a column of partial results, and
    ``combine`` merges two partial results. A null partial result represents no rows.
    """

    start: Column
    merge: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(
        F.sum(value), F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def min_measure(value: Column) -> Measure:
    """Return a measure for the minimum of ``value``."""
    return Measure(F.min(value), F.min, least)


def max_measure(value: Column) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(F.max(value), F.max, greatest)


def distinct_sketch(value: Column, lg_nom_entries: int) -> Measure:
    """Return a measure for a theta sketch of ``value``.

    The sketch keeps the ``2**lg_nom_entries`` smallest hashes, regardless of row order. The value
    is hashed first because the sketch would otherwise skip empty strings.
    """
    return Measure(
        theta_sketch_agg(xxhash64(value), lg_nom_entries),
        lambda sketch: theta_union_agg(sketch, lg_nom_entries),
        lambda left, right: coalesce(
            theta_union(left, right, lg_nom_entries), left, right
        ),
    )


def partial_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return aliased expressions that aggregate input rows into partial results."""
    return [measure.start.alias(name) for name, measure in measures.items()]


def merge_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Return aliased expressions that merge the results of :func:`partial_aggregates`."""
    return [measure.merge(col(name)).alias(name) for name, measure in measures.items()]
