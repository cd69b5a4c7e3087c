"""Mix sources to target weights using systematic sampling (Madow, 1949).

Uses only built-in Spark functions. Prefix sums for large sources are computed in slices so that no
task has to hold an entire source. Targets are computed on a table with one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.frames import alias_columns, unwrap, wrap
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import total
from tillwatch.operators.ordered import sampled_slices, with_running_aggregates
from tillwatch.sources.workspace import materialize

# Sum expected copy counts in fixed point so the results do not depend on slice boundaries.
_FRACTION_BITS = 24


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default_weight``."""
    weight_map = map_from_arrays(lit([*weights]), lit([*map(float, weights.values())]))
    return coalesce(try_element_at(weight_map, "source"), lit(float(default_weight)))


def draw_mixture(
    documents: DataFrame,
    size: Column,
    weight: Column,
    *,
    budget: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled into the mixture.

    A total of ``budget`` times the corpus size is allocated to sources in proportion to ``weight``,
    an expression over ``source`` and ``source_size``. Each target is capped at ``max_epochs`` times
    the source size, and the excess is redistributed. Within a source, expected copy counts form a
    running sum from a seeded offset, and a document gets one copy per integer boundary that its
    increment crosses. Documents are sorted by size, so a source's sampled size differs from its
    target by less than the size of its largest document.

    Also adds ``size``, ``source_size``, ``target`` and ``taken`` (size times copies). Null sources
    form one group. Null sizes count as 0, and zero-size documents are never sampled. Size ties are
    broken by a seeded hash of the ID. Rows with null or duplicate IDs count as separate documents.
    """
    sized_df = wrap(
        documents,
        group=struct(col(source).alias("source")),
        size=coalesce(size, lit(0)).cast("long"),
        draw=xxhash64(lit(seed), doc_id),
    )
    metadata_df = materialize(sized_df.drop("row"), "sizes")
    targets_df = materialize(
        _compute_source_targets(metadata_df, weight, budget, max_epochs), "targets"
    )

    scale = 2**_FRACTION_BITS
    order_cols = ["size", "draw"]

    def with_expected_copies(df: DataFrame) -> DataFrame:
        rate = F.round(col("target") / col("source_size") * scale).cast("long")
        expected = when(col("size") > 0, rate).otherwise(0)
        return lookup_join(df, targets_df, ["group"]).withColumn("expected", expected)

    slices = sampled_slices(metadata_df, ["group"], order_cols)
    aggregates = {"so_far": total(col("expected"))}
    cumulative_df = with_running_aggregates(
        with_expected_copies(sized_df),
        ["group"],
        order_cols,
        slices,
        aggregates,
        with_expected_copies(metadata_df),
    )

    end = col("so_far") + pmod(xxhash64(lit(seed), "group"), lit(scale))
    start = end - col("expected")
    copies = shiftright(end, _FRACTION_BITS) - shiftright(start, _FRACTION_BITS)
    return unwrap(
        cumulative_df,
        "size",
        "source_size",
        "target",
        taken=copies * col("size"),
        copies=copies,
    )


def explode_copies(mixture_df: DataFrame) -> DataFrame:
    """Explode :func:`draw_mixture` output to one row per copy, with a zero-based ``copy`` index."""
    sampled_df = mixture_df.filter(col("copies") > 0)
    return sampled_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def _compute_source_targets(
    metadata_df: DataFrame, weight: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size by weighted water-filling with per-source caps.

    Sources reach their caps in order of cap / weight. For each source, assume all preceding sources
    are capped and divide the remaining budget by the remaining weight. The maximum of these levels
    is the final allocation per unit of weight.
    """
    sources_df = (
        metadata_df.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "group.source")
        .select(
            "*",
            *alias_columns(weight=weight, cap=float(max_epochs) * col("source_size")),
        )
    )
    cap_per_weight = try_divide("cap", "weight")
    asc_window = Window.orderBy(cap_per_weight.asc_nulls_last(), "source")
    preceding_window = asc_window.rowsBetween(Window.unboundedPreceding, -1)
    # Spark recomputes an unbounded-following frame for every row, so sum in reverse order instead.
    desc_window = Window.orderBy(cap_per_weight.desc_nulls_first(), desc("source"))
    remaining_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = budget * F.sum("source_size").over(full_window) - zeroifnull(
        F.sum("cap").over(preceding_window)
    )
    levels_df = sources_df.withColumn(
        "level", try_divide(remaining_budget, F.sum("weight").over(remaining_window))
    )
    uncapped_target = coalesce(F.max("level").over(full_window), lit(0.0)) * col(
        "weight"
    )
    return levels_df.select(
        "group", "source_size", least("cap", uncapped_target).alias("target")
    )
