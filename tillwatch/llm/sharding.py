"""Sharding by proportional stratified interleaving: every shard has the mixture of the whole.

Only built-in functions are used. Both orders, the shuffled one within a source and the interleaved
one over all sources, are uniform by construction, so they are cut into even slices without sampling
and neither a source nor a shard passes through a single task. Only fingerprints are ordered; the
rows themselves are shuffled once, to meet their places.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
)

from tillwatch.llm.frames import (
    alias_columns,
    int_div,
    row_hash,
    shuffle_partitions,
    steps,
    unwrap,
    wrap,
)
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import total
from tillwatch.operators.ordered import (
    SLICES_PER_PARTITION,
    fixed_slices,
    with_running_aggregates,
)
from tillwatch.sources.workspace import materialize

# Two hashes of a whole row. With 128 bits, even a trillion different rows stay apart.
_FINGERPRINT_COLUMNS = ["high", "low"]
# The copies of one row that a task gives their ranks.
COPIES_PER_BLOCK = 1000


def interleave_shards(
    rows: DataFrame, shards: int, *, seed: int = 0, source: str = "source"
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, gapless from 0.

    Row r of a source's n, in seeded random order, stands at the fraction (r - 1/2) / n. All rows
    are sorted by that fraction and cut into ``shards`` runs whose lengths are at most one apart.
    Any stretch of a shard therefore holds the sources in proportion.

    The random order comes from the seed and all columns, so ids may be null or repeated, and equal
    texts under different ids are scattered. Wholly equal rows each get a place, next to each other
    in their source's order. Null sources form one source, and equal fractions are ordered by
    source. With fewer rows than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped = wrap(rows, group=struct(col(source).alias("source")))
    marked = wrapped.withColumns(
        {"high": row_hash(wrapped, seed), "low": row_hash(wrapped, ~seed)}
    )
    outline = materialize(
        marked.groupBy("group", *_FINGERPRINT_COLUMNS).agg(
            F.count("*").alias("copies")
        ),
        "fingerprints",
    )
    places = _places(outline, shards)
    repeated = materialize(
        outline.filter(col("copies") > 1).select(_FINGERPRINT_COLUMNS), "repeated"
    )

    content = marked.drop("group")
    # A hash table of the narrow places saves sorting the rows.
    own_places = places.filter(col("copies") == 1).hint("shuffle_hash")
    # Equal rows are reduced to one, on the map side first, and that one fills all their places.
    samples = lookup_join(
        content, repeated, _FINGERPRINT_COLUMNS, "left_semi"
    ).dropDuplicates(_FINGERPRINT_COLUMNS)
    placed = lookup_join(content, own_places, _FINGERPRINT_COLUMNS).unionByName(
        lookup_join(places.filter(col("copies") > 1), samples, _FINGERPRINT_COLUMNS)
    )
    return unwrap(placed, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset with a folder per shard, each file in the order of its slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _places(outline: DataFrame, shards: int) -> DataFrame:
    """A ``shard`` and a ``slot`` for each of the ``copies`` of every fingerprint."""
    n_rows = outline.agg(F.sum("copies")).first()[0] or 1
    position = col("so_far") - 1
    shard = int_div(position * shards, n_rows)
    first_position = int_div(shard * n_rows + shards - 1, shards)
    cut = alias_columns(shard=shard.cast("int"), slot=position - first_position)
    with steps(outline.sparkSession) as save:
        merged = _with_cumulative_weight(
            save(_with_shuffle_fraction(outline)), [], ["fraction", "group"], lit(1)
        )
        return materialize(
            merged.select(*_FINGERPRINT_COLUMNS, "copies", *cut), "places"
        )


def _with_shuffle_fraction(outline: DataFrame) -> DataFrame:
    """Every copy with the ``fraction`` of its source's shuffled order at which it stands."""
    sources = outline.groupBy("group").agg(F.sum("copies").alias("source_rows"))
    drawn = outline.withColumn("draw", shiftrightunsigned("high", 11) / 2.0**53)
    ranked = _with_cumulative_weight(
        drawn, ["group"], ["draw", *_FINGERPRINT_COLUMNS], col("copies")
    )

    last, first = col("so_far"), col("first_rank")
    blocks = sequence(last - col("copies") + 1, last, lit(COPIES_PER_BLOCK))
    ranks = sequence(first, least(first + COPIES_PER_BLOCK - 1, last))
    fraction = (col("rank") - 0.5) / col("source_rows")
    return (
        lookup_join(ranked, sources, ["group"])
        .withColumn("first_rank", explode(blocks))
        .repartition("high", "first_rank")
        .withColumn("rank", explode(ranks))
        .select("group", *_FINGERPRINT_COLUMNS, "copies", fraction.alias("fraction"))
    )


def _with_cumulative_weight(
    rows: DataFrame, keys: list[str], order: list[str], weight: Column
) -> DataFrame:
    """Add up ``weight`` by key as ``so_far``. The first of ``order`` is uniform from 0 to 1."""
    count = shuffle_partitions(rows) * SLICES_PER_PARTITION
    slices = fixed_slices(floor(col(order[0]) * count))
    return with_running_aggregates(rows, keys, order, slices, {"so_far": total(weight)})
