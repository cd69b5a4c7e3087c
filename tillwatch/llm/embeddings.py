"""Near-duplicate vector detection using sorted random-hyperplane LSH (Charikar, STOC 2002).

Each pass hashes vectors by the signs of their random projections, sorts them by hash code, and
compares each with a bounded window of its successors by exact cosine similarity. Verified pairs
from all passes are merged into connected components. Identical vectors are processed once, as a
single weighted point. The sorted rows are split into blocks by rank, so neither a large label nor
a dense cluster of near duplicates causes task skew, and the result is independent of partitioning.

The number of passes a label needs depends on its vector distribution: if the vectors share a
direction, non-matching candidates fill the windows. Recall is therefore estimated with probes,
synthetic vectors placed at the similarity threshold from real ones and sorted alongside them. A
label gets additional passes until enough of its probes have found a match in their window.

A window cannot cover all edges of a large cluster, so the edges within each component are counted
exactly afterwards, without materializing them.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    exists,
    explode,
    floor,
    forall,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.clusters import EDGE_SCHEMA, cluster_edges, spanning_stars
from tillwatch.llm.frames import alias_columns, steps, unwrap, wrap
from tillwatch.llm.postings import to_list_array
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.measures import total
from tillwatch.operators.ordered import sampled_slices, with_running_aggregates
from tillwatch.sources.workspace import Materializer, materialize

CODE_BITS = 62
# Number of rows a task compares at a time.
BLOCK_ROWS = 2048
# Each pass shuffles the vectors once, so passes run in small batches to limit disk usage.
PASSES_PER_BATCH = 3
# Expected number of missed probes at the target recall; determines the sample size per label.
MISSED_PROBES = 40

# Vectors are only compared if they match on these keys.
_GROUP_KEYS = ["label", "dimension"]


@dataclass(frozen=True)
class CosineSearch:
    """Settings for matching vectors with a cosine similarity of at least ``threshold``.

    Each pass compares a vector with the next ``window`` vectors in sort order. Passes are added
    for each label until the measured recall for pairs at the threshold reaches ``recall``. More
    similar pairs are found with higher probability.
    """

    threshold: float = 0.93
    window: int = 256
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.window <= BLOCK_ROWS
        ):
            raise ValueError(
                f"threshold and recall lie in (0, 1), window in 1 to {BLOCK_ROWS}"
            )

    def passes(self, vectors: int) -> int:
        """Return the initial number of passes, sufficient for uniformly distributed vectors.

        A pair shares a window if its common hash prefix is longer than that of a whole window.
        """
        bit_match_prob = 1 - math.acos(self.threshold) / math.pi
        recall_per_pass = bit_match_prob ** (
            math.log2(max(vectors / self.window, 1)) + 1
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-recall_per_pass))

    def further_passes(self, completed: int, miss_rate: float) -> int:
        """Return how many passes to add before remeasuring recall, given the miss rate so far."""
        factor = (
            math.log1p(-self.recall) / math.log(miss_rate)
            if miss_rate < 1
            else math.inf
        )
        return PASSES_PER_BATCH * math.ceil(
            completed * min(factor - 1, 2) / PASSES_PER_BATCH + 1e-9
        )


def cluster_embeddings(
    df: DataFrame,
    search: CosineSearch = CosineSearch(),
    *,
    vector: str = "embedding",
    label: str = "label",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of matching vectors, ``component_id`` is the smallest ID in the
    connected component, and ``kept`` is true for rows with that ID.

    Only vectors with the same label and dimension are compared, in double precision. A row matches
    nothing if its label is null or its vector is null, empty, zero or has a null or non-finite
    element. Identical vectors with different IDs match. Rows with the same ID, label and vector
    count as one vector and get the same result. A null ID is never used as ``component_id`` if the
    component has a non-null ID.
    """
    vector_col = col(vector)
    is_valid = (
        col(label).isNotNull()
        & forall(vector_col, lambda x: F.abs(x) < float("inf"))
        & exists(vector_col, lambda x: x != 0)
    )
    # xxhash64 skips nulls; the validity flag stops a vector with nulls matching a shorter one.
    key_cols = {
        "node": xxhash64(is_valid.eqNullSafe(True), label, vector),
        "id": col(vec_id),
    }
    valid_df = df.filter(is_valid).select(
        *alias_columns(**key_cols, label=xxhash64(label), vector=vector_col)
    )
    weight_aggs = alias_columns(id=F.min("id"), weight=countDistinct(struct("id")))
    component_id = coalesce("component_id", "id")
    with steps(df.sparkSession) as save:
        points_df = save(valid_df.drop("id").dropDuplicates(["node"]))
        weights_df = save(valid_df.groupBy("node").agg(*weight_aggs))
        components_df = cluster_edges(_find_window_edges(points_df, search, save))
        members_df = points_df.join(components_df, "node").join(weights_df, "node")
        n_links = col("weight") - 1 + zeroifnull("links")
        node_stats_df = weights_df.join(
            _compute_components_and_degrees(members_df, search.threshold, save),
            "node",
            "left",
        )
        output_cols = alias_columns(component_id=component_id, n_links=n_links)
        clusters_df = materialize(
            node_stats_df.select("node", *output_cols), "vector-clusters"
        )
    return unwrap(
        lookup_join(wrap(df, **key_cols), clusters_df, ["node"], "left"),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def _find_window_edges(
    points_df: DataFrame, search: CosineSearch, save: Materializer
) -> DataFrame:
    """Return edges that connect all pairs verified in any pass."""
    points_df = points_df.withColumns(
        {"dimension": F.size("vector"), "is_probe": lit(False)}
    )
    sizes_df = save(points_df.groupBy(*_GROUP_KEYS).count())
    passes = range(search.passes(sizes_df.agg(F.max("count")).first()[0] or 0))
    probes_df = save(_sample_probes(points_df, sizes_df, search))
    probe_counts_df = probes_df.groupBy(*_GROUP_KEYS).agg(count("*").alias("planted"))
    edge_dfs = []
    while True:
        matches_df = _run_passes(points_df.unionByName(probes_df), passes, search, save)
        edge_dfs.append(matches_df.filter(col("neighbour").isNotNull()))
        probes_df = save(
            probes_df.join(
                matches_df.filter(col("neighbour").isNull()), "node", "left_anti"
            )
        )
        low_recall_df = (
            probes_df.groupBy(*_GROUP_KEYS)
            .count()
            .join(probe_counts_df, _GROUP_KEYS)
            .withColumn("missed", col("count") / col("planted"))
            .filter(col("missed") > 1 - search.recall)
        )
        if (miss_rate := low_recall_df.agg(F.max("missed")).first()[0]) is None:
            return reduce(DataFrame.unionByName, edge_dfs)
        points_df = save(
            lookup_join(points_df, low_recall_df, _GROUP_KEYS, "left_semi")
        )
        probes_df = save(
            lookup_join(probes_df, low_recall_df, _GROUP_KEYS, "left_semi")
        )
        passes = range(
            passes.stop, passes.stop + search.further_passes(passes.stop, miss_rate)
        )


def _sample_probes(
    points_df: DataFrame, sizes_df: DataFrame, search: CosineSearch
) -> DataFrame:
    """Uniformly sample points as probes from each label too large for a single window."""
    sample_size = math.ceil(MISSED_PROBES / (1 - search.recall))
    return (
        lookup_join(
            points_df, sizes_df.filter(col("count") > search.window + 1), _GROUP_KEYS
        )
        .withColumns(
            {"node": xxhash64("node", lit(search.seed)), "is_probe": lit(True)}
        )
        .filter(pmod("node", "count") < sample_size)
        .drop("count")
    )


def _run_passes(
    points_df: DataFrame, passes: range, search: CosineSearch, save: Materializer
) -> DataFrame:
    """Return the edges verified in these passes, plus matched probes with a null ``neighbour``."""

    @arrow_udf("array<long>")
    def hash_vectors(
        vectors: pa.Array, nodes: pa.Array, is_probe: pa.Array
    ) -> pa.Array:
        table = pa.table({"vector": vectors, "node": nodes, "is_probe": is_probe})
        return _hash_codes(table, passes, search)

    partition_cols = ["pass", "dimension"]
    order_cols = ["label", "code", "node"]
    exploded_codes = posexplode(hash_vectors("vector", "node", "is_probe")).alias(
        "pass", "code"
    )
    codes_df = save(points_df.select("node", *_GROUP_KEYS, "is_probe", exploded_codes))
    slices = sampled_slices(codes_df, partition_cols, order_cols)
    # A probe shares the rank of the preceding point, so it does not count toward the window size.
    rank = total((~col("is_probe")).cast("int"))
    ranked_df = save(
        with_running_aggregates(
            codes_df, partition_cols, order_cols, slices, {"rank": rank}
        )
        .groupBy("node")
        .agg(sort_array(collect_list(struct("pass", "rank"))).alias("places"))
        .join(points_df, "node")
    )

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        is_probe = pc.field("is_probe")
        points = block.filter(~is_probe)
        probes = block.filter(is_probe)
        batches = [
            _find_block_edges(points, search),
            _find_matched_probes(probes, points, search),
        ]
        return pa.Table.from_batches(batches)

    def run_batch(first_pass: int) -> DataFrame:
        # Replicate a block's first rows into the previous block to complete its trailing windows.
        own_block, overlap_block = (
            floor((col("rank") - offset) / BLOCK_ROWS) for offset in (0, search.window)
        )
        return save(
            ranked_df.select(
                "*", inline(F.slice("places", first_pass + 1, PASSES_PER_BATCH))
            )
            .drop("places")
            .withColumn(
                "block", explode(sequence(greatest(overlap_block, lit(0)), own_block))
            )
            .groupBy(*partition_cols, "block")
            .applyInArrow(compare_block, EDGE_SCHEMA)
        )

    return reduce(
        DataFrame.unionByName, map(run_batch, range(0, len(passes), PASSES_PER_BATCH))
    )


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension, scaling first to avoid overflow and underflow."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _direction_vectors(points: pa.Table, search: CosineSearch) -> np.ndarray:
    """Return unit vectors, rotating each probe to just within the threshold (seeded by node ID)."""
    unit_vectors = _normalize_rows(points["vector"])
    is_probe = points["is_probe"].to_numpy()
    if is_probe.any() and unit_vectors.shape[1] > 1:
        originals = unit_vectors[is_probe]
        seeds = points["node"].to_numpy()[is_probe].astype(np.uint64)
        orthogonal = np.array(
            [
                np.random.default_rng(seed).normal(size=unit_vectors.shape[1])
                for seed in seeds
            ]
        )
        orthogonal -= originals * (orthogonal * originals).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        angle = math.acos(search.threshold) * (1 - 1e-4)
        unit_vectors[is_probe] = (
            math.cos(angle) * originals + math.sin(angle) * orthogonal
        )
    return unit_vectors


def _indices_by_dimension(vectors: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    dimensions = pc.list_value_length(vectors).to_numpy()
    return [
        np.flatnonzero(dimensions == dimension) for dimension in np.unique(dimensions)
    ]


def _hash_codes(points: pa.Table, passes: range, search: CosineSearch) -> pa.Array:
    codes = np.zeros((len(points), len(passes)), np.int64)
    for indices in _indices_by_dimension(points["vector"]):
        unit_vectors = _direction_vectors(points.take(indices), search)
        for i, pass_id in enumerate(passes):
            rng = np.random.default_rng([search.seed, pass_id])
            hyperplanes = rng.normal(size=(unit_vectors.shape[1], CODE_BITS))
            codes[indices, i] = (unit_vectors @ hyperplanes > 0) @ (
                1 << np.arange(CODE_BITS)
            )
    return to_list_array(codes.ravel(), np.arange(len(points)) * len(passes))


def _find_block_edges(block: pa.Table, search: CosineSearch) -> pa.RecordBatch:
    unit_vectors = _normalize_rows(block["vector"])
    nodes = block["node"].to_numpy()
    labels = block["label"].to_numpy()
    matches = []
    for start in range(0, len(block), search.window):
        similarities = (
            unit_vectors[start : start + search.window]
            @ unit_vectors[start : start + 2 * search.window].T
        )
        src, dst = pairs = np.argwhere(similarities >= search.threshold).T + start
        in_window = (src < dst) & (dst - src <= search.window)
        matches.append(pairs[:, in_window & (labels[src] == labels[dst])])
    return spanning_stars(*nodes[np.hstack(matches)])


def _find_matched_probes(
    probes: pa.Table, block: pa.Table, search: CosineSearch
) -> pa.RecordBatch:
    """Return the probes that match a point within one window before or after them."""
    is_matched = np.zeros(len(probes), bool)
    if len(probes):
        probe_vectors = _direction_vectors(probes, search)
        unit_vectors = _normalize_rows(block["vector"])
        positions = np.searchsorted(
            block["rank"].to_numpy(), probes["rank"].to_numpy(), "right"
        )
        for i, position in enumerate(positions):
            candidates = unit_vectors[
                max(position - search.window, 0) : position + search.window
            ]
            is_matched[i] = (candidates @ probe_vectors[i] >= search.threshold).any()
    nodes = probes["node"].to_numpy()[is_matched]
    return pa.record_batch(
        {"node": nodes, "neighbour": pa.nulls(len(nodes), pa.int64())}
    )


def _cosine_similarities(vectors: pa.Array, others: pa.Array) -> pa.Array:
    similarities = np.zeros(len(vectors))
    for indices in _indices_by_dimension(vectors):
        similarities[indices] = (
            _normalize_rows(vectors.take(indices))
            * _normalize_rows(others.take(indices))
        ).sum(axis=1)
    return pa.array(similarities)


def _compute_components_and_degrees(
    members_df: DataFrame, threshold: float, save: Materializer
) -> DataFrame:
    """Return each member's ``component_id`` and ``links``, the total weight of its neighbours.

    Core vectors lie within half the threshold angle of the component's pivot, so they all match
    each other and can be counted without pairwise comparison. Non-core vectors are compared with
    their entire component, one similarity matrix tile at a time.
    """
    pivots_df = members_df.filter(col("node") == col("component")).select(
        "component", col("vector").alias("pivot")
    )
    core_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    in_core = (
        arrow_udf(_cosine_similarities, "double")("vector", "pivot") >= core_threshold
    )
    members_df = save(
        lookup_join(members_df, pivots_df, ["component"]).select(
            "component", "node", "id", "weight", "vector", in_core.alias("in_core")
        )
    )
    component_aggs = alias_columns(
        component_id=F.min("id"),
        size=count("*"),
        core=count_if("in_core"),
        core_weight=F.sum(when(col("in_core"), col("weight"))),
    )
    members_df = lookup_join(
        members_df, members_df.groupBy("component").agg(*component_aggs), ["component"]
    )

    def assign_tiles(df: DataFrame, is_row: bool) -> DataFrame:
        axis_sizes = {"row_tile": col("size") - col("core"), "column_tile": col("size")}
        hashed_axis, replicated_axis = (
            list(axis_sizes) if is_row else reversed(axis_sizes)
        )
        tile_counts = {
            axis: ceil(size / BLOCK_ROWS) for axis, size in axis_sizes.items()
        }
        return df.select(
            *(
                "component",
                "node",
                "weight",
                "vector",
                "in_core",
                lit(is_row).alias("is_row"),
            ),
            pmod("node", tile_counts[hashed_axis]).alias(hashed_axis),
            explode(sequence(lit(0), tile_counts[replicated_axis] - 1)).alias(
                replicated_axis
            ),
        )

    def count_edges(tile: pa.Table) -> pa.Table:
        return _count_tile_edges(tile, threshold)

    partial_core_df = members_df.filter(col("core") < col("size"))
    degrees_df = (
        assign_tiles(partial_core_df.filter(~col("in_core")), True)
        .unionByName(assign_tiles(partial_core_df, False))
        .groupBy("component", "row_tile", "column_tile")
        .applyInArrow(count_edges, "node long, links long")
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    core_degree = when(col("in_core"), col("core_weight") - col("weight")).otherwise(0)
    return members_df.join(degrees_df, "node", "left").select(
        "node", "component_id", (core_degree + zeroifnull("links")).alias("links")
    )


def _count_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compute weighted degrees within a tile for its row nodes and its core column nodes."""
    unit_vectors = _normalize_rows(tile["vector"])
    nodes = tile["node"].to_numpy()
    is_row = tile["is_row"].to_numpy()
    in_core = tile["in_core"].to_numpy()
    adjacency = unit_vectors[is_row] @ unit_vectors[~is_row].T >= threshold
    adjacency &= nodes[is_row, None] != nodes[~is_row]
    degrees = np.zeros(len(tile), np.int64)
    weights = tile["weight"].to_numpy()
    degrees[is_row] = adjacency @ weights[~is_row]
    degrees[~is_row] = (weights[is_row] @ adjacency) * in_core[~is_row]
    return pa.table({"node": nodes, "links": degrees})
