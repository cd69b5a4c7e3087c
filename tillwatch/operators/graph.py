"""Connected components and nearest sources in an undirected graph, using iterative joins.

Edges have the columns ``node`` and ``neighbour``. Neighbours are never collected into a list or
joined pairwise: high-degree nodes are handled by a map-side minimum and a skew-tolerant join. Each
iteration is checkpointed to shared storage, so losing an executor recomputes at most one iteration.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import Materializer, materialize, scratch

# Compact the label DataFrames once this many accumulate, to keep the query plan small.
_LABEL_PARTS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its ``component``, ignoring self-loops.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and each iteration roughly halves the
    length of a chain. Nodes with no edge to another node are omitted.
    """
    node = col("node")
    neighbour = col("neighbour")
    descending_edges = edges.filter(node != neighbour).select(
        greatest(node, neighbour).alias("node"),
        least(node, neighbour).alias("neighbour"),
    )
    with scratch(edges.sparkSession) as save:
        descending_edges = save(descending_edges.distinct())
        while not _is_star_forest(descending_edges):
            descending_edges = save(_small_star(_large_star(descending_edges)))
        members = descending_edges.select(node, neighbour.alias("component"))
        roots = members.select(col("component").alias("node"), "component").distinct()
        return materialize(members.unionByName(roots), "components")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame, descending_edges: DataFrame) -> DataFrame:
    """Add ``lowest``, the minimum of each node and its neighbours."""
    min_neighbours = descending_edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["node"], "left").withColumn(
        "lowest", coalesce("lowest", "node")
    )


def _large_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = descending_edges.select(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return (
        _with_min_neighbour(ascending_edges, descending_edges)
        .select(col("neighbour").alias("node"), col("lowest").alias("neighbour"))
        .distinct()
    )


def _small_star(descending_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour = col("neighbour")
    lowest = col("lowest")
    child = when(neighbour == lowest, col("node")).otherwise(neighbour)
    return (
        _with_min_neighbour(descending_edges, descending_edges)
        .select(child.alias("node"), lowest.alias("neighbour"))
        .distinct()
    )


def _is_star_forest(descending_edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    not_converged = (F.min("neighbour") < col("node")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(descending_edges)
        .groupBy("node")
        .agg(not_converged.alias("unsettled"))
    )
    return nodes.filter("unsettled").isEmpty()


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find the nearest ``source`` and its ``distance`` in hops for each reachable node.

    ``sources`` has the column ``node``; ties go to the smallest source. Label updates propagate
    until convergence. To avoid one iteration per edge on long chains, each iteration also adds
    shortcuts of twice the previous length through degree-2 nodes (path doubling). An edge has only
    one continuation through such a node, so shortcuts of any one length never outnumber the edges.

    Each iteration writes only the labels it improved.
    """
    with scratch(edges.sparkSession) as save:
        walks, num_extendable = _save_and_count(
            save, _single_edge_walks(edges), col("in_chain")
        )
        routes = [walks]
        initial_label = struct(
            lit(0).cast("long").alias("distance"), col("node").alias("source")
        )
        improved = save(sources.distinct().select("node", initial_label.alias("label")))
        labels = [improved]
        while not improved.isEmpty():
            if num_extendable:
                walks, num_extendable = _save_and_count(
                    save, _double_walks(walks), col("in_chain")
                )
                routes.append(walks)
            if len(labels) == _LABEL_PARTS:
                labels = [save(_min_label_per_node(_union(labels)))]
            improved = save(_improvements(improved, _union(routes), _union(labels)))
            labels.append(improved)
        return materialize(
            _min_label_per_node(_union(labels)).select("node", "label.*"), "distances"
        )


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _save_and_count(
    save: Materializer, df: DataFrame, condition: Column
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    saved = save(df.observe(observation, count_if(condition).alias("rows")))
    return saved, observation.get["rows"]


def _single_edge_walks(edges: DataFrame) -> DataFrame:
    """Build a walk of length 1 for each edge, in both directions.

    A walk of ``length`` edges visits ``node``, ``second``, ..., ``last_but_one``, ``target``.
    """
    directed = _symmetrize_edges(
        edges.filter(col("node") != col("neighbour"))
    ).distinct()
    degrees = directed.groupBy("node").agg((count("*") == 2).alias("in_chain"))
    return lookup_join(directed, degrees, ["node"]).select(
        "node",
        "in_chain",
        col("neighbour").alias("second"),
        col("node").alias("last_but_one"),
        col("neighbour").alias("target"),
        lit(1).cast("long").alias("length"),
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk ending at a degree-2 node with the walk that does not backtrack."""
    join_condition = (col("head.target") == col("tail.node")) & (
        col("head.last_but_one") != col("tail.second")
    )
    return (
        walks.alias("head")
        .join(walks.filter("in_chain").alias("tail"), join_condition)
        .select(
            "head.node",
            "head.in_chain",
            "head.second",
            "tail.last_but_one",
            "tail.target",
            (col("head.length") + col("tail.length")).alias("length"),
        )
    )


def _min_label_per_node(labels: DataFrame) -> DataFrame:
    return labels.groupBy("node").agg(F.min("label").alias("label"))


def _improvements(
    improved: DataFrame, routes: DataFrame, labels: DataFrame
) -> DataFrame:
    """Propagate newly improved labels along all routes, keeping those that beat existing labels."""
    new_label = struct(
        (col("label.distance") + col("length")).alias("distance"), "label.source"
    )
    reached = lookup_join(routes, improved, ["node"])
    candidates = _min_label_per_node(
        reached.select(col("target").alias("node"), new_label.alias("label"))
    )
    is_dominated = (col("holder") == col("node")) & (col("held") <= col("label"))
    return candidates.join(labels.toDF("holder", "held"), is_dominated, "left_anti")
