"""Cluster near duplicates by finding connected components in their similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.operators.graph import connected_components

EDGE_SCHEMA = "node long, neighbour long"


def spanning_stars(nodes: np.ndarray, neighbours: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, in :data:`EDGE_SCHEMA` format.

    Each non-root node gets one edge to its root, the smallest node in its component.
    """
    node_ids, endpoints = np.unique(
        np.concatenate([nodes, neighbours]), return_inverse=True
    )
    parent = np.arange(len(node_ids))
    src, dst = np.split(endpoints, 2)
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    is_leaf = parent != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[is_leaf], "neighbour": node_ids[parent[is_leaf]]}
    )


def cluster_edges(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` with an edge, after pruning edges in each task.

    ``edges_df`` must be read from files so that a retried task keeps the same edges.
    """

    def prune_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield spanning_stars(
                batch["node"].to_numpy(), batch["neighbour"].to_numpy()
            )

    return connected_components(edges_df.mapInArrow(prune_edges, EDGE_SCHEMA))
