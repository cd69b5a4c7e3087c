"""Tests for embedding clustering against a brute-force all-pairs reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_df,
    reference_component_ids,
    records,
    with_conflicting_columns,
)
from tillwatch.llm.embeddings import CosineSearch, cluster_embeddings
from tillwatch.llm.queries import cluster_near_duplicate_vectors

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(
    centres: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=centres.shape)
    orthogonal = normalize_rows(
        noise - centres * (noise * centres).sum(axis=1, keepdims=True)
    )
    return cosine * centres + np.sqrt(1 - cosine**2) * orthogonal


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    normalized = normalize_rows(vectors.astype(np.float32).astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_component_ids(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return list(zip(adjacency.sum(axis=1).tolist(), components))


def collect_cluster_results(clustered_df) -> list[tuple]:
    rows = records(clustered_df, "vec_id")
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in rows)
    return [(row["n_links"], row["component_id"]) for row in rows]


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return make_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist()), VECTOR_SCHEMA
    )


def test_query_matches_brute_force(spark, data_dir):
    embeddings = (
        pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id").to_pydict()
    )
    expected = brute_force(
        np.array(embeddings["embedding"]), np.array(embeddings["label"])
    )
    assert (
        collect_cluster_results(cluster_near_duplicate_vectors(spark, data_dir))
        == expected
    )


def test_link_counts_are_exact_for_clusters_exceeding_window_or_block_size(spark):
    rng = np.random.default_rng(1)
    centres = normalize_rows(rng.normal(size=(3, 32)))
    groups = [
        (0, 2100, 0.999),
        (0, 60, 0.95),
        (1, 300, 0.97),
        (2, 20, 1.0),
        (2, 20, 1.0),
    ]
    vectors = np.vstack(
        [
            vectors_at_cosine(centres[[n] * size], cosine, rng)
            for n, size, cosine in groups
        ]
    )
    labels = (np.arange(len(vectors)) >= len(vectors) - 20).astype(int)
    clustered_df = cluster_embeddings(table(spark, vectors, labels))
    assert collect_cluster_results(clustered_df) == brute_force(vectors, labels)


def test_link_counts_include_all_exact_duplicates(spark):
    rng = np.random.default_rng(3)
    distinct = vectors_at_cosine(
        normalize_rows(rng.normal(size=(1, 32)))[[0] * 40], 0.96, rng
    )
    vectors = rng.permutation(np.repeat(distinct, [700, 700, *range(1, 39)], axis=0))
    labels = np.zeros(len(vectors), int)
    clustered_df = cluster_embeddings(table(spark, vectors, labels))
    assert collect_cluster_results(clustered_df) == brute_force(vectors, labels)


def test_vector_with_null_element_is_not_duplicate_of_shorter_vector(spark):
    rows = [(1, [1.0], 1), (2, [1.0, None], 1), (3, [1.0], 1)]
    assert collect_cluster_results(
        cluster_embeddings(make_df(spark, rows, VECTOR_SCHEMA))
    ) == [(1, 1), (0, 2), (1, 1)]


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    centres = normalize_rows(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [vectors_at_cosine(centres, cosine, rng) for cosine in (1.0, 0.931, 0.929)]
    )
    df = table(spark, vectors, np.zeros(len(vectors), int))
    link_counts = np.array(
        collect_cluster_results(cluster_embeddings(df, CosineSearch(window=64)))
    )[:, 0]
    assert link_counts[2000:4000].mean() >= 0.97
    assert not link_counts[4000:].any()


def test_high_recall_for_large_label_group_with_common_direction(spark):
    rng, num_pairs = np.random.default_rng(4), 10_000
    dense_centres = vectors_at_cosine(
        normalize_rows(rng.normal(size=(1, 64)))[[0] * num_pairs], 0.85, rng
    )
    centres = np.vstack([dense_centres, normalize_rows(rng.normal(size=(500, 64)))])
    vectors = np.vstack([centres, vectors_at_cosine(centres, 0.931, rng)])
    labels = np.tile(np.arange(len(centres)) >= num_pairs, 2).astype(int)
    clustered_df = cluster_embeddings(table(spark, vectors, labels))
    left_components, right_components = np.array(collect_cluster_results(clustered_df))[
        :, 1
    ].reshape(2, -1)
    assert (left_components == right_components)[:num_pairs].mean() >= 0.98
    assert (left_components == right_components)[num_pairs:].mean() >= 0.98


def test_handles_invalid_vectors_null_ids_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None), (32, [1.0, 0.0, 0.0], 1)]
    rows += [(None, [3e38, 0.0], 1), (2, [1e-38, 0.0], 1), (2, [1e-38, 0.0], 1)]
    clustered_df = cluster_embeddings(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA), "kept")
    )
    assert collect_cluster_results(clustered_df) == [(1, 2)] * 3 + [
        (0, vec_id) for vec_id, *_ in rows[:-3]
    ]
    assert_conflicting_columns_preserved(records(clustered_df, "vec_id"))


def test_empty_table(spark):
    assert (
        collect_cluster_results(cluster_embeddings(make_df(spark, [], VECTOR_SCHEMA)))
        == []
    )
