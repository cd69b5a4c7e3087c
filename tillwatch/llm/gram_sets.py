"""Build each text's word n-gram set, reduced to what a Jaccard join needs.

N-grams are counted per fragment. Those unique to one text cannot contribute to any overlap, so only
their count is stored. A text with too many of them cannot match any other and is pruned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillwatch.llm.hashing import (
    RollingHash,
    Words,
    is_member,
    expand_counts,
    group_equal_values,
    run_starts,
    text_slices,
)
from tillwatch.llm.postings import (
    HOT_KEY_THRESHOLD,
    map_fragments,
    fragment_count,
    to_list_array,
    pack_postings,
    packed_schema,
)
from tillwatch.sources.workspace import Materializer

# Each set is split by n-gram hash range into 2 ** SEGMENT_BITS segments.
SEGMENT_BITS = 3
SKETCH_WORDS = 4
# The most frequent n-grams are salted across fragments. This limit only affects load balancing.
MAX_SALTED_GRAMS = 500_000

_COUNTS_SCHEMA = "is_text boolean, hash long, count long, id long"
_POSTING_TYPES = {"gram": "long", "key": "long", "size": "int"}
_SETS_SCHEMA = (
    "key long, size long, unshared long, rarest array<long>, sketch array<long>,"
    " segments array<array<long>>"
)


def build_gram_sets(
    df: DataFrame, width: int, percent: int, checkpoint: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct non-blank texts and the candidate n-gram sets.

    ``df`` must have ``key``, ``id`` and ``text`` columns. Each returned text has its ``key``,
    minimum ``id`` and set ``size``.

    A set is a candidate if at least ``percent`` percent of its n-grams occur in other texts. It has
    ``key``, ``size``, the ``unshared`` n-gram count, and the shared n-grams in three forms:
    ``rarest``, a prefix that any matching set must intersect; ``sketch``, a bitmap in which each
    n-gram flips one bit; and ``segments``, all of them split by hash range.
    """
    counts_df = checkpoint(df.mapInArrow(partial(_count_grams, width), _COUNTS_SCHEMA))
    text_sizes_df = counts_df.filter(col("is_text") & (col("count") > 0))
    texts_df = text_sizes_df.groupBy(col("hash").alias("key")).agg(
        F.min("id").alias("id"), F.min("count").alias("size")
    )
    fragments = fragment_count(df, text_sizes_df.agg(F.sum("count")).first()[0] or 0)
    hot_grams_df = (
        counts_df.filter(~col("is_text"))
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .orderBy(desc("count"), "hash")
        .limit(MAX_SALTED_GRAMS)
    )
    hot_grams, hot_counts = (
        column.to_numpy() for column in checkpoint(hot_grams_df).toArrow().columns
    )

    emit_postings = partial(_emit_postings, width, fragments, hot_grams)
    postings_df = df.drop("id").mapInArrow(
        emit_postings, packed_schema(**_POSTING_TYPES)
    )
    find_shared = partial(_find_shared_grams, fragments, hot_grams, hot_counts)
    shared_df = map_fragments(
        postings_df,
        fragments,
        find_shared,
        packed_schema(**_POSTING_TYPES, found="int"),
    )
    return texts_df, checkpoint(
        map_fragments(
            shared_df, fragments, partial(_assemble_sets, percent), _SETS_SCHEMA
        )
    )


def _distinct_grams(
    texts: pa.Array, keys: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram hashes and their text indices. Texts must be unique."""
    words = Words(pc.ascii_lower(texts))
    text_idx, start = expand_counts(
        np.maximum(words.counts - width + 1, words.counts > 0)
    )
    grams = RollingHash(words)(
        text_idx, start, np.minimum(words.counts, width)[text_idx]
    )
    distinct_idx = np.sort(group_equal_values(grams ^ keys[text_idx])[1])
    return grams[distinct_idx], text_idx[distinct_idx]


def _count_grams(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's n-gram count and the document frequencies of each slice's hot n-grams."""
    column_names = ["is_text", "hash", "count", "id"]
    for batch in text_slices(batches):
        keys = batch["key"].to_numpy()
        group_ids, distinct_idx, _ = group_equal_values(keys)
        grams, text_idx = _distinct_grams(
            batch["text"].take(distinct_idx), keys[distinct_idx], width
        )
        sizes = np.bincount(text_idx, minlength=len(distinct_idx))[group_ids]
        yield pa.record_batch(
            [np.full(len(keys), True), keys, sizes, batch["id"]], column_names
        )

        grams, counts = np.unique(grams, return_counts=True)
        grams = grams[counts >= HOT_KEY_THRESHOLD]
        counts = counts[counts >= HOT_KEY_THRESHOLD]
        null_ids = pa.nulls(len(grams), pa.int64())
        yield pa.record_batch(
            [np.full(len(grams), False), grams, counts, null_ids], column_names
        )


def _emit_postings(
    width: int, fragments: int, spread: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit postings partitioned by n-gram, or by text key for the hot n-grams in ``spread``."""
    for batch in text_slices(batches):
        keys, distinct_idx = np.unique(batch["key"].to_numpy(), return_index=True)
        gram, text_idx = _distinct_grams(batch["text"].take(distinct_idx), keys, width)
        size = np.bincount(text_idx).astype(np.int32)[text_idx]
        partition_key = np.where(is_member(gram, spread), keys[text_idx], gram)
        yield pack_postings(
            partition_key, fragments, gram=gram, key=keys[text_idx], size=size
        )


def _find_shared_grams(
    fragments: int,
    spread: np.ndarray,
    spread_counts: np.ndarray,
    gram: np.ndarray,
    key: np.ndarray,
    size: np.ndarray,
) -> pa.RecordBatch:
    """Return a fragment's postings for n-grams in multiple texts, partitioned by text key.

    ``found`` holds the document frequency, taken from ``spread_counts`` for salted n-grams.
    """
    group_ids, distinct_idx, counts = group_equal_values(gram)
    _, hot_groups, hot_idx = np.intersect1d(
        gram[distinct_idx], spread, True, return_indices=True
    )
    counts[hot_groups] = spread_counts[hot_idx]
    row_idx = np.flatnonzero(counts[group_ids] > 1)

    # Deduplicate postings from copies of the same text read by different tasks.
    row_idx = np.sort(row_idx[group_equal_values(gram[row_idx] ^ key[row_idx])[1]])
    counts = np.bincount(group_ids[row_idx], minlength=len(counts))
    counts[hot_groups] = spread_counts[hot_idx]
    row_idx = row_idx[counts[group_ids[row_idx]] > 1]

    doc_freq = np.minimum(counts[group_ids[row_idx]], np.iinfo(np.int32).max).astype(
        np.int32
    )
    gram = gram[row_idx]
    key = key[row_idx]
    size = size[row_idx]
    return pack_postings(key, fragments, gram=gram, key=key, size=size, found=doc_freq)


def _assemble_sets(
    percent: int, gram: np.ndarray, key: np.ndarray, size: np.ndarray, found: np.ndarray
) -> pa.RecordBatch:
    """Build the candidate sets from each text's shared n-grams."""
    text_idx, distinct_idx, shared_counts = group_equal_values(key)
    sizes = size[distinct_idx].astype(np.int64)
    min_overlap = -(-percent * sizes // 100)
    is_candidate = shared_counts >= min_overlap
    row_idx = np.flatnonzero(is_candidate[text_idx])
    sorted_grams = gram[
        row_idx[np.lexsort((gram[row_idx], found[row_idx], text_idx[row_idx]))]
    ]
    keys, sizes, shared_counts, min_overlap = (
        arr[is_candidate]
        for arr in (key[distinct_idx], sizes, shared_counts, min_overlap)
    )

    text_idx, position = expand_counts(shared_counts)
    in_prefix = position <= (shared_counts - min_overlap)[text_idx]
    return pa.record_batch(
        {
            "key": keys,
            "size": sizes,
            "unshared": sizes - shared_counts,
            "rarest": to_list_array(
                sorted_grams[in_prefix], run_starts(text_idx[in_prefix])
            ),
            "sketch": _build_sketches(sorted_grams, text_idx, len(keys)),
            "segments": _segments(sorted_grams, text_idx, len(keys)),
        }
    )


def _build_sketches(
    gram: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> pa.ListArray:
    bitmaps = np.zeros(num_texts * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        bitmaps, text_idx * SKETCH_WORDS + (gram >> 6) % SKETCH_WORDS, 1 << (gram & 63)
    )
    return to_list_array(bitmaps, np.arange(num_texts) * SKETCH_WORDS)


def _segments(gram: np.ndarray, text_idx: np.ndarray, num_texts: int) -> pa.ListArray:
    segments_per_text = 2**SEGMENT_BITS
    segment_ids = (
        text_idx * segments_per_text
        + (gram >> (64 - SEGMENT_BITS))
        + segments_per_text // 2
    )
    order = np.argsort(segment_ids)
    segments = to_list_array(
        gram[order],
        np.searchsorted(segment_ids[order], np.arange(num_texts * segments_per_text)),
    )
    return to_list_array(segments, np.arange(num_texts) * segments_per_text)
