"""Exact substring deduplication of a corpus using fixed-block anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains a full
block. These blocks form the index, which is probed with every word n-gram of the same length. Each
match is expanded into all windows that contain it, and a candidate window is confirmed if another
match expands to the same words. Confirmed windows are merged into maximal repeated spans.

Matches are compared by hash rather than pairwise, so a passage shared by a million documents costs
a million lookups. Anchors are shuffled as 32-bit hashes, since a false positive just fails the
window check.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillwatch.llm.frames import let, alias_columns, steps, unwrap, wrap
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
from tillwatch.llm.text import WORD_PATTERN, null_to_empty, text_fingerprint, word_count
from tillwatch.operators.joins import lookup_join
from tillwatch.sources.workspace import materialize

# Bit flags for a posting's role: probes for a match, is indexed, represents multiple occurrences.
_ASKS, _INDEXED, _SEVERAL = 1, 2, 4

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, *, text: str = "text"
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Adds ``n_words``, ``n_removed``, ``repeats`` (the removed spans as zero-based word offsets,
    ``start`` inclusive and ``end`` exclusive) and ``kept_text``, which preserves the original
    whitespace. All occurrences are removed, including those within a single text. Repeats are
    detected on the input only, not on the text that remains after removal.

    Null text is treated as empty, and texts shorter than the window are left unchanged. Identical
    texts, including duplicate rows, count as repeats of each other and are emptied. Document IDs
    are not used. Texts are searched in full, regardless of length.
    """
    if window < 1:
        raise ValueError("the window must have at least one word")
    texts = documents.select(
        *alias_columns(key=text_fingerprint(text), text=null_to_empty(text))
    )
    keyed = wrap(documents, key=text_fingerprint(text))
    content = null_to_empty(col("row")[text])
    with_repeats = lookup_join(
        keyed, _find_repeated_spans(texts, window), ["key"], "left"
    )
    lengths = transform("repeats", lambda span: span["end"] - span["start"])
    cleaned_text = _remove_spans(content, col("repeats"))
    return unwrap(
        with_repeats,
        "n_words",
        "repeats",
        n_removed=aggregate(lengths, lit(0).cast("long"), lambda acc, x: acc + x),
        kept_text=when(size("repeats") > 0, cleaned_text).otherwise(content),
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return ``key``, ``n_words`` and ``repeats`` for each distinct text."""
    block = (window + 1) // 2
    with steps(texts.sparkSession) as save:
        is_duplicate = (count("*") > 1) & (col("n_words") >= window)
        text_stats = save(
            texts.groupBy("key", word_count("text").alias("n_words")).agg(
                is_duplicate.alias("copied")
            )
        )
        fragments = fragment_count(
            texts, text_stats.agg(F.sum("n_words")).first()[0] or 0
        )
        find_matches = partial(_find_repeated_postings, fragments)
        match_schema = packed_schema(key="long", found="int")

        # Row order determines which hashes are hot in a slice; sort to keep retries deterministic.
        probes = texts.sortWithinPartitions("key").mapInArrow(
            partial(_emit_block_postings, block, window, fragments),
            packed_schema(key="long", role="byte", sought="int"),
        )
        hits = map_fragments(probes, fragments, find_matches, match_schema)
        anchors = save(
            map_fragments(
                hits, fragments, _distinct_anchors, "key long, anchors array<int>"
            )
        )

        to_extend = anchors.join(
            text_stats.filter("copied").drop("n_words"), "key", "full"
        )
        hit_texts = lookup_join(texts, to_extend, ["key"])
        candidates = hit_texts.sortWithinPartitions("key").mapInArrow(
            partial(_emit_window_postings, block, window, fragments),
            packed_schema(key="long", role="byte", sought="long", start="int"),
        )
        confirmed = map_fragments(candidates, fragments, find_matches, match_schema)
        schema = "key long, repeats array<struct<start: long, end: long>>"
        spans = map_fragments(
            confirmed, fragments, partial(_merge_repeated_windows, window), schema
        )

        full_span = array(
            struct(*alias_columns(start=lit(0).cast("long"), end=col("n_words")))
        )
        repeats = when(col("copied"), full_span).otherwise(coalesce("repeats", array()))
        by_text = text_stats.join(spans, "key", "left")
        return materialize(
            by_text.select("key", "n_words", repeats.alias("repeats")), "repeats"
        )


def _emit_block_postings(
    block: int, window: int, fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a posting per ``block``-word n-gram, indexing those at multiples of ``block``."""
    for batch in text_slices(batches):
        _, unique_indices, key_counts = group_equal_values(batch["key"].to_numpy())
        batch = batch.take(unique_indices)
        words = Words(batch["text"])
        text_idx, start = expand_counts(
            np.where(words.counts >= window, words.counts - block + 1, 0)
        )
        hashes = RollingHash(words)(text_idx, start, block)
        role = (key_counts == 1)[text_idx] * _ASKS | (start % block == 0) * _INDEXED
        yield _partition_postings(
            hashes,
            batch["key"].to_numpy()[text_idx],
            role,
            fragments,
            sought=_hash_tags(hashes),
        )


def _emit_window_postings(
    block: int, window: int, fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a posting for each window that contains an anchor hit.

    Duplicate texts match at every position, so their windows are indexed but do not probe.
    """
    for batch in text_slices(batches):
        batch = batch.take(group_equal_values(batch["key"].to_numpy())[1])
        is_duplicate = batch["copied"].fill_null(False).to_numpy(zero_copy_only=False)
        words = Words(batch["text"])
        rolling_hash = RollingHash(words)

        text_idx, start = expand_counts(words.counts - block + 1)
        anchor_text_idx = pc.list_parent_indices(batch["anchors"]).to_numpy()
        anchors = (anchor_text_idx << 32) + pc.list_flatten(batch["anchors"]).to_numpy()
        is_hit = is_duplicate[text_idx] | is_member(
            (text_idx << 32) + _hash_tags(rolling_hash(text_idx, start, block)), anchors
        )

        hits_before = np.concatenate([[0], np.cumsum(is_hit)])
        in_bounds = np.flatnonzero(start + window <= words.counts[text_idx])
        candidates = in_bounds[
            hits_before[in_bounds + window - block + 1] > hits_before[in_bounds]
        ]
        text_idx = text_idx[candidates]
        start = start[candidates].astype(np.int32)
        hashes = rolling_hash(text_idx, start, window)
        keys = batch["key"].to_numpy()[text_idx]
        role = ~is_duplicate[text_idx] * _ASKS | _INDEXED
        yield _partition_postings(
            hashes, keys, role, fragments, sought=hashes, start=start
        )


def _hash_tags(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.int32)


def _partition_postings(
    hashes: np.ndarray,
    key: np.ndarray,
    role: np.ndarray,
    fragments: int,
    **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition postings into fragments by hash.

    A hash that is hot within the slice is already known to be repeated. One marker posting records
    this in the hash's fragment, and the rest are partitioned by text key, so a common passage
    cannot cause skew.
    """
    group_ids, representatives, counts = group_equal_values(hashes)
    is_hot = (counts >= HOT_KEY_THRESHOLD)[group_ids]
    markers = representatives[counts >= HOT_KEY_THRESHOLD]
    repeated_flags = _INDEXED | _SEVERAL
    row_indices = np.append(np.arange(len(hashes)), markers)
    return pack_postings(
        np.append(np.where(is_hot, key, hashes), hashes[markers]),
        fragments,
        key=key[row_indices],
        role=np.append(
            role | is_hot * repeated_flags, np.full(len(markers), repeated_flags)
        ).astype(np.int8),
        **{name: values[row_indices] for name, values in columns.items()},
    )


def _find_repeated_postings(
    fragments: int,
    key: np.ndarray,
    role: np.ndarray,
    sought: np.ndarray,
    start: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Return the probes whose hash is indexed and occurs at least twice, partitioned by text key.

    ``found`` holds the posting's ``start`` if given, and its hash otherwise.
    """
    group_ids, _, counts = group_equal_values(sought)
    counts[group_ids[role & _SEVERAL > 0]] += 1
    is_indexed = np.zeros(len(counts), bool)
    is_indexed[group_ids[role & _INDEXED > 0]] = True
    is_hit = (is_indexed & (counts > 1))[group_ids] & (role & _ASKS > 0)
    found = sought if start is None else start
    return pack_postings(key[is_hit], fragments, key=key[is_hit], found=found[is_hit])


def _distinct_anchors(key: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
    """Collect the distinct matched anchors for each text."""
    order = np.lexsort((found, key))
    order = order[run_starts(key[order], found[order])]
    text_offsets = run_starts(key[order])
    return pa.record_batch(
        {
            "key": key[order[text_offsets]],
            "anchors": to_list_array(found[order], text_offsets),
        }
    )


def _merge_repeated_windows(
    window: int, key: np.ndarray, found: np.ndarray
) -> pa.RecordBatch:
    """Merge each text's overlapping or adjacent repeated windows, given their start offsets."""
    order = np.lexsort((found, key))
    key = key[order]
    start = found[order].astype(np.int64)
    first = run_starts(key, np.cumsum(np.diff(start, prepend=0) > window))
    last = np.append(first[1:], len(key)) - 1
    spans = pa.StructArray.from_arrays(
        [start[first], start[last] + window], ["start", "end"]
    )
    text_offsets = run_starts(key[first])
    return pa.record_batch(
        {"key": key[first[text_offsets]], "repeats": to_list_array(spans, text_offsets)}
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""

    def concat_remaining(words: Column) -> Column:
        def concat_range(start: Column, end: Column) -> Column:
            segment = transform(
                sequence(start, end - 1), lambda i: get(words, i.cast("int"))
            )
            return when(start < end, concat_ws("", segment))

        starts = array_prepend(spans["end"], lit(0).cast("long"))
        ends = array_append(spans["start"], size(words).cast("long"))
        return concat_ws("", zip_with(starts, ends, concat_range))

    words = regexp_extract_all(text, lit(WORD_PATTERN + _WHITESPACE_PATTERN), 0)
    return concat(
        regexp_extract(text, _WHITESPACE_PATTERN, 0), let(words, concat_remaining)
    )
