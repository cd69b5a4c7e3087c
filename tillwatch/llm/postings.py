"""Shuffle word-level postings as packed arrays to avoid per-row overhead.

Each task packs its postings into one row of arrays per fragment (hash partition), and each fragment
is then read by one task. The fragment count scales with the corpus to keep fragment size bounded.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch.llm.frames import shuffle_partitions
from tillwatch.llm.hashing import run_starts

POSTINGS_PER_FRAGMENT = 2_500_000

# A hash occurring this often in one slice of texts may be a hot key that overloads one fragment.
HOT_KEY_THRESHOLD = 8


def fragment_count(df: DataFrame, n_postings: int) -> int:
    """Return the number of fragments needed to hold the postings and fully use the cluster."""
    return max(shuffle_partitions(df), -(-n_postings // POSTINGS_PER_FRAGMENT))


def packed_schema(**element_types: str) -> str:
    """Return the DDL schema of :func:`pack_postings` rows with the given array element types."""
    return ", ".join(
        [
            "fragment int",
            *(f"{name} array<{dtype}>" for name, dtype in element_types.items()),
        ]
    )


def pack_postings(
    route: np.ndarray, n_fragments: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Partition postings by the hashes in ``route`` and return one row per non-empty fragment."""
    fragment_ids = (route % n_fragments).astype(np.min_scalar_type(n_fragments))
    order = np.argsort(fragment_ids, kind="stable")
    starts = run_starts(fragment_ids[order])
    arrays = {
        name: to_list_array(values[order], starts) for name, values in columns.items()
    }
    return pa.record_batch(
        {"fragment": fragment_ids[order[starts]].astype(np.int32), **arrays}
    )


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists beginning at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def map_fragments(
    packed_df: DataFrame,
    n_fragments: int,
    func: Callable[..., pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each fragment of :func:`pack_postings` rows, passing columns by name."""
    column_names = packed_df.columns[1:]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = [
            [pc.list_flatten(batch[name]).to_numpy() for name in column_names]
            for batch in batches
        ]
        columns = {
            name: np.concatenate(column)
            for name, column in zip(column_names, zip(*chunks))
        }
        chunks.clear()
        if columns:
            yield func(**columns)

    return packed_df.repartitionById(n_fragments, "fragment").mapInArrow(
        process_partition, schema
    )
