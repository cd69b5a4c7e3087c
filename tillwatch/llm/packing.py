"""Pack documents into fixed-length training sequences.

Documents are tokenised once. Only the histogram of chunk lengths is collected to the driver. The
packing plan is broadcast as a slot table whose size depends only on the window. Each chunk is
matched to a slot by its rank among chunks of the same length; skewed lengths are ranked in slices.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    from_json,
    get,
    lit,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.frames import (
    SMALL_BATCH_CONF,
    alias_columns,
    int_div,
    shuffle_partitions,
)
from tillwatch.llm.packing_plan import Layout, plan_layouts
from tillwatch.llm.tokens import (
    TOKEN_TYPE,
    default_tokenizer_path,
    tokenize_into_chunks,
)
from tillwatch.operators.measures import total
from tillwatch.operators.ordered import Slicing, with_running_aggregates
from tillwatch.session import unless_set
from tillwatch.sources.workspace import materialize

# Bounds the histogram and the broadcast slot table, as each layout exhausts a length or combination.
MAX_WINDOW = 2**16
# Slices are hash-partitioned, so each task needs many of them for the load to be balanced.
SLICES_PER_TASK = 32

_SLOT_COLUMNS = (
    "length first_rank end_rank per_sequence first_sequence first_offset".split()
)
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def pack_documents(
    documents: DataFrame,
    window: int = 1024,
    *,
    tokenizer: str | Path | None = None,
    end_id: int = 0,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Pack all document tokens into sequences of at most ``window`` tokens.

    Documents are split only if they exceed the window. Returns one row per chunk with ``doc_id``,
    ``start`` within the document, ``length``, ``doc_tokens``, ``ids`` (little-endian uint32),
    ``sequence_id`` and ``offset``. The last two are zero-based with no gaps. Chunks of equal length
    are assigned in a seeded random order.

    Null or empty text becomes the single token ``end_id``. Rows with null or duplicate IDs are all
    packed, so every copy of an upsampled document is kept. Other input columns are dropped.
    """
    if not 0 < window <= MAX_WINDOW:
        raise ValueError(f"the window must have 1 to {MAX_WINDOW} tokens")
    spark = documents.sparkSession
    chunks_df = tokenize_into_chunks(
        documents, tokenizer or default_tokenizer_path(), window, end_id, text, doc_id
    )
    with unless_set(spark, SMALL_BATCH_CONF | _COMPRESSION_CONF):
        sort_hash = xxhash64(lit(seed), "doc_id", "start", "ids")
        chunks_df = materialize(chunks_df.withColumn("draw", sort_hash), "pieces")
    histogram = dict(chunks_df.groupBy("length").count().collect())
    slots_df = broadcast(
        spark.createDataFrame(_assign_slots(plan_layouts(histogram, window)))
    )

    slices = _balanced_slices(
        histogram, window, shuffle_partitions(chunks_df) * SLICES_PER_TASK
    )
    ranked_df = with_running_aggregates(
        chunks_df, ["length"], ["draw"], slices, {"number": total(lit(1))}
    )
    rank = col("number") - 1
    rank_in_slot = rank - col("first_rank")
    return (
        ranked_df.join(slots_df, "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .select(
            *chunks_df.drop("draw").columns,
            *alias_columns(
                sequence_id=col("first_sequence")
                + int_div(rank_in_slot, col("per_sequence")),
                offset=col("first_offset")
                + rank_in_slot % col("per_sequence") * col("length"),
            ),
        )
    )


def assemble_sequences(chunks_df: DataFrame, window: int = 1024) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per training sequence.

    ``ids`` is zero-padded to the window size unless ``n_tokens`` is a power of two. The chunks'
    ``offsets`` and ``doc_ids`` provide document boundaries for attention masks.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    n_tokens = F.sum("length")
    padded_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window) * TOKEN_TYPE.itemsize
    )
    token_ids = aggregate(
        sorted_chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return chunks_df.groupBy("sequence_id").agg(
        *alias_columns(
            ids=rpad(token_ids, padded_bytes.cast("int"), lit(b"\0")),
            n_tokens=n_tokens,
            offsets=sorted_chunks["offset"],
            doc_ids=sorted_chunks["doc_id"],
        )
    )


def _balanced_slices(
    histogram: Mapping[int, int], window: int, n_slices: int
) -> Slicing:
    """Split each length's uniform hash range into slices with roughly equal token counts."""
    tokens_by_length = [
        length * histogram.get(length, 0) for length in range(window + 1)
    ]
    tokens_per_slice = sum(tokens_by_length) // n_slices + 1
    slice_counts_json = json.dumps(
        [-(-n_tokens // tokens_per_slice) for n_tokens in tokens_by_length]
    )
    slice_count = get(
        from_json(lit(slice_counts_json), "array<int>"), col("length").cast("int")
    )
    hash_fraction = shiftright("draw", 11) / 2.0**53 + 0.5
    return Slicing(floor(hash_fraction * slice_count), slice_count > 1)


def _assign_slots(layouts: Sequence[Layout]) -> pa.Table:
    """Build the slot table, assigning each (layout, length) pair that length's next rank range."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, count in Counter(lengths).items():
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            slots.append(
                (length, first_rank, next_rank[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += repeats
    rows = [dict(zip(_SLOT_COLUMNS, slot)) for slot in slots]
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
