"""Tokenize texts into chunks of token IDs."""

import json
import os
from collections.abc import Iterator
from contextlib import suppress
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tillwatch.llm.frames import alias_columns
from tillwatch.llm.hashing import expand_counts, text_slices
from tillwatch.llm.postings import to_list_array
from tillwatch.llm.text import null_to_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# The byte-level BPE pre-tokenization regex, and the bytes that map to themselves in its vocabulary.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# No whitespace character starts with these bytes, so a space before one always starts a new token.
_IS_WORD_START_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Delimits words encoded in one call. No word can contain it, as it would be split at the space.
_SEPARATOR, _SEPARATOR_ID = "<word break>", 2**31


def default_tokenizer_path() -> Path:
    """Return the path of the default byte-level BPE file under ``$TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_path: str | Path,
    chunk_size: int,
    eos_id: int,
    text_col: str,
    id_col: str,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into chunks of ``chunk_size`` tokens.

    A document's last chunk may be shorter. Returns ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``ids``, a binary column of packed :data:`TOKEN_TYPE` values. The tokenizer
    file is read on the driver and shipped in the task closure.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(definition)
        for batch in text_slices(batches):
            encoded = encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(TOKEN_TYPE), offsets[1:], eos_id
            )
            token_counts = np.diff(offsets).astype(np.int64) + 1
            doc_idx, chunk_idx = expand_counts(-(-token_counts // chunk_size))
            length = np.minimum(
                token_counts[doc_idx] - chunk_idx * chunk_size, chunk_size
            )
            byte_offsets = np.append(0, np.cumsum(length) * TOKEN_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": chunk_idx * chunk_size,
                    "length": length,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": pa.Array.from_buffers(pa.binary(), len(length), buffers),
                }
            )

    texts = documents.select(
        *alias_columns(doc_id=col(id_col).cast("long"), text=null_to_empty(text_col))
    )
    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


class Encoder:
    """Encodes texts using a ``tokenizers`` definition, treating special tokens as plain text.

    Standard byte-level BPE takes a fast path through ``tiktoken``, which encodes each distinct word
    in a batch once. It produces the same IDs in a fraction of the time.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._quick = _byte_level_encoding(json.loads(definition))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text. Texts must not be null."""
        if self._quick:
            with suppress(
                ValueError
            ):  # tiktoken's regex fails on a million consecutive spaces.
                return self._by_distinct_words(texts)
        encodings = self._general.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_distinct_words(self, texts: pa.Array) -> pa.ListArray:
        texts = pa.concat_arrays([texts.cast(pa.string())])
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
        content = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
        spaces = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[spaces[_IS_WORD_START_BYTE[content[spaces + 1]]]] = is_boundary[
            offsets
        ] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
        )
        dict_encoded = words.dictionary_encode()

        joined = pc.binary_join(
            to_list_array(dict_encoded.dictionary, np.zeros(1)), _SEPARATOR
        )[0].as_py()
        ids = self._quick.encode_to_numpy(joined, allowed_special="all")
        sep_indices = np.flatnonzero(ids == _SEPARATOR_ID)
        ids_by_word = to_list_array(
            ids[ids != _SEPARATOR_ID],
            np.append(0, sep_indices - np.arange(len(sep_indices))),
        )
        ordered_ids = ids_by_word.take(dict_encoded.indices)
        return to_list_array(
            ordered_ids.values,
            ordered_ids.offsets.to_numpy()[word_offsets.searchsorted(offsets[:-1])],
        )


def _byte_level_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Build an equivalent ``tiktoken`` encoding, or return None if the tokenizer is unsupported.

    Only byte-level BPE whose token IDs follow the merge order is supported.
    """
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or not all(token["special"] for token in definition["added_tokens"])
    ):
        return None
    vocabulary = model["vocab"]
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if any(vocabulary[prev] >= vocabulary[curr] for prev, curr in pairwise(merged)):
        return None
    non_printable = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    tokens = [*map(chr, byte_decoder), *merged]
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    special_tokens = {_SEPARATOR: _SEPARATOR_ID}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
