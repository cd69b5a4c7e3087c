"""Vectorised 64-bit hashes of words and of runs of words, for use inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds the arrays that a task works on at a time, except that a text is never cut.
SLICE_BYTES = 4 * 2**20

_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 8


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about :data:`SLICE_BYTES` in the column ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        filled = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        for first, end in pairwise([*run_starts(filled), len(batch)]):
            yield batch.slice(first, end - first)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where any of the columns differs from the row before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def group_equal_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The group of each value, and for each group one member and the number of members."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    sizes = np.diff(starts, append=len(values))
    group = np.empty(len(values), np.int32)
    group[order] = np.repeat(np.arange(len(starts), dtype=np.int32), sizes)
    return group, order[starts], sizes


def is_member(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each value is one of the members, by a hash table instead of a sort."""
    return pc.is_in(values, pa.array(members)).to_numpy(zero_copy_only=False)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``[2, 0, 1]``: the owners ``[0, 0, 2]`` and the places within them ``[0, 1, 0]``."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]


class Words:
    """The words of some texts, none of them null: the runs of bytes between ASCII white space.

    Text ``i`` has ``counts[i]`` words from word ``firsts[i]`` on. It begins at byte ``offsets[i]``
    of a buffer in which the words have their ``starts`` and ``ends``.
    """

    def __init__(self, texts: pa.Array) -> None:
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" " * _CHUNK_BYTES
        )
        self.offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded) + 1)
        self._bytes = np.frombuffer(padded.buffers()[2], np.uint8, self.offsets[-1])
        blank = (self._bytes == 0x20) | (self._bytes - 0x09 <= 0x0D - 0x09)
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        self.starts, self.ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = bounds[:-1]
        self.counts = np.diff(bounds)

    def hashes(self) -> np.ndarray:
        """One hash per word, summed over its chunks of eight bytes."""
        word, chunk = expand_counts(-((self.starts - self.ends) // _CHUNK_BYTES))
        at = self.starts[word] + _CHUNK_BYTES * chunk
        left = (self.ends[word] - at).astype(np.uint64)
        from_byte = np.ndarray(
            len(self._bytes) - _CHUNK_BYTES + 1, "<u8", self._bytes, strides=1
        )
        content = from_byte[at] << (8 * (_CHUNK_BYTES - np.minimum(left, _CHUNK_BYTES)))
        return np.add.reduceat(
            mixed(content + left * np.uint64(_BASE)), np.flatnonzero(chunk == 0)
        )


class RollingHash:
    """Hashes of any runs of words in constant time each, from polynomial prefix sums."""

    def __init__(self, words: Words) -> None:
        hashes = words.hashes()
        self._firsts = words.firsts
        self._powers = np.cumprod(np.full(len(hashes), _BASE, np.uint64))
        inverses = np.cumprod(np.full(len(hashes), pow(_BASE, -1, 2**64), np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * inverses)]
        )

    def __call__(
        self, text: np.ndarray, start: np.ndarray, width: np.ndarray | int
    ) -> np.ndarray:
        """The signed hashes of ``width`` words from the word ``start`` of each given ``text``."""
        first = self._firsts[text] + start
        run = (self._sums[first + width] - self._sums[first]) * self._powers[first]
        return mixed(run).view(np.int64)
