"""Whole texts as flat byte arrays, cut into words without one Python object per word.

The functions run inside Spark tasks on Arrow batches. A batch is worked off in
slices of bounded size; a single longer text makes a slice of its own, so no
text is ever cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of words that white space (\x20, \x09-\x0D) parts.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words that every ASCII character but digits and small letters parts.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    """Words of several texts: ``distinct[index]`` are all words in order, and
    text i has those from ``first[i]`` to ``first[i + 1]``."""

    distinct: pa.Array
    index: np.ndarray
    first: np.ndarray


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes on end, and the bounds of each; a null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in slices of about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def word_starts(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which of them begin one; a text's first
    byte never continues the word of the text before."""
    keep = inside[data]
    begin = keep.copy()
    begin[1:] &= ~keep[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begin[heads] = keep[heads]
    return keep, begin


def words(texts: pa.Array, inside: np.ndarray = NOT_SPACE, lower: np.ndarray = LOWER) -> Words:
    """The words of every text, lower-cased by ``lower``; ``inside`` tells their bytes."""
    data, bounds = flat(texts)
    data = lower[data]
    keep, begin = word_starts(data, bounds, inside)
    first = np.searchsorted(np.flatnonzero(begin), bounds)
    kept = data[keep]
    starts = np.flatnonzero(begin[keep])
    return Words(*distinct(kept, np.append(starts, len(kept))), first)


def distinct(data: np.ndarray, cuts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The different pieces between ``cuts`` of ``data``, and each piece's place among them."""
    if len(cuts) < 2:
        return pa.array([], pa.binary()), np.zeros(0, dtype=np.int32)
    pieces = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``starts[i] ... starts[i] + lengths[i] - 1`` for every i, on end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + lengths, lengths)


def mix64(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_pieces(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes between each two ``cuts``, the same in every process."""
    if len(cuts) < 2:
        return np.zeros(0, dtype=np.uint64)
    lengths = np.diff(cuts)
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(cuts[:-1], lengths).astype(np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix64((place << np.uint64(8)) + data + np.uint64(1)), dtype=np.uint64)])
    return mix64(sums[cuts[1:]] - sums[cuts[:-1]] + lengths.astype(np.uint64))


def hash_words(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return hash_pieces(*flat(distinct))
