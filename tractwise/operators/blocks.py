"""Gather the cells of a block into few rows in Spark's Python workers, as they are read."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Functions of this module run in Python workers, which need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The columns that tell the blocks of a file apart.
BLOCK = ("geo_id", "table_id", "src_file_name", "landed_at")


def changes(columns: Iterable[pa.Array], n: int) -> np.ndarray:
    """For each of ``n`` rows, whether it is the first or differs from the one before; nulls differ."""
    new = np.zeros(n, dtype=bool)
    new[:1] = True
    for column in columns:
        new[1:] |= pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
    return new


def listed(keys: Sequence[str], value: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each stretch of rows with equal ``keys``: the keys and all ``value`` in an array."""

    def lists(batch: pa.RecordBatch) -> pa.RecordBatch:
        heads = np.flatnonzero(changes((batch[k] for k in keys), len(batch)))
        found = pa.ListArray.from_arrays(pa.array(np.append(heads, len(batch)), pa.int32()), batch[value])
        return pa.RecordBatch.from_arrays([*(batch[k].take(pa.array(heads)) for k in keys), found], names=[*keys, value])

    return lambda batches: (lists(batch) for batch in batches if len(batch))


def without_copies(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    """The first of all rows that are equal in ``keys``."""
    group = np.zeros(len(batch), dtype=np.int64)
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        first, group = np.unique(group * len(batch) + codes, return_index=True, return_inverse=True)[1:]
    return batch if len(first) == len(batch) else batch.take(pa.array(np.sort(first)))


def gather(values: Sequence[str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cells (``BLOCK``, ``span``, ``slot`` and ``values``) to one row for each stretch of rows
    of one block and span with rising slots.

    ``present`` has a bit for every slot of a stretch; the arrays hold its values by slot.
    A cell without a slot only tells that the block exists.
    """

    def gathered(batch: pa.RecordBatch) -> pa.RecordBatch:
        slot = pc.fill_null(batch["slot"], -1).to_numpy().astype(np.int64)
        new = changes((batch[c] for c in BLOCK), len(batch))
        block = np.cumsum(new) - 1
        filled = np.zeros(len(batch), dtype=bool)
        filled[block[slot >= 0]] = True
        rows = np.flatnonzero((slot >= 0) | (new & ~filled[block]))
        block, slot, span = block[rows], slot[rows], pc.fill_null(batch["span"], -1).to_numpy()[rows]
        starts = np.ones(len(rows), dtype=bool)
        starts[1:] = (np.diff(block) != 0) | (np.diff(span) != 0) | (np.diff(slot) <= 0)
        heads = np.flatnonzero(starts)
        ends = np.cumsum(slot[np.append(heads[1:], len(rows)) - 1] + 1)
        bounds = np.append(0, ends)
        has = slot >= 0
        places = (bounds[np.cumsum(starts) - 1] + slot)[has]
        bits = np.where(has, np.left_shift(np.int64(1), np.maximum(slot, 0)), 0)
        columns = [batch[c].take(pa.array(rows[heads])) for c in (*BLOCK, "span")] + [pa.array(np.bitwise_or.reduceat(bits, heads))]
        for name in values:
            own = batch[name].take(pa.array(rows[has]))
            known = own.is_valid().to_numpy(zero_copy_only=False)
            numbers = pc.fill_null(own, 0).to_numpy(zero_copy_only=False)
            filled, missing = np.zeros(bounds[-1], dtype=numbers.dtype), np.ones(bounds[-1], dtype=bool)
            filled[places], missing[places] = numbers, ~known
            columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(filled, mask=missing, from_pandas=False)))
        return without_copies(pa.RecordBatch.from_arrays(columns, names=[*BLOCK, "span", "present", *values]), (*BLOCK, "span", "present"))

    return lambda batches: (gathered(batch) for batch in batches if len(batch))
