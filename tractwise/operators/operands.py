"""Put the cells of geographies together into operands of measures, in Spark's Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Functions of this module run in Python workers, which need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Geographies whose cells are spread out at a time.
PORTION = 1_000


def matrices(blocks: pa.ListArray, places: np.ndarray, width: int) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For ``value`` and ``margin``, a row of numbers for each geography, and which of them are not null.

    ``places`` has the column of every place. ``cell`` only tells which cells there are.
    """
    rows = blocks.flatten()
    owner = np.repeat(np.arange(len(blocks)), blocks.value_lengths().to_numpy())
    lengths = rows.field("value").value_lengths().to_numpy()
    row = np.repeat(np.arange(len(rows)), lengths)
    slot = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    has = (rows.field("present").to_numpy()[row] >> slot) & 1 == 1
    at = owner[row[has]], places[rows.field("span").to_numpy()[row[has]] * 64 + slot[has]]
    found = {}
    for name in ("value", "margin"):
        own = rows.field(name).flatten()
        numbers, known = np.zeros((len(blocks), width)), np.zeros((len(blocks), width), dtype=bool)
        numbers[at] = own.fill_null(0).to_numpy()[has]
        known[at] = own.is_valid().to_numpy(zero_copy_only=False)[has]
        found[name] = numbers, known
    there = np.zeros((len(blocks), width), dtype=bool)
    there[at] = True
    return found | {"cell": (there, there)}


def add_up(
    operands: Sequence[Sequence[int]], places: np.ndarray, codes: Sequence[float], controlled: float
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Geographies with their ``blocks`` to the same with ``parts``, an array by ``operands``.

    An operand names the columns of its cells. ``codes`` mark missing values, and
    ``controlled`` a margin of zero.
    """
    width = int(places.max()) + 1

    def parts(blocks: pa.ListArray) -> pa.ListArray:
        found = matrices(blocks, places, width)
        (value, valued), (margin, margined), (there, _) = found["value"], found["margin"], found["cell"]
        known = valued & ~np.isin(value, codes)
        error = np.where(margin == controlled, 0.0, margin)
        sure = known & margined & ~np.isin(error, codes)
        amount, squared = np.where(known, value, 0.0), np.where(sure, error * error, 0.0)
        shape = len(blocks), len(operands)
        total, square, single = np.zeros(shape), np.zeros(shape), np.zeros(shape)
        empty, unsure, several = (np.zeros(shape, dtype=bool) for _ in range(3))
        for k, columns in enumerate(operands):
            if len(columns) == 1:
                c = columns[0]
                total[:, k], empty[:, k] = value[:, c], ~valued[:, c]
                single[:, k], several[:, k] = error[:, c], ~sure[:, c]
                unsure[:, k] = there[:, c] & ~sure[:, c]
            else:
                several[:, k] = True
                for c in columns:
                    total[:, k] += amount[:, c]
                    unsure[:, k] |= known[:, c] & ~sure[:, c]
            for c in columns:
                square[:, k] += squared[:, c]
        fields = [pa.array(total.ravel(), mask=empty.ravel(), from_pandas=False), pa.array(square.ravel()), pa.array(single.ravel(), mask=several.ravel(), from_pandas=False), pa.array(unsure.ravel())]
        bounds = np.arange(len(blocks) + 1, dtype=np.int32) * len(operands)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, names=["total", "square", "margin", "unsure"]))

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PORTION):
                rows = batch.slice(start, PORTION)
                yield pa.RecordBatch.from_arrays([rows["geo_id"], parts(rows["blocks"])], names=["geo_id", "parts"])

    return added
