"""What a costly function makes of words, kept in a Python worker for later slices and tasks."""

from __future__ import annotations

import weakref
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tractwise.llm.words import gather

#: New words handed to ``make`` at a time, which bounds what it needs besides its result.
PORTION = 8_000


_kept: weakref.WeakSet[Memo] = weakref.WeakSet()
_job = ""


def start_job(name: str) -> None:
    """Called by every task: what the tasks of another job remembered is given up."""
    global _job
    if name != _job:
        _job = name
        for memo in _kept:
            memo.clear()


class Memo:
    """Runs of numbers per distinct word, made once by ``make`` and kept.

    ``make`` takes new words and returns how many numbers each has, and all of
    them on end. Beyond ``limit`` words or ``room`` numbers only those asked for more
    than once are kept, and beyond half of it none; what is dropped is made anew when
    it is next needed, so memory stays bounded and results the same.
    """

    def __init__(self, make: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 600_000, room: float = np.inf):
        self.make, self.limit, self.room = make, limit, room
        self.clear()
        _kept.add(self)

    def clear(self) -> None:
        self.places: dict[bytes, int] = {}
        self.starts = np.zeros(1, dtype=np.int64)
        self.asked = np.zeros(0, dtype=np.int32)
        self.values: np.ndarray | None = None

    def shrink(self) -> None:
        often = np.flatnonzero(self.asked > 1)
        lengths = np.diff(self.starts)[often]
        if self.values is None or len(often) > self.limit // 2 or lengths.sum() > self.room / 2:
            return self.clear()
        keys = list(self.places)
        self.values = self.values[gather(self.starts[often], lengths)]
        self.starts = np.append(0, np.cumsum(lengths))
        self.places = {keys[i]: place for place, i in enumerate(often.tolist())}
        self.asked = np.ones(len(often), dtype=np.int32)

    def __call__(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each word's numbers start, how many it has, and the array that holds them."""
        keys = distinct.to_pylist()
        if len(self.places) + len(keys) > self.limit or self.starts[-1] > self.room:
            self.shrink()
        new = [k for k in keys if k not in self.places]
        if new or self.values is None:
            made = [self.make(new[i : i + PORTION]) for i in range(0, max(len(new), 1), PORTION)]
            lengths, values = (np.concatenate(part) for part in zip(*made, strict=True))
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)])
            self.values = values if self.values is None else np.concatenate([self.values, values])
            self.asked = np.concatenate([self.asked, np.zeros(len(new), dtype=np.int32)])
        at = np.fromiter(map(self.places.__getitem__, keys), dtype=np.int64, count=len(keys))
        self.asked[at] += 1
        return self.starts[at], self.starts[at + 1] - self.starts[at], self.values


def runs(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the words ``index`` names, on end, and how many each has."""
    counts = lengths[index]
    return values[gather(starts[index], counts)], counts
