"""Word shingles of whole texts, and keys under which similar sets of them meet.

A set's shingles are dealt to more parts than two similar sets have differences,
so at least one part is the same in both. The parts' hashes are the keys: texts
that share none can't be similar, and unrelated texts hardly ever share one.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa

from tractwise.llm.words import hash_words, mix64, words

#: Times a set with an empty part is dealt anew before the empty part itself is a key.
DEALS = 4
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts on end, and each text's bounds.

    Texts of fewer than ``size`` words have their whole sequence as one shingle,
    texts without words none.
    """
    found = words(texts)
    word = hash_words(found.distinct)[found.index]
    n = np.diff(found.first)
    counts = np.where(n >= size, n - size + 1, n > 0).astype(np.int64)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(n)), counts)
    start = np.arange(len(owner)) - np.repeat(ends - counts, counts) + found.first[owner]
    hashes = np.zeros(len(owner), dtype=np.uint64)
    for k in range(size):
        inside = k < n[owner]
        at = np.minimum(start + k, max(len(word) - 1, 0))
        hashes = np.where(inside, mix64(hashes * _ODD + word[at] + np.uint64(k + 1)), hashes)
    for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(n))))


class MeetingKeys:
    """Keys for sets whose Jaccard similarity is at least ``percent`` / 100.

    Two such sets differ in few shingles, each of which spoils one part. With
    more filled parts than that, one filled part is the same in both. What is
    beyond that number need not be a key: both sets leave out their smallest
    parts, in one order for all sets, so the largest common part stays in both.
    A large part is a rare one, which texts with a common passage seldom share.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent = percent
        self.bounds = [1]  # sizes are taken together from one bound to the next
        while self.bounds[-1] <= largest:
            self.bounds.append(max(self.bounds[-1] + 1, self.bounds[-1] * 7 // 5))

    def ranges(self, size: int) -> list[tuple[int, int]]:
        """The size ranges in which a set of ``size`` can meet an equal or larger
        one, and in how many shingles the two can differ at most."""
        low, high = (bisect_right(self.bounds, s) - 1 for s in (size, size * 100 // self.percent))
        return [(r, 2 * (self.bounds[r + 1] - 1) * (100 - self.percent) // (100 + self.percent)) for r in range(low, high + 1)]

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """The keys of one set."""
        out = []
        own = mix64(hashes ^ _ODD)
        for where, differences in self.ranges(len(hashes)) if len(hashes) else ():
            parts = 1 + differences + differences // 3
            for deal in range(DEALS):
                part = ((mix64(hashes + np.uint64(deal * 0x51ED2701)) if deal else hashes) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part)
                heads = np.flatnonzero(np.diff(part[order], prepend=-1))
                filled, sums = part[order][heads], np.add.reduceat(own[order], heads)
                enough = len(heads) > differences
                if enough:
                    large = np.lexsort((sums, np.diff(heads, append=len(part))))[-differences - 1 :]
                    filled, sums = filled[large], sums[large]
                if not enough and deal == DEALS - 1:  # too few filled parts, however dealt: empty ones count too
                    empty = np.setdiff1d(np.arange(parts), filled)
                    filled, sums = np.append(filled, empty), np.append(sums, np.zeros(len(empty), dtype=np.uint64))
                out.append(mix64(sums + mix64(filled.astype(np.uint64) + np.uint64((where * DEALS + deal) << 40))))
                if enough:
                    break
        return np.concatenate(out) if out else np.zeros(0, dtype=np.uint64)
