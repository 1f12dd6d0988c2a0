"""Connected groups of similar sets, found by T-occurrence search.

Sets that overlap a query in at least T elements occur in at least T of its
elements' inverted lists. The longest lists are set aside: the short ones are
merged into counts, and only sets that come often enough there are looked up in
the long lists by binary search.
"""

from __future__ import annotations

import numpy as np

from tractwise.llm.words import gather

#: Look-ups in long lists that are made in one go.
LOOK_UPS = 1 << 20


class InvertedLists:
    """The sets that hold each element, for sets of distinct elements."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.first = np.append(0, np.cumsum(self.sizes))
        _, element = np.unique(np.concatenate(sets), return_inverse=True)
        self.element = element
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(element, kind="stable")]
        self.lengths = np.bincount(element)
        self.entries = np.repeat(np.arange(len(self.lengths)), self.lengths) * len(sets) + self.holders  # ascending
        self.starts = np.cumsum(self.lengths) - self.lengths

    def overlaps(self, query: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The sets that share at least ``least`` elements with set ``query``, and how many."""
        lists = self.element[self.first[query] : self.first[query + 1]]
        lists = lists[np.argsort(self.lengths[lists])]
        # Long lists cost a look-up for each set left, short ones their length.
        aside = min(least - 1, int(least / (0.1 * np.log2(max(self.lengths[lists[-1]], 2)) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        counts = np.bincount(self.holders[gather(self.starts[short], self.lengths[short])], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= least - aside)
        counts = counts[found]
        while len(long) and len(found):
            some, long = np.split(long, [max(1, LOOK_UPS // len(found))])
            wanted = some[:, None] * len(self.sizes) + found
            place = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
            counts += (self.entries[place] == wanted).sum(axis=0)
            enough = counts >= least - len(long)
            found, counts = found[enough], counts[enough]
        return found, counts


def connected(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest place of a set it is connected with by links of
    Jaccard similarity ``percent`` / 100 or more.

    Two sets that are already connected need no search. It ends when all sets
    not yet searched for lie in one group.
    """
    group = np.arange(len(sets))
    if len(sets) < 2:
        return group
    lists = InvertedLists(sets)
    waiting = np.ones(len(sets), dtype=bool)
    while True:
        left = np.flatnonzero(waiting)
        sizes = np.bincount(group[left])
        outside = left[group[left] != sizes.argmax()]
        if not len(outside):
            return group
        query = outside[0]
        waiting[query] = False
        own = lists.sizes[query]
        found, shared = lists.overlaps(query, max(1, -(-own * percent // 100)))
        linked = found[100 * shared >= percent * (own + lists.sizes[found] - shared)]
        groups = np.unique(group[linked])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
