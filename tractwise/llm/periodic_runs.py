"""Find stretches of text that repeat themselves word by word, and cut the repeats.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that is at least twice as long as q and at least ``SHORTEST`` words,
and that no neighbouring word extends. In a run the words q apart agree over at
least ``max(SHORTEST - q, q)`` places. So a sequence of k words occurs twice, q
apart, for every run with k <= q < 2k, and one of six words for all with q < 12.
These pairs are the seeds; each is extended along its diagonal, the places
with the same distance q, as far as the words agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tractwise.llm.words import NOT_SPACE, gather, slices, words
from tractwise.llm.workers import map_batches

#: Words in the shortest run.
SHORTEST = 12
SCHEMA = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string"
_SAME_BYTES = np.arange(256, dtype=np.uint8)


def _named(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each different pair, and how often each pair occurs."""
    _, names, counts = np.unique(left.astype(np.int64) * (int(right.max(initial=0)) + 1) + right, return_inverse=True, return_counts=True)
    return names, counts[names]


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Names of the sequences that ``left`` begins and ``right`` goes on with
    ``shift`` words later; -1 for those that occur only once."""
    out = np.full(len(left), -1, dtype=np.int32)
    at = np.flatnonzero((left[: max(len(left) - shift, 0)] >= 0) & (right[shift:] >= 0))
    names, counts = _named(left[at], right[at + shift])
    out[at[counts > 1]] = names[counts > 1]
    return out


def _seeds(sequence: np.ndarray, size: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags from ``low`` to below ``high`` and first places of pairs of equal
    sequences of ``size`` words, at least one pair for every run with such a period.

    Occurrences at most half a sequence apart form a chain, a periodic stretch of
    its own. A run of longer period ends where one of the two chains ends that its
    last pair lies in, so a pair counts only if one of it ends its chain. That keeps
    the number of pairs in proportion to the words, whatever repeats in them.
    """
    at = np.flatnonzero(sequence >= 0)
    stride = 3 * len(sequence)  # wide enough that no lag reaches the next sequence's places
    keys = np.sort(sequence[at].astype(np.int64) * stride + at)
    ends = np.diff(keys, append=np.iinfo(np.int64).max) > size // 2
    chain = np.cumsum(ends) - ends
    last = np.flatnonzero(ends)

    def near(first: int, behind: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = np.searchsorted(keys, keys[last] + first), np.searchsorted(keys, keys[last] + behind)
        return np.repeat(last, b - a), gather(a, b - a)

    (i, j), (later, earlier) = near(low, high), near(1 - high, 1 - low)
    i, j = np.concatenate([i, earlier]), np.concatenate([j, later])
    if low > size // 2:  # a chain's own period is shorter than these lags
        i, j = i[chain[i] != chain[j]], j[chain[i] != chain[j]]
    return keys[j] - keys[i], keys[i] % stride


def _agreeing(levels: list[tuple[int, np.ndarray]], i: np.ndarray, j: np.ndarray, step: int) -> np.ndarray:
    """Over how many places the words at ``i`` and ``j`` and those after them agree
    (``step`` 1), or those before them (``step`` -1). What is left is always shorter
    than the sequences last compared, so each length is tried once."""
    far = np.zeros(len(i), dtype=np.int64)
    for size, sequence in reversed(levels):
        a, b = (at + far if step > 0 else at - far - size for at in (i, j))
        inside = (a >= 0) & (b < len(sequence))
        names = sequence[np.where(inside, a, 0)]
        far += size * (inside & (names >= 0) & (names == sequence[np.where(inside, b, 0)]))
    return far


def find_runs(word: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run in a sequence of integers,
    by start, then period."""
    one = _joined(word, np.zeros_like(word), 0)
    two = _joined(one, one, 1)
    four = _joined(two, two, 2)
    size = SHORTEST // 2
    levels = [(1, one), (2, two), (4, four), (size, _joined(four, two, 4))]
    seeds = []
    while (levels[-1][1] >= 0).any():
        size, sequence = levels[-1]
        lags, places = _seeds(sequence, size, size if len(levels) > 4 else 1, 2 * size)
        lags, places = np.divmod(np.unique(lags * len(word) + places), len(word))
        # A seed reaches over its sequence: one that begins no further on, with the same lag, is in the same agreement.
        new = (np.diff(lags, prepend=0) > 0) | (np.diff(places, prepend=0) > size)
        seeds.append(np.stack([lags[new], places[new]]))
        levels.append((2 * size, _joined(sequence, sequence, size)))
    lag, place = np.concatenate(seeds, axis=1) if seeds else np.zeros((2, 0), dtype=np.int64)
    start = place - _agreeing(levels, place, place + lag, -1)
    length = place + _agreeing(levels, place, place + lag, 1) + lag - start
    runs = np.stack([start, length, lag], axis=1)[length >= np.maximum(SHORTEST, 2 * lag)]
    # A multiple of a run's period has the same bounds.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words a run contains after its first period."""
    bounds = np.zeros(n + 1, dtype=np.int64)
    np.add.at(bounds, runs[:, 0] + runs[:, 2], 1)
    np.add.at(bounds, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(bounds)[:n] > 0


def _runs_by_text(texts: pa.Array) -> Iterator[np.ndarray]:
    found = words(texts, NOT_SPACE, _SAME_BYTES)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    # Words of different texts never agree.
    runs = find_runs(_named(owner, found.index.astype(np.int64))[0])
    bounds = np.searchsorted(runs[:, 0], found.first)
    for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
        yield runs[a:b] - [found.first[text], 0, 0]


def _collapsed(text: str | None, runs: np.ndarray) -> bytes:
    own = (text or "").encode().split()
    return b" ".join(compress(own, ~repeated_words(runs, len(own))) if len(runs) else own)


def _summary(text: str | None, runs: np.ndarray) -> tuple:
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs.tolist())
    start, length, period = runs[np.lexsort((runs[:, 2], runs[:, 0], -runs[:, 1]))[0]].tolist() if len(runs) else (None, None, None)
    exponent = 1000 * length // period if len(runs) else None
    digests = (hashlib.sha256(b).hexdigest() for b in (listed.encode(), _collapsed(text, runs)))
    return len(runs), start, length, period, exponent, *digests


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    for rows in slices(batches, "text"):
        columns = zip(*(_summary(text.as_py(), runs) for text, runs in zip(rows["text"], _runs_by_text(rows["text"]), strict=True)), strict=True)
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True))], names=names)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in slices(batches, "text"):
        place = rows.schema.get_field_index("text")
        texts = [text.as_py() if not len(runs) else _collapsed(text.as_py(), runs).decode() for text, runs in zip(rows["text"], _runs_by_text(rows["text"]), strict=True)]
        yield rows.set_column(place, "text", pa.array(texts, pa.string()))


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` its runs: how many there are, the longest one (the
    first, then that of shortest period, among equals), and digests of the list of
    all runs and of the text without repeats, its words parted by one space.

    Words are parted by white space (``\\x20``, ``\\x09`` to ``\\x0D``) and compared as they
    are. Null and empty texts have no runs and collapse to the empty text. Null and
    repeated ids stay as they are; other columns are ignored; an empty table gives
    no rows.
    """
    return map_batches(docs.select("doc_id", "text"), _summaries, SCHEMA)


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each run cut to its first period. Texts without runs, null
    and empty ones included, and all other columns stay as they are; in a text
    that is cut, single spaces part the words."""
    return map_batches(docs, _cut, docs.schema)
