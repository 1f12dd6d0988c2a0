"""Simple-8b packing of unsigned integers into 64-bit words.

The top four bits of a word, its selector, tell how many integers the other 60
bits hold and how wide each is. Selector 0 is an escape: the next word holds
one integer of over 60 bits. Integers are packed in independent blocks, so that
packing and unpacking run over all blocks at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Integers in a word of each selector; selector 0 escapes, selector 1 is not used.
COUNTS = np.array([1, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60 // n if n else 0 for n in COUNTS])


def _fitting_selectors(widths: np.ndarray) -> np.ndarray:
    """The selector that takes most integers from each place on; ``widths`` has one row for each block."""
    columns = widths.shape[1]
    best = np.where(widths > 60, 0, 15).astype(np.uint8)
    widest, n = widths, 1
    for selector in range(14, 1, -1):
        while n < COUNTS[selector]:
            step = min(n, COUNTS[selector] - n)
            ahead = np.zeros_like(widest)
            ahead[:, : columns - step] = widest[:, step:]
            widest = np.maximum(widest, ahead)
            n += step
        best[widest <= WIDTHS[selector]] = selector
    return best


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words, and at which word each block of ``BLOCK`` integers starts."""
    blocks = -(-len(values) // BLOCK)
    padded = np.zeros((blocks, BLOCK), dtype=np.uint64)
    padded.ravel()[: len(values)] = values
    sizes = np.full(blocks, BLOCK)
    if blocks:
        sizes[-1] = len(values) - BLOCK * (blocks - 1)
    widths = np.zeros(padded.shape, dtype=np.uint8)
    top = int(values.max()) if len(values) else 0
    for bit in range(top.bit_length()):
        widths += padded >= np.uint64(1 << bit)
    selectors = _fitting_selectors(widths)
    at, live, steps = np.zeros(blocks, dtype=np.int64), np.arange(blocks), []
    while len(live):
        chosen = selectors[live, at[live]]
        steps.append((live, at[live].copy(), chosen))
        at[live] += COUNTS[chosen]
        live = live[at[live] < sizes[live]]
    if not steps:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    block, place, chosen = (np.concatenate(x) for x in zip(*steps, strict=True))
    order = np.lexsort((place, block))
    block, place, chosen = block[order], place[order], chosen[order]
    room = 1 + (chosen == 0)
    target = np.cumsum(room) - room
    words = np.zeros(int(room.sum()), dtype=np.uint64)
    wide = np.pad(padded, ((0, 0), (0, 60)))
    for selector in np.unique(chosen):
        mine = np.flatnonzero(chosen == selector)
        if selector == 0:
            words[target[mine] + 1] = wide[block[mine], place[mine]]
            continue
        word = np.full(len(mine), int(selector) << 60, dtype=np.uint64)
        for k in range(COUNTS[selector]):
            word |= wide[block[mine], place[mine] + k] << np.uint64(k * WIDTHS[selector])
        words[target[mine]] = word
    return words, target[np.searchsorted(block, np.arange(blocks))]


def unpack(words: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` integers that ``pack`` has packed."""
    out = np.zeros(total, dtype=np.uint64)
    if not total:
        return out
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.append(starts[1:], len(words))
    # A word after an escape is data, whatever its top bits say.
    raw = np.zeros(len(words) + 1, dtype=bool)
    for i in np.flatnonzero(selectors == 0):
        raw[i + 1] = not raw[i]
    raw = raw[:-1]
    counts = np.where(raw, 0, COUNTS[selectors])
    before = np.cumsum(counts) - counts
    block = np.repeat(np.arange(len(starts)), ends - starts)
    place = before - before[starts][block] + block * BLOCK
    limit = np.minimum((block + 1) * BLOCK, total)
    for selector in np.unique(selectors[~raw]):
        mine = np.flatnonzero((selectors == selector) & ~raw)
        if selector == 0:
            out[place[mine]] = words[mine + 1]
            continue
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            inside = place[mine] + k < limit[mine]
            out[place[mine][inside] + k] = (words[mine][inside] >> np.uint64(k * WIDTHS[selector])) & mask
    return out
