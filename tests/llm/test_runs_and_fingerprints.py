"""Periodic runs and SimHash groups against plain Python."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import xxhash

from tractwise.llm import periodic_runs, simhash_anchors


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each place, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(12, 2 * q):
                found.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def fibonacci(n: int) -> list[int]:
    """A word with as many runs as any of its kind."""
    a, b = [0], [0, 1]
    while len(b) < n:
        a, b = b, b + a
    return b[:n]


def made_up_sequences():
    rng = random.Random(4)
    yield from ([], [1], [1] * 11, [1] * 12, fibonacci(400))
    for gap in (1, 3, 7):
        base = ([0] * gap + [1]) * 6
        yield from (base + base, base + [2] + base, base[::-1] + base + [0] + base)
    for _ in range(300):
        words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words) + 1), rng.randint(1, 40)
            for i in range(start + period, min(len(words), start + rng.randint(2, 6) * period)):
                words[i] = words[i - period]
        yield words


def test_runs_equal_brute_force():
    for words in made_up_sequences():
        assert list(map(tuple, periodic_runs.find_runs(np.array(words, dtype=np.int64)).tolist())) == plain_runs(words), words


@pytest.mark.parametrize("words", [[0] * 200_000, [0] * 60_000 + [1] + [0] * 60_000, ([0, 1] * 20_000 + [0]) * 3])
def test_seeds_stay_in_proportion_to_the_words(words):
    sequence = np.array(words, dtype=np.int64)
    for size in (1024, 16_384):
        names = np.unique(np.lib.stride_tricks.sliding_window_view(sequence, 8)[:, 0], return_inverse=True)[1]
        lags, _ = periodic_runs._seeds(names, size, size, 2 * size)
        assert len(lags) <= 4 * len(words)


def test_run_summaries_and_cut_texts(spark, docs, no_docs, texts):
    # Made-up repeats: a stutter, a line said over and over, and two runs that overlap.
    extra = {900: "so " * 20, 901: "x " + "one two\nthree\t" * 9 + "end", 902: "a b a b a b a b a b a b b a b b a b b a b b", 903: "A a " * 3}
    more = spark.createDataFrame([(i, t, None, None, None) for i, t in extra.items()], docs.schema)
    every = docs.union(more)
    rows = {r["doc_id"]: r for r in periodic_runs.run_summaries(every).collect()}
    cut = {r["doc_id"]: r for r in periodic_runs.cut_repeats(every).collect()}
    assert len(rows) == len(cut) == len(texts) + len(extra)
    for i, text in (texts | extra).items():
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        again = {k for s, n, q in runs for k in range(s + q, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in again)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        assert tuple(rows[i]) == (i, len(runs), s, n, q, 1000 * n // q if runs else None, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept).hexdigest())
        assert cut[i]["text"] == (kept.decode() if runs else text)
    assert cut[901]["text"] == "x one two three end" and cut[5]["size"] == "own"
    assert periodic_runs.run_summaries(no_docs).count() == periodic_runs.cut_repeats(no_docs).count() == 0


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + size] for i in range(len(words) - size + 1)] or [words] * bool(words)
    hashes = [xxhash.xxh64(b" ".join(s), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_fingerprints_meet_at_an_anchor():
    rng = random.Random(6)
    own = np.array([rng.getrandbits(64) for _ in range(3000)], dtype=np.uint64)
    other = own.copy()
    for _ in range(3):
        other ^= np.array([1 << rng.randrange(64) for _ in own], dtype=np.uint64)
    homes: list[set] = [set() for _ in own]
    near: list[set] = [set() for _ in own]
    for sets, prints, only_home in ((homes, own, True), (near, other, False)):
        for at, anchor, home in simhash_anchors.anchors(prints):
            for i, a in zip(at.tolist(), anchor.tolist(), strict=True) if home or not only_home else ():
                sets[i].add(a)
    assert all(len(h) == 2 and h & n for h, n in zip(homes, near, strict=True))


def test_thinned_links_connect_the_same_nodes():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 900, (2, 600))

    def groups(a, b):
        label = {int(n): int(n) for n in np.concatenate([a, b])}
        for _ in label:
            before = dict(label)
            for i, j in zip(a.tolist(), b.tolist(), strict=True):
                label[i] = label[j] = min(label[i], label[j])
            if label == before:
                return {n: low for n, low in label.items() if n != low}

    few = simhash_anchors.thinned(a, b)
    assert groups(*few) == groups(a, b) and len(few[0]) < len(np.unique([a, b]))


def test_fingerprint_groups_equal_brute_force(spark, docs, no_docs, texts):
    base = texts[12].split()
    # Made-up near copies, a repeated id and a row without one.
    extra = [(800 + k, " ".join([*base[:k], "other", *base[k:]])) for k in range(60)] + [(0, "quite another text than the null one"), (None, texts[12])]
    rows = [*texts.items(), *extra]
    every = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], docs.schema)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = dict(zip(prints, prints, strict=True))
    for _ in group:
        group = {p: min(g for q, g in group.items() if (p ^ q).bit_count() <= 3) for p in group}
    first = {g: min((i for (i, _), p in zip(rows, prints, strict=True) if group[p] == g and i is not None), default=None) for g in group.values()}
    expected = sorted((str(i), f"{p:016x}", first[group[p]]) for (i, _), p in zip(rows, prints, strict=True))
    found = simhash_anchors.similar_fingerprints(every).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in found) == expected
    assert simhash_anchors.similar_fingerprints(no_docs).count() == 0


def test_linked_fingerprints_are_not_broadcast(spark):
    docs = spark.createDataFrame([(k, f"one two three {k % 3}") for k in range(12)], "doc_id long, text string")
    found = simhash_anchors.similar_fingerprints(docs)
    assert {r.component_id for r in found.collect()} <= {0, 1, 2}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
