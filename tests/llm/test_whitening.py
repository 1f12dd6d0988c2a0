"""Whitened embeddings against numpy's own eigenvectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tractwise.llm import whitening


def test_eigenvectors_of_clustered_eigenvalues():
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.arange(40.0) + 1, np.repeat([5.0, 1.0], 20), 1 + np.arange(40) * 1e-9, np.append(np.zeros(30), 10.0 ** np.arange(10)), np.zeros(40)):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        size = max(values.max(), 1e-300)
        assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * size
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
        assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-13 * size


def test_whitened_rows_equal_numpy(spark):
    rng = np.random.default_rng(3)
    rows = {i: (rng.normal(0, 1, 12) * np.arange(1, 13)).tolist() for i in range(500)}
    rows |= {600 + i: rows[0] for i in range(200)}  # one vector many times
    rows |= {900: None, 901: [None] * 12, 902: [float("nan")] * 12, 903: [float("-inf")] + [0.0] * 11, 904: [0.5, 0.25], 905: []}
    df = spark.createDataFrame([(i, v, "own") for i, v in rows.items()], "vec_id long, embedding array<double>, whitened string").repartition(5)
    x = df.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x"))
    found = whitening.whiten(x, 8).orderBy("vec_id", "component").collect()

    used = [i for i in sorted(rows) if not 900 <= i <= 903]
    whole = np.array([np.floor(1024 * np.pad(rows[i], (0, 12 - len(rows[i])))) + 100_000 for i in used])
    apart = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(used))
    expected = np.abs(apart @ vectors[:, :-9:-1] / np.sqrt(values[:-9:-1]))
    assert [(r["vec_id"], r["component"]) for r in found] == [(i, k) for i in used for k in range(1, 9)]
    assert np.abs(np.abs([r["whitened"] for r in found]) - expected.ravel()).max() < 1e-9
    sums = [int(s) for s in whole.sum(axis=0)]
    deviation = [sum((len(used) * int(c) - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in whole]
    assert [r["deviation"] for r in found] == np.repeat(deviation, 8).tolist()
    assert np.allclose([r["explained"] for r in found[:8]], values[:-9:-1] / values.sum(), rtol=1e-9)
    assert {r["n"] for r in found} == {len(used)} and {r["identity_error"] < 1e-12 for r in found} == {True}


def test_vectors_without_variance_and_without_rows(spark):
    same = spark.createDataFrame([(i, [3, 4]) for i in range(5)], "vec_id long, x array<long>")
    assert {tuple(r)[1:] for r in whitening.whiten(same).collect()} == {(k, 5, 0, None, None, None) for k in (1, 2)}
    large = spark.createDataFrame([(1, [1e300]), (2, [-1e300])], "vec_id long, embedding array<double>")
    found = whitening.whiten(large.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x"))).collect()
    assert sorted(abs(r["whitened"]) for r in found) == [1.0, 1.0] and {r["deviation"] for r in found} == {None}
    assert whitening.whiten(same.limit(0)).count() == 0
