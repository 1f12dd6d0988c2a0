"""Whiten embeddings: uncorrelated components of unit variance, largest variance first.

The covariance is summed on the cluster over whole numbers, so it is exact and
the same whatever way the rows are dealt. Its eigenvectors are found in 32-bit
precision and then corrected by matrix products in higher precision, each round
of which squares the error (Ogita and Aishima). Eigenvalues too close to be told
apart are solved again among themselves, where their differences count fully.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.workers import map_batches
from tractwise.session import scratch_path

#: An entry is counted in this many parts of one, from this offset on.
SCALE, OFFSET = 1024, 100_000
#: Entries beyond it count as it; sums of squares stay finite.
LARGEST = 1 << 40
ROUNDS = 12


def fixed_point(vector: Column) -> Column:
    """A vector's entries as whole numbers; null for a vector that is null or has
    null or non-finite entries."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))  # NaN is above infinity
    whole = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(float(LARGEST))), F.lit(-float(LARGEST))) * SCALE) + OFFSET)
    return F.when(finite, whole)


def _matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows of one matrix, filled up with entries of zero, and which entries are own."""
    lengths = np.diff(column.offsets.to_numpy())
    own = np.arange(width) < lengths[:, None]
    out = np.full(own.shape, OFFSET, dtype=np.int64)
    out[own] = column.flatten().to_numpy()
    return out, own


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per entry: its sum, and how many vectors have it; the last row counts all vectors."""
    total, count, n = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), 0
    for rows in batches:
        if rows.num_rows:
            whole, own = _matrix(rows["x"], int(max(np.diff(rows["x"].offsets.to_numpy()).max(), len(total))))
            more = (0, whole.shape[1] - len(total))
            total, count, n = np.pad(total, more) + (whole * own).sum(axis=0), np.pad(count, more) + own.sum(axis=0), n + rows.num_rows
    yield pa.RecordBatch.from_arrays([pa.array(np.append(np.arange(len(total)), -1)), pa.array(np.append(total, 0)), pa.array(np.append(count, n))], names=["entry", "total", "n"])


def _products(middle: np.ndarray):
    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the products of every two entries, each less its ``middle``, and of the entries."""
        width = len(middle)
        total = np.zeros((width + 1, width))
        for rows in batches:
            apart = (_matrix(rows["x"], width)[0] - middle).astype(np.float64)
            total += np.vstack([apart.T @ apart, apart.sum(axis=0)])
        a, b = np.nonzero(np.arange(width + 1)[:, None] >= np.arange(width))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b])], names=["a", "b", "total"])

    return products


def _refined(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix in extended precision."""
    size = np.linalg.norm(matrix.astype(np.float64))
    vectors = np.linalg.eigh((matrix / (size or 1)).astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(ROUNDS):
        skew = np.eye(len(matrix)) - vectors.T @ vectors
        seen = vectors.T @ matrix @ vectors
        values = np.diag(seen) / (1 - np.diag(skew))
        unsure = 2 * (np.linalg.norm((seen - np.diag(values)).astype(np.float64)) + size * np.linalg.norm(skew.astype(np.float64)))
        gap = values - values[:, None]
        apart = np.abs(gap) > max(unsure, 16 * np.finfo(np.float64).eps * size)
        change = np.where(apart, (seen + values * skew) / np.where(apart, gap, 1), skew / 2)
        vectors = vectors + vectors @ change
        largest = np.abs(change).max(initial=0)
        if largest < 1e-17 or (largest < 1e-12 and largest > before / 2):
            break
        before = largest
    # Values that lie too close together are solved among themselves, less their mean.
    order = np.argsort(values)
    for close in np.split(order, np.flatnonzero(np.diff(values[order]) > unsure) + 1):
        own, mean = vectors[:, close], values[close].mean()
        inner = own.T @ (matrix @ own - mean * own)
        if len(close) > 1 and 16 * np.finfo(np.float64).eps * size < np.linalg.norm(inner.astype(np.float64)) < size / 2:
            differences, turned = _refined((inner + inner.T) / 2)
            values[close], vectors[:, close] = mean + differences, own @ turned
    return values, vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a covariance matrix, falling, and unit eigenvectors as columns, to double precision."""
    values, vectors = _refined(matrix.astype(np.longdouble))
    vectors = vectors + vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2  # what clusters have left of the right angles
    order = np.argsort(-values, kind="stable")
    return np.maximum(values[order], 0).astype(np.float64), vectors[:, order].astype(np.float64)


def _projected(n: int, sums: np.ndarray, middle: np.ndarray, axes: np.ndarray):
    rest = sums - n * middle

    def projected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            apart = _matrix(rows["x"], len(middle))[0] - middle
            far = n * apart - rest
            fits = ((n * apart.astype(np.float64) - rest) ** 2).sum(axis=1) < 2.0**63
            whitened = (apart - rest / n) @ axes
            yield pa.RecordBatch.from_arrays([rows["vec_id"], pa.array((far * far).sum(axis=1), mask=~fits), pa.array(list(whitened), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    return projected


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whitened components of the vectors ``x``, arrays of whole numbers, by ``vec_id``.

    One row for each row and component, from 1 on by falling variance: ``n``, the
    number of vectors; ``deviation``, the squared distance of ``n * x`` from the sum
    of all vectors (null if no long holds it); ``whitened``, the vector's place on
    the component in standard deviations; ``explained``, the component's share of
    all variance; ``identity_error``, the largest entry by which the covariance of
    the whitened components differs from the identity.

    Null vectors are left out. A shorter vector lacks entries of zero. A component
    without variance has null ``whitened``. Null and repeated ids stay as they are;
    other columns are ignored; an empty table gives no rows.
    """
    spark, path = vectors.sparkSession, scratch_path(vectors.sparkSession, "whitened")
    rows = vectors.where("x is not null").select("vec_id", "x")
    sums = map_batches(rows.select("x"), _sums, "entry long, total long, n long").groupBy("entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    # One row for each dimension.
    found = {r["entry"]: (r["total"], r["n"]) for r in sums.collect()}
    n, width = found.pop(-1)[1] if found else 0, len(found)
    total = np.array([found[k][0] + OFFSET * (n - found[k][1]) for k in range(width)], dtype=np.int64)
    middle = np.round(total / max(n, 1)).astype(np.int64)

    cells = map_batches(rows.select("x"), _products(middle), "a long, b long, total double").groupBy("a", "b").agg(F.sum("total").alias("total"))
    products = np.zeros((width + 1, width))
    for a, b, cell in cells.collect():  # one row for each two dimensions
        products[a, b] = cell
    lower, rest = products[:-1], products[-1]
    covariance = (lower + np.tril(lower, -1).T - np.outer(rest, rest) / max(n, 1)) / max(n, 1)
    values, directions = eigenvectors(covariance) if width else (np.zeros(0), np.zeros((0, 0)))
    values, directions, variance = values[:components], directions[:, :components], np.trace(covariance)
    varies = values > variance * 1e-13
    axes = np.where(varies, directions / np.sqrt(np.where(varies, values, 1)), np.nan)

    map_batches(rows, _projected(n, total, middle, axes), "vec_id long, deviation long, whitened array<double>").write.parquet(path)
    stored = spark.read.parquet(path)
    kept = np.flatnonzero(varies).tolist()
    pairs = [(a, b) for a in kept for b in kept if a <= b]
    measured = stored.agg(F.count("*"), *(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs)).first()[1:]
    error = max((abs(c - (a == b)) for (a, b), c in zip(pairs, measured, strict=True) if c is not None), default=None)

    shares = F.array(*(F.lit(float(v / variance) if variance > 0 else None).cast("double") for v in values)) if width else F.array().cast("array<double>")
    each = stored.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", F.when(~F.isnan("whitened"), F.col("whitened")).alias("whitened"),
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight largest whitened components of all embeddings."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return whiten(rows.select("vec_id", fixed_point(F.col("embedding")).alias("x")))
