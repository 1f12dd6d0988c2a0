"""Exact top-k search by integer inner product with a pivot table.

Each vector's distances to a few pivots are known before the search. By the
triangle inequality they bound its distance to a query from below, and so its
inner product from above. Candidates are evaluated in the order of their bounds,
until the next bound can't reach the k-th best score any more.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.workers import ship_package

#: Pivots, and the vectors they are chosen from (those with the smallest hashed ids).
PIVOTS, PIVOT_SAMPLE = 32, 1024
#: Rows of a block of candidates and of a block of queries; a task holds one of each.
CANDIDATE_BLOCK, QUERY_BLOCK = 1 << 14, 1 << 12
#: Candidates in the first batch, each next one has twice as many, and queries whose bounds are in memory at a time.
FIRST, STEP = 256, 64

HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantized(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null for vectors that take no part."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * 256)))


def matrix(lists: pa.ChunkedArray | pa.Array, dim: int = 0) -> np.ndarray:
    """One row for each list, filled up with zeros to the longest or to ``dim``."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    bounds = lists.offsets.to_numpy()
    lengths = np.diff(bounds)
    out = np.zeros((len(lists), max(dim, int(lengths.max(initial=0)))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.values.to_numpy()[bounds[0] : bounds[-1]]
    return out


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is farthest from those chosen before."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = sample.astype(np.float64)
    chosen, near = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _widened(x: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, dim - x.shape[1])))


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances to each pivot, one row for each pivot."""
    square = (x * x).sum(axis=1) + (pivots * pivots).sum(axis=1)[:, None] - 2 * pivots @ x.T
    return np.sqrt(np.maximum(square, 0))


def in_bound_order(bound: np.ndarray, evaluate: Callable[[np.ndarray], float]) -> int:
    """Evaluate candidates in batches, those with the highest bounds first.

    ``evaluate`` takes the places of a batch and returns the score that others now
    have to reach. Ends when no bound left reaches it; returns how many were evaluated.
    """
    order = np.argsort(-bound)
    falling = -bound[order]
    done, size, reach = 0, FIRST, -np.inf
    while done < (end := int(np.searchsorted(falling, -reach, side="right"))):
        batch = order[done : min(end, done + size)]
        reach = evaluate(batch)
        done, size = done + len(batch), 2 * size
    return done


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of every query: query ids, candidate ids and scores.

    Ties go to the smaller id. A query is no candidate of its own.
    """
    dim = max(vectors.shape[1], queries.shape[1], pivots.shape[1])
    vectors, queries, pivots = (_widened(x, dim) for x in (vectors, queries, pivots))
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dim
    kind = np.float64 if largest < 2**53 else np.int64  # doubles are exact below that, and faster
    x, q = vectors.astype(kind), queries.astype(kind)
    to_x, to_q = _distances(vectors.astype(np.float64), pivots), _distances(queries.astype(np.float64), pivots)
    norms, q_norms = ((v.astype(np.float64) ** 2).sum(axis=1) for v in (vectors, queries))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def best(i: int, at: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best of the candidates ``at``."""
        other = ids[at] != query_ids[i]
        at, scores = at[other], scores[other]
        if len(at) > k:
            reach = np.partition(scores, len(scores) - k)[len(scores) - k]
            at, scores = at[scores >= reach], scores[scores >= reach]
        order = np.lexsort((ids[at], -scores))[:k]
        return at[order], scores[order]

    for low in range(0, len(q), STEP):
        rows = np.arange(low, min(low + STEP, len(q)))
        apart = np.zeros((len(rows), len(x)))
        for own, others in zip(to_q[:, rows], to_x, strict=True):
            np.maximum(apart, np.abs(own[:, None] - others), out=apart)
        bounds = (q_norms[rows, None] + norms - apart**2) / 2
        bounds += 1e-9 * (q_norms[rows, None] + norms) + 1e-6  # rounding must not lose a candidate
        for i, bound in zip(rows, bounds, strict=True):
            at, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=kind)

            def evaluate(batch: np.ndarray, i: int = i) -> float:
                nonlocal at, scores
                at, scores = best(i, np.append(at, batch), np.append(scores, x[batch] @ q[i]))
                return float(scores[-1]) if len(scores) == k else -np.inf

            in_bound_order(bound, evaluate)
            found.append((np.full(len(at), query_ids[i]), ids[at], scores))
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 3
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best-scoring rows for every row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Rows with a null id or
    vector take no part; a shorter vector counts as filled up with zeros; rows
    that repeat an id are never each other's result; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("is_query"))
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vector").limit(PIVOT_SAMPLE).select("vector").toArrow()["vector"]
    pivots = choose_pivots(matrix(sample), PIVOTS)
    blocks, query_blocks = 1 + n // CANDIDATE_BLOCK, 1 + n_queries // QUERY_BLOCK

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in one of its side's blocks, once for each block of the other side."""
        key = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(count)).cast("int")
        return df.select("vec_id", "vector", key.alias(own)).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def block(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        hits = search(candidates["vec_id"].to_numpy(), matrix(candidates["vector"]), queries["vec_id"].to_numpy(), matrix(queries["vector"]), pivots, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), hits, strict=True)))

    candidates = dealt(rows, "c", blocks, "q", query_blocks).groupBy("c", "q")
    queries = dealt(rows.where("is_query"), "q", query_blocks, "c", blocks).groupBy("c", "q")
    hits = candidates.cogroup(queries).applyInArrow(block, HIT_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows most like each embedding whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
