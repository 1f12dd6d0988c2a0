"""Markets compared by the measures behind the scores: counties alike, tract segments.

Both jobs compare standardized measures, so that each counts by how much it varies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.catalog.measures import MeasureSpec, score_input_measures
from tractwise.plans.profile import profile
from tractwise.session import scratch_path
from tractwise.sources.tables import read_table

# Functions of this module run in Python workers, which need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a block; two blocks are compared at a time.
BLOCK = 2000
#: Segments are settled when no more than this share of the rows would still change theirs.
UNSETTLED = 0.001
ROUNDS = 500


def market_measures(cells: DataFrame, geographies: DataFrame, level: str, specs: Sequence[MeasureSpec]) -> DataFrame:
    """``geo_id`` and the measures of all geographies of a summary level. Other
    geographies' cells are dropped before they are shuffled."""
    spine = geographies.where(F.col("sumlevel") == level).select("geo_id")
    return profile(cells, spine, specs, change=lambda blocks: blocks.join(spine.select("geo_id"), "geo_id", "left_semi"))


def standardized(rows: DataFrame, names: Sequence[str]) -> Column:
    """The named columns as one array: each less its mean, in standard deviations over
    the rows that have it. A missing value, or a column equal everywhere, is 0."""
    stats = rows.agg(*(f(n) for n in names for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    entries = []
    for k, name in enumerate(names):
        mean, spread, low, high = stats[4 * k : 4 * k + 4]
        varies = spread and low != high
        entries.append(F.coalesce((F.col(name) - mean) / spread, F.lit(0.0)) if varies else F.lit(0.0))
    return F.array(*entries)


def _stored_vectors(cells: DataFrame, geographies: DataFrame, level: str, specs: Sequence[MeasureSpec]) -> DataFrame:
    """``geo_id`` and its standardized measures ``z``, null where all measures are, from a stored table."""
    spark, root = cells.sparkSession, scratch_path(cells.sparkSession, "markets")
    market_measures(cells, geographies, level, specs).write.parquet(f"{root}/measures")
    rows, names = spark.read.parquet(f"{root}/measures"), [s.name for s in specs]
    rows.select("geo_id", F.when(F.coalesce(*names).isNotNull(), standardized(rows, names)).alias("z")).write.parquet(f"{root}/vectors")
    return spark.read.parquet(f"{root}/vectors")


# ---------------------------------------------------------------------------
# Counties alike


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances, the same both ways to the last bit."""
    total = np.zeros((len(a), len(b)))
    for k in range(a.shape[1]):
        total += (a[:, k, None] - b[None, :, k]) ** 2
    return np.sqrt(total)


def _nearest(k: int):
    def nearest(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        others = others.sort_values("geo_id")
        if not len(own) or not len(others):
            return pd.DataFrame({"geo_id": [], "similar_geo_id": [], "distance": []})
        far = _distances(np.stack(own["z"]), np.stack(others["z"]))
        far[own["geo_id"].to_numpy()[:, None] == others["geo_id"].to_numpy()] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :k]  # equal distances in the order of ids
        found = pd.DataFrame({
            "geo_id": np.repeat(own["geo_id"].to_numpy(), order.shape[1]),
            "similar_geo_id": others["geo_id"].to_numpy()[order.ravel()],
            "distance": np.take_along_axis(far, order, axis=1).ravel(),
        })
        return found[np.isfinite(found["distance"])]

    return nearest


def nearest_rows(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Each row's ``k`` nearest others by ``z``: (geo_id, rank, similar_geo_id, distance).

    Every two blocks of rows are compared in a task of their own, so a task holds two
    blocks, whatever the number of rows. Ties go to the smaller id.
    """
    blocks = max(1, -(-vectors.count() // BLOCK))
    numbered = vectors.withColumn("a", F.pmod(F.xxhash64("geo_id"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = numbered.withColumn("b", every)
    others = numbered.withColumnRenamed("a", "b").withColumn("a", every)
    found = own.groupBy("a", "b").cogroup(others.groupBy("a", "b")).applyInPandas(_nearest(k), "geo_id string, similar_geo_id string, distance double")
    rank = F.row_number().over(Window.partitionBy("geo_id").orderBy("distance", "similar_geo_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("geo_id", "rank", "similar_geo_id", "distance")


def similar_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five counties most like each county by the measures behind the market scores."""
    cells, geographies = (read_table(spark, base_dir, t) for t in ("survey_cells", "geographies"))
    return nearest_rows(_stored_vectors(cells, geographies, "050", score_input_measures()).where("z is not null"))


# ---------------------------------------------------------------------------
# Segments


def _seed(vectors: DataFrame, centers: np.ndarray, step: int) -> np.ndarray | None:
    """One row's vector, drawn with a chance that grows with its squared distance from
    all centers; the draw depends on the vector alone. None if all rows lie on centers."""

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                far = _distances(np.stack(rows["z"]), centers).min(axis=1) ** 2 if len(centers) else np.ones(len(rows))
                chance = far / -np.log((rows["u"].to_numpy() + 0.5) / 2**32)
                best = int(np.argmax(chance))
                yield pd.DataFrame({"chance": [chance[best]], "z": [rows["z"].iloc[best]]})

    keyed = vectors.select("z", F.pmod(F.xxhash64("z", F.lit(step)), F.lit(2**32)).alias("u"))
    best = keyed.mapInPandas(drawn, "chance double, z array<double>").agg(F.max(F.struct("chance", "z"))).first()[0]
    return np.array(best["z"]) if best and best["chance"] > 0 else None


def _moved(vectors: DataFrame, old: np.ndarray, new: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """How many rows are nearest to another center among ``new`` than among ``old``; and
    the means and sizes of the groups around ``new``."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, moved = np.zeros((len(new), new.shape[1] + 1)), 0
        for rows in batches:
            if len(rows):
                z = np.stack(rows["z"])
                own = _distances(z, new).argmin(axis=1)
                moved += int((own != _distances(z, old).argmin(axis=1)).sum())
                np.add.at(total, own, np.hstack([z, np.ones((len(z), 1))]))
        cell = np.arange(total.size)
        yield pd.DataFrame({"cell": np.append(cell, -1), "total": np.append(total.ravel(), moved)})

    found = {r["cell"]: r["total"] for r in vectors.select("z").mapInPandas(sums, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()}
    moved = int(found.pop(-1, 0))
    total = np.array([found[k] for k in range(len(found))]).reshape(len(new), -1)
    return moved, np.round(total[:, :-1] / np.maximum(total[:, -1:], 1), 12), total[:, -1]


def segments(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Group rows by ``z`` around ``k`` means: (geo_id, segment, distance).

    Rows with equal vectors share a segment, and all segments are used if there are
    enough different ones. Rounds go on until hardly a row would still change its
    segment. A null ``z`` has none. Only sums travel between the rounds.
    """
    rows = vectors.where("z is not null")
    old = np.zeros((0, 0))
    while len(old) < k and (seed := _seed(rows, old, len(old))) is not None:
        old = np.vstack([old, seed]) if len(old) else seed[None]
    if not len(old):
        return vectors.select("geo_id", F.lit(None).cast("int").alias("segment"), F.lit(None).cast("double").alias("distance"))
    _, new, sizes = _moved(rows, old, old)
    for step in range(ROUNDS):
        for gone in np.flatnonzero(sizes == 0):  # its rows have gone to others: start it anew
            seed = _seed(rows, np.delete(new, gone, axis=0), k + step)
            new[gone] = new[gone] if seed is None else seed
        moved, means, next_sizes = _moved(rows, old, new)
        if moved <= UNSETTLED * sizes.sum() and (sizes > 0).all():
            break
        old, new, sizes = new, means, next_sizes

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            known = part["z"].notna().to_numpy()
            segment, distance = np.full(len(part), -1), np.full(len(part), np.nan)
            if known.any():
                z = np.stack(part["z"][known])
                segment[known] = _distances(z, old).argmin(axis=1)
                distance[known] = np.sqrt(((z - new[segment[known]]) ** 2).sum(axis=1))
            yield pd.DataFrame({"geo_id": part["geo_id"], "segment": segment, "distance": distance})

    found = vectors.mapInPandas(placed, "geo_id string, segment int, distance double")
    return found.select("geo_id", *(F.when(F.col("segment") >= 0, F.col(c)).alias(c) for c in ("segment", "distance")))


def market_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """All census tracts in eight segments by the measures behind the market scores."""
    cells, geographies = (read_table(spark, base_dir, t) for t in ("survey_cells", "geographies"))
    return segments(_stored_vectors(cells, geographies, "140", score_input_measures()))
