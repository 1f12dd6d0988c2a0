"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (``a``, ``b``, both longs): ``node`` and ``component``, its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node near it, until only stars are left. No node's neighbours
    are ever gathered in one place; each round is written to the shared folder.
    Joins are sorted ones, so no part of the graph passes through Spark's driver.
    """
    spark, root = edges.sparkSession, scratch_path(edges.sparkSession, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.distinct().write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    def nearest(ends: DataFrame) -> DataFrame:
        return ends.join(ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).hint("merge"), "a")

    now, before, step = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "start"), None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b")).distinct()
        before = mark
        both = now.union(now.select("b", "a"))
        larger = stored(nearest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")), f"larger={step}")
        smaller = nearest(larger)
        now = stored(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smaller.select("a", "low")).where("a != b"), f"smaller={step}")
        step += 1
