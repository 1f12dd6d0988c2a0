"""Reproducible shuffle of all rows into shards of equal row counts.

A keyed Feistel network permutes the global row numbers. Where a document goes
follows from its number alone, and the inverse tells which document stands at a
given shard and slot, so no shuffled order has to be stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.llm.row_numbers import number_rows
from tractwise.llm.words import mix64
from tractwise.llm.workers import ship_package

ROUNDS = 6


class Permutation:
    """A one-to-one map of 0 ... ``size - 1`` onto itself, fixed by ``seed``."""

    def __init__(self, size: int, seed: int):
        self.size = size
        self.half = np.uint64(max(1, -(-(max(size, 2) - 1).bit_length() // 2)))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.keys = mix64(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * ROUNDS))

    def _once(self, x: np.ndarray, keys: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> self.half, x & self.mask
        if back:
            left, right = right, left
        for key in keys:
            left, right = right, left ^ (mix64(right ^ key) & self.mask)
        if back:
            left, right = right, left
        return (left << self.half) | right

    def _walk(self, x: np.ndarray, keys: np.ndarray, back: bool) -> np.ndarray:
        """Numbers that leave the range go through again until they are back in it."""
        out = self._once(np.asarray(x).astype(np.uint64), keys, back)
        outside = np.flatnonzero(out >= self.size)
        while len(outside):
            out[outside] = self._once(out[outside], keys, back)
            outside = outside[out[outside] >= self.size]
        return out.astype(np.int64)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self._walk(x, self.keys, back=False)

    def inverse(self, x: np.ndarray) -> np.ndarray:
        return self._walk(x, self.keys[::-1], back=True)


def permuted(number: Column, size: int, seed: int) -> Column:
    """Where the row numbered ``number`` stands after the shuffle of ``size`` rows."""

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        permutation = Permutation(size, seed)
        for rows in batches:
            yield pd.Series(permutation(rows.to_numpy()))

    return place(number)


def shard_rows(docs: DataFrame, *order: Column, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``: shards' row counts differ by one at
    most, and slots run from 0 without gaps.

    ``order`` must fix the rows' order for reruns to agree. Null keys sort
    first; equal rows each get a place; an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    numbered, size = number_rows(docs, *order, name="__row")
    placed = numbered.withColumn("__place", permuted(F.col("__row"), size, seed))
    return placed.withColumns({"shard": (F.col("__place") % shards).cast("int"), "slot": F.floor(F.col("__place") / shards)}).drop("__row", "__place")


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in sixteen shuffled shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_rows(docs, F.col("doc_id"), F.col("text_crc32"), F.col("size"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
