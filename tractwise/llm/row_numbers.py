"""Gapless global row numbers in a given order, without a single sorting task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractwise.session import scratch_path

#: ``monotonically_increasing_id`` holds the partition above this many bits of row index.
_INDEX_BITS = 33


def number_rows(df: DataFrame, *order: Column, name: str = "row_number") -> tuple[DataFrame, int]:
    """``df`` with each row's number from 0 in the order of ``order``, and how many rows there are.

    Rows are dealt to partitions by range and sorted there; a partition's first
    number is the row count of the partitions before it. The sorted rows are
    written to the shared folder first, so a repeated task finds the same
    order. Rows equal in all of ``order`` may swap numbers; a running id spreads
    them over partitions when they are many.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "row_numbers")
    spread = df.withColumn("__spread", F.monotonically_increasing_id())
    keys = [*order, F.col("__spread")]
    spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("__spread").withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("__part", F.shiftright("__at", _INDEX_BITS))
    # One row for each written partition.
    counts = stored.groupBy("__part").agg(F.count("*").alias("__rows"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    number = F.col("__offset") + F.col("__at").bitwiseAND((1 << _INDEX_BITS) - 1)
    numbered = stored.join(F.broadcast(offsets), "__part").withColumn(name, number).drop("__part", "__at", "__offset")
    return numbered, stored.count()
