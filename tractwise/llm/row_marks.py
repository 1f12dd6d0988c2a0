"""Tell rows that surely have no partner in another table before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the marks; they travel to all tasks, 4 MB at most.
BITS = 1 << 25


def split_by_marks(df: DataFrame, keys: DataFrame, *on: str) -> tuple[DataFrame, DataFrame]:
    """The rows of ``df`` that may have equals in ``keys``, and those that can't.

    Each row of ``keys`` marks one of ``BITS`` bits by its hash. More rows than
    bits only mean that more rows of ``df`` may have a partner.
    """
    position = F.pmod(F.xxhash64(*on), F.lit(BITS)) + 1
    marks = keys.select(position.alias("p")).groupBy(F.bitmap_bucket_number("p").alias("__bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("__bits"))
    bit = F.bitmap_bit_position("__at")
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1, F.lit(False))
    tested = df.withColumn("__at", position).withColumn("__bucket", F.bitmap_bucket_number("__at")).join(F.broadcast(marks), "__bucket", "left").withColumn("__set", is_set)
    return tested.where("__set").select(df.columns), tested.where("not __set").select(df.columns)
