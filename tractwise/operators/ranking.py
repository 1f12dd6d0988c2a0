"""Rank within groups without pulling a whole group into one task.

A window ``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts each group
inside one task; one state holding a third of all tracts would then run on a
single core. ``rank_within_groups`` instead

1. range-partitions all rows by (group, value desc), which splits a large
   group across many partitions while keeping equal keys together;
2. ranks rows inside each (partition, group) slice;
3. adds, per slice, the number of rows of the same group in earlier
   partitions (a small per-partition count table).

The range-partitioned rows are checkpointed once, in the shared checkpoint
folder (``spark.checkpoint.dir``).

The result equals SQL ``rank()``: 1 + the number of rows of the group with a
strictly greater value; ties share a rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractwise.session import ensure_checkpoint_dir


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    out: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = rank of ``value`` (descending) within ``groups``.

    Rows with a NULL ``value`` get a NULL rank. Group columns may be NULL
    (NULL forms its own group).
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gcols = list(groups)
    v = F.col(value)

    ordered = df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in gcols], v.desc_nulls_last())
    # Pin the partition ids: both branches below must see the same slices, and
    # a recomputed range shuffle may draw different bounds. A reliable
    # checkpoint (in the shared checkpoint folder) also cuts the lineage, so
    # the input is computed once.
    sliced = ordered.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    slice_w = Window.partitionBy("_pid", *gcols).orderBy(v.desc_nulls_last())
    local = sliced.withColumn("_local", F.rank().over(slice_w))

    # Rows with a value in each slice; NULL values sort last and never count.
    counts = sliced.groupBy("_pid", *gcols).agg(F.count(v).alias("_n"))
    before = Window.partitionBy(*gcols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *gcols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))

    keys = ["_pid", *gcols]
    cond = [local[k].eqNullSafe(offsets[k]) for k in keys]
    joined = local.join(offsets, cond, "inner")
    rank = F.when(v.isNotNull(), F.col("_local") + F.col("_offset")).cast("long")
    return joined.select(*[local[c] for c in df.columns], rank.alias(out))
