"""Mix document sources to target weights by hash thresholds.

Each document draws a fixed number from its own content. A source's share is
the documents whose draw lies below the source's threshold. Thresholds come from
histograms: sizes are summed by source and hash bucket, the bucket in which the
budget runs out is found, and only that bucket is looked at again, in finer
buckets. Nothing is sorted, and a larger budget always takes what a smaller one
has taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.row_numbers import number_rows
from tractwise.session import scratch_path

#: Draws have this many bits and are looked at in steps of so many.
DRAW_BITS, STEP_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` from a table in the shared folder. Its size is then known, so joins
    broadcast it only below the session's broadcast threshold."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def source_targets(rows: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source: ``source_size`` and ``target``. ``weights`` repeat over the
    sources in code-point order, null last. A target stops at ``most`` times the
    source's size, and the excess is shared by weight among the others."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered, _ = number_rows(sizes, F.col("source").asc_nulls_last(), name="place")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    sources = _stored(numbered.select("source", "source_size", weight.alias("weight")), "source_sizes")
    limit = F.col("source_size") * F.lit(float(most))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, raised = 0.0, -1.0
    while raised != level:  # each round puts at least one more source at its limit
        level = max(raised, 0.0)
        full = limit <= F.col("weight") * level
        at_limit, open_weight = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        raised = max(level, (total - at_limit) / open_weight) if open_weight else level
    return sources.select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target"))


def _thresholds(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds to each source how often all its documents are taken (``whole``) and
    below which draw one more time (``threshold``)."""
    size, target = F.col("source_size"), F.col("target")
    whole = F.when(size > 0, F.floor(target / size + 1e-12)).otherwise(0)
    state = sources.withColumn("whole", whole).withColumns({"budget": F.greatest(target - F.col("whole") * size, F.lit(0.0)), "threshold": F.lit(0).cast("long")})
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        state = _stored(state, "source_thresholds")
        old = state.select(F.col("source").alias("s"), "threshold", "budget")
        in_reach = (F.shiftright("draw", shift + STEP_BITS) == F.shiftright("threshold", shift + STEP_BITS)) & (F.col("budget") > 0)
        bucket = F.shiftleft(F.shiftright("draw", shift), shift)
        sums = rows.join(old, F.col("source").eqNullSafe(F.col("s"))).where(in_reach).groupBy("s", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        # At most 2 ** STEP_BITS rows for each source.
        below = F.coalesce(F.sum("size").over(Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        edge = sums.withColumn("below", below).where(F.col("below") <= F.col("budget")).groupBy("s").agg(F.max_by(F.struct("bucket", "below", "size", "n"), "bucket").alias("e"))
        edge = _stored(edge, "source_edges")
        most = edge.agg(F.max("e.n")).first()[0]
        left = F.col("budget") - F.col("e.below")
        last = most is None or most <= 1 or shift == 0
        # The last bucket holds one document, or several that drew the same: it is taken if that comes nearer.
        over = F.when(left * 2 > F.col("e.size"), F.lit(1 << shift)).otherwise(0) if last else F.lit(0)
        found = F.col("e").isNotNull()
        state = state.join(edge, F.col("source").eqNullSafe(F.col("s")), "left").select(
            "source", "source_size", "target", "whole", F.when(found, left).otherwise(F.col("budget")).alias("budget"), F.when(found, F.col("e.bucket") + over).otherwise(F.col("threshold")).alias("threshold")
        )
        if last:
            break
    return _stored(state, "source_thresholds")


def _drawn(docs: DataFrame) -> DataFrame:
    """Adds ``size`` in words and ``draw``, a number fixed by id and text."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - DRAW_BITS)
    return docs.withColumns({"__size": word_count(F.col("text")), "__draw": draw})


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """``docs`` with ``size`` in words, its source's ``source_size`` and ``target``,
    and ``copies``, how often the mix takes the document.

    A null source is a source of its own. Null and empty texts have size 0 and
    go with their draw. Rows equal in id and text draw the same and are taken
    alike. Columns of ``docs`` with the names of new ones are replaced; an empty
    table gives an empty mix.
    """
    drawn = _drawn(docs.drop("size", "source_size", "target", "copies"))
    rows = _stored(drawn.select("source", F.col("__size").alias("size"), F.col("__draw").alias("draw")), "mix_rows")
    found = _thresholds(rows, source_targets(rows, weights, most)).select(F.col("source").alias("__source"), "source_size", "target", "whole", "threshold")
    copies = F.col("whole") + (F.col("__draw") < F.col("threshold")).cast("long")
    mixed = drawn.join(found, F.col("source").eqNullSafe(F.col("__source")))
    return mixed.withColumn("copies", copies).withColumnRenamed("__size", "size").drop("__draw", "__source", "whole", "threshold")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words of every document that a 5-2-1 mix of all sources takes."""
    mix = mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
