"""Score reports: top lists, ranks, distributions and quantiles.

Scores come from the same profile plan as ``all_scores``. Reports work on a
long (geography, score_name, value) form, so one plan serves all twelve
scores. Aggregates are partial (map-side) and quantiles use mergeable
sketches; top lists use a per-partition group limit before the shuffle;
ranks use range partitioning (``operators.ranking``), so no state or score
is ever sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.catalog.scores import SCORE_NAMES, SCORES
from tractwise.operators.ranking import rank_within_groups
from tractwise.plans.profile import profile
from tractwise.sources.tables import read_table

# percentile_approx accuracy: relative rank error 1/accuracy, far inside the
# 1% rank tolerance of the quantile report.
QUANTILE_ACCURACY = 10_000


def _scored(cells: DataFrame, spine: DataFrame, spine_columns) -> DataFrame:
    return profile(cells, spine, [], SCORES, keep_measures=False, spine_columns=spine_columns)


def _long(wide: DataFrame, ids: list[str]) -> DataFrame:
    return wide.unpivot(ids, list(SCORE_NAMES), "score_name", "value")


def top_counties(cells: DataFrame, geographies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring counties for every score (ties by geo_id)."""
    counties = geographies.where(F.col("sumlevel") == "050").select("geo_id", "name")
    long = _long(_scored(cells, counties, ("geo_id", "name")), ["geo_id", "name"]).where(F.col("value").isNotNull())
    w = Window.partitionBy("score_name").orderBy(F.desc("value"), F.asc("geo_id"))
    top = long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("score_name", F.col("rank").cast("int"), "geo_id", "name", "value")


def top_counties_per_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten highest-scoring counties on each of the twelve market scores."""
    return top_counties(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))


def tract_ranks(cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Each tract's rank within its state on every score (1 = highest)."""
    tracts = geographies.where(F.col("sumlevel") == "140").select("geo_id", "state")
    long = _long(_scored(cells, tracts, ("geo_id", "state")), ["geo_id", "state"])
    ranked = rank_within_groups(long, ["score_name", "state"], "value", "rank")
    wide = ranked.groupBy("geo_id").pivot("score_name", list(SCORE_NAMES)).agg(F.first("rank"))
    rank_cols = [F.col(n).cast("long").alias(f"{n}_rank") for n in SCORE_NAMES]
    return tracts.join(wide, "geo_id", "left").select("geo_id", "state", *rank_cols)


def score_rank_within_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every census tract ranked within its state on each market score."""
    return tract_ranks(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))


def score_distribution(cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Per state, raw sumlevel and score: counts, min, max and mean."""
    spine = geographies.select("geo_id", "state", "sumlevel")
    long = _long(_scored(cells, spine, ("geo_id", "state", "sumlevel")), ["geo_id", "state", "sumlevel"])
    return long.groupBy("state", "sumlevel", "score_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_geographies"),
        F.count("value").cast("long").alias("n_scored"),
        F.min("value").cast("double").alias("min_value"),
        F.max("value").cast("double").alias("max_value"),
        F.avg("value").cast("double").alias("mean_value"),
    )


def score_distribution_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of each market score per state and geography level."""
    return score_distribution(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))


def score_quantiles(cells: DataFrame, geographies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile per state, sumlevel and score."""
    spine = geographies.select("geo_id", "state", "sumlevel")
    long = _long(_scored(cells, spine, ("geo_id", "state", "sumlevel")), ["geo_id", "state", "sumlevel"])
    q = long.where(F.col("value").isNotNull()).groupBy("state", "sumlevel", "score_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_scored"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select(
        "state",
        "sumlevel",
        "score_name",
        "n_scored",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def score_quantiles_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and 90th percentile of each market score per state and level."""
    return score_quantiles(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))


def score_changes(earlier: DataFrame, later: DataFrame, geographies: DataFrame) -> DataFrame:
    """Every score of every geography in two releases' cells, and its change.

    A geography that a release lacks has NULL values for it.
    """
    spine = geographies.select("geo_id")
    old = _scored(earlier, spine, ("geo_id",)).withColumnsRenamed({n: f"{n}__earlier" for n in SCORE_NAMES})
    both = _scored(later, spine, ("geo_id",)).join(old, "geo_id")
    pairs = F.array(*(F.struct(F.lit(n).alias("score_name"), F.col(f"{n}__earlier").alias("earlier_value"), F.col(n).alias("later_value")) for n in SCORE_NAMES))
    return both.select("geo_id", F.inline(pairs)).withColumn("change", F.col("later_value") - F.col("earlier_value"))


def score_change_by_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each market score changed from the earlier release to the current one."""
    earlier, later, geographies = (read_table(spark, base_dir, t) for t in ("prior_cells", "survey_cells", "geographies"))
    return score_changes(earlier, later, geographies)
