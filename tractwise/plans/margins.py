"""Measures with their margins of error, and what changed by more than those explain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.catalog.measures import MEASURES, MeasureSpec
from tractwise.operators.margins import values_and_margins
from tractwise.sources.tables import read_table


def measure_margins(cells: DataFrame, geographies: DataFrame, specs: Sequence[MeasureSpec] = MEASURES) -> DataFrame:
    """(geo_id, measure, value, moe) for every spine geography and measure."""
    rows = geographies.select("geo_id").join(values_and_margins(cells, specs), "geo_id", "left")
    each = F.arrays_zip(F.array(*(F.lit(s.name) for s in specs)).alias("measure"), F.coalesce("found", F.array()).alias("found"))
    return rows.select("geo_id", F.explode(each).alias("m")).select("geo_id", "m.measure", "m.found.value", "m.found.moe")


def significant_changes(earlier: DataFrame, later: DataFrame, geographies: DataFrame, specs: Sequence[MeasureSpec] = MEASURES) -> DataFrame:
    """Measures whose change between two releases' cells is beyond the joint margin
    of error, at the 90% level of the published margins.

    Measures and geographies that one release lacks are not compared.
    """
    before = values_and_margins(earlier, specs).withColumnRenamed("found", "e")
    after = values_and_margins(later, specs).withColumnRenamed("found", "l")
    both = geographies.select("geo_id").join(before, "geo_id").join(after, "geo_id")
    each = F.arrays_zip(F.array(*(F.lit(s.name) for s in specs)).alias("measure"), "e", "l")
    found = both.select("geo_id", F.explode(each).alias("m")).select("geo_id", "m.*")
    change = found.select(
        "geo_id",
        "measure",
        F.col("e.value").alias("earlier_value"),
        F.col("e.moe").alias("earlier_moe"),
        F.col("l.value").alias("later_value"),
        F.col("l.moe").alias("later_moe"),
        (F.col("l.value") - F.col("e.value")).alias("change"),
    )
    return change.where("abs(change) > sqrt(earlier_moe * earlier_moe + later_moe * later_moe)")


def measure_margin_of_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every measure of every geography with its margin of error."""
    return measure_margins(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))


def significant_measure_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures that differ from the earlier release by more than sampling error explains."""
    earlier, later, geographies = (read_table(spark, base_dir, t) for t in ("prior_cells", "survey_cells", "geographies"))
    return significant_changes(earlier, later, geographies)
