"""Data-quality reports over the landed survey cells, spine and table shells.

Every report aggregates before it joins: repeated copies collapse in
map-side partial aggregation, so one hot block or file cannot overload a task,
and joins see per-block or per-table rows instead of landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractwise.catalog.measures import MEASURES
from tractwise.functions.missing import SENTINELS
from tractwise.functions.sumlevels import is_known_summary_level
from tractwise.operators.blocks import listed
from tractwise.operators.cells import current_cells, gathered, line_of_slot, spread, with_spans, with_table_id
from tractwise.plans.profile import profile
from tractwise.sources.tables import read_table

# Relative standard deviation asked of the distinct-count sketch; keeps the
# estimate well within 2% of the exact count.
DISTINCT_RSD = 0.005


def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "survey_cells")


# ---------------------------------------------------------------------------
# Landing audits


def late_correction_blocks(cells: DataFrame) -> DataFrame:
    """Per (geo_id, table_id) landed more than once: landing count, first and
    last landing, and how many lines' estimate text differs between the first
    and the last block (a line present in only one of them counts).

    One scan: the lines of a landing are gathered into few rows map-side, with a
    64-bit hash for each text. A window per pair finds its landings, and only the
    lines of pairs that landed more than once are compared one by one.
    """
    rows = with_spans(with_table_id(cells)).withColumn("text", F.when(F.col("estimate").isNotNull(), F.xxhash64("estimate")))
    pair = Window.partitionBy("geo_id", "table_id")
    marked = gathered(rows, ["text"]).select(
        "*",
        F.size(F.collect_set("landed_at").over(pair)).alias("n_landings"),
        F.min("landed_at").over(pair).alias("first_landed"),
        F.max("landed_at").over(pair).alias("last_landed"),
    ).where((F.col("n_landings") > 1) & F.col("landed_at").isin(F.col("first_landed"), F.col("last_landed")))
    is_first = F.col("landed_at") == F.col("first_landed")
    is_last = F.col("landed_at") == F.col("last_landed")
    keys = ["geo_id", "table_id", "n_landings", "first_landed", "last_landed"]
    lines = spread(marked, [*keys, "landed_at", "span"], ["text"]).withColumn("line", line_of_slot())
    per_line = lines.groupBy(*keys, "line").agg(
        F.max(is_first).alias("in_first"),
        F.max(is_last).alias("in_last"),
        F.max(F.when(is_first, F.col("text"))).alias("first_text"),
        F.max(F.when(is_last, F.col("text"))).alias("last_text"),
    )
    changed = (F.col("in_first") != F.col("in_last")) | ~F.col("first_text").eqNullSafe(F.col("last_text"))
    out = per_line.groupBy(*keys).agg(F.sum(F.when(changed, 1).otherwise(0)).alias("cells_changed"))
    return out.select(
        "geo_id",
        "table_id",
        F.col("n_landings").cast("long"),
        "first_landed",
        "last_landed",
        F.col("cells_changed").cast("long"),
    )


def late_correction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blocks landed more than once and how many of their cells changed."""
    return late_correction_blocks(_cells(spark, base_dir))


def duplicate_rows_by_file(cells: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows (all six columns, NULLs equal) and
    blocks (geo_id, landed_at) holding a repeated row.

    Only a 64-bit hash of each row is shuffled, those that lie together in one array.
    Rows are grouped one by one only for blocks that have several arrays.
    """
    block = ["src_file_name", "geo_id", "landed_at"]
    # A hash passes over NULLs; the flags tell which of the texts was one.
    row = F.xxhash64("line", "estimate", F.isnull("estimate"), "margin", F.isnull("margin"))
    lists = cells.select(*block, row.alias("rows")).mapInArrow(listed(block, "rows"), "src_file_name string, geo_id string, landed_at timestamp, rows array<long>")
    whole = F.count(F.lit(1)).over(Window.partitionBy(*block)) == 1
    each = lists.withColumn("whole", whole).select(
        *block,
        F.when(F.col("whole"), F.size("rows")).otherwise(1).alias("n"),
        F.when(F.col("whole"), F.size(F.array_distinct("rows"))).otherwise(1).alias("different"),
        F.explode(F.when(F.col("whole"), F.array(F.lit(0).cast("long"))).otherwise(F.col("rows"))).alias("row"),
    )
    groups = each.groupBy(*block, "row").agg(F.sum("n").alias("copies"), F.max("different").alias("different"))
    per_block = groups.groupBy(*block).agg(
        F.sum("copies").alias("rows"),
        F.sum("different").alias("distinct_rows"),
        F.max(F.col("copies") > F.col("different")).alias("repeated"),
    )
    return per_block.groupBy("src_file_name").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum("distinct_rows").cast("long").alias("n_distinct_rows"),
        F.sum(F.when(F.col("repeated"), 1).otherwise(0)).cast("long").alias("n_repeated_blocks"),
    )


def duplicate_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exactly repeated rows per landed summary file."""
    return duplicate_rows_by_file(_cells(spark, base_dir))


def missing_values_by_cell(cells: DataFrame) -> DataFrame:
    """Per (table_id, line): current cells by class (NULL, missing code, zero,
    other negative, positive)."""
    v = F.col("estimate")
    kinds = {"n_null": v.isNull(), "n_sentinel": v.isin(*SENTINELS), "n_zero": v == 0, "n_negative_other": v < 0}
    kind = F.lit(len(kinds))
    for number, condition in reversed([*enumerate(kinds.values())]):
        kind = F.when(condition, number).otherwise(kind)
    # Only a byte of each cell is shuffled.
    cur = current_cells(cells, {"kind": kind.cast("tinyint")})
    return cur.groupBy("table_id", "line").agg(
        F.count(F.lit(1)).cast("long").alias("n_cells"),
        *(F.count_if(F.col("kind") == number).cast("long").alias(name) for number, name in enumerate([*kinds, "n_positive"])),
    )


def missing_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-value codes, NULLs and zeros per summary-table cell."""
    return missing_values_by_cell(_cells(spark, base_dir))


def orphan_cells(cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Per table: geographies without a spine row, and their landed rows."""
    per_geo = with_table_id(cells.select("geo_id", "src_file_name")).groupBy("table_id", "geo_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    orphans = per_geo.join(geographies.select("geo_id"), "geo_id", "left_anti")
    return orphans.groupBy("table_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_geographies"),
        F.sum("rows").cast("long").alias("n_rows"),
    )


def orphan_cells_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey rows whose geography is missing from the geography file."""
    return orphan_cells(_cells(spark, base_dir), read_table(spark, base_dir, "geographies"))


def approx_geographies_by_table(cells: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per table: exact row count and a HyperLogLog++ estimate of distinct
    geographies (mergeable sketch; no exact distinct shuffle)."""
    df = with_table_id(cells.select("geo_id", "src_file_name"))
    return df.groupBy("table_id").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("geo_id", rsd).cast("long").alias("approx_geographies"),
    )


def approx_distinct_geographies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct geographies per summary table."""
    return approx_geographies_by_table(_cells(spark, base_dir))


def coverage_by_sumlevel(cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Per (table_id, sumlevel): spine geographies, those with a block, share.

    The dense table x level grid comes from a pivot over the table ids present
    (one short list) and an unpivot; no cross join.
    """
    pairs = with_table_id(cells.select("geo_id", "src_file_name")).select("table_id", "geo_id").distinct()
    tables = [r[0] for r in pairs.select("table_id").distinct().orderBy("table_id").collect()]
    geos = geographies.select("geo_id", "sumlevel")
    spine_counts = geos.groupBy("sumlevel").agg(F.count(F.lit(1)).cast("long").alias("n_spine"))
    if not tables:
        schema = "table_id string, sumlevel string, n_spine bigint, n_with_block bigint, share double"
        return cells.sparkSession.createDataFrame([], schema)
    with_blocks = pairs.join(geos, "geo_id")
    grid = with_blocks.groupBy("sumlevel").pivot("table_id", tables).agg(F.count(F.lit(1)))
    full = spine_counts.join(grid, spine_counts["sumlevel"].eqNullSafe(grid["sumlevel"]), "left").select(
        spine_counts["sumlevel"], "n_spine", *[F.col(f"`{t}`") for t in tables]
    )
    long = full.unpivot(["sumlevel", "n_spine"], [f"`{t}`" for t in tables], "table_id", "n_with_block")
    return long.select(
        "table_id",
        "sumlevel",
        "n_spine",
        F.coalesce("n_with_block", F.lit(0)).cast("long").alias("n_with_block"),
        (F.coalesce("n_with_block", F.lit(0)) / F.col("n_spine")).cast("double").alias("share"),
    )


def table_coverage_by_sumlevel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many spine geographies of each level have data in each table."""
    return coverage_by_sumlevel(_cells(spark, base_dir), read_table(spark, base_dir, "geographies"))


# ---------------------------------------------------------------------------
# Spine and dictionary audits


def unknown_sumlevels(geographies: DataFrame) -> DataFrame:
    """Geographies whose summary-level code has no label, per raw code."""
    unknown = geographies.where(~is_known_summary_level("sumlevel"))
    return unknown.groupBy("sumlevel").agg(
        F.count(F.lit(1)).cast("long").alias("n_geographies"),
        F.min("geo_id").alias("example_geo_id"),
    )


def unknown_sumlevel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Geographies whose summary-level code gets the label ``Unknown``."""
    return unknown_sumlevels(read_table(spark, base_dir, "geographies"))


def _shell_line(col: str = "line") -> F.Column:
    t = F.trim(F.col(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def dictionary_coverage(cells: DataFrame, shells: DataFrame) -> DataFrame:
    """Cells with data but no shell entry (``data_only``) and shell entries
    without data (``shell_only``)."""
    data = with_table_id(cells.select("src_file_name", "line")).select("table_id", "line").distinct()
    shell = (
        shells.where(F.col("line").isNotNull())
        .select("table_id", _shell_line().alias("line"))
        .where(F.col("line").isNotNull())
        .distinct()
    )
    d = data.withColumn("_d", F.lit(True))
    s = shell.withColumn("_s", F.lit(True))
    both = d.join(s, ["table_id", "line"], "full_outer")
    return both.where(F.col("_d").isNull() | F.col("_s").isNull()).select(
        "table_id",
        F.col("line").cast("int"),
        F.when(F.col("_s").isNull(), "data_only").otherwise("shell_only").alias("side"),
    )


def dictionary_cell_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary-table cells missing from the table shells, or shells without data."""
    return dictionary_coverage(_cells(spark, base_dir), read_table(spark, base_dir, "table_shells"))


def shell_conflicts(shells: DataFrame) -> DataFrame:
    """Shell cells that several dictionary files label differently."""
    rows = shells.where(F.col("line").isNotNull())
    g = rows.groupBy("table_id", "line").agg(
        F.count_distinct("src_file_name").cast("long").alias("n_files"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max(F.col("label").isNull()).alias("_has_null"),
    )
    n_labels = F.size("labels") + F.when(F.col("_has_null"), 1).otherwise(0)
    return g.where((F.col("n_files") > 1) & (n_labels >= 2)).select("table_id", "line", "n_files", "labels")


def table_shell_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-shell cells labeled differently by the dictionary files."""
    return shell_conflicts(read_table(spark, base_dir, "table_shells"))


MEASURE_CELL_SCHEMA = T.StructType(
    [
        T.StructField("measure", T.StringType(), False),
        T.StructField("table_id", T.StringType(), False),
        T.StructField("line", T.IntegerType(), False),
        T.StructField("role", T.StringType(), False),
    ]
)


def measure_cells(spark: SparkSession, specs=MEASURES) -> DataFrame:
    """One row per (measure, table, line, role) of the catalog."""
    rows = [(m.name, m.table, c, role) for m in specs for c, role in m.cell_roles()]
    return spark.createDataFrame(rows, MEASURE_CELL_SCHEMA)


def labels_of_measure_cells(shells: DataFrame, specs=MEASURES) -> DataFrame:
    """The shell labels of every cell each measure uses."""
    labels = (
        shells.select("table_id", _shell_line().alias("line"), "label")
        .where(F.col("line").isNotNull())
        .groupBy("table_id", "line")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"))
    )
    mc = measure_cells(shells.sparkSession, specs)
    out = mc.join(labels, ["table_id", "line"], "left")
    return out.select(
        "measure",
        "table_id",
        "line",
        "role",
        F.coalesce("labels", F.array().cast("array<string>")).alias("labels"),
    )


def measure_cell_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table-shell labels of every cell the measures use."""
    return labels_of_measure_cells(read_table(spark, base_dir, "table_shells"))


def measure_null_rates(cells: DataFrame, geographies: DataFrame, specs=MEASURES) -> DataFrame:
    """Per raw sumlevel and measure: spine geographies, NULL measures, share."""
    wide = profile(cells, geographies, specs, spine_columns=("geo_id", "sumlevel"))
    names = [m.name for m in specs]
    long = wide.unpivot(["sumlevel"], names, "measure", "value")
    return long.groupBy("sumlevel", "measure").agg(
        F.count(F.lit(1)).cast("long").alias("n_geographies"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("long").alias("n_null"),
    ).withColumn("null_share", (F.col("n_null") / F.col("n_geographies")).cast("double"))


def measure_null_rates_by_sumlevel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each of the 110 measures is missing, per geography level."""
    return measure_null_rates(_cells(spark, base_dir), read_table(spark, base_dir, "geographies"))

