"""Geographic joins: hierarchy checks, decennial comparisons, metro rollups.

Geographies are matched by building the target's key from codes (exact
text, no padding) and equi-joining; aggregations run before joins wherever
the result allows, so the large cell table is reduced to one value per
geography before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.catalog.measures import MeasureSpec, measures_by_name
from tractwise.catalog.scores import SCORE_NAMES, scores_by_name
from tractwise.functions.text import level_from_name, parse_count
from tractwise.plans.profile import measures_frame, profile
from tractwise.sources.tables import read_table

# Total population with missing codes as NULL (the value compared or summed
# across geographies).
POPULATION = MeasureSpec("population_value", "B01003", "clean", (1,))

CBSA_PATTERN = r"^[0-9]{5}$"
LATEST_COUNTY_LIST = "list1_2023.xlsx"
LATEST_CITY_LIST = "list2_2023.xlsx"


def population_by_geo(cells: DataFrame) -> DataFrame:
    """(geo_id, population_value) for every geography with cells."""
    return measures_frame(cells, [POPULATION])


def _key(*parts: str) -> Column:
    """Exact-text composite key; NULL when any part is NULL."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(F.col(p))
    return F.concat(*cols)


# ---------------------------------------------------------------------------
# Hierarchy


def parents_of(geographies: DataFrame) -> DataFrame:
    """Each geography's state, county and tract geographies, when they exist."""
    g = geographies.select("geo_id", "sumlevel", "state", "county", "tract")
    cand = {
        "state_geo_id": F.concat(F.lit("0400000US"), "state"),
        "county_geo_id": F.concat(F.lit("0500000US"), "state", "county"),
        "tract_geo_id": F.concat(F.lit("1400000US"), "state", "county", "tract"),
    }
    # Long form: one candidate per (row, kind); a single join checks them all.
    long = g.select(
        "geo_id",
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("cand")) for k, v in cand.items()])).alias("c"),
    ).select("geo_id", "c.kind", "c.cand")
    long = long.where(F.col("cand").isNotNull() & (F.col("cand") != F.col("geo_id")))
    ids = geographies.select(F.col("geo_id").alias("cand")).distinct()
    found = long.join(ids, "cand", "left_semi")
    wide = found.groupBy("geo_id").pivot("kind", list(cand)).agg(F.first("cand"))
    return g.join(wide, "geo_id", "left").select("geo_id", "sumlevel", *cand)


def geography_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parent state, county and tract geographies of every geography."""
    return parents_of(read_table(spark, base_dir, "geographies"))


# (parent level, child level, codes that must be equal)
HIERARCHY = (
    ("040", "050", ("state",)),
    ("050", "140", ("state", "county")),
    ("140", "150", ("state", "county", "tract")),
)


def reconcile_hierarchy(cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Each state, county and tract's population against the sum of its children."""
    values = geographies.select("geo_id", "sumlevel", "state", "county", "tract").join(
        population_by_geo(cells), "geo_id", "left"
    )
    parents, children = None, None
    for parent_level, child_level, codes in HIERARCHY:
        p = values.where(F.col("sumlevel") == parent_level).select(
            "geo_id",
            F.lit(child_level).alias("child_sumlevel"),
            _key(*codes).alias("pkey"),
            F.col("population_value").alias("parent_value"),
        )
        c = values.where(F.col("sumlevel") == child_level).select(
            F.lit(child_level).alias("child_sumlevel"), _key(*codes).alias("pkey"), "population_value"
        )
        parents = p if parents is None else parents.unionByName(p)
        children = c if children is None else children.unionByName(c)
    stats = (
        children.where(F.col("pkey").isNotNull())
        .groupBy("child_sumlevel", "pkey")
        .agg(
            F.count(F.lit(1)).alias("n_children"),
            F.sum(F.when(F.col("population_value").isNull(), 1).otherwise(0)).alias("n_children_null"),
            F.sum("population_value").alias("child_sum"),
        )
    )
    out = parents.join(stats, ["child_sumlevel", "pkey"], "left")
    return out.select(
        "geo_id",
        "child_sumlevel",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.coalesce("n_children_null", F.lit(0)).cast("long").alias("n_children_null"),
        F.col("parent_value").cast("double"),
        F.col("child_sum").cast("double"),
        (F.col("parent_value") - F.col("child_sum")).cast("double").alias("difference"),
    )


def hierarchy_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """State, county and tract population against the sum over their children."""
    return reconcile_hierarchy(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))


# ---------------------------------------------------------------------------
# Decennial comparisons


def _change_rate(acs: str, census: str) -> Column:
    ok = (F.col(census) > 0) & F.col(acs).isNotNull()
    return F.when(ok, (F.col(acs) - F.col(census)) / F.col(census)).cast("double")


def zcta_counts_clean(zcta_counts: DataFrame) -> DataFrame:
    """ZCTA count rows without label records, one per geo_id, count as long."""
    rows = zcta_counts.where(F.col("geo_id") != "Geography").select("geo_id", "total_count").distinct()
    return rows.select("geo_id", parse_count("total_count", "ZCTA count").alias("census_2020"))


def compare_zcta_population(zcta_counts: DataFrame, cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Decennial ZCTA counts against the survey's ZCTA total population."""
    census = zcta_counts_clean(zcta_counts)
    zctas = geographies.where(F.col("sumlevel") == "860").select("geo_id")
    acs = zctas.join(population_by_geo(cells), "geo_id", "left").select(
        "geo_id", F.col("population_value").alias("acs_total")
    )
    both = census.join(acs, "geo_id", "full_outer")
    return both.select(
        "geo_id",
        F.col("census_2020").cast("long"),
        F.col("acs_total").cast("double"),
        _change_rate("acs_total", "census_2020").alias("change_rate"),
    )


def zcta_population_vs_acs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decennial ZCTA population against the survey's total population."""
    return compare_zcta_population(
        read_table(spark, base_dir, "zcta_counts"),
        read_table(spark, base_dir, "survey_cells"),
        read_table(spark, base_dir, "geographies"),
    )


def compare_block_group_population(pop_centers: DataFrame, cells: DataFrame) -> DataFrame:
    """2020 block-group census population against the survey total."""
    bg = pop_centers.where(
        (F.col("src_file_name") == "CenPop2020_Mean_BG.txt")
        & F.col("statefp").isNotNull()
        & F.col("countyfp").isNotNull()
        & F.col("tractce").isNotNull()
        & F.col("blkgrpce").isNotNull()
    ).select(
        F.concat(F.lit("1500000US"), "statefp", "countyfp", "tractce", "blkgrpce").alias("geo_id"),
        F.col("population").cast("long").alias("census_2020"),
    )
    acs = population_by_geo(cells).select("geo_id", F.col("population_value").alias("acs_total"))
    out = bg.join(acs, "geo_id", "left")
    return out.select(
        "geo_id",
        "census_2020",
        F.col("acs_total").cast("double"),
        _change_rate("acs_total", "census_2020").alias("change_rate"),
    )


def population_change_bg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each block group's 2020 census population against its survey total."""
    return compare_block_group_population(
        read_table(spark, base_dir, "pop_centers"), read_table(spark, base_dir, "survey_cells")
    )


# ---------------------------------------------------------------------------
# Metro areas


def county_membership(metro_counties: DataFrame, src_file_name: str = LATEST_COUNTY_LIST) -> DataFrame:
    """Distinct (cbsa_code, county key) pairs of one delineation file."""
    rows = metro_counties.where(
        (F.col("src_file_name") == src_file_name) & F.col("cbsa_code").rlike(CBSA_PATTERN)
    )
    return rows.select(
        "cbsa_code", "cbsa_title", F.concat("fips_state_code", "fips_county_code").alias("county_key")
    )


def _spine_counties(geographies: DataFrame) -> DataFrame:
    return geographies.where(F.col("sumlevel") == "050").select(
        "geo_id", F.substring("geo_id", 10, 1 << 20).alias("county_key")
    ).where(F.col("geo_id").startswith("0500000US"))


def cbsa_population(metro_counties: DataFrame, cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """County survey population rolled up to metro areas of the latest list."""
    members = county_membership(metro_counties)
    titles = members.groupBy("cbsa_code").agg(F.min("cbsa_title").alias("cbsa_title"))
    pairs = members.where(F.col("county_key").isNotNull()).select("cbsa_code", "county_key").distinct()
    counties = _spine_counties(geographies).join(population_by_geo(cells), "geo_id", "left")
    matched = pairs.join(counties, "county_key", "left")
    stats = matched.groupBy("cbsa_code").agg(
        F.count_distinct("county_key").alias("n_counties"),
        F.count_distinct(F.when(F.col("geo_id").isNotNull(), F.col("county_key"))).alias("n_matched"),
        F.sum("population_value").alias("population"),
    )
    return titles.join(stats, "cbsa_code", "left").select(
        "cbsa_code",
        "cbsa_title",
        F.coalesce("n_counties", F.lit(0)).cast("long").alias("n_counties"),
        F.coalesce("n_matched", F.lit(0)).cast("long").alias("n_matched"),
        F.col("population").cast("double"),
    )


def cbsa_population_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey population of metro areas from their counties (latest list)."""
    return cbsa_population(
        read_table(spark, base_dir, "metro_counties"),
        read_table(spark, base_dir, "survey_cells"),
        read_table(spark, base_dir, "geographies"),
    )


def cbsa_scores(metro_counties: DataFrame, cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Population-weighted averages of counties' market scores per metro area."""
    members = county_membership(metro_counties)
    codes = members.select("cbsa_code").distinct()
    pairs = members.where(F.col("county_key").isNotNull()).select("cbsa_code", "county_key").distinct()
    counties = _spine_counties(geographies)
    scored = profile(
        cells,
        counties,
        [POPULATION],
        [scores_by_name()[n] for n in SCORE_NAMES],
        spine_columns=("geo_id", "county_key"),
    )
    joined = pairs.join(scored, "county_key")
    pop = F.col(POPULATION.name)
    aggs = []
    for n in SCORE_NAMES:
        ok = F.col(n).isNotNull() & (pop > 0)
        num = F.sum(F.when(ok, F.col(n) * pop))
        den = F.sum(F.when(ok, pop))
        aggs.append((num / den).cast("double").alias(n))
    stats = joined.groupBy("cbsa_code").agg(*aggs)
    return codes.join(stats, "cbsa_code", "left").select("cbsa_code", *SCORE_NAMES)


def cbsa_weighted_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro-area market scores as population-weighted county averages."""
    return cbsa_scores(
        read_table(spark, base_dir, "metro_counties"),
        read_table(spark, base_dir, "survey_cells"),
        read_table(spark, base_dir, "geographies"),
    )


CITY_MEASURES = ("total_population", "poverty_rate_all_ages", "median_household_income")


def city_profiles(metro_cities: DataFrame, cells: DataFrame, geographies: DataFrame) -> DataFrame:
    """Principal cities of the latest list with key survey measures."""
    rows = metro_cities.where(
        (F.col("src_file_name") == LATEST_CITY_LIST)
        & F.col("cbsa_code").rlike(CBSA_PATTERN)
        & F.col("fips_state_code").isNotNull()
        & F.col("fips_place_code").isNotNull()
    )
    cities = rows.groupBy("cbsa_code", "fips_state_code", "fips_place_code").agg(
        F.min("principal_city_name").alias("principal_city_name")
    ).select(
        "cbsa_code",
        F.concat(F.lit("1600000US"), "fips_state_code", "fips_place_code").alias("geo_id"),
        "principal_city_name",
    )
    catalog = measures_by_name()
    spine_ids = geographies.select("geo_id")
    values = profile(cells, spine_ids, [catalog[n] for n in CITY_MEASURES]).withColumn("matched", F.lit(True))
    out = cities.join(values, "geo_id", "left")
    return out.select(
        "cbsa_code",
        "geo_id",
        "principal_city_name",
        F.coalesce("matched", F.lit(False)).alias("matched"),
        *CITY_MEASURES,
    )


def principal_city_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal cities of each metro area with key survey measures."""
    return city_profiles(
        read_table(spark, base_dir, "metro_cities"),
        read_table(spark, base_dir, "survey_cells"),
        read_table(spark, base_dir, "geographies"),
    )


def vintage_diff(metro_counties: DataFrame, old: str = "list1_2020.xlsx", new: str = "list1_2023.xlsx") -> DataFrame:
    """Counties whose set of metro areas differs between two delineation files."""
    rows = metro_counties.where(F.col("cbsa_code").rlike(CBSA_PATTERN) & F.col("src_file_name").isin(old, new))
    keyed = rows.select(
        F.concat("fips_state_code", "fips_county_code").alias("fips"), "src_file_name", "cbsa_code"
    ).where(F.col("fips").isNotNull())
    sets = keyed.groupBy("fips").agg(
        F.array_sort(F.collect_set(F.when(F.col("src_file_name") == old, F.col("cbsa_code")))).alias("s_old"),
        F.array_sort(F.collect_set(F.when(F.col("src_file_name") == new, F.col("cbsa_code")))).alias("s_new"),
    )
    change = (
        F.when(F.size("s_old") == 0, "added").when(F.size("s_new") == 0, "removed").otherwise("moved")
    )
    return sets.where(F.col("s_old") != F.col("s_new")).select(
        "fips",
        F.array_min("s_old").alias("cbsa_2020"),
        F.array_min("s_new").alias("cbsa_2023"),
        change.alias("change"),
    )


def delineation_vintage_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counties whose metro-area membership changed between 2020 and 2023."""
    return vintage_diff(read_table(spark, base_dir, "metro_counties"))


def top_tracts(metro_counties: DataFrame, cells: DataFrame, geographies: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest market-entry tracts per metro area (ties by geo_id).

    ``row_number() <= k`` is planned with a partial per-partition group limit
    before the shuffle, so a metro area with very many tracts costs at most
    ``k`` rows per map task.
    """
    pairs = (
        county_membership(metro_counties)
        .where(F.col("county_key").isNotNull())
        .select("cbsa_code", "county_key")
        .distinct()
    )
    tracts = geographies.where(F.col("sumlevel") == "140").select(
        "geo_id", F.concat("state", "county").alias("county_key")
    )
    scored = profile(
        cells, tracts, [], [scores_by_name()["ma_market_entry_score"]], keep_measures=False,
        spine_columns=("geo_id", "county_key"),
    )
    cand = pairs.join(scored, "county_key").select("cbsa_code", "geo_id", F.col("ma_market_entry_score").alias("score"))
    # NULL scores sort last, so the first k ranks hold the best scored tracts;
    # dropping NULLs after ranking keeps the filter off the score formula.
    w = Window.partitionBy("cbsa_code").orderBy(F.desc_nulls_last("score"), F.asc("geo_id"))
    ranked = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.where(F.col("score").isNotNull()).select("cbsa_code", F.col("rank").cast("int"), "geo_id", "score")


def top_tracts_per_cbsa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five highest market-entry tracts per metro area."""
    return top_tracts(
        read_table(spark, base_dir, "metro_counties"),
        read_table(spark, base_dir, "survey_cells"),
        read_table(spark, base_dir, "geographies"),
    )


# ---------------------------------------------------------------------------
# Population centers


def center_consistency(pop_centers: DataFrame) -> DataFrame:
    """Published tract centers against the population-weighted mean of their
    block-group centers (plain degree averages)."""
    level = level_from_name("src_file_name")
    codes = ["statefp", "countyfp", "tractce"]
    bg = pop_centers.where(
        (level == "bg")
        & F.col("statefp").isNotNull()
        & F.col("countyfp").isNotNull()
        & F.col("tractce").isNotNull()
        & (F.col("population") > 0)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    agg = bg.groupBy(*codes).agg(
        F.count(F.lit(1)).cast("long").alias("n_block_groups"),
        F.sum("population").cast("long").alias("population_bg_sum"),
        (F.sum(F.col("population") * F.col("latitude")) / F.sum("population")).alias("lat_weighted"),
        (F.sum(F.col("population") * F.col("longitude")) / F.sum("population")).alias("lon_weighted"),
    )
    tr = pop_centers.where(
        (level == "tr") & F.col("statefp").isNotNull() & F.col("countyfp").isNotNull() & F.col("tractce").isNotNull()
    ).select(
        *codes,
        F.col("population").cast("long").alias("population_tr"),
        F.col("latitude").alias("lat_published"),
        F.col("longitude").alias("lon_published"),
    )
    out = tr.join(agg, codes)
    return out.select(
        F.concat(*codes).alias("fips"),
        "n_block_groups",
        "population_tr",
        "population_bg_sum",
        "lat_published",
        "lon_published",
        F.col("lat_weighted").cast("double"),
        F.col("lon_weighted").cast("double"),
    )


def center_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tract centers against the weighted mean of their block-group centers."""
    return center_consistency(read_table(spark, base_dir, "pop_centers"))


# level -> (key parts in pop_centers, sumlevel, key parts in geographies)
CENTER_KEYS = {
    "bg": (("statefp", "countyfp", "tractce", "blkgrpce"), "150", ("state", "county", "tract", "blkgrp")),
    "tr": (("statefp", "countyfp", "tractce"), "140", ("state", "county", "tract")),
    "co": (("statefp", "countyfp"), "050", ("state", "county")),
}


def center_key_audit(pop_centers: DataFrame, geographies: DataFrame) -> DataFrame:
    """Per level: rows, rows with a missing key part, and keyed rows without a
    matching geography."""
    level = level_from_name("src_file_name")
    pc = pop_centers.withColumn("level", level)
    key_expr = F.lit(None).cast("string")
    for lv, (parts, _, _) in CENTER_KEYS.items():
        key_expr = F.when(F.col("level") == lv, _key(*parts)).otherwise(key_expr)
    pc = pc.select("level", key_expr.alias("key"))
    geo_keys = None
    for lv, (_, sumlevel, gparts) in CENTER_KEYS.items():
        gk = geographies.where(F.col("sumlevel") == sumlevel).select(F.lit(lv).alias("level"), _key(*gparts).alias("key"))
        geo_keys = gk if geo_keys is None else geo_keys.unionByName(gk)
    geo_keys = geo_keys.where(F.col("key").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    per_key = pc.groupBy("level", "key").agg(F.count(F.lit(1)).alias("rows"))
    joined = per_key.join(geo_keys, ["level", "key"], "left")
    keyed = F.col("level").isin(*CENTER_KEYS)
    out = joined.groupBy("level").agg(
        F.sum("rows").cast("long").alias("n_rows"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(0)).cast("long").alias("_null"),
        F.sum(F.when(F.col("key").isNotNull() & F.col("_hit").isNull(), F.col("rows")).otherwise(0))
        .cast("long")
        .alias("_unmatched"),
    )
    return out.select(
        "level",
        "n_rows",
        F.when(keyed, F.col("_null")).cast("long").alias("n_null_fips"),
        F.when(keyed, F.col("_unmatched")).cast("long").alias("n_unmatched"),
    )


def fips_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Center-of-population keys: missing parts and keys without a geography."""
    return center_key_audit(read_table(spark, base_dir, "pop_centers"), read_table(spark, base_dir, "geographies"))
