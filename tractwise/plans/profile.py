"""Community profile jobs: measures and market scores per geography.

Plan shape, whatever the measure or score selection:

1. Scan ``survey_cells`` for the needed tables only; their file names are a
   pushed Parquet filter and only five columns are read.
2. Gather each block's needed cells into one row for each table, or few, as they
   are read (in Arrow batches); only such rows are shuffled.
3. Repartition by ``geo_id``, resolve block supersession there and put the
   cells of a geography into one wide row.
4. Evaluate measure and score formulas in one projection (codegen, no UDF).
5. Left-join onto the spine by ``geo_id``: every spine row survives,
   geographies outside the spine drop out.

Only the tables that the requested measures read are scanned: a single score
reads five to seven tables, the full profile 55.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.catalog.measures import (
    MEASURES,
    MeasureSpec,
    measures_by_name,
    measures_in_group,
    required_cells,
    score_input_measures,
)
from tractwise.catalog.measures import describe as describe_measure
from tractwise.catalog.scores import SCORES, ScoreSpec, measures_for_scores, scores_by_name
from tractwise.catalog.scores import describe as describe_score
from tractwise.functions.text import run_date
from tractwise.operators.cells import cell_matrix
from tractwise.operators.measures import derive_measures, derive_scores
from tractwise.operators.spine import geography_spine
from tractwise.sinks.tables import write_snapshot
from tractwise.sources.tables import read_table


def measures_frame(
    cells: DataFrame, specs: Sequence[MeasureSpec], change: Callable[[DataFrame], DataFrame] | None = None, keys: Sequence[str] = ("geo_id",)
) -> DataFrame:
    """``keys`` plus the measures, for every geography that has any cell."""
    matrix = cell_matrix(cells, required_cells(specs), change, keys)
    return derive_measures(matrix, specs, keys)


def resolve_measures(
    score_specs: Sequence[ScoreSpec], measure_specs: Sequence[MeasureSpec] = ()
) -> list[MeasureSpec]:
    """The measure specs the scores need; fails early naming unknown measures.

    ``measure_specs`` take precedence over built-in measures of the same name.
    """
    catalog = {**measures_by_name(MEASURES), **measures_by_name(measure_specs)}
    names = measures_for_scores(score_specs)
    unknown = [n for n in names if n not in catalog]
    if unknown:
        raise KeyError(f"scores use undefined measures: {', '.join(unknown)}")
    return [catalog[n] for n in names]


def profile(
    cells: DataFrame,
    geographies: DataFrame,
    measure_specs: Sequence[MeasureSpec],
    score_specs: Sequence[ScoreSpec] = (),
    keep_measures: bool = True,
    spine_columns: Sequence[str] = ("geo_id",),
    change: Callable[[DataFrame], DataFrame] | None = None,
    versions: Sequence[str] = (),
) -> DataFrame:
    """Spine columns, then measures (optional), then scores; one row per spine row.

    Scores may use measures outside ``measure_specs``; those are computed from
    the built-in catalog and dropped from the output. ``change`` may alter the landed
    blocks first (:func:`tractwise.operators.cells.cell_matrix`). Where it adds the columns
    ``versions``, they follow the spine columns, and a spine row has a row for each version.
    """
    measure_specs = list(measure_specs)
    by_name = {m.name: m for m in measure_specs}
    extra = [m for m in resolve_measures(score_specs, measure_specs) if m.name not in by_name]
    all_specs = measure_specs + extra
    values = measures_frame(cells, all_specs, change, ("geo_id", *versions))
    if score_specs:
        values = derive_scores(values, score_specs)
    out_cols = ([m.name for m in measure_specs] if keep_measures else []) + [s.name for s in score_specs]
    values = values.select("geo_id", *versions, *out_cols)
    spine = geographies.select(*spine_columns)
    return spine.join(values, "geo_id", "left").select(*spine_columns, *versions, *out_cols)


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies")


# ---------------------------------------------------------------------------
# Spine


def geography_spine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labeled 11-column geography spine."""
    return geography_spine(read_table(spark, base_dir, "geographies"))


# ---------------------------------------------------------------------------
# Measure groups


def measure_group(spark: SparkSession, base_dir: str, group: str) -> DataFrame:
    """``geo_id`` and the measures of one catalog group, for every spine row."""
    cells, geos = _inputs(spark, base_dir)
    return profile(cells, geos, measures_in_group(group))


def _group_job(group: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return measure_group(spark, base_dir, group)

    job.__name__ = f"measures_{group}"
    job.__doc__ = f"``geo_id`` and the {group.replace('_', ' ')} measures for every spine geography."
    return job


measures_income = _group_job("income")
measures_education = _group_job("education")
measures_housing = _group_job("housing")
measures_age = _group_job("age")
measures_race_ethnicity = _group_job("race_ethnicity")
measures_immigration_language = _group_job("immigration_language")
measures_family = _group_job("family")
measures_occupation = _group_job("occupation")
measures_transportation = _group_job("transportation")
measures_health = _group_job("health")
measures_technology = _group_job("technology")
measures_housing_stock = _group_job("housing_stock")
measures_veterans_caregivers_mobility = _group_job("veterans_caregivers_mobility")
measures_insurance = _group_job("insurance")
measures_disability_type = _group_job("disability_type")
measures_senior_poverty = _group_job("senior_poverty")
measures_senior_income = _group_job("senior_income")
measures_language_senior_households = _group_job("language_senior_households")
measures_housing_conditions = _group_job("housing_conditions")


def score_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """``geo_id`` and the 25 measures that feed the market scores."""
    cells, geos = _inputs(spark, base_dir)
    return profile(cells, geos, score_input_measures())


# ---------------------------------------------------------------------------
# Scores


def scores(cells: DataFrame, geographies: DataFrame, specs: Sequence[ScoreSpec] = SCORES) -> DataFrame:
    """``geo_id`` and the given scores for every spine row."""
    return profile(cells, geographies, [], specs, keep_measures=False)


def all_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``geo_id`` and all twelve market scores, computed in one pass."""
    cells, geos = _inputs(spark, base_dir)
    return scores(cells, geos)


def score_job(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    cells, geos = _inputs(spark, base_dir)
    return scores(cells, geos, [scores_by_name()[name]])


def _score_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return score_job(spark, base_dir, name)

    job.__name__ = name
    job.__doc__ = f"``geo_id`` and the market score ``{name}`` for every spine geography."
    return job


ma_market_entry_score = _score_job("ma_market_entry_score")
dsnp_product_opportunity = _score_job("dsnp_product_opportunity")
aco_savings_opportunity = _score_job("aco_savings_opportunity")
risk_adjustment_opportunity = _score_job("risk_adjustment_opportunity")
supplemental_benefits_roi = _score_job("supplemental_benefits_roi")
network_adequacy_challenge = _score_job("network_adequacy_challenge")
care_management_intensity = _score_job("care_management_intensity")
quality_measure_challenge = _score_job("quality_measure_challenge")
total_cost_of_care_risk = _score_job("total_cost_of_care_risk")
ma_growth_potential = _score_job("ma_growth_potential")
health_equity_index_alignment = _score_job("health_equity_index_alignment")
value_based_care_readiness = _score_job("value_based_care_readiness")


# ---------------------------------------------------------------------------
# Full profile


PROFILE_SOURCE_NAME = "2023_5YRData.zip"
PROFILE_VINTAGE = _dt.date(2023, 12, 31)


def community_profile(
    cells: DataFrame,
    geographies: DataFrame,
    src_file_name: str = PROFILE_SOURCE_NAME,
    src_file_date: _dt.date = PROFILE_VINTAGE,
    load_date: _dt.date | None = None,
) -> DataFrame:
    """The full profile: 11 spine columns, 110 measures, 12 scores and the
    three provenance columns (136 columns, one row per geography)."""
    spine = geography_spine(geographies)
    body = profile(cells, spine, MEASURES, SCORES, keep_measures=True, spine_columns=spine.columns)
    return body.withColumns(
        {
            "src_file_date": F.lit(src_file_date),
            "src_file_name": F.lit(src_file_name),
            "load_date": run_date(load_date),
        }
    )


PROFILE_DESCRIPTION = (
    "Five-year survey profile: one row per geography with 110 socioeconomic measures and "
    "12 weighted healthcare-market scores."
)
SPINE_DOCS = {
    "geo_id": "Geography identifier.",
    "name": "Geography name.",
    "stusab": "State postal abbreviation.",
    "sumlevel": "Summary-level code (kind of geography).",
    "state": "State FIPS code.",
    "county": "County FIPS code.",
    "tract": "Census tract code.",
    "blkgrp": "Block group code.",
    "place": "Place FIPS code.",
    "zcta5": "ZIP Code Tabulation Area.",
    "sumlevel_desc": "Label of the summary-level code; Unknown when unlisted.",
    "src_file_date": "Vintage of the release.",
    "src_file_name": "Name of the release archive.",
    "load_date": "Date the row was loaded.",
}


def profile_descriptions() -> dict[str, str]:
    """Column descriptions of the published profile."""
    docs = dict(SPINE_DOCS)
    docs.update({m.name: describe_measure(m) for m in MEASURES})
    docs.update({s.name: describe_score(s) for s in SCORES})
    return docs


def publish_profile(profile_df: DataFrame, path: str, table: str | None = None) -> None:
    """Write the profile as a snapshot with column and table descriptions."""
    write_snapshot(profile_df, path, profile_descriptions(), table, PROFILE_DESCRIPTION)


def community_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full 136-column profile over the landed tables."""
    cells, geos = _inputs(spark, base_dir)
    return community_profile(cells, geos)
