"""All 110 measures against formulas written in the published notation.

The formulas below are the catalog typed a second time, in the notation of
the published profile (``rate(sum(E004..E009) / E001)``); the test turns them
into DuckDB SQL over long current cells, so a cell-number slip in either the
catalog or this table shows up as a difference.
"""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pytest

import tractwise.plans as plans_pkg
from tractwise.catalog.measures import MEASURES
from tractwise.plans import profile as P

from .conftest import duck, same_value

SENT = "(-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)"

FORMULAS = [
    ("median_household_income", "B19013", "clean(E001)"),
    ("per_capita_income", "B19301", "clean(E001)"),
    ("poverty_rate_all_ages", "B17001", "rate(E002 / E001)"),
    ("child_poverty_rate", "B17001", "rate(sum(E004..E009, E018..E023) / sum(E003, E017))"),
    ("gini_index_income_inequality", "B19083", "raw(E001)"),
    ("public_assistance_rate", "B19057", "rate(E002 / E001)"),
    ("snap_recipients_rate", "B22003", "rate(E002 / E001)"),
    ("unemployment_rate", "B23025", "rate(E005 / E002)"),
    ("employment_rate", "B23025", "rate(E004 / E002)"),
    ("labor_force_participation_rate", "B23025", "rate(E002 / E001)"),
    ("less_than_high_school_rate", "B15003", "rate(sum(E002..E016) / E001)"),
    ("high_school_graduate_rate", "B15003", "rate(sum(E017, E018) / E001)"),
    ("some_college_or_associates_rate", "B15003", "rate(sum(E019..E021) / E001)"),
    ("bachelors_degree_or_higher_rate", "B15003", "rate(sum(E022..E025) / E001)"),
    ("graduate_degree_rate", "B15003", "rate(sum(E023..E025) / E001)"),
    ("median_home_value", "B25077", "clean(E001)"),
    ("median_gross_rent", "B25064", "clean(E001)"),
    ("owner_occupied_rate", "B25003", "rate(E002 / E001)"),
    ("renter_occupied_rate", "B25003", "rate(E003 / E001)"),
    ("vacant_housing_rate", "B25002", "rate(E003 / E001)"),
    ("rent_burden_over_30pct_rate", "B25070", "rate(sum(E007..E010) / E001)"),
    ("severe_rent_burden_over_50pct_rate", "B25070", "rate(E010 / E001)"),
    ("overcrowded_housing_rate_households", "B25014", "rate(sum(E005..E007, E011..E013) / E001)"),
    ("severely_overcrowded_rate", "B25014", "rate(sum(E006, E007, E012, E013) / E001)"),
    ("total_population", "B01003", "raw(E001)"),
    ("age_under_18_rate", "B01001", "rate(sum(E003..E006, E027..E030) / E001)"),
    ("age_65_and_over_rate", "B01001", "rate(sum(E020..E025, E044..E049) / E001)"),
    ("working_age_18_64_rate", "B01001", "rate(sum(E007..E019, E031..E043) / E001)"),
    ("median_age", "B01002", "clean(E001)"),
    ("median_age_male", "B01002", "clean(E002)"),
    ("median_age_female", "B01002", "clean(E003)"),
    ("white_alone_rate", "B02001", "rate(E002 / E001)"),
    ("black_african_american_rate", "B02001", "rate(E003 / E001)"),
    ("american_indian_alaska_native_rate", "B02001", "rate(E004 / E001)"),
    ("asian_rate", "B02001", "rate(E005 / E001)"),
    ("native_hawaiian_pacific_islander_rate", "B02001", "rate(E006 / E001)"),
    ("other_race_rate", "B02001", "rate(E007 / E001)"),
    ("two_or_more_races_rate", "B02001", "rate(E008 / E001)"),
    ("hispanic_latino_rate", "B03003", "rate(E003 / E001)"),
    ("foreign_born_rate", "B05002", "rate(E013 / E001)"),
    ("naturalized_citizen_rate", "B05002", "rate(E014 / E001)"),
    ("not_us_citizen_rate", "B05002", "rate(E021 / E001)"),
    ("speaks_language_other_than_english_rate", "B16001", "rate((E001 - E002) / E001)"),
    ("limited_english_proficiency_rate", "B16004", "rate(sum(E007, E008, E012, E013, E017, E018, E022, E023, E029, E030, E034, E035, E039, E040, E044, E045, E051, E052, E056, E057, E061, E062, E066, E067) / E001)"),
    ("family_households_rate", "B11001", "rate(E002 / E001)"),
    ("married_couple_families_rate", "B11001", "rate(E003 / E001)"),
    ("single_person_households_rate", "B11001", "rate(E008 / E001)"),
    ("female_headed_households_with_children_rate", "B11005", "rate(E007 / E001)"),
    ("male_headed_households_with_children_rate", "B11005", "rate(E005 / E001)"),
    ("management_business_science_arts_rate", "C24010", "rate(sum(E003, E039) / E001)"),
    ("manufacturing_employment_rate", "C24030", "rate(sum(E007, E034) / E001)"),
    ("retail_trade_rate", "C24030", "rate(sum(E009, E036) / E001)"),
    ("healthcare_social_assistance_rate", "C24030", "rate(sum(E018, E045) / E001)"),
    ("commute_over_30_minutes_rate", "B08303", "rate(sum(E008..E013) / E001)"),
    ("commute_over_60_minutes_rate", "B08303", "rate(sum(E012, E013) / E001)"),
    ("drove_alone_to_work_rate", "B08301", "rate(E003 / E001)"),
    ("carpooled_to_work_rate", "B08301", "rate(E004 / E001)"),
    ("public_transit_use_rate", "B08301", "rate(E010 / E001)"),
    ("walked_to_work_rate", "B08301", "rate(E019 / E001)"),
    ("worked_from_home_rate", "B08301", "rate(E021 / E001)"),
    ("no_vehicle_households_rate", "B25044", "rate(sum(E003, E010) / E001)"),
    ("disability_rate_all_ages", "B18101", "rate(sum(E004, E007, E010, E013, E016, E019, E023, E026, E029, E032, E035, E038) / E001)"),
    ("no_health_insurance_rate", "B27001", "rate(sum(E005, E008, E011, E014, E017, E020, E023, E026, E029, E033, E036, E039, E042, E045, E048, E051, E054, E057) / E001)"),
    ("broadband_internet_rate", "B28002", "rate(E004 / E001)"),
    ("no_internet_rate", "B28002", "rate(E013 / E001)"),
    ("has_computer_rate", "B28001", "rate((E001 - E011) / E001)"),
    ("no_computer_rate", "B28001", "rate(E011 / E001)"),
    ("single_family_detached_rate", "B25024", "rate(E002 / E001)"),
    ("mobile_homes_rate", "B25024", "rate(E010 / E001)"),
    ("apartment_5plus_units_rate", "B25024", "rate(sum(E007..E009) / E001)"),
    ("built_before_1980_rate", "B25034", "rate(sum(E008..E011) / E001)"),
    ("built_2000_or_later_rate", "B25034", "rate(sum(E002..E004) / E001)"),
    ("veterans_rate", "B21001", "rate(E002 / E001)"),
    ("grandparents_responsible_for_grandchildren_rate", "B10051", "rate(E002 / E001)"),
    ("moved_in_past_year_rate", "B07003", "rate(sum(E007, E010, E013, E016) / E001)"),
    ("moved_from_different_state_rate", "B07003", "rate(E013 / E001)"),
    ("medicare_coverage_rate", "B27010", "rate(sum(E006, E012, E013, E022, E028, E029, E038, E044..E046, E055, E060..E062) / E001)"),
    ("medicaid_coverage_rate", "B27010", "rate(sum(E007, E013, E023, E029, E039, E046, E062) / E001)"),
    ("medicare_65plus_rate", "B27010", "rate(sum(E055, E060..E062) / E051)"),
    ("dual_eligible_rate", "B27010", "rate(sum(E013, E029, E046, E062) / E001)"),
    ("no_insurance_55_64_rate", "B27022", "rate(E008 / E002)"),
    ("public_insurance_19_64_disability_rate", "B18135", "rate(E017 / E014)"),
    ("uninsured_19_64_disability_rate", "B18135", "rate(E018 / E014)"),
    ("disability_rate_19_64", "B18135", "rate(E014 / E013)"),
    ("public_coverage_65plus_disability_rate", "B18135", "rate(E028 / E025)"),
    ("hearing_difficulty_rate", "B18102", "rate(sum(E004, E007, E010, E013, E016, E019, E023, E026, E029, E032, E035, E038) / E001)"),
    ("vision_difficulty_rate", "B18103", "rate(sum(E004, E007, E010, E013, E016, E019, E023, E026, E029, E032, E035, E038) / E001)"),
    ("cognitive_difficulty_rate", "B18104", "rate(sum(E004, E007, E010, E013, E016, E020, E023, E026, E029, E032) / E001)"),
    ("ambulatory_difficulty_rate", "B18105", "rate(sum(E004, E007, E010, E013, E016, E020, E023, E026, E029, E032) / E001)"),
    ("self_care_difficulty_rate", "B18106", "rate(sum(E004, E007, E010, E013, E016, E020, E023, E026, E029, E032) / E001)"),
    ("youth_self_care_difficulty_rate", "B18106", "ratio(sum(E004, E020) / sum(E003, E019))"),
    ("working_age_self_care_difficulty_rate", "B18106", "ratio(sum(E007, E010, E023, E026) / sum(E006, E009, E022, E025))"),
    ("elderly_self_care_difficulty_rate", "B18106", "ratio(sum(E013, E016, E029, E032) / sum(E012, E015, E028, E031))"),
    ("independent_living_difficulty_rate", "B18107", "rate(sum(E004, E007, E010, E013, E017, E020, E023, E026) / E001)"),
    ("poverty_65_plus_rate", "B17024", "rate(sum(E107..E109, E120..E122) / sum(E106, E119))"),
    ("near_poverty_65_plus_rate", "B17024", "rate(sum(E107..E110, E120..E123) / sum(E106, E119))"),
    ("severe_poverty_65_plus_rate", "B17024", "rate(sum(E107, E120) / sum(E106, E119))"),
    ("low_income_not_poverty_65_plus_rate", "B17024", "rate(sum(E110..E112, E114, E123..E125, E127) / sum(E106, E119))"),
    ("social_security_income_rate", "B19055", "rate(E002 / E001)"),
    ("mean_social_security_income", "B19055", "clean(E003)"),
    ("retirement_income_rate", "B19059", "rate(E002 / E001)"),
    ("supplemental_security_income_rate", "B19056", "rate(E002 / E001)"),
    ("spanish_speakers_rate", "B16005", "rate(sum(E004, E026) / E001)"),
    ("spanish_limited_english_rate", "B16005", "rate(sum(E007, E008, E029, E030) / E001)"),
    ("asian_language_speakers_rate", "B16005", "rate(sum(E014, E036) / E001)"),
    ("living_alone_65_plus_rate", "B11007", "rate(E003 / E001)"),
    ("households_with_elderly_rate", "B11007", "rate(E002 / E001)"),
    ("elderly_family_households_rate", "B11007", "rate(E005 / E001)"),
    ("lacking_complete_plumbing_rate", "B25047", "rate(E003 / E001)"),
    ("lacking_complete_kitchen_rate", "B25051", "rate(E003 / E001)"),
]


def _lines(spec: str) -> list[int]:
    out: list[int] = []
    for part in spec.split(","):
        part = part.strip()
        if ".." in part:
            a, b = part.split("..")
            out += list(range(int(a[1:]), int(b[1:]) + 1))
        else:
            out.append(int(part[1:]))
    return out


def _operand(text: str, t: str) -> str:
    text = text.strip()
    m = re.fullmatch(r"sum\((.*)\)", text)
    if m:
        lines = ", ".join(str(n) for n in _lines(m.group(1)))
        return f"coalesce(sum(sv) FILTER (WHERE t = '{t}' AND line IN ({lines})), 0)"
    m = re.fullmatch(r"\(E(\d+) - E(\d+)\)", text)
    if m:
        return f"({_cell(t, int(m.group(1)))} - {_cell(t, int(m.group(2)))})"
    return _cell(t, int(text[1:]))


def _cell(t: str, n: int) -> str:
    return f"max(v) FILTER (WHERE t = '{t}' AND line = {n})"


def to_sql(t: str, formula: str) -> str:
    m = re.fullmatch(r"(clean|raw)\(E(\d+)\)", formula)
    if m:
        c = _cell(t, int(m.group(2)))
        return c if m.group(1) == "raw" else f"CASE WHEN {c} IN {SENT} THEN NULL ELSE {c} END"
    m = re.fullmatch(r"(rate|ratio)\((.*) / (.*)\)", formula)
    kind, num, den = m.group(1), m.group(2), m.group(3)
    n, d = _operand(num, t), _operand(den, t)
    g = f"(CASE WHEN {d} > 0 AND {n} NOT IN {SENT} THEN {n} / {d} END)"
    return g if kind == "ratio" else f"(CASE WHEN {g} < 0 THEN 0 WHEN {g} > 1 THEN 1 ELSE {g} END)"


def reference_sql() -> str:
    exprs = ",\n".join(f"{to_sql(t, f)} AS {name}" for name, t, f in FORMULAS)
    return f"""
    WITH c AS (SELECT geo_id, line, landed_at, estimate,
                      upper(string_split(regexp_replace(src_file_name, '\\.[^.]*$', ''), '-')[-1]) AS t
               FROM survey_cells),
    cur AS (SELECT geo_id, t, line, max(TRY_CAST(estimate AS DOUBLE)) AS v FROM (
              SELECT *, max(landed_at) OVER (PARTITION BY geo_id, t) AS m FROM c) WHERE landed_at = m
            GROUP BY 1, 2, 3),
    cv AS (SELECT *, CASE WHEN v IN {SENT} THEN 0 ELSE coalesce(v, 0) END AS sv FROM cur),
    w AS (SELECT geo_id, {exprs} FROM cv GROUP BY geo_id)
    SELECT g.geo_id, w.* EXCLUDE (geo_id) FROM geographies g LEFT JOIN w USING (geo_id)
    """


REFERENCE_FILE = Path(plans_pkg.__file__).parent / "measures_reference.sql"


def test_reference_file_is_the_formula_table():
    text = REFERENCE_FILE.read_text()
    body = "\n".join(ln for ln in text.splitlines() if not ln.startswith("--")).strip()
    assert body == textwrap.dedent(reference_sql().strip("\n")).strip()


def test_formula_table_covers_catalog():
    assert [(n, t) for n, t, _ in FORMULAS] == [(m.name, m.table) for m in MEASURES]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_all_measures_match(spark, which, request):
    base = request.getfixturevalue(which)
    res = duck(base).execute(REFERENCE_FILE.read_text())
    cols = [d[0] for d in res.description]
    ref = {r[0]: r for r in res.fetchall()}
    got = {r[0]: r for r in P.community_profile_job(spark, base).select(*cols).collect()}
    assert ref.keys() == got.keys()
    diffs = [(g, c) for g in ref for i, c in enumerate(cols[1:], 1) if not same_value(ref[g][i], got[g][i])]
    assert not diffs, diffs[:10]
