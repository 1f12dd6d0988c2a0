"""The measure catalog: 110 per-geography measures over 55 summary tables.

Each measure is computed from the cells of one summary table of one
geography. A spec names the table, the form and the cell numbers:

* ``rate``        clamp(guarded_ratio(num, den)) -- a share in [0, 1]
* ``ratio``       guarded_ratio(num, den), not clamped
* ``complement``  clamp(guarded_ratio(cell(den) - cell(num), cell(den))); the
  subtraction uses the raw cells, so a missing-code part gives a rate of 1
* ``clean``       the one value cell with missing codes as NULL
* ``raw``         the one value cell as printed (missing codes kept)

A one-cell numerator or denominator is the bare cell; a longer list is the
NULL-safe sum (missing codes and NULL count as 0).

Formulas, cell choices and names are kept exactly as the published profile
defines them, quirks included (see ``README.md``). Specs are immutable data:
they can be inspected, extended or replaced without a Spark session, and
``required_cells`` tells a job which cells to read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

FORMS = ("rate", "ratio", "complement", "clean", "raw")


def span(first: int, last: int) -> tuple[int, ...]:
    """Cell numbers ``first`` to ``last`` inclusive."""
    return tuple(range(first, last + 1))


def cells(*items: int | tuple[int, ...]) -> tuple[int, ...]:
    """Flatten cell numbers and spans, keeping the given order."""
    out: list[int] = []
    for it in items:
        if isinstance(it, tuple):
            out.extend(it)
        else:
            out.append(it)
    return tuple(out)


@dataclass(frozen=True)
class MeasureSpec:
    """One measure: ``form`` over cells of ``table`` (see module docs)."""

    name: str
    table: str
    form: str
    numerator: tuple[int, ...] = ()
    denominator: tuple[int, ...] = ()
    group: str = "user"
    score_input: bool = False
    description: str = field(default="", compare=False)

    def __post_init__(self) -> None:
        if self.form not in FORMS:
            raise ValueError(f"measure {self.name}: unknown form {self.form!r}")
        if self.form in ("clean", "raw"):
            if len(self.numerator) != 1 or self.denominator:
                raise ValueError(f"measure {self.name}: {self.form} takes exactly one value cell")
        elif self.form == "complement":
            if len(self.numerator) != 1 or len(self.denominator) != 1:
                raise ValueError(f"measure {self.name}: complement takes one part and one total cell")
        elif not self.numerator or not self.denominator:
            raise ValueError(f"measure {self.name}: {self.form} needs numerator and denominator cells")

    @property
    def cells(self) -> tuple[int, ...]:
        """Distinct cell numbers used, in first-use order."""
        return tuple(dict.fromkeys(self.numerator + self.denominator))

    def cell_roles(self) -> list[tuple[int, str]]:
        """(cell, role) pairs: 'value' for clean/raw, else 'numerator'/'denominator'.

        For a complement the subtracted part is a numerator cell and the total
        is a denominator cell (it is also the minuend of the numerator).
        """
        if self.form in ("clean", "raw"):
            return [(c, "value") for c in self.numerator]
        pairs = [(c, "numerator") for c in dict.fromkeys(self.numerator)]
        pairs += [(c, "denominator") for c in dict.fromkeys(self.denominator)]
        return pairs


def cell_column(table: str, line: int) -> str:
    """Wide column name of a cell estimate: ``B17001_E002``."""
    return f"{table}_E{line:03d}"


def _m(name, table, form, num=(), den=(), group="", star=False):
    return MeasureSpec(name, table, form, tuple(num), tuple(den), group, star)


# Disability-by-age cell lists shared by several tables (one cell per age
# band and sex, "with a difficulty").
_DIFFICULTY_12 = (4, 7, 10, 13, 16, 19, 23, 26, 29, 32, 35, 38)
_DIFFICULTY_10 = (4, 7, 10, 13, 16, 20, 23, 26, 29, 32)

# The published profile's measures, by group, in catalog order.
MEASURES: tuple[MeasureSpec, ...] = (
    # income
    _m("median_household_income", "B19013", "clean", [1], group="income"),
    _m("per_capita_income", "B19301", "clean", [1], group="income"),
    _m("poverty_rate_all_ages", "B17001", "rate", [2], [1], "income", True),
    _m("child_poverty_rate", "B17001", "rate", cells(span(4, 9), span(18, 23)), [3, 17], "income"),
    _m("gini_index_income_inequality", "B19083", "raw", [1], group="income"),
    _m("public_assistance_rate", "B19057", "rate", [2], [1], "income"),
    _m("snap_recipients_rate", "B22003", "rate", [2], [1], "income", True),
    _m("unemployment_rate", "B23025", "rate", [5], [2], "income"),
    _m("employment_rate", "B23025", "rate", [4], [2], "income"),
    _m("labor_force_participation_rate", "B23025", "rate", [2], [1], "income"),
    # education
    _m("less_than_high_school_rate", "B15003", "rate", span(2, 16), [1], "education", True),
    _m("high_school_graduate_rate", "B15003", "rate", [17, 18], [1], "education"),
    _m("some_college_or_associates_rate", "B15003", "rate", span(19, 21), [1], "education"),
    _m("bachelors_degree_or_higher_rate", "B15003", "rate", span(22, 25), [1], "education"),
    _m("graduate_degree_rate", "B15003", "rate", span(23, 25), [1], "education"),
    # housing
    _m("median_home_value", "B25077", "clean", [1], group="housing"),
    _m("median_gross_rent", "B25064", "clean", [1], group="housing"),
    _m("owner_occupied_rate", "B25003", "rate", [2], [1], "housing"),
    _m("renter_occupied_rate", "B25003", "rate", [3], [1], "housing"),
    _m("vacant_housing_rate", "B25002", "rate", [3], [1], "housing"),
    _m("rent_burden_over_30pct_rate", "B25070", "rate", span(7, 10), [1], "housing"),
    _m("severe_rent_burden_over_50pct_rate", "B25070", "rate", [10], [1], "housing"),
    _m("overcrowded_housing_rate_households", "B25014", "rate", cells(span(5, 7), span(11, 13)), [1], "housing"),
    _m("severely_overcrowded_rate", "B25014", "rate", [6, 7, 12, 13], [1], "housing"),
    # age
    _m("total_population", "B01003", "raw", [1], group="age"),
    _m("age_under_18_rate", "B01001", "rate", cells(span(3, 6), span(27, 30)), [1], "age"),
    _m("age_65_and_over_rate", "B01001", "rate", cells(span(20, 25), span(44, 49)), [1], "age", True),
    _m("working_age_18_64_rate", "B01001", "rate", cells(span(7, 19), span(31, 43)), [1], "age"),
    _m("median_age", "B01002", "clean", [1], group="age"),
    _m("median_age_male", "B01002", "clean", [2], group="age"),
    _m("median_age_female", "B01002", "clean", [3], group="age"),
    # race and ethnicity
    _m("white_alone_rate", "B02001", "rate", [2], [1], "race_ethnicity"),
    _m("black_african_american_rate", "B02001", "rate", [3], [1], "race_ethnicity"),
    _m("american_indian_alaska_native_rate", "B02001", "rate", [4], [1], "race_ethnicity"),
    _m("asian_rate", "B02001", "rate", [5], [1], "race_ethnicity"),
    _m("native_hawaiian_pacific_islander_rate", "B02001", "rate", [6], [1], "race_ethnicity"),
    _m("other_race_rate", "B02001", "rate", [7], [1], "race_ethnicity"),
    _m("two_or_more_races_rate", "B02001", "rate", [8], [1], "race_ethnicity"),
    _m("hispanic_latino_rate", "B03003", "rate", [3], [1], "race_ethnicity", True),
    # immigration and language
    _m("foreign_born_rate", "B05002", "rate", [13], [1], "immigration_language"),
    _m("naturalized_citizen_rate", "B05002", "rate", [14], [1], "immigration_language"),
    _m("not_us_citizen_rate", "B05002", "rate", [21], [1], "immigration_language"),
    _m("speaks_language_other_than_english_rate", "B16001", "complement", [2], [1], "immigration_language"),
    _m(
        "limited_english_proficiency_rate",
        "B16004",
        "rate",
        [7, 8, 12, 13, 17, 18, 22, 23, 29, 30, 34, 35, 39, 40, 44, 45, 51, 52, 56, 57, 61, 62, 66, 67],
        [1],
        "immigration_language",
        True,
    ),
    # family
    _m("family_households_rate", "B11001", "rate", [2], [1], "family"),
    _m("married_couple_families_rate", "B11001", "rate", [3], [1], "family"),
    _m("single_person_households_rate", "B11001", "rate", [8], [1], "family"),
    _m("female_headed_households_with_children_rate", "B11005", "rate", [7], [1], "family"),
    _m("male_headed_households_with_children_rate", "B11005", "rate", [5], [1], "family"),
    # occupation
    _m("management_business_science_arts_rate", "C24010", "rate", [3, 39], [1], "occupation"),
    _m("manufacturing_employment_rate", "C24030", "rate", [7, 34], [1], "occupation"),
    _m("retail_trade_rate", "C24030", "rate", [9, 36], [1], "occupation"),
    _m("healthcare_social_assistance_rate", "C24030", "rate", [18, 45], [1], "occupation"),
    # transportation
    _m("commute_over_30_minutes_rate", "B08303", "rate", span(8, 13), [1], "transportation"),
    _m("commute_over_60_minutes_rate", "B08303", "rate", [12, 13], [1], "transportation"),
    _m("drove_alone_to_work_rate", "B08301", "rate", [3], [1], "transportation"),
    _m("carpooled_to_work_rate", "B08301", "rate", [4], [1], "transportation"),
    _m("public_transit_use_rate", "B08301", "rate", [10], [1], "transportation"),
    _m("walked_to_work_rate", "B08301", "rate", [19], [1], "transportation"),
    _m("worked_from_home_rate", "B08301", "rate", [21], [1], "transportation"),
    _m("no_vehicle_households_rate", "B25044", "rate", [3, 10], [1], "transportation", True),
    # health
    _m("disability_rate_all_ages", "B18101", "rate", _DIFFICULTY_12, [1], "health", True),
    _m(
        "no_health_insurance_rate",
        "B27001",
        "rate",
        [5, 8, 11, 14, 17, 20, 23, 26, 29, 33, 36, 39, 42, 45, 48, 51, 54, 57],
        [1],
        "health",
        True,
    ),
    # technology
    _m("broadband_internet_rate", "B28002", "rate", [4], [1], "technology", True),
    _m("no_internet_rate", "B28002", "rate", [13], [1], "technology"),
    _m("has_computer_rate", "B28001", "complement", [11], [1], "technology", True),
    _m("no_computer_rate", "B28001", "rate", [11], [1], "technology"),
    # housing stock
    _m("single_family_detached_rate", "B25024", "rate", [2], [1], "housing_stock"),
    _m("mobile_homes_rate", "B25024", "rate", [10], [1], "housing_stock"),
    _m("apartment_5plus_units_rate", "B25024", "rate", span(7, 9), [1], "housing_stock"),
    _m("built_before_1980_rate", "B25034", "rate", span(8, 11), [1], "housing_stock"),
    _m("built_2000_or_later_rate", "B25034", "rate", span(2, 4), [1], "housing_stock"),
    # veterans, caregivers, mobility
    _m("veterans_rate", "B21001", "rate", [2], [1], "veterans_caregivers_mobility"),
    _m("grandparents_responsible_for_grandchildren_rate", "B10051", "rate", [2], [1], "veterans_caregivers_mobility"),
    _m("moved_in_past_year_rate", "B07003", "rate", [7, 10, 13, 16], [1], "veterans_caregivers_mobility", True),
    _m("moved_from_different_state_rate", "B07003", "rate", [13], [1], "veterans_caregivers_mobility"),
    # insurance
    _m(
        "medicare_coverage_rate",
        "B27010",
        "rate",
        cells(6, 12, 13, 22, 28, 29, 38, span(44, 46), 55, span(60, 62)),
        [1],
        "insurance",
    ),
    _m("medicaid_coverage_rate", "B27010", "rate", [7, 13, 23, 29, 39, 46, 62], [1], "insurance", True),
    _m("medicare_65plus_rate", "B27010", "rate", cells(55, span(60, 62)), [51], "insurance", True),
    _m("dual_eligible_rate", "B27010", "rate", [13, 29, 46, 62], [1], "insurance", True),
    _m("no_insurance_55_64_rate", "B27022", "rate", [8], [2], "insurance", True),
    _m("public_insurance_19_64_disability_rate", "B18135", "rate", [17], [14], "insurance"),
    _m("uninsured_19_64_disability_rate", "B18135", "rate", [18], [14], "insurance"),
    _m("disability_rate_19_64", "B18135", "rate", [14], [13], "insurance"),
    _m("public_coverage_65plus_disability_rate", "B18135", "rate", [28], [25], "insurance"),
    # disability type
    _m("hearing_difficulty_rate", "B18102", "rate", _DIFFICULTY_12, [1], "disability_type", True),
    _m("vision_difficulty_rate", "B18103", "rate", _DIFFICULTY_12, [1], "disability_type"),
    _m("cognitive_difficulty_rate", "B18104", "rate", _DIFFICULTY_10, [1], "disability_type", True),
    _m("ambulatory_difficulty_rate", "B18105", "rate", _DIFFICULTY_10, [1], "disability_type", True),
    _m("self_care_difficulty_rate", "B18106", "rate", _DIFFICULTY_10, [1], "disability_type", True),
    _m("youth_self_care_difficulty_rate", "B18106", "ratio", [4, 20], [3, 19], "disability_type"),
    _m(
        "working_age_self_care_difficulty_rate",
        "B18106",
        "ratio",
        [7, 10, 23, 26],
        [6, 9, 22, 25],
        "disability_type",
    ),
    _m("elderly_self_care_difficulty_rate", "B18106", "ratio", [13, 16, 29, 32], [12, 15, 28, 31], "disability_type"),
    _m(
        "independent_living_difficulty_rate",
        "B18107",
        "rate",
        [4, 7, 10, 13, 17, 20, 23, 26],
        [1],
        "disability_type",
        True,
    ),
    # senior poverty
    _m("poverty_65_plus_rate", "B17024", "rate", cells(span(107, 109), span(120, 122)), [106, 119], "senior_poverty", True),
    _m(
        "near_poverty_65_plus_rate",
        "B17024",
        "rate",
        cells(span(107, 110), span(120, 123)),
        [106, 119],
        "senior_poverty",
        True,
    ),
    _m("severe_poverty_65_plus_rate", "B17024", "rate", [107, 120], [106, 119], "senior_poverty"),
    _m(
        "low_income_not_poverty_65_plus_rate",
        "B17024",
        "rate",
        cells(span(110, 112), 114, span(123, 125), 127),
        [106, 119],
        "senior_poverty",
    ),
    # senior income
    _m("social_security_income_rate", "B19055", "rate", [2], [1], "senior_income"),
    _m("mean_social_security_income", "B19055", "clean", [3], group="senior_income"),
    _m("retirement_income_rate", "B19059", "rate", [2], [1], "senior_income"),
    _m("supplemental_security_income_rate", "B19056", "rate", [2], [1], "senior_income", True),
    # language and senior households
    _m("spanish_speakers_rate", "B16005", "rate", [4, 26], [1], "language_senior_households"),
    _m("spanish_limited_english_rate", "B16005", "rate", [7, 8, 29, 30], [1], "language_senior_households"),
    _m("asian_language_speakers_rate", "B16005", "rate", [14, 36], [1], "language_senior_households"),
    _m("living_alone_65_plus_rate", "B11007", "rate", [3], [1], "language_senior_households", True),
    _m("households_with_elderly_rate", "B11007", "rate", [2], [1], "language_senior_households"),
    _m("elderly_family_households_rate", "B11007", "rate", [5], [1], "language_senior_households"),
    # housing conditions
    _m("lacking_complete_plumbing_rate", "B25047", "rate", [3], [1], "housing_conditions"),
    _m("lacking_complete_kitchen_rate", "B25051", "rate", [3], [1], "housing_conditions"),
)

MEASURE_GROUPS: tuple[str, ...] = tuple(dict.fromkeys(m.group for m in MEASURES))


def measures_by_name(specs: Iterable[MeasureSpec] = MEASURES) -> dict[str, MeasureSpec]:
    """Name -> spec; fails on a repeated name."""
    out: dict[str, MeasureSpec] = {}
    for m in specs:
        if m.name in out:
            raise ValueError(f"measure {m.name} is defined twice")
        out[m.name] = m
    return out


def measures_in_group(group: str) -> tuple[MeasureSpec, ...]:
    found = tuple(m for m in MEASURES if m.group == group)
    if not found:
        raise KeyError(f"no measure group {group!r}")
    return found


def score_input_measures() -> tuple[MeasureSpec, ...]:
    """The measures that feed a market score, in catalog order."""
    return tuple(m for m in MEASURES if m.score_input)


def required_cells(specs: Sequence[MeasureSpec]) -> dict[str, tuple[int, ...]]:
    """Table -> sorted distinct cell numbers the specs read, tables in first-use order."""
    out: dict[str, set[int]] = {}
    for m in specs:
        out.setdefault(m.table, set()).update(m.cells)
    return {t: tuple(sorted(c)) for t, c in out.items()}


def _cells_text(table: str, cells_: Sequence[int]) -> str:
    if len(cells_) == 1:
        return f"{table} cell {cells_[0]}"
    return f"the sum of {table} cells {', '.join(str(c) for c in cells_)} (missing codes and blanks as 0)"


def describe(spec: MeasureSpec) -> str:
    """A plain description of what the measure computes, from its spec."""
    if spec.description:
        return spec.description
    t = spec.table
    if spec.form == "raw":
        return f"{t} cell {spec.numerator[0]} as published; missing-value codes are kept."
    if spec.form == "clean":
        return f"{t} cell {spec.numerator[0]}; missing-value codes become NULL."
    if spec.form == "complement":
        return (
            f"Share (0 to 1): {t} cell {spec.denominator[0]} minus cell {spec.numerator[0]}, "
            f"over cell {spec.denominator[0]}; NULL when the total is not positive."
        )
    body = f"{_cells_text(t, spec.numerator)} over {_cells_text(t, spec.denominator)}"
    if spec.form == "ratio":
        return f"Ratio, not clamped: {body}; NULL when the denominator is not positive."
    return f"Share clamped to 0..1: {body}; NULL when the denominator is not positive."
