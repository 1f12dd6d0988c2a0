"""The score catalog: 12 weighted healthcare-market scores.

A score is a weighted sum of terms, added left to right. A term is one of

* ``("m", a)``           measure ``a``
* ``("min", a, b)``      the smaller of two measures, ignoring one NULL
* ``("max", a, b)``      the larger, ignoring one NULL (either term may be an inv)
* ``("mean", a, b)``     (a + b) / 2, NULL if either is
* ``("inv", a)``         1 - a

Arguments of ``min``/``max``/``mean`` are measure names or nested ``inv``
terms. Any NULL term makes the score NULL; there is no clamping and no
reweighting. Weights of each built-in score add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

Term = tuple  # ("m", name) | ("inv", arg) | ("min"|"max"|"mean", arg, arg)


def m(name: str) -> Term:
    return ("m", name)


def inv(arg: Term | str) -> Term:
    return ("inv", arg)


def least(a: Term | str, b: Term | str) -> Term:
    return ("min", a, b)


def greatest(a: Term | str, b: Term | str) -> Term:
    return ("max", a, b)


def mean(a: Term | str, b: Term | str) -> Term:
    return ("mean", a, b)


@dataclass(frozen=True)
class ScoreSpec:
    """A named weighted sum of terms."""

    name: str
    terms: tuple[tuple[float, Term], ...]
    description: str = ""

    def __post_init__(self) -> None:
        if not self.terms:
            raise ValueError(f"score {self.name}: no terms")
        for _, t in self.terms:
            _check_term(self.name, t)

    @property
    def measures(self) -> tuple[str, ...]:
        """Measure names used, in first-use order."""
        names: list[str] = []
        for _, t in self.terms:
            names.extend(term_measures(t))
        return tuple(dict.fromkeys(names))

    @property
    def weight_total(self) -> float:
        return sum(w for w, _ in self.terms)


def _check_term(score: str, t: Term | str) -> None:
    if isinstance(t, str):
        return
    kind = t[0] if t else None
    arity = {"m": 1, "inv": 1, "min": 2, "max": 2, "mean": 2}.get(kind)
    if arity is None or len(t) != arity + 1:
        raise ValueError(f"score {score}: bad term {t!r}")
    if kind == "m":
        if not isinstance(t[1], str):
            raise ValueError(f"score {score}: bad measure name in {t!r}")
        return
    for a in t[1:]:
        _check_term(score, a)


def term_measures(t: Term | str) -> list[str]:
    if isinstance(t, str):
        return [t]
    if t[0] == "m":
        return [t[1]]
    out: list[str] = []
    for a in t[1:]:
        out.extend(term_measures(a))
    return out


def _s(name: str, description: str, *terms: tuple[float, Term]) -> ScoreSpec:
    return ScoreSpec(name, tuple(terms), description)


# The published market scores with their weights, terms in source order.
SCORES: tuple[ScoreSpec, ...] = (
    _s(
        "ma_market_entry_score",
        "Attractive for a new Medicare Advantage plan",
        (0.30, m("medicare_65plus_rate")),
        (0.10, m("no_insurance_55_64_rate")),
        (0.20, m("dual_eligible_rate")),
        (0.15, m("disability_rate_all_ages")),
        (0.15, m("moved_in_past_year_rate")),
        (0.10, m("hispanic_latino_rate")),
    ),
    _s(
        "dsnp_product_opportunity",
        "Demand for plans serving people on both Medicare and Medicaid",
        (0.30, m("dual_eligible_rate")),
        (0.10, m("supplemental_security_income_rate")),
        (0.15, least("cognitive_difficulty_rate", "dual_eligible_rate")),
        (0.15, least("self_care_difficulty_rate", "dual_eligible_rate")),
        (0.15, m("medicaid_coverage_rate")),
        (0.08, m("snap_recipients_rate")),
        (0.07, m("no_vehicle_households_rate")),
    ),
    _s(
        "aco_savings_opportunity",
        "Room for accountable-care savings",
        (0.25, mean("disability_rate_all_ages", "medicare_65plus_rate")),
        (0.15, m("dual_eligible_rate")),
        (0.15, m("ambulatory_difficulty_rate")),
        (0.10, m("living_alone_65_plus_rate")),
        (0.10, inv("broadband_internet_rate")),
        (0.10, m("cognitive_difficulty_rate")),
        (0.15, inv("moved_in_past_year_rate")),
    ),
    _s(
        "risk_adjustment_opportunity",
        "Conditions likely to be under-documented",
        (0.20, m("disability_rate_all_ages")),
        (0.15, m("cognitive_difficulty_rate")),
        (0.10, m("hearing_difficulty_rate")),
        (0.20, m("no_vehicle_households_rate")),
        (0.15, m("poverty_65_plus_rate")),
        (0.10, m("limited_english_proficiency_rate")),
        (0.10, inv("broadband_internet_rate")),
    ),
    _s(
        "supplemental_benefits_roi",
        "Extra benefits would pay off",
        (0.30, m("no_vehicle_households_rate")),
        (0.15, m("snap_recipients_rate")),
        (0.10, m("poverty_65_plus_rate")),
        (0.20, m("living_alone_65_plus_rate")),
        (0.15, m("self_care_difficulty_rate")),
        (0.10, m("independent_living_difficulty_rate")),
    ),
    _s(
        "network_adequacy_challenge",
        "Provider-network standards are hard to meet",
        (0.30, m("no_vehicle_households_rate")),
        (0.15, m("disability_rate_all_ages")),
        (0.15, m("cognitive_difficulty_rate")),
        (0.30, m("limited_english_proficiency_rate")),
        (0.10, m("age_65_and_over_rate")),
    ),
    _s(
        "care_management_intensity",
        "More care management is needed",
        (0.25, m("cognitive_difficulty_rate")),
        (0.25, m("living_alone_65_plus_rate")),
        (0.12, m("dual_eligible_rate")),
        (0.13, m("disability_rate_all_ages")),
        (0.20, m("limited_english_proficiency_rate")),
        (0.05, m("less_than_high_school_rate")),
    ),
    _s(
        "quality_measure_challenge",
        "Quality ratings are hard to earn",
        (0.20, m("poverty_rate_all_ages")),
        (0.20, m("cognitive_difficulty_rate")),
        (0.15, m("no_vehicle_households_rate")),
        (0.15, m("living_alone_65_plus_rate")),
        (0.15, m("limited_english_proficiency_rate")),
        (0.15, m("disability_rate_all_ages")),
    ),
    _s(
        "total_cost_of_care_risk",
        "Higher expected medical cost",
        (0.30, m("disability_rate_all_ages")),
        (0.15, m("cognitive_difficulty_rate")),
        (0.10, m("self_care_difficulty_rate")),
        (0.15, m("living_alone_65_plus_rate")),
        (0.10, m("no_vehicle_households_rate")),
        (0.10, m("age_65_and_over_rate")),
        (0.10, m("poverty_rate_all_ages")),
    ),
    _s(
        "ma_growth_potential",
        "Medicare Advantage enrollment can grow",
        (0.25, m("no_insurance_55_64_rate")),
        (0.15, m("near_poverty_65_plus_rate")),
        (0.20, m("dual_eligible_rate")),
        (0.15, m("poverty_65_plus_rate")),
        (0.15, least("moved_in_past_year_rate", "medicare_65plus_rate")),
        (0.10, least("hispanic_latino_rate", "age_65_and_over_rate")),
    ),
    _s(
        "health_equity_index_alignment",
        "Well placed for health-equity rewards",
        (0.20, m("dual_eligible_rate")),
        (0.15, m("supplemental_security_income_rate")),
        (0.15, m("disability_rate_all_ages")),
        (0.15, inv("limited_english_proficiency_rate")),
        (0.15, inv("no_vehicle_households_rate")),
        (0.10, inv("cognitive_difficulty_rate")),
        (0.10, inv("poverty_rate_all_ages")),
    ),
    _s(
        "value_based_care_readiness",
        "Ready for value-based care",
        (0.25, inv("moved_in_past_year_rate")),
        (0.15, m("broadband_internet_rate")),
        (0.10, m("has_computer_rate")),
        (0.25, greatest(inv("limited_english_proficiency_rate"), inv("less_than_high_school_rate"))),
        (0.15, inv("no_health_insurance_rate")),
        (0.10, inv("poverty_rate_all_ages")),
    ),
)

SCORE_NAMES: tuple[str, ...] = tuple(s.name for s in SCORES)


def scores_by_name(specs: Iterable[ScoreSpec] = SCORES) -> dict[str, ScoreSpec]:
    out: dict[str, ScoreSpec] = {}
    for s in specs:
        if s.name in out:
            raise ValueError(f"score {s.name} is defined twice")
        out[s.name] = s
    return out


def measures_for_scores(specs: Sequence[ScoreSpec]) -> tuple[str, ...]:
    """Measure names the given scores need, in first-use order."""
    names: list[str] = []
    for s in specs:
        names.extend(s.measures)
    return tuple(dict.fromkeys(names))


def _term_text(t: Term | str) -> str:
    if isinstance(t, str):
        return t
    if t[0] == "m":
        return t[1]
    if t[0] == "inv":
        return f"(1 - {_term_text(t[1])})"
    return f"{t[0]}({_term_text(t[1])}, {_term_text(t[2])})"


def describe(spec: ScoreSpec) -> str:
    """The score's purpose and its weighted formula."""
    formula = " + ".join(f"{w:.2f}*{_term_text(t)}" for w, t in spec.terms)
    return f"{spec.description}. Weighted score: {formula}; NULL when a term is NULL."
