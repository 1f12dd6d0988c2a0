"""Margins of error against plain Python over the current cells."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.conftest import duck
from tractwise.catalog.measures import MEASURES, MeasureSpec
from tractwise.functions.missing import SENTINELS
from tractwise.plans import margins, profile
from tractwise.sources.tables import read_table

CURRENT = r"""
    SELECT DISTINCT geo_id, t, line, TRY_CAST(estimate AS DOUBLE), TRY_CAST(margin AS DOUBLE) FROM (
        SELECT *, upper(string_split(regexp_replace(src_file_name, '\.[^.]*$', ''), '-')[-1]) AS t,
               max(landed_at) OVER (PARTITION BY geo_id, t) AS latest FROM {table}) WHERE landed_at = latest
"""


def plain_margin(spec: MeasureSpec, value: float | None, cells: dict) -> float | None:
    """The margin by the published rules, one geography and measure at a time."""
    if value is None:
        return None

    def error(line: int) -> float | None:
        margin = cells.get((spec.table, line), (None, None))[1]
        return 0.0 if margin == -555555555 else None if margin in SENTINELS else margin

    def operand(lines) -> tuple[float, float] | None:
        known = [n for n in lines if cells.get((spec.table, n), (None,))[0] not in (None, *SENTINELS)]
        if (len(lines) == 1 and not known) or any(error(n) is None for n in known):
            return None
        return sum(cells[spec.table, n][0] for n in known), math.sqrt(sum(error(n) ** 2 for n in known))

    above = operand(spec.numerator)
    if above is None:
        return None
    if spec.form in ("clean", "raw"):
        return error(spec.numerator[0])
    below = operand(spec.denominator)
    if below is None:
        return None
    (n, a), (d, b) = above, below
    lost = n / d * b
    if math.isclose(a, lost, rel_tol=1e-11):
        return 0.0
    return math.sqrt(a * a - lost * lost if a > lost else a * a + lost * lost) / d


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_all_margins_and_values(spark, which, request):
    base = request.getfixturevalue(which)
    cells: dict[str, dict] = {}
    for geo, table, line, estimate, margin in duck(base).execute(CURRENT.format(table="survey_cells")).fetchall():
        cells.setdefault(geo, {})[table, line] = (estimate, margin)
    names = [m.name for m in MEASURES]
    values = {r["geo_id"]: r for r in profile.community_profile_job(spark, base).select("geo_id", *names).collect()}
    found = {(r["geo_id"], r["measure"]): r for r in margins.measure_margin_of_error(spark, base).collect()}
    assert found.keys() == {(g, n) for g in values for n in names}
    lower = 0
    for (geo, name), row in found.items():
        spec = MEASURES[names.index(name)]
        assert row["value"] == values[geo][name], (geo, name)
        expected = plain_margin(spec, row["value"], cells.get(geo, {}))
        assert (expected is None) == (row["moe"] is None) and (expected is None or math.isclose(expected, row["moe"], rel_tol=1e-6, abs_tol=1e-12)), (geo, name, expected, row)
        lower += expected is not None
    assert lower > len(found) / 4


def made_up_cells(spark, cells: dict[int, tuple[str | None, str | None]]):
    rows = [("G1", "sample-b1.dat", line, e, m, dt.datetime(2024, 1, 1)) for line, (e, m) in cells.items()]
    return spark.createDataFrame(rows, "geo_id string, src_file_name string, line int, estimate string, margin string, landed_at timestamp")


@pytest.mark.parametrize(
    ("form", "above", "cells", "expected"),
    [
        ("rate", (2,), {1: ("100", "10"), 2: ("50", "13")}, math.sqrt(169 - 25) / 100),
        ("rate", (2,), {1: ("100", "10"), 2: ("50", "3")}, math.sqrt(9 + 25) / 100),  # the usual formula has no root
        ("rate", (2,), {1: ("100", "10"), 2: ("50", "5")}, 0.0),
        ("rate", (2,), {1: ("30", "9"), 2: ("10", "3")}, 0.0),  # equal but for rounding
        ("ratio", (2,), {1: ("100", "-555555555"), 2: ("300", "8")}, 0.08),
        ("complement", (2,), {1: ("100", "10"), 2: ("50", "13")}, 0.12),
        ("rate", (2, 3), {1: ("100", "-555555555"), 2: ("50", "3"), 3: ("5", "4")}, 0.05),
        ("rate", (2, 3), {1: ("100", "-555555555"), 2: ("50", "3"), 3: ("-666666666", None)}, 0.03),
        ("rate", (2, 3), {1: ("100", "-555555555"), 2: ("50", "3"), 3: ("5", "many")}, None),
        ("rate", (2,), {1: ("100", "10"), 2: ("-666666666", "3")}, None),
        ("rate", (2,), {1: ("0", "10"), 2: ("0", "3")}, None),
        ("clean", (1,), {1: ("40", "-222222222")}, None),
        ("clean", (1,), {1: ("40", "7.5")}, 7.5),
        ("raw", (1,), {1: ("-666666666", "7.5")}, None),
    ],
)
def test_margin_rules(spark, form, above, cells, expected):
    spec = MeasureSpec("m", "B1", form, above, () if form in ("clean", "raw") else (1,))
    spine = spark.createDataFrame([("G1",), ("G2",)], "geo_id string")
    rows = {r["geo_id"]: r for r in margins.measure_margins(made_up_cells(spark, cells), spine, [spec]).collect()}
    assert rows["G1"]["moe"] == (None if expected is None else pytest.approx(expected, rel=1e-12))
    assert tuple(rows["G2"]) == ("G2", "m", None, None)


def test_significant_changes_follow_from_both_margins(spark, sf0001):
    earlier, later, spine = (read_table(spark, sf0001, t) for t in ("prior_cells", "survey_cells", "geographies"))
    before, after = ({(r["geo_id"], r["measure"]): r for r in margins.measure_margins(c, spine).collect()} for c in (earlier, later))
    expected = {}
    for key, old in before.items():
        new = after[key]
        if None not in (old["value"], old["moe"], new["value"], new["moe"]):
            change = new["value"] - old["value"]
            if abs(change) > math.sqrt(old["moe"] ** 2 + new["moe"] ** 2):
                expected[key] = (old["value"], old["moe"], new["value"], new["moe"], change)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in margins.significant_measure_changes(spark, sf0001).collect()}
    assert found == expected and len(found) > 10
    swapped = {tuple(r)[:2]: r["change"] for r in margins.significant_changes(later, earlier, spine).collect()}
    assert swapped == {key: -r[4] for key, r in expected.items()}
