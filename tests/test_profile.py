"""Profile correctness: hand-built landings and the DuckDB reference."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import tractwise.plans as plans_pkg
from tractwise.catalog.measures import MEASURES, MeasureSpec
from tractwise.operators.cells import cell_matrix, current_cells
from tractwise.plans import profile as P

from .conftest import duck, same_value

T0 = dt.datetime(2024, 12, 12, 9, 0)
T1 = dt.datetime(2025, 1, 5, 9, 0)
CELL_SCHEMA = "geo_id string, src_file_name string, line int, estimate string, margin string, landed_at timestamp"
GEO_SCHEMA = "geo_id string, name string, stusab string, sumlevel string, state string, county string, " \
    "tract string, blkgrp string, place string, zcta5 string, cbsa string, component string"


def _geos(spark, ids):
    return spark.createDataFrame(
        [(g, f"Area {g}", "AA", "050", "01", "001", None, None, None, None, None, "00") for g in ids], GEO_SCHEMA
    )


def test_latest_block_supersedes_every_line(spark):
    f = "x-b22003.dat"
    rows = [
        # first landing has both lines, repeated exactly
        ("G1", f, 1, "200", "1", T0),
        ("G1", f, 2, "50", "1", T0),
        ("G1", f, 1, "200", "1", T0),
        ("G1", f, 2, "50", "1", T0),
        # the correction lacks line 2: the cell must become NULL
        ("G1", f, 1, "400", "1", T1),
        # G2: an earlier block arriving in the same batch never wins
        ("G2", f, 1, "100", "1", T1),
        ("G2", f, 2, "25", "1", T1),
        ("G2", f, 1, "999", "1", T0),
        ("G2", f, 2, "999", "1", T0),
        # G3: text that is not a number, and a missing-value code
        ("G3", f, 1, "(X)", "1", T0),
        ("G3", f, 2, "-666666666", None, T0),
    ]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    m = {r["geo_id"]: r for r in cell_matrix(cells, {"B22003": (1, 2)}).collect()}
    assert (m["G1"]["B22003_E001"], m["G1"]["B22003_E002"]) == (400.0, None)
    assert (m["G2"]["B22003_E001"], m["G2"]["B22003_E002"]) == (100.0, 25.0)
    assert (m["G3"]["B22003_E001"], m["G3"]["B22003_E002"]) == (None, -666666666.0)

    cur = sorted((r.geo_id, r.line, r.estimate) for r in current_cells(cells).collect())
    assert cur == [("G1", 1, 400.0), ("G2", 1, 100.0), ("G2", 2, 25.0), ("G3", 1, None), ("G3", 2, -666666666.0)]

    out = {r.geo_id: r for r in P.profile(cells, _geos(spark, ["G1", "G2", "G3", "G4"]),
                                           [m_ for m_ in MEASURES if m_.name == "snap_recipients_rate"]).collect()}
    assert out["G1"].snap_recipients_rate is None
    assert out["G2"].snap_recipients_rate == 0.25
    assert out["G3"].snap_recipients_rate is None
    assert out["G4"].snap_recipients_rate is None


def test_summed_numerator_of_missing_cells_is_zero(spark):
    f = "x-b25044.dat"
    cells = spark.createDataFrame([("G1", f, 1, "10", None, T0)], CELL_SCHEMA)
    spec = [m for m in MEASURES if m.name == "no_vehicle_households_rate"]
    assert P.profile(cells, _geos(spark, ["G1"]), spec).first().no_vehicle_households_rate == 0.0


def test_orphans_dropped_and_spine_kept(spark):
    f = "x-b01003.dat"
    cells = spark.createDataFrame([("G1", f, 1, "10", None, T0), ("G9", f, 1, "5", None, T0)], CELL_SCHEMA)
    spec = [MeasureSpec("pop", "B01003", "raw", (1,))]
    got = sorted((r.geo_id, r.pop) for r in P.profile(cells, _geos(spark, ["G1", "G2"]), spec).collect())
    assert got == [("G1", 10.0), ("G2", None)]


def test_repartitioning_changes_nothing(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/survey_cells.parquet")
    geos = spark.read.parquet(f"{sf001}/geographies.parquet")
    a = {r.geo_id: r for r in P.scores(cells, geos).collect()}
    b = {r.geo_id: r for r in P.scores(cells.repartition(7), geos.repartition(3)).collect()}
    assert a.keys() == b.keys()
    for g in a:
        for k, v in a[g].asDict().items():
            assert same_value(v, b[g][k]), (g, k)


def _reference_sql() -> str:
    return (Path(plans_pkg.__file__).parent / "score_inputs_reference.sql").read_text()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_scores_match_reference_sql(spark, which, request):
    base = request.getfixturevalue(which)
    con = duck(base)
    res = con.execute(_reference_sql())
    cols = [d[0] for d in res.description]
    ref = {r[0]: dict(zip(cols, r)) for r in res.fetchall()}
    inputs = {r.geo_id: r.asDict() for r in P.score_inputs(spark, base).collect()}
    scores = {r.geo_id: r.asDict() for r in P.all_scores(spark, base).collect()}
    assert ref.keys() == inputs.keys() == scores.keys()
    diffs = [
        (g, c)
        for g, row in ref.items()
        for c in cols[1:]
        if not same_value(row[c], {**inputs[g], **scores[g]}[c])
    ]
    assert not diffs, diffs[:10]


def test_rates_are_null_or_in_unit_interval(spark, odd):
    df = P.community_profile_job(spark, odd)
    assert len(df.columns) == 136
    rate_cols = [m.name for m in MEASURES if m.form in ("rate", "complement")]
    bad = df.select(
        *[F.sum(F.when(~F.col(c).between(0, 1), 1).otherwise(0)).alias(c) for c in rate_cols]
    ).first().asDict()
    assert all(v in (0, None) for v in bad.values()), {k: v for k, v in bad.items() if v}
    assert df.count() == spark.read.parquet(f"{odd}/geographies.parquet").count()


def test_single_score_scans_only_its_tables(spark, sf001):
    plan = P.ma_market_entry_score(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "B27010" in plan and "B03003" in plan
    assert "B17024" not in plan and "B19013" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
