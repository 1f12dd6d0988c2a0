"""Score reports against DuckDB over the reference score computation."""

from __future__ import annotations

from pathlib import Path

import pytest

import tractwise.plans as plans_pkg
from tractwise.catalog.scores import SCORE_NAMES
from tractwise.plans import geo as G
from tractwise.plans import reports as R

from .conftest import duck, same_value


@pytest.fixture(scope="module")
def con(sf001):
    c = duck(sf001, ("survey_cells", "geographies", "metro_counties"))
    ref = (Path(plans_pkg.__file__).parent / "score_inputs_reference.sql").read_text()
    c.execute(f"CREATE TABLE scored AS SELECT * FROM ({ref})")
    unions = " UNION ALL ".join(f"SELECT geo_id, '{n}' AS score_name, {n} AS value FROM scored" for n in SCORE_NAMES)
    c.execute(f"CREATE TABLE long AS {unions}")
    return c


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _same(mine, ref, tol=1e-9):
    ref = sorted((tuple(r) for r in ref), key=repr)
    assert len(mine) == len(ref)
    for a, b in zip(mine, ref):
        assert all(same_value(x, y, tol) for x, y in zip(a, b)), (a, b)


def test_distribution(spark, sf001, con):
    ref = con.execute(
        """SELECT g.state, g.sumlevel, l.score_name, count(*), count(l.value), min(l.value), max(l.value), avg(l.value)
           FROM long l JOIN geographies g USING (geo_id) GROUP BY 1, 2, 3"""
    ).fetchall()
    _same(_rows(R.score_distribution_by_state(spark, sf001)), ref)


def test_top_counties(spark, sf001, con):
    ref = con.execute(
        """SELECT score_name, rk, geo_id, name, value FROM (
             SELECT l.score_name, row_number() OVER (PARTITION BY l.score_name ORDER BY l.value DESC, l.geo_id) rk,
                    l.geo_id, g.name, l.value
             FROM long l JOIN geographies g USING (geo_id) WHERE g.sumlevel = '050' AND l.value IS NOT NULL)
           WHERE rk <= 10"""
    ).fetchall()
    _same(_rows(R.top_counties_per_score(spark, sf001)), ref)


def test_tract_ranks(spark, sf001, con):
    cols = ", ".join(
        f"max(CASE WHEN score_name = '{n}' THEN rk END)" for n in SCORE_NAMES
    )
    ref = con.execute(
        f"""SELECT geo_id, state, {cols} FROM (
              SELECT l.geo_id, g.state, l.score_name,
                     CASE WHEN l.value IS NOT NULL THEN rank() OVER (
                       PARTITION BY g.state, l.score_name, l.value IS NULL ORDER BY l.value DESC) END rk
              FROM long l JOIN geographies g USING (geo_id) WHERE g.sumlevel = '140')
            GROUP BY 1, 2"""
    ).fetchall()
    _same(_rows(R.score_rank_within_state(spark, sf001)), ref)


def test_quantiles_within_tolerance(spark, sf001, con):
    got = {(r.state, r.sumlevel, r.score_name): r for r in R.score_quantiles_by_state(spark, sf001).collect()}
    groups = con.execute(
        """SELECT g.state, g.sumlevel, l.score_name, list_sort(list(l.value)) FROM long l JOIN geographies g
           USING (geo_id) WHERE l.value IS NOT NULL GROUP BY 1, 2, 3"""
    ).fetchall()
    assert len(got) == len(groups)
    for state, level, name, values in groups:
        r = got[(state, level, name)]
        n = len(values)
        assert r.n_scored == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (state, level, name, q)


def test_cbsa_weighted_scores(spark, sf001, con):
    weighted = ", ".join(
        f"sum(CASE WHEN s.{n} IS NOT NULL AND p > 0 THEN s.{n} * p END) / "
        f"sum(CASE WHEN s.{n} IS NOT NULL AND p > 0 THEN p END)"
        for n in SCORE_NAMES
    )
    ref = con.execute(
        f"""
        WITH pop AS (
            SELECT geo_id, CASE WHEN v IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)
                                THEN NULL ELSE v END AS p
            FROM (SELECT geo_id, max(TRY_CAST(estimate AS DOUBLE)) FILTER (WHERE line = 1) AS v
                  FROM (SELECT *, max(landed_at) OVER (PARTITION BY geo_id) AS m FROM survey_cells
                        WHERE lower(src_file_name) LIKE '%-b01003.dat') WHERE landed_at = m GROUP BY geo_id)),
        m AS (SELECT DISTINCT cbsa_code, fips_state_code || fips_county_code AS k FROM metro_counties
              WHERE src_file_name = 'list1_2023.xlsx' AND regexp_full_match(cbsa_code, '[0-9]{{5}}')),
        j AS (SELECT m.cbsa_code, s.*, pop.p FROM m
              JOIN geographies g ON g.geo_id = '0500000US' || m.k AND g.sumlevel = '050'
              JOIN scored s ON s.geo_id = g.geo_id LEFT JOIN pop ON pop.geo_id = g.geo_id)
        SELECT c.cbsa_code, {weighted.replace('s.', 'j.')}
        FROM (SELECT DISTINCT cbsa_code FROM m) c LEFT JOIN j USING (cbsa_code) GROUP BY c.cbsa_code
        """
    ).fetchall()
    _same(_rows(G.cbsa_weighted_scores(spark, sf001)), ref, tol=1e-12)
