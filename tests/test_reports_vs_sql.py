"""Geography joins and audit reports against brute-force DuckDB SQL on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tractwise.functions.sumlevels import sumlevel_labels
from tractwise.plans import audits as A
from tractwise.plans import geo as G

from .conftest import duck, same_value

TABLES = ("survey_cells", "geographies", "pop_centers", "zcta_counts", "metro_counties", "metro_cities", "table_shells")

# Current B01003 line 1 per geography, missing codes as NULL.
POPULATION_SQL = """
pop AS (
    SELECT geo_id, CASE WHEN v IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)
                        THEN NULL ELSE v END AS p
    FROM (
        SELECT geo_id, max(TRY_CAST(estimate AS DOUBLE)) FILTER (WHERE line = 1) AS v
        FROM (SELECT *, max(landed_at) OVER (PARTITION BY geo_id) AS m
              FROM survey_cells WHERE lower(src_file_name) LIKE '%-b01003.dat')
        WHERE landed_at = m GROUP BY geo_id
    )
)
"""


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _compare(mine_rows, ref_rows, tol=1e-9):
    mine = sorted((tuple(_norm(x) for x in r) for r in mine_rows), key=repr)
    ref = sorted((tuple(_norm(x) for x in r) for r in ref_rows), key=repr)
    assert len(mine) == len(ref), (len(mine), len(ref))
    for a, b in zip(mine, ref):
        assert all(same_value(x, y, tol) for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module")
def con(odd):
    return duck(odd, TABLES)


def test_geography_parents(spark, odd, con):
    ref = con.execute(
        """
        SELECT g.geo_id, g.sumlevel,
          CASE WHEN s.geo_id IS NOT NULL AND s.geo_id <> g.geo_id THEN s.geo_id END,
          CASE WHEN c.geo_id IS NOT NULL AND c.geo_id <> g.geo_id THEN c.geo_id END,
          CASE WHEN t.geo_id IS NOT NULL AND t.geo_id <> g.geo_id THEN t.geo_id END
        FROM geographies g
        LEFT JOIN geographies s ON s.geo_id = '0400000US' || g.state
        LEFT JOIN geographies c ON c.geo_id = '0500000US' || g.state || g.county
        LEFT JOIN geographies t ON t.geo_id = '1400000US' || g.state || g.county || g.tract
        """
    ).fetchall()
    _compare(G.geography_parents(spark, odd).collect(), ref)


def test_zcta_population_vs_acs(spark, odd, con):
    ref = con.execute(
        f"""
        WITH {POPULATION_SQL},
        census AS (SELECT DISTINCT geo_id, CAST(total_count AS BIGINT) AS c FROM zcta_counts WHERE geo_id <> 'Geography'),
        acs AS (SELECT g.geo_id, p FROM geographies g LEFT JOIN pop USING (geo_id) WHERE g.sumlevel = '860')
        SELECT coalesce(census.geo_id, acs.geo_id), c, p,
               CASE WHEN c > 0 AND p IS NOT NULL THEN (p - c) / c END
        FROM census FULL JOIN acs ON census.geo_id = acs.geo_id
        """
    ).fetchall()
    _compare(G.zcta_population_vs_acs(spark, odd).collect(), ref)


def test_population_change_bg(spark, odd, con):
    ref = con.execute(
        f"""
        WITH {POPULATION_SQL}
        SELECT '1500000US' || statefp || countyfp || tractce || blkgrpce AS geo_id, population, p,
               CASE WHEN population > 0 AND p IS NOT NULL THEN (p - population) / population END
        FROM pop_centers LEFT JOIN pop ON pop.geo_id = '1500000US' || statefp || countyfp || tractce || blkgrpce
        WHERE src_file_name = 'CenPop2020_Mean_BG.txt' AND statefp IS NOT NULL AND countyfp IS NOT NULL
          AND tractce IS NOT NULL AND blkgrpce IS NOT NULL
        """
    ).fetchall()
    _compare(G.population_change_bg(spark, odd).collect(), ref)


def test_cbsa_population_rollup(spark, odd, con):
    ref = con.execute(
        f"""
        WITH {POPULATION_SQL},
        m AS (SELECT cbsa_code, cbsa_title, fips_state_code || fips_county_code AS k FROM metro_counties
              WHERE src_file_name = 'list1_2023.xlsx' AND regexp_full_match(cbsa_code, '[0-9]{{5}}')),
        keys AS (SELECT DISTINCT cbsa_code, k FROM m WHERE k IS NOT NULL),
        matched AS (SELECT keys.*, g.geo_id, pop.p FROM keys
                    LEFT JOIN geographies g ON g.geo_id = '0500000US' || keys.k AND g.sumlevel = '050'
                    LEFT JOIN pop ON pop.geo_id = g.geo_id)
        SELECT t.cbsa_code, t.title, coalesce(s.n, 0)::BIGINT, coalesce(s.nm, 0)::BIGINT, s.pop
        FROM (SELECT cbsa_code, min(cbsa_title) AS title FROM m GROUP BY 1) t
        LEFT JOIN (SELECT cbsa_code, count(DISTINCT k) n, count(DISTINCT CASE WHEN geo_id IS NOT NULL THEN k END) nm,
                          sum(p) pop FROM matched GROUP BY 1) s USING (cbsa_code)
        """
    ).fetchall()
    _compare(G.cbsa_population_rollup(spark, odd).collect(), ref)


def test_delineation_vintage_diff(spark, odd, con):
    ref = con.execute(
        """
        WITH r AS (SELECT fips_state_code || fips_county_code AS f, src_file_name, cbsa_code FROM metro_counties
                   WHERE regexp_full_match(cbsa_code, '[0-9]{5}')
                     AND src_file_name IN ('list1_2020.xlsx', 'list1_2023.xlsx')),
        s AS (SELECT f, list_sort(list_distinct(list(cbsa_code) FILTER (WHERE src_file_name = 'list1_2020.xlsx'))) a,
                        list_sort(list_distinct(list(cbsa_code) FILTER (WHERE src_file_name = 'list1_2023.xlsx'))) b
              FROM r WHERE f IS NOT NULL GROUP BY f)
        SELECT f, a[1], b[1],
               CASE WHEN coalesce(len(a), 0) = 0 THEN 'added' WHEN coalesce(len(b), 0) = 0 THEN 'removed' ELSE 'moved' END
        FROM s WHERE coalesce(a, []) <> coalesce(b, [])
        """
    ).fetchall()
    _compare(G.delineation_vintage_diff(spark, odd).collect(), ref)


def test_center_consistency_check(spark, odd, con):
    ref = con.execute(
        """
        WITH bg AS (SELECT statefp, countyfp, tractce, count(*) n, sum(population) ps,
                           sum(population * latitude) / sum(population) la, sum(population * longitude) / sum(population) lo
                    FROM pop_centers WHERE src_file_name LIKE '%\\_BG.txt' ESCAPE '\\' AND statefp IS NOT NULL
                      AND countyfp IS NOT NULL AND tractce IS NOT NULL AND population > 0
                      AND latitude IS NOT NULL AND longitude IS NOT NULL
                    GROUP BY 1, 2, 3)
        SELECT t.statefp || t.countyfp || t.tractce, bg.n, t.population, bg.ps, t.latitude, t.longitude, bg.la, bg.lo
        FROM pop_centers t JOIN bg USING (statefp, countyfp, tractce)
        WHERE t.src_file_name LIKE '%\\_TR.txt' ESCAPE '\\'
        """
    ).fetchall()
    _compare(G.center_consistency_check(spark, odd).collect(), ref, tol=1e-12)


def test_unknown_sumlevel_report(spark, odd, con):
    codes = ", ".join(f"'{c}'" for c in sumlevel_labels())
    ref = con.execute(
        f"""SELECT sumlevel, count(*), min(geo_id) FROM geographies
            WHERE sumlevel IS NULL OR sumlevel NOT IN ({codes}) GROUP BY 1"""
    ).fetchall()
    _compare(A.unknown_sumlevel_report(spark, odd).collect(), ref)


def test_table_shell_conflicts(spark, odd, con):
    ref = con.execute(
        """
        SELECT table_id, line, count(DISTINCT src_file_name), list_sort(list_distinct(list(label)))
        FROM table_shells WHERE line IS NOT NULL GROUP BY 1, 2
        HAVING count(DISTINCT src_file_name) > 1
           AND count(DISTINCT label) + max(CASE WHEN label IS NULL THEN 1 ELSE 0 END) >= 2
        """
    ).fetchall()
    _compare(A.table_shell_conflicts(spark, odd).collect(), ref)


def test_orphans_and_coverage(spark, odd, con):
    tid = "upper(string_split(regexp_replace(src_file_name, '\\.[^.]*$', ''), '-')[-1])"
    ref = con.execute(
        f"""SELECT {tid}, count(DISTINCT geo_id), count(*) FROM survey_cells
            WHERE geo_id NOT IN (SELECT geo_id FROM geographies) GROUP BY 1"""
    ).fetchall()
    _compare(A.orphan_cells_report(spark, odd).collect(), ref)
    ref = con.execute(
        f"""
        WITH t AS (SELECT DISTINCT {tid} AS t FROM survey_cells),
        s AS (SELECT sumlevel, count(*) n FROM geographies GROUP BY 1),
        w AS (SELECT p.t, g.sumlevel, count(*) k FROM (SELECT DISTINCT {tid} AS t, geo_id FROM survey_cells) p
              JOIN geographies g USING (geo_id) GROUP BY 1, 2)
        SELECT t.t, s.sumlevel, s.n, coalesce(w.k, 0)::BIGINT, coalesce(w.k, 0) / s.n
        FROM t, s LEFT JOIN w ON w.t = t.t AND w.sumlevel IS NOT DISTINCT FROM s.sumlevel
        """
    ).fetchall()
    _compare(A.table_coverage_by_sumlevel(spark, odd).collect(), ref)


def test_missing_value_profile(spark, odd, con):
    tid = "upper(string_split(regexp_replace(src_file_name, '\\.[^.]*$', ''), '-')[-1])"
    ref = con.execute(
        f"""
        WITH c AS (SELECT geo_id, {tid} t, line, landed_at, TRY_CAST(estimate AS DOUBLE) v FROM survey_cells),
        cur AS (SELECT DISTINCT geo_id, t, line, v FROM (
                  SELECT *, max(landed_at) OVER (PARTITION BY geo_id, t) m FROM c) WHERE landed_at = m)
        SELECT t, line, count(*),
          count(*) FILTER (WHERE v IS NULL),
          count(*) FILTER (WHERE v IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)),
          count(*) FILTER (WHERE v = 0),
          count(*) FILTER (WHERE v < 0 AND v NOT IN (-222222222, -333333333, -555555555, -666666666, -888888888, -999999999)),
          count(*) FILTER (WHERE v > 0)
        FROM cur GROUP BY 1, 2
        """
    ).fetchall()
    _compare(A.missing_value_profile(spark, odd).collect(), ref)
