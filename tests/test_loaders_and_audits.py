"""Sinks, loaders, ranking and audit reports against brute-force versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tractwise.operators.cells import with_table_id
from tractwise.operators.ranking import rank_within_groups
from tractwise.plans import audits as A
from tractwise.plans import geo as G

from .conftest import duck

LOAD = dt.date(2026, 1, 2)


def test_rank_matches_sql_rank(spark):
    # Made-up values with ties, NULL groups and NULL values; one hot group.
    rows = [(f"g{i}", "hot" if i % 3 else None, float(i % 7) if i % 11 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, grp string, v double")
    got = {r.id: r.rank for r in rank_within_groups(df, ["grp"], "v", num_partitions=5).collect()}
    df.createOrReplaceTempView("rk")
    ref = spark.sql(
        "SELECT id, CASE WHEN v IS NULL THEN NULL ELSE rank() OVER (PARTITION BY grp, v IS NULL ORDER BY v DESC) END r "
        "FROM rk"
    ).collect()
    assert got == {r.id: r.r for r in ref}


def test_duplicate_row_audit_matches_sql(spark, odd):
    mine = sorted(tuple(r) for r in A.duplicate_row_audit(spark, odd).collect())
    ref = duck(odd, ("survey_cells",)).execute(
        """
        WITH g AS (SELECT geo_id, src_file_name, line, estimate, margin, landed_at, count(*) c
                   FROM survey_cells GROUP BY ALL)
        SELECT src_file_name, sum(c)::BIGINT, count(*)::BIGINT,
               count(DISTINCT CASE WHEN c > 1 THEN (geo_id, landed_at) END)::BIGINT
        FROM g GROUP BY 1
        """
    ).fetchall()
    assert mine == sorted(tuple(r) for r in ref)


def test_late_correction_audit_matches_sql(spark, odd):
    mine = sorted(tuple(r) for r in A.late_correction_audit(spark, odd).collect())
    ref = duck(odd, ("survey_cells",)).execute(
        """
        WITH c AS (SELECT DISTINCT geo_id, line, landed_at, estimate,
                     upper(string_split(regexp_replace(src_file_name, '\\.[^.]*$', ''), '-')[-1]) t
                   FROM survey_cells),
        b AS (SELECT geo_id, t, count(DISTINCT landed_at) n, min(landed_at) f, max(landed_at) l
              FROM c GROUP BY 1, 2 HAVING count(DISTINCT landed_at) > 1),
        fl AS (SELECT b.*, c.line, c.estimate, c.landed_at = b.f AS is_f
               FROM b JOIN c USING (geo_id, t) WHERE c.landed_at IN (b.f, b.l)),
        x AS (SELECT a.geo_id, a.t, a.line FROM fl a WHERE a.is_f
              EXCEPT SELECT a.geo_id, a.t, a.line FROM fl a JOIN fl z
                ON a.geo_id = z.geo_id AND a.t = z.t AND a.line = z.line
               WHERE a.is_f AND NOT z.is_f AND a.estimate IS NOT DISTINCT FROM z.estimate),
        y AS (SELECT geo_id, t, line FROM fl WHERE NOT is_f
              EXCEPT SELECT geo_id, t, line FROM fl WHERE is_f),
        ch AS (SELECT geo_id, t, count(*) k FROM (SELECT * FROM x UNION ALL SELECT * FROM y) GROUP BY 1, 2)
        SELECT b.geo_id, b.t, b.n::BIGINT, b.f, b.l, coalesce(ch.k, 0)::BIGINT
        FROM b LEFT JOIN ch USING (geo_id, t)
        """
    ).fetchall()
    norm = [(g, t, n, f.replace(tzinfo=None), lst.replace(tzinfo=None), k) for g, t, n, f, lst, k in ref]
    mine = [(g, t, n, f.replace(tzinfo=None), lst.replace(tzinfo=None), k) for g, t, n, f, lst, k in mine]
    assert sorted(mine) == sorted(norm)


def test_approx_distinct_within_two_percent(spark, odd):
    got = {r.table_id: r.approx_geographies for r in A.approx_distinct_geographies(spark, odd).collect()}
    cells = spark.read.parquet(f"{odd}/survey_cells.parquet")
    exact = {r[0]: r[1] for r in with_table_id(cells).groupBy("table_id").agg(F.countDistinct("geo_id")).collect()}
    for t, n in exact.items():
        assert abs(got[t] - n) <= 0.02 * n


def test_hierarchy_rows_per_parent(spark, odd):
    out = G.hierarchy_reconciliation(spark, odd)
    geos = spark.read.parquet(f"{odd}/geographies.parquet")
    assert out.count() == geos.where(F.col("sumlevel").isin("040", "050", "140")).count()


def test_publish_profile_with_descriptions(spark, sf0001, scratch):
    from tractwise.plans import profile as P

    df = P.community_profile_job(spark, sf0001)
    P.publish_profile(df, f"{scratch}/profile", "tw_test_profile")
    stored = spark.read.parquet(f"{scratch}/profile")
    assert len(stored.columns) == 136
    docs = {f.name: f.metadata.get("comment") for f in stored.schema.fields}
    assert all(docs.values()), [k for k, v in docs.items() if not v]
    assert "B17001 cell 2" in docs["poverty_rate_all_ages"]
    described = spark.sql("DESCRIBE TABLE EXTENDED tw_test_profile").collect()
    assert any("healthcare-market" in (r[1] or "") for r in described)


def test_repeated_rows_are_found_wherever_they_lie(spark):
    """Only rows with the same texts in the same columns are copies; hashes travel, not rows."""
    at = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]
    rows = [("G", "a.dat", 1, None, "5", at[0]), ("G", "a.dat", 1, "5", None, at[0]), ("H", "a.dat", 1, "5", None, at[1])]
    rows += [("G", "a.dat", 1, "5", None, at[0]), ("I", "a.dat", 2, "7", "1", at[2]), ("I", "a.dat", 2, "7", "1", at[2]), ("I", "b.dat", 2, "7", "1", at[2])]
    schema = "geo_id string, src_file_name string, line int, estimate string, margin string, landed_at timestamp"
    found = A.duplicate_rows_by_file(spark.createDataFrame(rows, schema).coalesce(1))
    assert sorted(tuple(r) for r in found.collect()) == [("a.dat", 6, 4, 2), ("b.dat", 1, 1, 0)]
    found = A.duplicate_rows_by_file(spark.createDataFrame(rows, schema))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
