"""Current-cell store, in-place merges and streaming jobs.

Laws checked: a merge after any cutoff equals the full ingest; a stream over
any file split and arrival order equals the full ingest; replaying a batch or
a merge changes nothing; streamed landing counts equal a brute-force count.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from pyspark.sql import functions as F
from tractwise.operators import cells as cell_operators
from tractwise.operators.cells import cell_matrix, current_cells
from tractwise.plans import profile as P


def _rows(df):
    return sorted(tuple(r) for r in df.select("geo_id", "table_id", "line", "estimate", "margin", "landed_at",
                                              "src_file_name").collect())


def _sample_cells(spark, base):
    # A few whole tables keep the stream tests quick.
    cells = spark.read.parquet(f"{base}/survey_cells.parquet")
    return cells.where(F.col("src_file_name").rlike("-(b01003|b22003|b25044|b19013)\\.dat$"))


def test_a_score_scans_its_own_tables_only(spark, sf0001):
    plan = P.ma_market_entry_score(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "PushedFilters" in line and "src_file_name" in line]
    assert scans and all("In(src_file_name" in line and "b17024" not in line for line in scans)


def test_more_landed_rows_are_dealt_into_more_parts(spark, monkeypatch):
    """A task's share of the cells does not grow with the table, and the rows stay the same."""
    at = dt.datetime(2024, 1, 1)
    rows = [(f"G{g}", "sample-b01003.dat", line, str(g * line), "1", at) for g in range(50) for line in (1, 2)]
    cells = spark.createDataFrame(rows, "geo_id string, src_file_name string, line int, estimate string, margin string, landed_at timestamp")
    needed = {"B01003": [1, 2]}
    before = sorted(cell_matrix(cells, needed).collect()), _rows(current_cells(cells))
    monkeypatch.setattr(cell_operators, "TASK_ROWS", 5)
    assert cell_operators.requested_blocks(cells, needed).rdd.getNumPartitions() == 20
    assert (sorted(cell_matrix(cells, needed).collect()), _rows(current_cells(cells))) == before
