"""Score changes between releases and scores from users' own catalogs, against SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

import tractwise.plans as plans_pkg
from tractwise.catalog.scores import SCORE_NAMES
from tractwise.plans import reports

from .conftest import duck, same_value


def test_score_changes(spark, sf001):
    ref, scored = (Path(plans_pkg.__file__).parent / "score_inputs_reference.sql").read_text(), {}
    for table in ("prior_cells", "survey_cells"):
        con = duck(sf001, ("geographies",))
        con.execute(f"CREATE VIEW survey_cells AS SELECT * FROM read_parquet('{sf001}/{table}.parquet')")
        scored[table] = {r[0]: r[1:] for r in con.execute(f"SELECT geo_id, {', '.join(SCORE_NAMES)} FROM ({ref})").fetchall()}
    rows = reports.score_change_by_release(spark, sf001).collect()
    assert len(rows) == 12 * len(scored["survey_cells"])
    assert any(r["change"] for r in rows)
    for r in rows:
        k = SCORE_NAMES.index(r["score_name"])
        old, new = (scored[t][r["geo_id"]][k] for t in ("prior_cells", "survey_cells"))
        assert same_value(r["earlier_value"], old, 1e-9) and same_value(r["later_value"], new, 1e-9)
        assert same_value(r["change"], None if old is None or new is None else new - old, 1e-9)
