"""Catalog invariants and score truth tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tractwise.catalog.measures import MEASURES, MeasureSpec, measures_by_name, required_cells, score_input_measures
from tractwise.catalog.scores import SCORES, measures_for_scores
from tractwise.operators.measures import derive_scores


def test_measure_catalog_shape():
    assert len(MEASURES) == 110
    assert len(measures_by_name()) == 110
    assert len({m.table for m in MEASURES}) == 55
    cells = required_cells(MEASURES)
    assert sum(len(v) for v in cells.values()) == 401
    widest = max(len(m.numerator) for m in MEASURES)
    assert widest == 26


def test_score_catalog_shape():
    assert len(SCORES) == 12
    for s in SCORES:
        assert abs(s.weight_total - 1.0) < 1e-12, s.name
    inputs = {m.name for m in score_input_measures()}
    assert len(inputs) == 25
    assert set(measures_for_scores(SCORES)) == inputs
    assert len({measures_by_name()[n].table for n in inputs}) == 22


def test_bad_specs_rejected():
    with pytest.raises(ValueError):
        MeasureSpec("x", "B01001", "clean", (1, 2))
    with pytest.raises(ValueError):
        MeasureSpec("x", "B01001", "rate", (1,), ())
    with pytest.raises(ValueError):
        MeasureSpec("x", "B01001", "sqrt", (1,), (2,))


@pytest.mark.parametrize(
    "value, c3, c4, c11, c12, other",
    [(0.0, 0.25, 0.10, 0.50, 0.75, 0.0), (0.2, 0.35, 0.26, 0.50, 0.65, 0.2), (1.0, 0.75, 0.90, 0.50, 0.25, 1.0)],
)
def test_scores_with_uniform_inputs(spark, value, c3, c4, c11, c12, other):
    names = sorted({m.name for m in score_input_measures()})
    df = spark.range(1).select(*[F.lit(value).alias(n) for n in names])
    row = derive_scores(df, SCORES).first().asDict()
    expected = {s.name: other for s in SCORES}
    expected.update(
        aco_savings_opportunity=c3,
        risk_adjustment_opportunity=c4,
        health_equity_index_alignment=c11,
        value_based_care_readiness=c12,
    )
    for k, v in expected.items():
        assert abs(row[k] - v) < 1e-12, (k, row[k], v)


def test_min_max_survive_one_null(spark):
    names = sorted({m.name for m in score_input_measures()})
    cols = [F.lit(0.2).alias(n) for n in names if n != "cognitive_difficulty_rate"]
    df = spark.range(1).select(*cols, F.lit(None).cast("double").alias("cognitive_difficulty_rate"))
    row = derive_scores(df, SCORES).first().asDict()
    assert row["ma_market_entry_score"] is not None
    assert row["care_management_intensity"] is None
    assert row["dsnp_product_opportunity"] is not None
    assert row["value_based_care_readiness"] is not None
