"""Held-out accuracy of the median-income imputation."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tractwise.plans import impute as I


def test_imputation_not_worse_than_mean_on_held_out(spark, sf001):
    cells = spark.read.parquet(f"{sf001}/survey_cells.parquet")
    geos = spark.read.parquet(f"{sf001}/geographies.parquet")
    frame = I.income_frame(cells, geos).persist()
    known = frame.where(F.col(I.TARGET) > 0)
    train, test = known.randomSplit([0.8, 0.2], seed=11)
    model = I.fit_income_model(train)
    hidden = test.withColumn(I.TARGET, F.lit(None).cast("double"))
    pred = I.predict_income(model, hidden).join(test.select("geo_id", F.col(I.TARGET).alias("truth")), "geo_id")
    log_mean = train.agg(F.avg(F.log(I.TARGET))).first()[0]
    r = pred.select(
        F.sqrt(F.avg((F.log("predicted_median_household_income") - F.log("truth")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(log_mean) - F.log("truth")) ** 2)).alias("mean"),
    ).first()
    assert r.model <= 1.1 * r.mean
    assert all(r2.imputed for r2 in I.predict_income(model, hidden).limit(5).collect())
    assert not math.isnan(r.model)


def test_every_spine_row_gets_a_value(spark, odd):
    out = I.impute_missing_median_income(spark, odd)
    assert out.count() == spark.read.parquet(f"{odd}/geographies.parquet").count()
    assert out.where(F.col("median_household_income").isNull()).count() == 0
    assert out.where(~F.col("imputed") & (F.col("median_household_income") != F.col("reported_median_household_income"))).count() == 0


def test_predictions_go_beyond_the_published_range(spark):
    # Made-up geographies whose median is twice their per-capita income.
    rows = [(f"g{i}", "140", 2.0 * x if i else None, float(x)) for i, x in enumerate([900_000, *range(20_000, 120_000, 1000)])]
    frame = spark.createDataFrame(rows, f"geo_id string, sumlevel string, {I.TARGET} double, per_capita_income double")
    model = I.fit_income_model(frame, ["per_capita_income"])
    assert I.predict_income(model, frame).where("imputed").first()["median_household_income"] > 250_001
