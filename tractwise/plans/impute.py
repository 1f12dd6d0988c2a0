"""Impute median household income where the survey reports it missing.

The survey suppresses or omits the median for many small areas (a missing
code, or no block at all). This job predicts it from the geography's other
measures with a Spark ML pipeline, so fitting and scoring run as distributed
jobs:

* features: income-related measures of the same geography (per-capita
  income, poverty, education, housing costs, ...), NULLs filled with the
  training medians (``Imputer``, approximate quantiles) plus the summary level
  one-hot encoded;
* model: linear regression on log income (income is right-skewed); the
  prediction is transformed back and returned as it is, so that one far outside
  of the survey's published range shows.

Output: one row per spine geography with the reported value, the prediction,
whether the reported value is missing, and the value to use
(reported if present, else predicted).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.catalog.measures import measures_by_name
from tractwise.plans.profile import profile
from tractwise.sources.tables import read_table

TARGET = "median_household_income"
FEATURES: tuple[str, ...] = (
    "per_capita_income",
    "poverty_rate_all_ages",
    "public_assistance_rate",
    "snap_recipients_rate",
    "unemployment_rate",
    "labor_force_participation_rate",
    "bachelors_degree_or_higher_rate",
    "less_than_high_school_rate",
    "median_home_value",
    "median_gross_rent",
    "owner_occupied_rate",
    "median_age",
    "no_vehicle_households_rate",
    "social_security_income_rate",
)


def income_frame(cells: DataFrame, geographies: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Spine rows with the target and feature measures."""
    catalog = measures_by_name()
    specs = [catalog[TARGET], *[catalog[f] for f in features]]
    return profile(cells, geographies, specs, spine_columns=("geo_id", "sumlevel"))


def build_pipeline(features: Sequence[str] = FEATURES) -> Pipeline:
    filled = [f"{f}_filled" for f in features]
    return Pipeline(
        stages=[
            Imputer(inputCols=list(features), outputCols=filled, strategy="median"),
            StringIndexer(inputCol="level", outputCol="level_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["level_idx"], outputCols=["level_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*filled, "level_vec"], outputCol="features", handleInvalid="keep"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
        ]
    )


def _prepared(frame: DataFrame) -> DataFrame:
    return frame.withColumn("level", F.coalesce(F.col("sumlevel"), F.lit("none"))).withColumn(
        "label", F.when(F.col(TARGET) > 0, F.log(F.col(TARGET)))
    )


def fit_income_model(frame: DataFrame, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit on geographies whose median is reported."""
    train = _prepared(frame).where(F.col("label").isNotNull())
    return build_pipeline(features).fit(train)


def predict_income(model: PipelineModel, frame: DataFrame) -> DataFrame:
    scored = model.transform(_prepared(frame))
    predicted = F.exp("prediction")
    return scored.select(
        "geo_id",
        "sumlevel",
        F.col(TARGET).alias("reported_median_household_income"),
        predicted.alias("predicted_median_household_income"),
        F.col(TARGET).isNull().alias("imputed"),
        F.coalesce(F.col(TARGET), predicted).cast("double").alias("median_household_income"),
    )


def impute_income(cells: DataFrame, geographies: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    frame = income_frame(cells, geographies, features)
    # The frame is read twice (fit, then score): keep it.
    frame = frame.persist()
    model = fit_income_model(frame, features)
    return predict_income(model, frame)


def impute_missing_median_income(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median household income for every geography, predicted where missing."""
    return impute_income(read_table(spark, base_dir, "survey_cells"), read_table(spark, base_dir, "geographies"))
