"""Landed Parquet tables of the workload, read by name from a base folder.

Every job takes the folder as an argument; nothing here knows where data
lives. Reads are lazy and column-pruned by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "survey_cells",
    "prior_cells",
    "geographies",
    "pop_centers",
    "zcta_counts",
    "metro_counties",
    "metro_cities",
    "table_shells",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))
