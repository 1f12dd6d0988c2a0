"""Delimited text files as the survey publishes them.

Files of one kind differ in their headers, so each is read by its own header
and the results are stacked by column name. Values stay text, byte for byte;
the loaders give them their types. Every reader returns the columns of the
landed table of its kind, so its rows go straight into the jobs.
"""

from __future__ import annotations

import datetime as _dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.operators.spine import SPINE_COLUMNS

CENTER_COLUMNS = ("statefp", "countyfp", "tractce", "blkgrpce", "couname", "stname", "population", "latitude", "longitude")
SHELL_COLUMNS = ("table_id", "line", "cell_id", "label")
CELL_SCHEMA = "geo_id string, src_file_name string, line int, estimate string, margin string, landed_at timestamp"

_QUOTED = {"header": True, "multiLine": True, "quote": '"', "escape": '"'}
_PIPED = {"header": True, "sep": "|", "quote": ""}
_ESTIMATE = re.compile(r"_e(\d+)$")


def file_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths of the folder's files whose names match a glob; contents are not read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    return sorted(r["path"] for r in files.select("path").collect())


def _by_header(spark: SparkSession, path: str, options: dict) -> DataFrame:
    df = spark.read.options(**options).csv(path)
    return df.toDF(*(c.strip().lower() for c in df.columns))


def _stacked(spark: SparkSession, folder: str, pattern: str, columns: tuple[str, ...]) -> DataFrame:
    """All files' rows with ``columns``, NULL where a file lacks one, and their file's name."""
    parts = [spark.createDataFrame([], ", ".join(f"{c} string" for c in (*columns, "src_file_name")))]
    for path in file_paths(spark, folder, pattern):
        rows = _by_header(spark, path, _QUOTED)
        found = [c for c in columns if c in rows.columns]
        parts.append(rows.select(*found, F.lit(path.rsplit("/", 1)[-1]).alias("src_file_name")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_geography_file(spark: SparkSession, path: str) -> DataFrame:
    """The pipe-delimited geography file; columns that the spine does not need are dropped."""
    return _by_header(spark, path, _PIPED).select(*SPINE_COLUMNS)


def read_summary_tables(spark: SparkSession, folder: str, landed_at: _dt.datetime, pattern: str = "*.dat") -> DataFrame:
    """Summary tables, one row per geography in the files, as one row per cell."""
    out = spark.createDataFrame([], CELL_SCHEMA)
    for path in file_paths(spark, folder, pattern):
        rows = _by_header(spark, path, _PIPED)
        cells = []
        for name in rows.columns:
            if number := _ESTIMATE.search(name):
                margin = f"{name[: number.start()]}_m{number[1]}"
                value = F.col(margin) if margin in rows.columns else F.lit(None).cast("string")
                cells.append(F.struct(F.lit(int(number[1])).alias("line"), F.col(name).alias("estimate"), value.alias("margin")))
        if cells:
            long = rows.select("geo_id", F.lit(path.rsplit("/", 1)[-1]).alias("src_file_name"), F.inline(F.array(*cells)))
            out = out.unionByName(long.withColumn("landed_at", F.lit(landed_at)))
    return out


def read_center_files(spark: SparkSession, folder: str, pattern: str = "CenPop*.txt") -> DataFrame:
    """Centers of population; every level's file has only its own columns."""
    return _stacked(spark, folder, pattern, CENTER_COLUMNS)


def read_shell_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Table shells from the dictionary files."""
    return _stacked(spark, folder, pattern, SHELL_COLUMNS)


def read_zcta_file(spark: SparkSession, path: str) -> DataFrame:
    """The count file with two header records, by position; the second one stays
    as the label record that the loader drops."""
    schema = "geo_id string, area_name string, total_count string, rest string"
    return spark.read.options(**_QUOTED).schema(schema).csv(path).drop("rest")
