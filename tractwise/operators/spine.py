"""The geography spine: one labeled row per geography."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractwise.functions.sumlevels import label_summary_level

SPINE_COLUMNS = ("geo_id", "name", "stusab", "sumlevel", "state", "county", "tract", "blkgrp", "place", "zcta5")


def geography_spine(geographies: DataFrame) -> DataFrame:
    """The ten geography columns unchanged (names lower-cased) plus
    ``sumlevel_desc``; other columns of the geography file are dropped."""
    lowered = geographies.toDF(*[c.lower() for c in geographies.columns])
    return lowered.select(*SPINE_COLUMNS, label_summary_level("sumlevel").alias("sumlevel_desc"))
