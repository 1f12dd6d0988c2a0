"""Text files with differing headers, read and handed to the loaders. All values are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tractwise.catalog.measures import MeasureSpec
from tractwise.plans.profile import profile
from tractwise.sources import delimited


def _write(folder: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        Path(folder, name).write_text(text, newline="")
    return folder


def test_summary_tables_and_geographies_make_a_profile(spark, scratch):
    _write(scratch, {
        "geo.txt": 'GEO_ID|NAME|STUSAB|SUMLEVEL|STATE|COUNTY|TRACT|BLKGRP|PLACE|ZCTA5|EXTRA\nG1|"Alder" County|NL|050|01|001|||||x\nG2|Tract 201|NL|140|01|001|020100||||x\nG3|ZCTA5 00601||860||||||00601|x\n',
        "sample-b22003.dat": "GEO_ID|B22003_E001|B22003_M001|B22003_E002|B22003_M002\nG1|200|12|50|8\nG2|0|12|0|8\nG3|100|-555555555|-666666666|\nG9|10|1|5|1\n",
        "sample-b01003.dat": "B01003_E001|GEO_ID\n7|G1\n",
    })
    cells = delimited.read_summary_tables(spark, scratch, dt.datetime(2024, 12, 12))
    assert ("G1", "sample-b01003.dat", 1, "7", None) in {tuple(r)[:5] for r in cells.collect()} and cells.count() == 9
    geographies = delimited.read_geography_file(spark, f"{scratch}/geo.txt")
    rate = MeasureSpec("rate", "B22003", "rate", (2,), (1,))
    assert {tuple(r) for r in profile(cells, geographies, [rate]).collect()} == {("G1", 0.25), ("G2", None), ("G3", None)}
    assert geographies.first()["name"] == '"Alder" County'
