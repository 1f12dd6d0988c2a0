"""Decode ``.xlsx`` workbooks on the executors.

Workbooks arrive as whole files (``binaryFile``: one row per file, fine for
workbooks, which are small). Each file is decoded in its own task with the
standard library's ``zipfile`` and ``xml`` modules: shared and inline strings,
sparse rows and cells, and empty cells as NULL. Several files decode in
parallel. Every value is kept as text exactly as stored.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Code in this module runs inside Python workers. Ship it with the task
# (pickled by value) so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_COL = re.compile(r"^([A-Z]+)")

ROW_SCHEMA = "src_file_name string, row_num long, cells array<string>"


def _column_index(ref: str) -> int:
    letters = _COL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_NS}t"))


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find(f"{_NS}sheets/{_NS}sheet")
    rid = sheet.get(f"{_REL_NS}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels:
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet")


def decode_first_sheet(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet as lists of text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall(f"{_NS}si")]
        sheet = ET.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[list[str | None]] = []
    for r in sheet.iter(f"{_NS}row"):
        idx = int(r.get("r")) - 1 if r.get("r") else len(rows)
        while len(rows) < idx:
            rows.append([])
        values: dict[int, str | None] = {}
        for pos, c in enumerate(r.findall(f"{_NS}c")):
            col = _column_index(c.get("r")) if c.get("r") else pos
            kind = c.get("t")
            if kind == "s":
                v = c.find(f"{_NS}v")
                val = shared[int(v.text)] if v is not None else None
            elif kind == "inlineStr":
                is_ = c.find(f"{_NS}is")
                val = _text(is_) if is_ is not None else None
            else:
                v = c.find(f"{_NS}v")
                val = v.text if v is not None else None
            values[col] = val if val != "" else None
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            rows = decode_first_sheet(bytes(content))
            yield pd.DataFrame(
                {"src_file_name": [name] * len(rows), "row_num": range(len(rows)), "cells": rows}
            )


def workbook_rows(spark: SparkSession, folder: str, glob: str = "*.xlsx") -> DataFrame:
    """One row per sheet row of every matching workbook: file name, 0-based row
    number and the row's cells as text. One task per workbook."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    n = max(1, files.select("path").count())
    return files.repartition(n, "path").mapInPandas(_decode_batches, ROW_SCHEMA)


def rows_with_header(rows: DataFrame, columns: Sequence[str], header_row: int = 2) -> DataFrame:
    """Rows after ``header_row`` with cells named by ``columns`` (in order);
    trailing empty cells are NULL. The header row itself is dropped."""
    body = rows.where(F.col("row_num") > header_row)
    return body.select(
        *[F.try_element_at("cells", F.lit(i + 1)).alias(c) for i, c in enumerate(columns)],
        "src_file_name",
        "row_num",
    )


def header_of(rows: DataFrame, header_row: int = 2) -> DataFrame:
    """(src_file_name, header cells) of every workbook."""
    return rows.where(F.col("row_num") == header_row).select("src_file_name", F.col("cells").alias("header"))
