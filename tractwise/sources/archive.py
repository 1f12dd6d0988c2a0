"""Read a zipped summary-file release on the cluster.

The archive's central directory (member names only) is listed once. Members
are then distributed one per task; each task opens the archive from shared
storage and streams its member, some lines at a time, which Arrow splits into long
rows. A member is one compressed stream and cannot be split, so the
largest member sets the longest task.

Each member is a pipe-delimited summary table: header
``GEO_ID|<T>_E001|<T>_M001|...`` and one line per geography. The table id
comes from the member's file name (stem after its last hyphen, upper-cased);
folder paths inside the archive do not matter.
"""

from __future__ import annotations

import re
import sys
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tractwise.functions.text import parse_number

# Code in this module runs inside Python workers. Ship it with the task
# (pickled by value) so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONG_SCHEMA = "geo_id string, table_id string, line int, estimate_text string, margin_text string"
#: Bytes of a member that are split at a time.
PORTION = 1 << 20
_CELL = re.compile(r"^(.*)_([EM])(\d+)$", re.IGNORECASE)


def member_table_id(member: str) -> str:
    base = member.rsplit("/", 1)[-1]
    stem = base.rsplit(".", 1)[0] if "." in base else base
    return stem.rsplit("-", 1)[-1].upper()


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def list_members(archive: str, suffix: str = ".dat") -> list[str]:
    """Member names of the archive (its central directory only).

    The archive must sit on storage mounted at the same path on the driver and
    every executor.
    """
    with zipfile.ZipFile(_local(archive)) as zf:
        return [n for n in zf.namelist() if n.lower().endswith(suffix) and not n.endswith("/")]


def _portions(member: zipfile.ZipExtFile) -> Iterator[pa.Array]:
    """The lines of a member that are not empty, some at a time."""
    rest = b""
    while data := member.read(PORTION):
        whole, end, rest = (rest + data.replace(b"\r", b"\n")).rpartition(b"\n")
        if end:
            yield _lines(whole)
    yield _lines(rest)


def _lines(text: bytes) -> pa.Array:
    lines = pc.split_pattern(pa.array([text.decode("utf-8")]), "\n").flatten()
    return lines.filter(pc.not_equal(lines, ""))


def _stream_member(archive: str, member: str) -> Iterator[pa.RecordBatch]:
    table_id = member_table_id(member)
    pos: dict[int, dict[str, int]] | None = None
    with zipfile.ZipFile(archive) as zf, zf.open(member) as raw:
        for lines in _portions(raw):
            if pos is None and len(lines):
                pos = {}
                for i, h in enumerate(lines[0].as_py().split("|")[1:], start=1):
                    if m := _CELL.match(h):
                        pos.setdefault(int(m.group(3)), {})[m.group(2).upper()] = i
                lines = lines[1:]
            if not len(lines) or not pos:
                continue
            fields = pc.split_pattern(lines, "|")
            texts, n = fields.flatten(), fields.value_lengths().to_numpy()
            start = np.cumsum(n) - n
            numbers = sorted(pos)

            def column(kind: str) -> pa.Array:
                at = np.array([pos[ln].get(kind, np.iinfo(np.int32).max) for ln in numbers])
                found = texts.take(pa.array((start[:, None] + at).ravel(), mask=(at >= n[:, None]).ravel()))
                return pc.if_else(pc.equal(found, ""), None, found)

            owner = np.repeat(start, len(numbers))
            columns = [texts.take(pa.array(owner)), pa.repeat(table_id, len(owner)), pa.array(np.tile(numbers, len(lines)), pa.int32()), column("E"), column("M")]
            yield pa.RecordBatch.from_arrays(columns, names=["geo_id", "table_id", "line", "estimate_text", "margin_text"])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield from _stream_member(row["archive"], row["member"])


def read_release_archive(spark: SparkSession, archive: str, suffix: str = ".dat") -> DataFrame:
    """Long typed cells of every member: (geo_id, table_id, line, estimate, margin).

    Fails, naming them, when two members give the same table id.
    """
    members = list_members(archive, suffix)
    by_table: dict[str, list[str]] = {}
    for m in members:
        by_table.setdefault(member_table_id(m), []).append(m)
    clashes = {t: ms for t, ms in by_table.items() if len(ms) > 1}
    if clashes:
        detail = "; ".join(f"{t}: {', '.join(ms)}" for t, ms in sorted(clashes.items()))
        raise ValueError(f"archive members share a table id: {detail}")
    tasks = spark.createDataFrame([(_local(archive), m) for m in members], "archive string, member string")
    # Round-robin over as many partitions as members: one member per task.
    tasks = tasks.repartition(max(1, len(members)))
    long = tasks.mapInArrow(_decode, LONG_SCHEMA)
    return long.select(
        "geo_id",
        "table_id",
        "line",
        parse_number("estimate_text").alias("estimate"),
        parse_number("margin_text").alias("margin"),
    )
