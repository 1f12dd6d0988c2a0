"""Run functions of this package on Arrow batches in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
import weakref
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import tractwise
from tractwise.llm.memo import start_job
from tractwise.session import scratch_path

#: Tables that a task adds up, about.
ADDED = 64

_shipped: weakref.WeakSet = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once a session, so that they need no installed copy."""
    context = spark.sparkContext
    if context not in _shipped:
        root = Path(tractwise.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tractwise-')}/{root.name}", "zip", root.parent, root.name)
        context.addPyFile(archive)
        _shipped.add(context)


def map_batches(df: DataFrame, fn: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for functions of this package. After a task, its worker
    gives back the memory that Arrow would keep for the next one."""
    ship_package(df.sparkSession)
    name = f"{fn.__module__}.{fn.__qualname__}"

    def mapped(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_job(name)
        yield from fn(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(mapped, schema)


def add_tables(tables: DataFrame, dtype: str, size: int, combine: np.ufunc = np.add) -> np.ndarray:
    """The element-wise sum, or another combination, of all arrays in the binary column ``table``.

    Every array has ``size`` numbers. Sums are formed in rounds, each written to the
    shared folder: a task adds some ``ADDED`` arrays one by one, until one is left.
    """
    spark, root = tables.sparkSession, scratch_path(tables.sparkSession, "sums")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=dtype)
        for batch in batches:
            for table in batch["table"]:
                combine(total, np.frombuffer(table.as_buffer(), dtype=dtype), out=total)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["table"])

    step, tasks = 0, 0
    while tasks != 1:
        tables.write.parquet(f"{root}/{step}")
        written = spark.read.schema("table binary").parquet(f"{root}/{step}")
        tasks = max(-(-written.count() // ADDED), 1)
        tables, step = map_batches(written.coalesce(tasks), add, "table binary"), step + 1
    return np.frombuffer(bytes(tables.collect()[0]["table"]), dtype=dtype)
