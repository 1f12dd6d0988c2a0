"""Session helpers: local sessions for tests and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    app: str = "tractwise",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A single-machine session (tests, benchmarks, examples); UI off."""
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint folder,
    else the SQL warehouse folder (where managed tables live). Jobs that write
    intermediate or published tables put them below this folder, never in a
    machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint()`` usable: keep the context's folder when set,
    otherwise point it below the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = f"{checkpoint_root(spark)}/tractwise/checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tractwise/{purpose}/{uuid.uuid4().hex}"
