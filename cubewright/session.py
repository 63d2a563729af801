"""Session settings and helpers for materialising intermediate results."""

from __future__ import annotations

import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, adaptive execution with
# runtime broadcast conversion, skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "cubewright",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the library's jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the settings the jobs need to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by the jobs.

    The checkpoint folder is preferred; otherwise the session's warehouse
    folder, which on a cluster is shared storage as well.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several later steps reuse.

    With a checkpoint folder configured the rows are written there reliably,
    so a lost executor does not force recomputation from the raw files;
    otherwise the rows are persisted to memory and local disk.
    """
    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def small_table(spark: SparkSession, schema: str, rows: list[tuple] | None = None) -> DataFrame:
    """A table of a few rows of text, numbers and truth values, without a Python worker to read it.

    Spark sees that a table without rows is empty and drops the joins with it.
    """
    names = [column.split()[0] for column in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows or []])
    fields = ", ".join(f"`{n}`: {column.split(maxsplit=1)[1]}" for n, column in zip(names, schema.split(", ")))
    table = spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{fields}>>")))
    return table if rows else table.limit(0)


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
