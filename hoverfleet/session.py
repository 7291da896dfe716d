"""Shared-storage locations for a job: checkpoints, written tables and snapshots.

Jobs keep nothing on machine-local disks. Everything they write goes under the shared folder
the cluster names in ``spark.checkpoint.dir``, or under ``hoverfleet.output.dir`` if that is set.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "hoverfleet.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``.

    A local-mode session runs every executor on this machine, so when it names no folder a
    fresh one under the system temporary folder is taken. A cluster session must name one.
    """
    sc = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not value:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="hoverfleet-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(value)
    return value.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs publish."""
    value = spark.conf.get(OUTPUT_DIR_CONF, None)
    if value:
        return value.rstrip("/")
    return checkpoint_dir(spark) + "/hoverfleet"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_dir(spark), *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables."""
    return output_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(spark: SparkSession, df: DataFrame, *parts: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new version of a table under the output folder, and read it back.

    Each version has a folder of its own, named by time so that the newest sorts last. Results that
    still read an earlier version stay valid.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = output_path(spark, *parts, version)
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Cut lineage by writing ``df`` to a fresh folder of this run and reading it back."""
    path = run_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
