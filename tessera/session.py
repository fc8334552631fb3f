"""Session-level helpers: where jobs put durable intermediate data and reports."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Name of an optional Spark conf key that overrides where reports are written.
OUTPUT_DIR_CONF = "spark.tessera.outputDir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh private folder, so tests and notebooks run as is; a
    cluster session without a shared folder is refused rather than writing to a
    machine-local path that other executors cannot see.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-checkpoint-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job``'s report tables."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/tessera-output"
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw-line table for parsing, spread over the cores if it arrives in fewer partitions."""
    from tessera.operators.partitioning import spread

    return spread(read_table(spark, data_dir, name))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
