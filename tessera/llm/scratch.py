"""Intermediate tables of one job run, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import output_dir


class Scratch:
    """Parquet tables of one run under ``spark.checkpoint.dir``.

    A stored table survives lost executors and cuts the lineage of what is built
    on it.  ``drop`` removes a table of this run that no later step reads.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = output_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
