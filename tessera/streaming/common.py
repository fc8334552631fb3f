"""Stream sources over table folders and an exactly-once batch sink.

Progress lives in the query's checkpoint folder (offsets and commits), and
every sink table is partitioned by ``batch_id``: a micro-batch that is run
again after a restart overwrites its own partition instead of appending a
second copy.  Results are therefore the same however the input was batched
and however often the job was stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def stream_table(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``source`` as they arrive.

    ``source`` is a folder of Parquet files, or a single ``.parquet`` file, in
    which case its folder is watched for files of that name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        folder, name = os.path.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id`` of the table at ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def run_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start ``handle_batch`` over ``stream``; with the default trigger the query
    processes everything available, then stops."""
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink table (without its ``batch_id``), or an empty table before the first batch."""
    try:
        # The schema is given, since a table of batches without rows has no file to take it from.
        return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
