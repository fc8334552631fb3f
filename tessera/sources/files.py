"""Delivered text files as line tables, and report sinks.

Every parser in ``tessera.sources`` takes a table of raw lines
(``line_id, file_name, line_no, line``).  ``read_text_files`` builds that table straight
from delivered files (plain or compressed; Spark picks the codec from the file
extension), so the same parsers serve files and stored line tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import output_dir, write_and_read


def read_text_files(spark: SparkSession, path: str, file_name: Column | None = None) -> DataFrame:
    """One row per text line of the files under ``path``: ``file_name, line_no, line, line_id``.

    ``file_name`` is the base name of the file, or what the given column makes of
    ``_metadata``.  ``line_no`` counts the lines of each file from 1, empty ones
    included; ``line_id`` counts on through all files in the order of their paths.
    Both are the same on every reading, however Spark divides the files.

    The lines are stored once, each with its place in the split that it was read
    from; a count for each split then gives the places in the files.  A gzip file is
    one task, so large compressed deliveries should be spread before parsing (see
    ``operators.partitioning``).
    """
    # Spark gives names as in a URI, in which a plus sign stands for itself.
    plain = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    name = plain if file_name is None else file_name
    read = spark.read.text(path).select(
        name.alias("file_name"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    stored = write_and_read(read, output_dir(spark, "read_text_files"))
    before = Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        stored.groupBy("path", "block")
        .agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
        .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .withColumn("before_file", F.min("before").over(Window.partitionBy("path")))
        .drop("n")
    )
    line_id = F.col("row") - F.col("first") + F.col("before") + 1
    return stored.join(splits, ["path", "block"]).select(
        "file_name", (line_id - F.col("before_file")).alias("line_no"), "line", line_id.alias("line_id")
    )


def write_report(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a report table in ``fmt`` (parquet, json, csv, orc) and return it read back."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt in ("csv", "json"):
        reader = reader.schema(df.schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(path)
