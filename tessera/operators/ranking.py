"""Global 1-based positions over a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each row gets its
partition id and in-partition index, and a table with one row per partition
(its row count) turns those into global offsets.  An empty input gives an
empty result.  Only that per-partition
table, whose size is the number of partitions, is broadcast.
"""

from __future__ import annotations

import uuid
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def with_position(
    df: DataFrame,
    order: list[Column],
    name: str = "position",
    position_type: str = "bigint",
) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order``.

    ``order`` must be a total order (end it with a unique key), so the result is
    the same on every run and after any task retry.  The sorted rows, tagged
    with their partition and in-partition index, are written once as a table in
    the session's shared checkpoint folder; the per-partition offsets and the
    positions are computed from that frozen copy.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tessera-positions/{uuid.uuid4().hex}"
    (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sort, so this window and broadcast stay small.
    offsets = (
        tagged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_first", "_before")
    )
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).cast(position_type).alias(name),
        *df.columns,
    )


def small_top_positions(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based int position (a top-k report).

    ``orderBy().limit(k)`` plans as a per-partition top-k followed by a merge of
    at most ``k`` rows per partition, so the window below sees only ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def value_at_share(df: DataFrame, column: str, share: str, bins: int = 1000) -> float | None:
    """The smallest value of ``column`` that at least ``share`` of the rows do not exceed.

    ``share`` is a decimal text such as ``"0.99"``; values are finite.  The exact value is
    closed in on without a sort: each pass counts the rows in ``bins`` equal ranges
    and goes on with the range that holds the wanted place.  No rows give None.
    """
    part = Fraction(share)
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    wanted = -(-part.numerator * n // part.denominator)  # place in ascending order, from 1
    while n and low < high:
        place = F.floor((F.col(column) - low) / (high - low) * bins)
        ranges = (
            df.where(F.col(column).between(low, high)).groupBy(place.alias("place"))
            .agg(F.min(column).alias("low"), F.max(column).alias("high"), F.count("*").alias("n"))
            .orderBy("place").collect()  # ``bins`` rows at most
        )
        for r in ranges:
            if wanted <= r.n:
                low, high = r.low, r.high
                break
            wanted -= r.n
    return low
