"""Costs of point sets against fixed centres, and k-means fits of feature vectors.

Centre sets are small (``k`` per dataset) and travel to the tasks inside a
broadcast table of ``array<struct<...>>`` per dataset, so assigning a point is
one pass of native higher-order functions with no shuffle of the points.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
MAX_ITER = 20
# Largest centre table (rows) that is broadcast; beyond it a shuffle join is used.
CENTRES_BROADCAST_ROWS = 1_000_000


def _sq_dist(c: Column) -> Column:
    dx = F.col("x") - c["x"]
    dy = F.col("y") - c["y"]
    return dx * dx + dy * dy


def first_points_as_centres(points: DataFrame, k: int) -> DataFrame:
    """``dataset, centres``: each dataset's ``k`` points with the smallest ``line_id``.

    The row-number filter is planned as a per-task top-k before the shuffle, so
    a dataset holding most of the points still sends only ``k`` rows per task.
    """
    order = Window.partitionBy("dataset").orderBy("line_id")
    firsts = points.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= k)
    return firsts.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("line_id", "x", "y"))).alias("centres")
    )


def _attach(points: DataFrame, centres: DataFrame) -> DataFrame:
    small = centres.count() <= CENTRES_BROADCAST_ROWS
    return points.join(F.broadcast(centres) if small else centres, "dataset")


def nearest_centres(points: DataFrame, centres: DataFrame) -> DataFrame:
    """``line_id, dataset, center_line_id, sq_dist``; ties go to the smaller centre id."""
    joined = _attach(points, centres)
    best = F.array_min(
        F.transform("centres", lambda c: F.struct(_sq_dist(c).alias("d"), c["line_id"].alias("id")))
    )
    return joined.select(
        "line_id", "dataset", best["id"].alias("center_line_id"), best["d"].alias("sq_dist")
    )


def centre_cost(points: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """``dataset, k, cost``: summed squared distance to the nearest centre."""
    return nearest_centres(points, centres).groupBy("dataset").agg(
        F.lit(k).cast("int").alias("k"), F.sum("sq_dist").alias("cost")
    )


def fit_kmeans(vectors: DataFrame, k: int, seed: int = SEED):
    """Euclidean k-means with parallel (k-means||) seeding, at most 20 iterations."""
    return KMeans(k=k, maxIter=MAX_ITER, seed=seed, initMode="k-means||", featuresCol="features").fit(vectors)
