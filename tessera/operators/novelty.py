"""Distances of rows from what a training set looks like."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.clustering import fit_kmeans
from tessera.operators.models import as_vectors
from tessera.operators.partitioning import settled


def scaled_by(train: DataFrame, width: int) -> Column:
    """``features`` less the mean of ``train``, in its standard deviations.

    Features that are constant in ``train`` are left out.
    """
    each = [F.col("features")[i] for i in range(width)]
    row = train.agg(
        F.array(*map(F.avg, each)), F.array(*map(F.stddev_pop, each)), F.array(*((F.min(c) < F.max(c)) for c in each))
    ).first()
    return F.array(*((c - mean) / spread for c, mean, spread, varies in zip(each, *map(lambda v: v or [], row)) if varies))


def distance_to_nearest(features: Column, centres: np.ndarray) -> Column:
    """Euclidean distance from an array of numbers to the nearest of a few centres."""

    @F.pandas_udf("double")
    def distance(rows: pd.Series) -> pd.Series:
        matrix = np.array(rows.tolist(), float).reshape(len(rows), -1)
        nearest = np.full(len(rows), np.inf)
        for centre in centres:
            nearest = np.minimum(nearest, ((matrix - centre) ** 2).sum(axis=1))
        return pd.Series(np.sqrt(nearest))

    return distance(features)


def distances_from_training(rows: DataFrame, width: int, k: int) -> DataFrame:
    """``rows`` (``line_id, split, features``, others) with their ``distance`` from the training rows.

    That is the distance to the nearest of ``k`` k-means centres of the scaled rows
    with split ``train``.  There must be a training row.
    """
    train = rows.where("split = 'train'")
    scaled = scaled_by(train, width)
    vectors = as_vectors(settled(train.select("line_id", scaled.alias("features")), "line_id")).persist(StorageLevel.MEMORY_AND_DISK)
    centres = np.array(fit_kmeans(vectors, k).clusterCenters())
    vectors.unpersist()
    return rows.withColumn("distance", distance_to_nearest(scaled, centres))
