"""Exact k-means over vectors that are first compared by their compressed cells."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table

DIMENSIONS, CLUSTERS, ROUNDS = 64, 16, 3
#: Components become ``floor(SCALE * x)``, held within ``LARGEST`` so that sums of squares fit a long.
SCALE, LARGEST = 64, 2**27
#: Bits of a cell number: each dimension has 2**CELL_BITS cells.
CELL_BITS = 6
#: Vectors that the cells' borders are taken from, about; every vector gets its cells.
BORDER_SAMPLE = 1024


class Cells:
    """Cells of every dimension, with the smallest and largest number in each.

    The outermost two cells reach to the ends of the data, so that one far
    number doesn't widen the others.  ``least`` and ``most`` are the ends of all
    data, ``sample`` holds some vectors.
    """

    def __init__(self, sample: np.ndarray, least: np.ndarray, most: np.ndarray, bits: int = CELL_BITS):
        inner = 2**bits - 2
        low, high = sample.min(axis=0), sample.max(axis=0) + 1
        #: First number of each cell but the outer left one; ``inner + 1`` for each dimension.
        self.borders = low[:, None] + ((high - low)[:, None] * np.arange(inner + 1)) // inner
        self.low = np.concatenate([np.minimum(least, low)[:, None], self.borders], axis=1)
        self.high = np.concatenate([self.borders - 1, np.maximum(most, high)[:, None]], axis=1)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Cell numbers of ``vectors``, a byte for each component."""
        places = [np.searchsorted(b, column, side="right") for b, column in zip(self.borders, vectors.T)]
        return np.array(places, np.uint8).T.reshape(vectors.shape)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest squared difference between a cell and each centroid, by dimension and cell."""
        below = self.low[:, :, None] - centroids.T[:, None, :]
        above = self.high[:, :, None] - centroids.T[:, None, :]
        apart = np.maximum(np.maximum(below, -above), 0)
        return apart**2, np.maximum(below**2, above**2)


def nearest(
    cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, tables: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Number of the centroid nearest to each vector, ties to the smaller number.

    Distance intervals are summed up from the cells.  A vector's own components
    are read only where the interval of another centroid reaches into that of
    the best one.
    """
    least = np.zeros((len(cells), len(centroids)), np.int64)
    most = np.zeros_like(least)
    for dimension, (low, high) in enumerate(zip(*tables)):
        least += low[cells[:, dimension]]
        most += high[cells[:, dimension]]
    chosen = most.argmin(axis=1)
    possible = least <= most.min(axis=1)[:, None]
    open_rows = np.flatnonzero(possible.sum(axis=1) > 1)
    distances = np.full((len(open_rows), len(centroids)), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = possible[open_rows, number]
        distances[rows, number] = ((vectors[open_rows[rows]] - centroid) ** 2).sum(axis=1)
    chosen[open_rows] = distances.argmin(axis=1)
    return chosen


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def _cell_matrix(column: pa.Array) -> np.ndarray:
    joined = b"".join(column.to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(len(column), -1)


def _compressed(vectors: DataFrame, cells: Cells) -> DataFrame:
    """``vectors`` with their cells as a binary column."""

    @F.arrow_udf("binary")
    def encode(components: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in cells.of(_matrix(components))], pa.binary())

    return vectors.withColumn("cells", encode("components"))


def _sums(vectors: DataFrame, cells: Cells, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Count and component sums of the vectors nearest to each centroid; a task sends one row for each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            matrix = _matrix(batch.column("components"))
            chosen = nearest(_cell_matrix(batch.column("cells")), matrix, centroids, tables)
            order = np.argsort(chosen, kind="stable")
            found, first = np.unique(chosen[order], return_index=True)
            counts += np.bincount(chosen, minlength=len(centroids))
            if len(found):
                sums[found] += np.add.reduceat(matrix[order], first, axis=0)
        rows = [pa.array(range(len(centroids)), pa.int32()), pa.array(counts), pa.array(sums.tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(rows, ["cluster", "n", "sums"])

    added = vectors.select("components", "cells").mapInArrow(add, "cluster int, n bigint, sums array<bigint>")
    totals = F.array(*(F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])))
    merged = added.where("n > 0").groupBy("cluster").agg(F.sum("n").alias("n"), totals.alias("sums"))
    return {row.cluster: (row.n, row.sums) for row in merged.collect()}  # a row for each cluster


def _assigned(vectors: DataFrame, cells: Cells, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` for every vector."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = cells.tables(centroids)
        for batch in batches:
            matrix = _matrix(batch.column("components"))
            chosen = nearest(_cell_matrix(batch.column("cells")), matrix, centroids, tables)
            distance = ((matrix - centroids[chosen]) ** 2).sum(axis=1)
            rows = [batch.column("vec_id"), pa.array(chosen.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(rows, ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "components", "cells").mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id, components``: the usable vectors of ``vectors`` (``vec_id, embedding``) as whole numbers."""
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    scaled = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * SCALE))).cast("int"),
    )
    # The condition stays around the conversion, which runs on usable vectors only.
    kept = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.when(usable, scaled).alias("components"))
    return kept.where("components is not null")


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id, embedding``) around centroids of whole numbers.

    Components x become ``floor(64 x)``.  The vectors with the smallest hashes of
    their ids are the first centroids; in each round all vectors go to
    the nearest one, which moves to their mean, rounded down.  Distances are exact:
    cells of a few bits settle most vectors, the others are compared in full.
    Every round is one scan without a shuffle of vectors; a task sends on one row of
    sums for each cluster.

    Returns ``vec_id, cluster, distance`` (squared), ``cluster_inertia``, ``inertia`` (null if
    above a long's range) and ``centroid_sha256``.  Left out are vectors of another length
    and those with null or non-finite components.  Numbers beyond 2**27 after scaling
    count as 2**27.  Repeated rows are clustered like others, and may start as two equal
    centroids, of which the second stays empty.  Fewer vectors than clusters start
    as many centroids as there are vectors.  Other columns are ignored.
    """
    scratch = Scratch(vectors.sparkSession, "centroids")
    whole = scratch.keep(whole_vectors(vectors, dimensions), "whole")
    n_vectors = whole.count()
    if not n_vectors:
        return _described(whole.selectExpr("vec_id", "0 as cluster", "0L as distance"), np.zeros((0, dimensions), np.int64))

    # About BORDER_SAMPLE ids, or all: those whose hash, as a number, is a small share of its range.
    hashed = whole.withColumn("hash", F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256))
    share = min(1.0, BORDER_SAMPLE / n_vectors)
    if share < 1:
        hashed = hashed.where(F.col("hash") < f"{int(share * 2**52) << 12:016x}")
    first = hashed.orderBy("hash", "components").limit(2 * BORDER_SAMPLE).select("components").collect()
    sample = np.array([row.components for row in first], np.int64)
    component = [F.col("components")[i] for i in range(dimensions)]
    least, most = whole.select(F.array(*map(F.min, component)), F.array(*map(F.max, component))).first()
    cells = Cells(sample, np.array(least, np.int64), np.array(most, np.int64))
    compressed = scratch.keep(_compressed(whole, cells), "compressed")
    scratch.drop("whole")

    centroids = sample[:clusters].copy()
    for _ in range(rounds):
        for cluster, (n, sums) in _sums(compressed, cells, centroids).items():
            centroids[cluster] = [total // n for total in sums]
    assigned = scratch.keep(_assigned(compressed, cells, centroids), "assigned")
    scratch.drop("compressed")
    return _described(assigned, centroids)


def _described(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``assigned`` with the inertia of its cluster and of all, and the centroid's digest."""
    inertia = {
        row.cluster: int(row.inertia)
        for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()
    }

    def fits(number: int) -> int | None:
        return number if number < 2**63 else None

    rows = [
        (cluster, fits(total), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
        for cluster, total in inertia.items()
    ]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    details = assigned.sparkSession.createDataFrame(rows, schema)  # a row for each cluster
    return assigned.join(F.broadcast(details), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector of ``embeddings`` in one of 16 clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
