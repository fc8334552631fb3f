"""Clustering of vectors against a plain version in whole numbers, on made-up rows."""

import hashlib
import math
import random

import numpy as np
import pytest

from tessera.llm.centroids import Cells, cluster_vectors, nearest

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = [
        (i, [math.floor(64 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in kept[:clusters]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(min(range(len(d)), key=lambda k: (d[k], k)), min(d)) for d in distances]

    for _ in range(rounds):
        of = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (c, _) in zip(kept, of) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    of = assign()
    return sorted(
        (i, c, d, sum(e for k, e in of if k == c), sum(e for _, e in of), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
        for (i, _), (c, d) in zip(kept, of)
    )


def made_up_vectors(n, dimensions, spread):
    chosen = random.Random(n)
    return [
        (i, [float(np.float32(chosen.gauss(i % 5, spread))) for _ in range(dimensions)]) for i in range(n)
    ]


@pytest.mark.parametrize("n, dimensions, spread", [(400, 8, 0.3), (300, 3, 30.0), (2500, 2, 1.0), (5, 4, 1.0)])
def test_clusters_match_the_plain_version(spark, n, dimensions, spread):
    rows = made_up_vectors(n, dimensions, spread)
    rows += [(rows[3][0], rows[3][1]), (n, None), (n + 1, []), (n + 2, [1.0] * (dimensions - 1) + [None])]
    rows += [(n + 3, [math.nan] * dimensions), (n + 4, [math.inf] * dimensions), (n + 5, [9e4] * dimensions), (n + 6, [0.0] * dimensions)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    found = sorted(tuple(r) for r in cluster_vectors(frame, 6, 3, dimensions).collect())
    assert found == plain_clusters(rows, 6, 3, dimensions)


def test_no_vectors(spark):
    frame = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert cluster_vectors(frame).collect() == []
    assert cluster_vectors(frame.where("false")).columns[:3] == ["vec_id", "cluster", "distance"]


@pytest.mark.parametrize("bits", [2, 4, 6])
def test_cells_never_choose_a_farther_centroid(bits):
    numbers = np.random.default_rng(1)
    vectors = numbers.integers(-300, 300, (500, 5))
    vectors[0] = 2**27
    cells = Cells(vectors[1:50], vectors.min(axis=0), vectors.max(axis=0), bits)
    places = cells.of(vectors)
    for dimension in range(5):
        own = places[:, dimension]
        assert (cells.low[dimension][own] <= vectors[:, dimension]).all()
        assert (vectors[:, dimension] <= cells.high[dimension][own]).all()
    centroids = vectors[10:17]
    plain = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest(places, vectors, centroids, cells.tables(centroids)) == plain).all()
