"""K-means fits that share their passes over the points."""

import random
import tracemalloc

import numpy as np
import pytest

from tessera.operators import shared_fits as SF
from tessera.plans import points as P


@pytest.fixture(scope="module")
def points(spark):
    chosen = random.Random(3)
    rows = [(i, "many", chosen.gauss(i % 7 * 6, 1.0), chosen.gauss(i % 3 * 8, 1.0)) for i in range(900)]
    rows += [(1000 + i, "few", float(i % 3), 1.0) for i in range(30)]
    rows += [(2000 + i, "equal", 0.1, 0.7) for i in range(40)]
    return spark.createDataFrame(rows, "line_id bigint, dataset string, x double, y double").repartition(3).cache()


def test_split_tree_serves_every_k(points):
    trees = SF.fit_split_trees(points, 25)
    found = SF.node_totals(points, trees)
    sizes = {"many": 900, "few": 30, "equal": 40}
    for name, tree in trees.items():
        costs = []
        for k in range(1, 26):
            leaves = tree.leaves(k)
            assert len(leaves) == min(k, {"few": 3, "equal": 1}.get(name, k))
            assert sum(found[name, leaf][0] for leaf in leaves) == sizes[name]
            costs.append(sum(found[name, leaf][3] for leaf in leaves))
        assert all(b <= a + 1e-9 for a, b in zip(costs, costs[1:]))
        xy = np.array([(r.x, r.y) for r in points.where(f"dataset = '{name}'").collect()])
        assert costs[0] == pytest.approx(((xy - xy.mean(axis=0)) ** 2).sum())


def test_kmeans_fits_rest_at_the_means_of_their_points(points):
    fits = SF.fit_kmeans_for_all(points, (2, 7, 21))
    assert [len(fits["few"][k]) for k in (2, 7, 21)] == [2, 3, 3] and len(fits["equal"][7]) == 1
    xy = np.array([(r.x, r.y) for r in points.where("dataset = 'many'").collect()])
    for k, centres in fits["many"].items():
        nearest = SF.squared_distances(xy, centres).argmin(axis=1)
        if k == 7:  # well apart, so the fit settles before its last iteration
            assert np.allclose(centres, [xy[nearest == c].mean(axis=0) for c in range(k)])
    found = SF.totals(points, SF.nearest_of(fits))
    cost = {k: sum(v[3] for (name, fit, _), v in found.items() if (name, fit) == ("many", k)) for k in (2, 7, 21)}
    assert cost[21] < cost[7] < cost[2]


def test_whole_curves(spark, small_dir, scratch):
    curve = P.bisecting_elbow(spark, small_dir, report_dir=f"{scratch}/b").collect()
    assert len(curve) == len({(r.dataset, r.k) for r in curve}) == 24 * len({r.dataset for r in curve})
    sse = {(r.dataset, r.k): r.sse for r in curve}
    assert all(sse[d, k] <= sse[d, k - 1] + 1e-9 for d, k in sse if k > 2)
    assert P.kmeans_elbow(spark, small_dir, report_dir=f"{scratch}/k").count() == len(curve)


def test_distances_of_many_points_take_little_memory():
    numbers = np.random.default_rng(0)
    xy, centres = numbers.uniform(size=(50_001, 2)), numbers.uniform(size=(300, 2))
    tracemalloc.start()
    (fit, centre, cost), = SF.nearest_of({"a": {7: centres}})("a", xy)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert fit == 7 and peak < 20e6  # all distances at once are 120 MB
    whole = SF.squared_distances(xy[-1500:], centres)
    assert (centre[-1500:] == whole.argmin(axis=1)).all() and (cost[-1500:] == whole.min(axis=1)).all()
