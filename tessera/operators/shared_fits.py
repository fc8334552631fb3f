"""K-means fits of many datasets and cluster counts that share every pass over the points.

A pass sends each task the current centres of all fits, a few hundred rows, and
adds up the points of each centre inside the task.  The number of Spark jobs
grows with the iterations, not with the number of fits.  ``points`` has the
columns ``line_id, dataset, x, y`` throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
MAX_ITER = 20
#: Rounds of parallel seeding, and points that each adds to a dataset's candidates.
SEED_ROUNDS, SEED_POINTS = 3, 100

#: Points whose distances to all centres are held at once.
POINTS_AT_ONCE = 1_000

#: Assigns points (n rows of x, y) to centres: ``(fit, centre of each point, squared distance of each point)``.
Assignment = Callable[[str, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def squared_distances(xy: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (xy[:, None, 0] - centres[None, :, 0]) ** 2 + (xy[:, None, 1] - centres[None, :, 1]) ** 2


def nearest(xy: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each point, ties to the lower, and the squared distance to it."""
    number, distance = np.zeros(len(xy), np.int64), np.zeros(len(xy))
    for start in range(0, len(xy), POINTS_AT_ONCE):
        some = slice(start, start + POINTS_AT_ONCE)
        distances = squared_distances(xy[some], centres)
        number[some], distance[some] = distances.argmin(axis=1), distances.min(axis=1)
    return number, distance


def totals(points: DataFrame, assign: Assignment) -> dict[tuple[str, int, int], np.ndarray]:
    """``count, sum of x, sum of y, cost`` of the points at each ``(dataset, fit, centre)``, in one pass."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int, int], np.ndarray] = {}
        for batch in batches:
            names = batch.column("dataset").dictionary_encode()
            codes = names.indices.to_numpy()
            xy = np.column_stack([batch.column("x").to_numpy(), batch.column("y").to_numpy()])
            for code, dataset in enumerate(names.dictionary.to_pylist()):
                own = xy[codes == code]
                for fit, centre, cost in assign(dataset, own):
                    weights = (None, own[:, 0], own[:, 1], cost)
                    added = np.column_stack([np.bincount(centre, w) for w in weights])
                    for c in np.flatnonzero(added[:, 0]).tolist():
                        sums[dataset, fit, c] = sums.get((dataset, fit, c), 0) + added[c]
        rows = [(*key, *numbers.tolist()) for key, numbers in sums.items()]
        columns = list(zip(*rows)) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))

    kinds = [("dataset", pa.string()), ("fit", pa.int32()), ("centre", pa.int32())]
    fields = [pa.field(*k) for k in kinds] + [pa.field(c, pa.float64()) for c in ("n", "x", "y", "cost")]
    schema = "dataset string, fit int, centre int, n double, x double, y double, cost double"
    merged = (
        points.select("dataset", "x", "y").mapInArrow(add, schema)
        .groupBy("dataset", "fit", "centre").agg(*(F.sum(c).alias(c) for c in ("n", "x", "y", "cost")))
    )
    return {(r.dataset, r.fit, r.centre): np.array(r[3:]) for r in merged.collect()}  # a row for each centre


def nearest_of(fits: dict[str, dict[int, np.ndarray]]) -> Assignment:
    """Assign points to the nearest centre of each fit of their dataset, ties to the lower number."""

    def assign(dataset: str, xy: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for fit, centres in fits.get(dataset, {}).items():
            yield fit, *nearest(xy, centres)

    return assign


def _seed_candidates(points: DataFrame, n_points: int) -> dict[str, np.ndarray]:
    """Parallel k-means seeding: points far from the candidates so far are likelier to be added.

    Every point draws a number from its id; the smallest ones in proportion to the squared
    distance join.  This samples by distance without a pass for the total cost.
    """
    drawn = F.xxhash64(F.lit(SEED), "line_id")
    first = points.groupBy("dataset").agg(F.min_by(F.struct("x", "y"), F.struct(drawn, "line_id")).alias("p"))
    found = {r.dataset: np.array([r.p]) for r in first.collect()}
    for turn in range(1, SEED_ROUNDS + 1):

        @F.pandas_udf("double")
        def distance(dataset: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
            out = np.zeros(len(x))
            for name in dataset.unique():
                own = (dataset == name).to_numpy()
                out[own] = nearest(np.column_stack([x[own], y[own]]), found[name])[1]
            return pd.Series(out)

        chance = (F.pmod(F.xxhash64(F.lit(SEED + turn), "line_id"), F.lit(2**40)) + 1) / (2.0**40 + 1)
        keyed = points.select("dataset", "x", "y", "line_id", distance("dataset", "x", "y").alias("d")).where("d > 0")
        order = Window.partitionBy("dataset").orderBy(-F.log(chance) / F.col("d"), "line_id")
        added = keyed.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_points)
        for r in added.select("dataset", "x", "y").collect():
            found[r.dataset] = np.append(found[r.dataset], [[r.x, r.y]], axis=0)
    return {name: np.unique(centres, axis=0) for name, centres in found.items()}


def _local_seeds(candidates: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """``k`` starting centres from weighted candidates by k-means++, or all candidates if there are fewer."""
    numbers = np.random.default_rng([SEED, k])
    chosen = [int(numbers.choice(len(candidates), p=weights / weights.sum()))]
    while len(chosen) < k:
        apart = squared_distances(candidates, candidates[chosen]).min(axis=1) * weights
        if not apart.any():
            break
        chosen.append(int(numbers.choice(len(candidates), p=apart / apart.sum())))
    return candidates[chosen]


def fit_kmeans_for_all(points: DataFrame, ks: tuple[int, ...]) -> dict[str, dict[int, np.ndarray]]:
    """Centres of a k-means fit of every dataset for every ``k``, as ``{dataset: {k: centres}}``.

    All fits start from one set of candidates for each dataset and take at most 20
    iterations; a fit whose centres rest drops out.  A centre that loses all its
    points stays where it is.
    """
    candidates = _seed_candidates(points, max(SEED_POINTS, 2 * max(ks)))
    weights = {name: np.zeros(len(c)) for name, c in candidates.items()}
    for (name, _, centre), sums in totals(points, nearest_of({n: {0: c} for n, c in candidates.items()})).items():
        weights[name][centre] = sums[0]
    fits = {name: {k: _local_seeds(c, weights[name], k) for k in ks} for name, c in candidates.items()}
    moving = {name: dict(of_k) for name, of_k in fits.items()}
    for _ in range(MAX_ITER):
        if not any(moving.values()):
            break
        before = {(name, k): centres.copy() for name, of_k in moving.items() for k, centres in of_k.items()}
        for (name, k, centre), (n, x, y, _) in totals(points, nearest_of(moving)).items():
            fits[name][k][centre] = x / n, y / n
        for (name, k), centres in before.items():
            if np.allclose(centres, fits[name][k], rtol=0, atol=1e-9):
                del moving[name][k]
    return fits


@dataclass
class SplitTree:
    """Centres of a divisive clustering; node 0 is the root, and children come in pairs."""

    centres: list[np.ndarray]
    sizes: list[float]
    children: dict[int, int] = field(default_factory=dict)  # node: its first child

    def paths(self, xy: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each node with the rows of ``xy`` that reach it by taking the nearer child at each split."""
        reached = {0: np.arange(len(xy))}
        while reached:
            node, rows = reached.popitem()
            yield node, rows
            if node in self.children:
                child = self.children[node]
                nearer = squared_distances(xy[rows], np.array(self.centres[child : child + 2])).argmin(axis=1)
                reached |= {child: rows[nearer == 0], child + 1: rows[nearer == 1]}

    def leaves(self, k: int) -> list[int]:
        """The leaves once there are ``k`` clusters, or fewer if no more could be split."""
        leaves = [0]
        while split := self.largest((node for node in leaves if node in self.children), k - len(leaves)):
            leaves = [node for node in leaves if node not in split]
            leaves += (self.children[node] + side for node in split for side in (0, 1))
        return sorted(leaves)

    def largest(self, nodes: Iterable[int], n: int) -> list[int]:
        return sorted(nodes, key=lambda node: (-self.sizes[node], node))[:n]


def node_totals(points: DataFrame, trees: dict[str, SplitTree]) -> dict[tuple[str, int], np.ndarray]:
    """``count, sum of x, sum of y, cost`` of the points that reach each node of each tree."""

    def assign(dataset: str, xy: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        tree = trees[dataset]
        for node, rows in tree.paths(xy):
            cost = np.zeros(len(xy))
            cost[rows] = squared_distances(xy[rows], tree.centres[node][None])[:, 0]
            here = np.zeros(len(xy), np.int64)
            here[rows] = 1
            yield node, here, cost

    return {(name, node): sums for (name, node, here), sums in totals(points, assign).items() if here}


def fit_split_trees(points: DataFrame, k: int) -> dict[str, SplitTree]:
    """One split tree for each dataset, which holds the divisive clustering for every count up to ``k``.

    Starting from one cluster, all clusters, or the largest where fewer are wanted, are split
    in two by 2-means of at most 20 iterations, in all datasets at once.  A cluster of
    equal points is not split.
    """

    def middle(_: str, xy: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        yield 0, np.zeros(len(xy), np.int64), np.zeros(len(xy))

    trees = {
        name: SplitTree([np.array([x / n, y / n])], [n]) for (name, _, _), (n, x, y, _) in totals(points, middle).items()
    }
    open_leaves = {name: {0} for name in trees}
    numbers = np.random.default_rng(SEED)
    while True:
        fresh: dict[str, list[int]] = {}
        for name, tree in trees.items():
            for node in tree.largest(open_leaves[name], k - len(tree.children) - 1):
                angle = numbers.uniform(0, 2 * np.pi)
                step = 1e-4 * max(1.0, float(np.abs(tree.centres[node]).max())) * np.array([np.cos(angle), np.sin(angle)])
                tree.children[node] = len(tree.centres)
                tree.centres += [tree.centres[node] - step, tree.centres[node] + step]
                tree.sizes += [0.0, 0.0]
                open_leaves[name].remove(node)
                fresh.setdefault(name, []).append(node)
        if not fresh:
            return trees
        _settle_children(points, trees, fresh)
        for name, nodes in fresh.items():
            tree = trees[name]
            for node in nodes:
                child = tree.children[node]
                if all(tree.sizes[child : child + 2]):
                    open_leaves[name] |= {child, child + 1}
                else:
                    del tree.children[node]


def _settle_children(points: DataFrame, trees: dict[str, SplitTree], fresh: dict[str, list[int]]) -> None:
    """Move the children of the ``fresh`` nodes to the means of their points until they rest."""

    def assign(dataset: str, xy: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        centre = np.zeros(len(xy), np.int64)
        for node, rows in trees[dataset].paths(xy):
            centre[rows] = np.maximum(centre[rows], node)  # a child's number is above its parent's
        yield 0, centre, np.zeros(len(xy))

    for _ in range(MAX_ITER):
        found, moved = totals(points, assign), 0.0
        for name, nodes in fresh.items():
            tree = trees[name]
            for child in (tree.children[node] + side for node in nodes for side in (0, 1)):
                n, x, y, _ = found.get((name, 0, child), np.zeros(4))
                tree.sizes[child] = float(n)
                if n:
                    moved = max(moved, float(np.abs(tree.centres[child] - [x / n, y / n]).max()))
                    tree.centres[child] = np.array([x / n, y / n])
        if moved < 1e-9:
            break
