"""Clustering queries over the 2-D point files (``point_lines``).

Each file is a dataset.  The elbow jobs fit k-means (or bisecting k-means) for
every ``k`` on every dataset from one persisted copy of the points, and all fits
share each pass over it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import clustering as CL
from tessera.operators import shared_fits as SF
from tessera.session import output_dir, read_lines, write_and_read
from tessera.sources import points as src

ELBOW_KS = tuple(range(2, 26))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "point_lines").select("line_id", "file_name", "line")


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of all three files: ``line_id, dataset, x, y``."""
    return src.read_points(_lines(spark, data_dir))


def rejected_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of point lines that are not a point in their file's layout."""
    return src.rejected_point_lines(_lines(spark, data_dir))


def clustering_cost(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per dataset: cost against its ``k`` first points (smallest line ids) as centres."""
    pts = read_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return CL.centre_cost(pts, CL.first_points_as_centres(pts, k), k)


def nearest_center_assignment(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per point: the nearest of its dataset's ``k`` first points and the squared distance."""
    pts = read_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return CL.nearest_centres(pts, CL.first_points_as_centres(pts, k))


# Points per partition of the training copy; a small data set is one task per iteration.
POINTS_PER_PARTITION = 200_000


@contextmanager
def _training_points(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Points of all datasets, kept in memory while they are fitted."""
    read = read_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    pts = read.repartition(read.count() // POINTS_PER_PARTITION + 1).persist(StorageLevel.MEMORY_AND_DISK)
    pts.count()
    read.unpersist()
    try:
        yield pts
    finally:
        pts.unpersist()


def _curve(spark: SparkSession, rows: list[tuple[str, int, float]], name: str, report_dir: str | None) -> DataFrame:
    curve = spark.createDataFrame(rows, "dataset string, k int, sse double").coalesce(1)
    return write_and_read(curve, report_dir or output_dir(spark, name))


def kmeans_elbow(
    spark: SparkSession, data_dir: str, ks: tuple[int, ...] = ELBOW_KS, report_dir: str | None = None
) -> DataFrame:
    """Sum of squared distances to the nearest fitted centre for each dataset and ``k``."""
    with _training_points(spark, data_dir) as pts:
        fits = SF.fit_kmeans_for_all(pts, ks)
        costs = dict.fromkeys(((name, k) for name in fits for k in ks), 0.0)
        for (name, k, _), sums in SF.totals(pts, SF.nearest_of(fits)).items():
            costs[name, k] += float(sums[3])
    return _curve(spark, [(*key, sse) for key, sse in costs.items()], "kmeans_elbow", report_dir)


CENTRES_SCHEMA = "dataset string, cluster int, x double, y double, size bigint, cost double"


def kmeans_centers(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Centres of a ``k``-means fit per dataset with the size and cost of each cluster."""
    with _training_points(spark, data_dir) as pts:
        fits = SF.fit_kmeans_for_all(pts, (k,))
        found = SF.totals(pts, SF.nearest_of(fits))
    rows = []
    for name, of_k in fits.items():
        for cluster, (x, y) in enumerate(of_k[k].tolist()):
            n, _, _, cost = found.get((name, k, cluster), (0, 0, 0, 0.0))
            rows.append((name, cluster, x, y, int(n), float(cost)))
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


def bisecting_elbow(
    spark: SparkSession, data_dir: str, ks: tuple[int, ...] = ELBOW_KS, report_dir: str | None = None
) -> DataFrame:
    """Squared error of divisive clusterings, points assigned by descending the split tree.

    The tree of the largest ``k`` holds all others, so each dataset is fitted once.
    """
    with _training_points(spark, data_dir) as pts:
        trees = SF.fit_split_trees(pts, max(ks))
        found = SF.node_totals(pts, trees)
    rows = [
        (name, k, float(sum(found[name, leaf][3] for leaf in tree.leaves(k) if (name, leaf) in found)))
        for name, tree in trees.items()
        for k in ks
    ]
    return _curve(spark, rows, "bisecting_elbow", report_dir)


def bisecting_centers(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """Leaf centres of a divisive clustering per dataset with size and cost by tree descent."""
    with _training_points(spark, data_dir) as pts:
        trees = SF.fit_split_trees(pts, k)
        found = SF.node_totals(pts, trees)
    rows = []
    for name, tree in trees.items():
        for cluster, leaf in enumerate(tree.leaves(k)):
            n, _, _, cost = found.get((name, leaf), (0, 0, 0, 0.0))
            rows.append((name, cluster, *tree.centres[leaf].tolist(), int(n), float(cost)))
    return spark.createDataFrame(rows, CENTRES_SCHEMA)


# Plain-SQL statements over a view ``point_lines``.
POINTS_CTE = r"""
WITH staged AS (
    SELECT line_id, file_name AS dataset, coalesce(line, '') AS l, ends_with(file_name, '.tsv') AS tsv
    FROM point_lines
), pieces AS (
    SELECT line_id, dataset, tsv, string_split(l, chr(9)) AS tf, string_split(split_part(l, chr(9), 1), '    ') AS pf
    FROM staged
), xy AS (
    SELECT line_id, dataset,
           CASE WHEN tsv THEN len(tf) >= 2 ELSE len(pf) >= 3 END AS enough,
           CASE WHEN tsv THEN tf[1] ELSE pf[2] END AS xs,
           CASE WHEN tsv THEN tf[2] ELSE pf[3] END AS ys
    FROM pieces
), points AS (
    SELECT line_id, dataset, CAST(xs AS DOUBLE) AS x, CAST(ys AS DOUBLE) AS y FROM xy
    WHERE enough AND regexp_full_match(xs, '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(ys, '[+-]?[0-9]+(\.[0-9]+)?')
), centres AS (
    SELECT dataset, line_id AS cid, x AS cx, y AS cy
    FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY line_id) AS r FROM points) WHERE r <= 10
), nearest AS (
    SELECT p.line_id, p.dataset, c.cid AS center_line_id, (p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy) AS sq_dist
    FROM points p JOIN centres c USING (dataset)
    QUALIFY row_number() OVER (PARTITION BY p.line_id ORDER BY sq_dist, c.cid) = 1
)
"""
READ_POINTS_SQL = POINTS_CTE + "SELECT line_id, dataset, x, y FROM points"
NEAREST_CENTER_ASSIGNMENT_SQL = POINTS_CTE + "SELECT line_id, dataset, center_line_id, sq_dist FROM nearest"
CLUSTERING_COST_SQL = POINTS_CTE + "SELECT dataset, 10 AS k, sum(sq_dist) AS cost FROM nearest GROUP BY dataset"
REJECTED_POINT_LINES_SQL = POINTS_CTE + """
SELECT p.line_id, p.file_name AS dataset, p.line, 'not_a_point' AS reason
FROM point_lines p WHERE p.line_id NOT IN (SELECT line_id FROM points)
"""
