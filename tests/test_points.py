import pytest
from pyspark.sql import Row

from tessera.operators import clustering as CL
from tessera.plans import points as P
from tessera.sources import points as src
from tests.oracle import assert_matches, connect


@pytest.fixture(scope="module")
def con(medium_dir):
    return connect(medium_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (P.read_points, P.READ_POINTS_SQL),
        (P.nearest_center_assignment, P.NEAREST_CENTER_ASSIGNMENT_SQL),
        (P.clustering_cost, P.CLUSTERING_COST_SQL),
        (P.rejected_point_lines, P.REJECTED_POINT_LINES_SQL),
    ],
)
def test_point_queries_match_sql(spark, medium_dir, con, query, sql):
    assert_matches(query(spark, medium_dir), con, sql)


def test_point_line_cases(spark):
    rows = [
        ("points_a.txt", "1    5.15    18\tg14"),
        ("points_a.txt", "2   5.15   18"),          # three spaces: refused
        ("points_a.txt", "3    x    1"),
        ("points_a.txt", ""),
        ("points_b.tsv", "1.5\t2\textra"),
        ("points_b.tsv", "7"),
        ("points_b.tsv", "-3\t+4.25"),
    ]
    df = spark.createDataFrame([Row(line_id=i, file_name=f, line=l) for i, (f, l) in enumerate(rows)])
    got = {r.line_id: (r.x, r.y) for r in src.read_points(df).collect()}
    assert got == {0: (5.15, 18.0), 4: (1.5, 2.0), 6: (-3.0, 4.25)}
    assert src.rejected_point_lines(df).count() == 4


def test_fixed_centre_cost_case(spark):
    pts = spark.createDataFrame(
        [Row(line_id=i, dataset="d", x=float(x), y=float(y)) for i, (x, y) in enumerate([(0, 1), (10, 1), (0, 0), (0, 2), (10, 0), (10, 2)])]
    )
    cost = CL.centre_cost(pts, CL.first_points_as_centres(pts, 2), 2).first()
    assert cost.cost == pytest.approx(4.0)


def test_kmeans_centres_laws(spark, small_dir):
    cent = P.kmeans_centers(spark, small_dir, k=5).collect()
    pts = P.read_points(spark, small_dir)
    counts = {r.dataset: r["count"] for r in pts.groupBy("dataset").count().collect()}
    for d, n in counts.items():
        rows = [r for r in cent if r.dataset == d]
        assert 0 < len(rows) <= 5 and sum(r.size for r in rows) == n
        assert len({(r.x, r.y) for r in rows}) == len(rows)


def test_elbow_costs_match_recomputed_cost(spark, small_dir, scratch):
    curve = P.kmeans_elbow(spark, small_dir, ks=(3,), report_dir=scratch).collect()
    cent = P.kmeans_centers(spark, small_dir, k=3).collect()
    for r in curve:
        assert r.sse == pytest.approx(sum(c.cost for c in cent if c.dataset == r.dataset))


def test_bisecting_laws(spark, small_dir, scratch):
    pts = P.read_points(spark, small_dir)
    counts = {r.dataset: r["count"] for r in pts.groupBy("dataset").count().collect()}
    cent = P.bisecting_centers(spark, small_dir, k=4).collect()
    for d, n in counts.items():
        rows = [r for r in cent if r.dataset == d]
        assert 0 < len(rows) <= 4 and sum(r.size for r in rows) == n
    curve = {r.dataset: r.sse for r in P.bisecting_elbow(spark, small_dir, ks=(4,), report_dir=scratch).collect()}
    for d in counts:
        assert curve[d] == pytest.approx(sum(r.cost for r in cent if r.dataset == d))
