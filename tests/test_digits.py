import pytest
from pyspark.sql import Row

from tessera.plans import digits as D
from tessera.sources import digits as src
from tests.oracle import assert_matches, connect


@pytest.fixture(scope="module")
def con(medium_dir):
    return connect(medium_dir)


@pytest.mark.parametrize(
    "query, sql",
    [(D.read_digits, D.READ_DIGITS_SQL), (D.rejected_digit_lines, D.REJECTED_DIGIT_LINES_SQL)],
)
def test_digit_queries_match_sql(spark, medium_dir, con, query, sql):
    assert_matches(query(spark, medium_dir), con, sql)


def test_digit_line_cases(spark):
    rows = ["5 1:3 4:18", " 7.0 2:1 \r", "# comment", "", "x 1:2", "3 1 2", "3 0:5", "3 4:1 2:1", "3 7:1", "9"]
    df = spark.createDataFrame([Row(line_id=i, file_name="digits_train_000.txt", line=l) for i, l in enumerate(rows)])
    got = {r.line_id: r for r in src.parse_digit_lines(df, n_features=6).collect()}
    assert got[0].status == "ok" and got[0].indices == [0, 3] and got[0].values == [3.0, 18.0] and got[0].size == 6
    assert got[1].status == "ok" and got[1].label == 7.0
    assert got[2].status == "skipped" and got[3].status == "skipped"
    assert [got[i].status for i in (4, 5, 6, 7, 8)] == ["bad_label", "bad_pair", "bad_index", "bad_index", "bad_index"]
    assert got[9].status == "ok" and got[9].indices == []
    dense = src.dense_features(src.read_digits(df, n_features=6)).where("line_id = 0").first().features
    assert dense == [3.0, 0.0, 0.0, 18.0, 0.0, 0.0]


def test_tree_beats_majority_and_ignores_partitioning(spark, medium_dir):
    preds = D.tree_predict(spark, medium_dir).orderBy("line_id").collect()
    labels = [r.label for r in preds]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    acc = sum(r.label == r.prediction for r in preds) / len(preds)
    assert acc > majority
    assert all(0 <= r.prediction <= 9 for r in preds)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        again = D.tree_predict(spark, medium_dir).orderBy("line_id").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r.prediction for r in again] == [r.prediction for r in preds]


def test_index_below_the_smallest_number_is_refused(spark):
    df = spark.createDataFrame([Row(line_id=1, file_name="digits_test_000.txt", line=f"3 {-2**63}:1")])
    assert src.rejected_digit_lines(df).first().reason == "bad_index"


def test_large_training_sets_give_equal_trees_however_stored(spark, scratch):
    rows = spark.range(12_000).selectExpr(
        "id as line_id", "if(id % 6 = 0, 'digits_test_0.txt', 'digits_train_0.txt') as file_name",
        "concat(pmod(hash(id), 10), ' 1:', 1 + pmod(hash(id, 1), 250), ' 2:', 1 + pmod(hash(id), 10) * 20 + pmod(hash(id, 2), 40)) as line",
    )
    found = []
    for files in (1, 9):
        rows.repartition(files).write.parquet(f"{scratch}/{files}/digit_lines.parquet")
        found.append(D.tree_predict(spark, f"{scratch}/{files}", n_features=2).orderBy("line_id").collect())
    assert found[0] == found[1] and len(found[0]) == 2000


@pytest.mark.parametrize("sweep", [{"depths": (3, 5)}, {"bins": (4, 16)}])
def test_tree_sweeps_obey_their_laws(spark, medium_dir, sweep):
    job = D.digit_tree_depth_sweep if "depths" in sweep else D.digit_tree_bins_sweep
    labels = [r.label for r in D.read_digits(spark, medium_dir).where("split = 'test'").collect()]
    rows = job(spark, medium_dir, **sweep).collect()
    assert [sorted(r[0] for r in rows)] == [list(v) for v in sweep.values()]
    for r in rows:
        assert r.error + r.accuracy == pytest.approx(1)
        assert r.accuracy > max(map(labels.count, set(labels))) / len(labels)


def test_dense_features_are_made_without_python(spark):
    rows = [([], []), ([5], [2.0]), ([0, 1, 4], [1.0, 0.0, -3.5])]
    digits = spark.createDataFrame(rows, "indices array<int>, values array<double>").selectExpr("6 as size", "*")
    dense = src.dense_features(digits)
    assert [r.features for r in dense.collect()] == [[0.0] * 6, [0.0] * 5 + [2.0], [1.0, 0.0, 0.0, 0.0, -3.5, 0.0]]
    assert "EvalPython" not in dense._jdf.queryExecution().executedPlan().toString()
