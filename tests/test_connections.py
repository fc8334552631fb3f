import pytest
from pyspark.sql import Row

from tessera.operators import metrics as M
from tessera.operators import scores as S
from tessera.plans import connections as C
from tests.oracle import assert_matches, connect


@pytest.fixture(scope="module")
def con(medium_dir):
    return connect(medium_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (C.read_connections, C.READ_CONNECTIONS_SQL),
        (C.rejected_connection_lines, C.REJECTED_CONNECTION_LINES_SQL),
        (C.attack_categories, C.ATTACK_CATEGORIES_SQL),
        (C.attack_category_counts, C.ATTACK_CATEGORY_COUNTS_SQL),
        (C.category_dictionary, C.CATEGORY_DICTIONARY_SQL),
        (C.encode_categories, C.ENCODE_CATEGORIES_SQL),
        (C.connection_features, C.CONNECTION_FEATURES_SQL),
    ],
)
def test_connection_queries_match_sql(spark, medium_dir, con, query, sql):
    assert_matches(query(spark, medium_dir), con, sql)


PAIRS = [(0, 0)] * 3 + [(0, 1), (1, 1), (1, 1), (2, 0), (2, 2), (5, 0), (5, 1)]


@pytest.fixture()
def preds(spark):
    return spark.createDataFrame([Row(label=float(a), prediction=float(b)) for a, b in PAIRS])


def test_metrics_small_case(preds):
    assert M.accuracy(preds).first().accuracy == pytest.approx(0.6)
    assert M.error_rate(preds).first().error == pytest.approx(0.4)
    t = {r.label: r for r in M.class_table(preds).collect()}
    assert sorted(t) == [0.0, 1.0, 2.0, 5.0]
    want = {0: (0.6, 0.75, 1 / 3, 2 / 3), 1: (0.5, 1.0, 0.25, 2 / 3), 2: (1.0, 0.5, 0.0, 2 / 3), 5: (0.0, 0.0, 0.0, 0.0)}
    for c, (p, r, f, f1) in want.items():
        row = t[float(c)]
        assert (row.precision, row.recall, row.fpr, row.f1) == pytest.approx((p, r, f, f1))
    w = M.weighted_metrics(preds).first()
    assert (w.precision, w.recall, w.f1, w.fpr) == pytest.approx((0.54, 0.6, 0.5333333, 0.1833333), abs=1e-6)


def test_metrics_empty(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    assert M.accuracy(empty).first().accuracy == 0.0
    assert M.error_rate(empty).first().error == 0.0


def test_scores_cases(spark):
    rows = [
        Row(scores=[0.0, 5.0, 5.0] + [0.0] * 7, label=1),        # tie -> lowest index
        Row(scores=[1000.0] + [0.0] * 9, label=0),               # no overflow
        Row(scores=[float("nan")] + [0.0] * 9, label=0),         # NaN -> left out
        Row(scores=[0.0] * 5, label=0),                          # too short -> left out
        Row(scores=None, label=0),
        Row(scores=[0.0] * 10, label=12),                        # label out of range
    ]
    df = spark.createDataFrame(rows, "scores array<double>, label int")
    acc = S.argmax_accuracy(df).first()
    assert (acc.n, acc.accuracy) == (2, 1.0)
    loss = S.softmax_loss(df).first()
    import math
    first = math.log(8 + 2 * math.exp(5)) - 5
    assert loss.n == 2 and loss.loss == pytest.approx((first + 0.0) / 2, rel=1e-9)


def test_forest_beats_majority(spark, medium_dir):
    preds = C.forest_predict(spark, medium_dir).collect()
    labels = [r.label for r in preds]
    majority = max(labels.count(x) for x in set(labels)) / len(labels)
    acc = sum(r.label == r.prediction for r in preds) / len(preds)
    assert acc > majority
    assert all(r.prediction in (0, 1, 2, 3, 4) for r in preds)
    assert all(r.prediction != r.label for r in preds if r.label == 5.0)


def test_unknown_training_label_fails(spark):
    from tessera.operators.features import with_categories
    df = spark.createDataFrame([Row(split="train", raw_label="mystery.")])
    with pytest.raises(Exception, match="unknown training label"):
        with_categories(df).collect()
    ok = with_categories(spark.createDataFrame([Row(split="test", raw_label="smurf")])).first()
    assert (ok.category, ok.class_id) == ("attack", 5)


def test_forest_has_five_classes_even_if_training_lacks_one(spark):
    from tessera.operators import models as ML
    rows = [Row(label=float(i % 3), features=[float(i % 3), float(i)]) for i in range(60)]
    train = ML.with_classes(ML.as_vectors(spark.createDataFrame(rows)), 5)
    model = ML.forest(3, 3).fit(train)
    assert model.numClasses == 5


def test_forest_reports_obey_their_laws(spark, small_dir):
    labels = [r.label for r in C.connection_features(spark, small_dir).where("split = 'test'").collect()]
    commonest = max(map(labels.count, set(labels))) / len(labels)
    for r in C.intrusion_forest_sweep(spark, small_dir, tree_counts=(3, 6), max_depth=6).collect():
        assert r.error + r.accuracy == pytest.approx(1) and r.accuracy > commonest
    table = C.intrusion_forest_report(spark, small_dir, n_trees=4, max_depth=6).collect()
    assert sum(r.support for r in table) == sum(r.predicted for r in table) == len(labels)


def test_deep_forest_keeps_the_nodes_of_rows_between_levels(spark, small_dir, monkeypatch):
    models, predictions = [], C.ML.predictions
    monkeypatch.setattr(C.ML, "predictions", lambda model, test: models.append(model) or predictions(model, test))
    table = C.intrusion_forest_report(spark, small_dir, n_trees=2, max_depth=4).collect()
    assert table and models[0].getOrDefault("cacheNodeIds")
