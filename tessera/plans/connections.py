"""Intrusion-classification queries over network connection records (``conn_lines``).

Records are parsed with a fixed 42-field schema, labels mapped to five attack
categories (an unknown label fails a training run and is class 5 in test
data), the three categorical fields dropped, and the 38 numeric fields packed
into a feature vector for ``pyspark.ml`` random forests.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import ATTACK_CATEGORY, CATEGORY_ID
from tessera.operators import features as FT
from tessera.operators import metrics as M
from tessera.operators import models as ML
from tessera.operators.novelty import distances_from_training
from tessera.operators.partitioning import settled
from tessera.operators.ranking import value_at_share
from tessera.operators.signatures import category_signatures
from tessera.session import output_dir, read_lines, read_table, write_and_read
from tessera.sources import connections as src


# Attack categories a model predicts: normal, dos, u2r, r2l, probe.
N_CLASSES = 5
# Training connections that one partition can hold: a row has 38 numbers.
MOST_ROWS = 500_000
# Fields with few values, which attack signatures are made of.
SYMBOLIC_FIELDS = [*src.CATEGORICAL_FIELDS, "land", "logged_in", "is_host_login", "is_guest_login"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "conn_lines").select("line_id", "file_name", "line")


def read_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed connection records of every accepted line, with train/test split."""
    return src.read_connections(_lines(spark, data_dir))


def rejected_connection_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: lines without exactly 42 fields or with a non-numeric numeric field."""
    return src.rejected_connection_lines(_lines(spark, data_dir))


def attack_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: raw label, attack category and fixed class id (0-5)."""
    conns = FT.with_categories(read_connections(spark, data_dir))
    return conns.select("line_id", "split", "raw_label", "category", "class_id")


def attack_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and attack category: the class balance of the data."""
    return attack_categories(spark, data_dir).groupBy("split", "category", "class_id").agg(
        F.count(F.lit(1)).alias("n")
    ).select("split", "category", "class_id", "n")


def attack_signatures(spark: SparkSession, data_dir: str, min_support: float = 0.05, min_confidence: float = 0.95) -> DataFrame:
    """The shortest combinations of symbolic field values that nearly always mean one category of training traffic."""
    conns = FT.with_categories(read_connections(spark, data_dir).where(F.col("split") == "train"))
    found = category_signatures(conns.select("category", *SYMBOLIC_FIELDS), SYMBOLIC_FIELDS, min_support, min_confidence)
    return found.select("category", *(f"signature.{f}" for f in SYMBOLIC_FIELDS), "n", "n_matching", "support", "confidence")


def _dictionary(conns: DataFrame) -> DataFrame:
    return FT.category_dictionary(conns.where(F.col("split") == "train"), src.CATEGORICAL_FIELDS)


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for protocol, service and flag values learned from the training rows."""
    return _dictionary(read_connections(spark, data_dir))


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per connection: dictionary codes of protocol, service and flag (null if unseen in training)."""
    conns = read_connections(spark, data_dir).select("line_id", "split", *src.CATEGORICAL_FIELDS)
    conns = conns.persist(StorageLevel.MEMORY_AND_DISK)
    dictionary = _dictionary(conns).persist(StorageLevel.MEMORY_AND_DISK)
    coded = FT.encode_categories(conns.select("line_id", *src.CATEGORICAL_FIELDS), dictionary, src.CATEGORICAL_FIELDS)
    return coded.select(
        "line_id",
        F.col("protocol_type_code").alias("protocol_code"),
        F.col("service_code").alias("service_code"),
        F.col("flag_code").alias("flag_code"),
    )


def features_of(conns: DataFrame) -> DataFrame:
    labelled = FT.with_categories(conns).withColumn("label", F.col("class_id").cast("double"))
    return FT.numeric_features(labelled, src.NUMERIC_FIELDS).select("line_id", "split", "label", "features")


def connection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, split, label, features``: class id and the 38 numeric fields."""
    return features_of(read_connections(spark, data_dir))


def _train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = ML.as_vectors(connection_features(spark, data_dir))
    train = ML.with_classes(settled(feats.where(F.col("split") == "train"), "line_id", MOST_ROWS), N_CLASSES).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    test = ML.spread(feats.where(F.col("split") == "test")).persist(StorageLevel.MEMORY_AND_DISK)
    return train, test


def novel_attack_alarm(
    spark: SparkSession, data_dir: str, k: int = 25, share: str = "0.99", report_dir: str | None = None
) -> DataFrame:
    """Per test connection: its distance from the training traffic, and whether that raises an alarm.

    An alarm is a distance above that of ``share`` of the training connections.
    """
    feats = connection_features(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    base = report_dir or output_dir(spark, "novel_attack_alarm")
    if feats.where("split = 'train'").isEmpty():
        raise ValueError("there are no training connections to compare with")
    measured = distances_from_training(feats, len(src.NUMERIC_FIELDS), k)
    measured = write_and_read(measured.select("line_id", "split", "label", "distance"), f"{base}/distances")
    feats.unpersist()
    threshold = value_at_share(measured.where("split = 'train'"), "distance", share)
    return measured.where("split = 'test'").select(
        "line_id", "label", "distance", (F.col("distance") > threshold).alias("flagged")
    )


def forest_predict(spark: SparkSession, data_dir: str, n_trees: int = 10, max_depth: int = 10) -> DataFrame:
    """Fit a forest on training connections and predict every test connection."""
    train, test = _train_test(spark, data_dir)
    model = ML.forest(n_trees, max_depth).fit(train)
    return ML.predictions(model, test)


def intrusion_forest_sweep(
    spark: SparkSession,
    data_dir: str,
    tree_counts: tuple[int, ...] = (10, 20, 30, 40, 50),
    max_depth: int = 10,
    report_dir: str | None = None,
) -> DataFrame:
    """Test error and accuracy of forests of each size; written as a table."""
    train, test = _train_test(spark, data_dir)

    def run(n: int):
        err, acc = ML.score(ML.predictions(ML.forest(n, max_depth).fit(train), test))
        return (n, err, acc)

    rows = ML.run_parallel(tree_counts, run)
    sweep = spark.createDataFrame(rows, "n_trees int, error double, accuracy double")
    result = write_and_read(sweep.coalesce(1), report_dir or output_dir(spark, "intrusion_forest_sweep"))
    train.unpersist()
    test.unpersist()
    return result


def intrusion_forest_report(
    spark: SparkSession, data_dir: str, n_trees: int = 40, max_depth: int = 20, report_dir: str | None = None
) -> DataFrame:
    """Final forest: per-class counts and metrics on test data, plus a summary table."""
    train, test = _train_test(spark, data_dir)
    # Deep trees: each row's node is kept from level to level, instead of found again from the root.
    forest = ML.forest(n_trees, max_depth).setCacheNodeIds(True).setCheckpointInterval(-1)
    preds = ML.predictions(forest.fit(train), test).persist(StorageLevel.MEMORY_AND_DISK)
    table = M.class_table(preds).select(
        F.col("label").cast("int").alias("class_id"), "support", "predicted", "tp", "precision", "recall", "fpr", "f1"
    )
    base = report_dir or output_dir(spark, "intrusion_forest_report")
    acc = M.accuracy(preds).first()["accuracy"]
    weighted = M.weighted_metrics(preds).select(
        F.lit(acc).alias("accuracy"), "precision", "recall", "f1", "fpr"
    )
    write_and_read(weighted.coalesce(1), f"{base}/summary")
    result = write_and_read(table.coalesce(1), f"{base}/per_class")
    preds.unpersist()
    return result


# ---------------------------------------------------------------------------
# Plain-SQL statements over a view ``conn_lines``.

def _conn_parse_sql() -> str:
    cols = []
    for i, name in enumerate(src.CONNECTION_FIELDS):
        f = f"f[{i + 1}]"
        if i in src.TEXT_POSITIONS:
            cols.append(f"{f} AS {name}")
        else:
            cols.append(rf"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST({f} AS DOUBLE) END AS {name}")
    null_any = " OR ".join(f"{n} IS NULL" for n in src.NUMERIC_FIELDS)
    labels = ", ".join(f"('{k}', '{v}')" for k, v in ATTACK_CATEGORY.items())
    ids = ", ".join(f"('{k}', {v})" for k, v in CATEGORY_ID.items())
    return f"""
WITH split AS (
    SELECT line_id, file_name, line, string_split(coalesce(line, ''), ',') AS f FROM conn_lines
), parsed AS (
    SELECT line_id,
           CASE WHEN starts_with(file_name, 'conn_train') THEN 'train'
                WHEN starts_with(file_name, 'conn_test') THEN 'test' END AS split,
           line, len(f) AS nf, {", ".join(cols)}
    FROM split
), conns_all AS (
    SELECT *, CASE WHEN nf <> 42 THEN 'field_count' WHEN {null_any} THEN 'bad_number' ELSE 'ok' END AS status
    FROM parsed
), conns AS (
    SELECT line_id, split, {", ".join(src.CONNECTION_FIELDS)} FROM conns_all WHERE status = 'ok'
), label_map(raw, category) AS (VALUES {labels}
), category_ids(category, class_id) AS (VALUES {ids}
), categorized AS (
    SELECT c.*, CASE WHEN m.category IS NOT NULL THEN m.category
                     WHEN c.split = 'train' THEN error('unknown training label: ' || c.raw_label)
                     ELSE 'attack' END AS category
    FROM conns c LEFT JOIN label_map m ON m.raw = c.raw_label
), labelled AS (
    SELECT c.*, i.class_id::INTEGER AS class_id FROM categorized c JOIN category_ids i USING (category)
), dictionary AS (
    SELECT feature, value, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INTEGER AS code
    FROM (SELECT DISTINCT feature, value FROM (
        SELECT 'protocol_type' AS feature, protocol_type AS value FROM conns WHERE split = 'train'
        UNION ALL SELECT 'service', service FROM conns WHERE split = 'train'
        UNION ALL SELECT 'flag', flag FROM conns WHERE split = 'train') WHERE value IS NOT NULL)
)
"""


CONNECTIONS_CTE = _conn_parse_sql()
READ_CONNECTIONS_SQL = CONNECTIONS_CTE + "SELECT * FROM conns"
REJECTED_CONNECTION_LINES_SQL = CONNECTIONS_CTE + (
    "SELECT line_id, line, status AS reason FROM conns_all WHERE status <> 'ok'"
)
ATTACK_CATEGORIES_SQL = CONNECTIONS_CTE + "SELECT line_id, split, raw_label, category, class_id FROM labelled"
ATTACK_CATEGORY_COUNTS_SQL = CONNECTIONS_CTE + (
    "SELECT split, category, class_id, count(*)::BIGINT AS n FROM labelled GROUP BY split, category, class_id"
)
CATEGORY_DICTIONARY_SQL = CONNECTIONS_CTE + "SELECT feature, value, code FROM dictionary"
ENCODE_CATEGORIES_SQL = CONNECTIONS_CTE + """
SELECT c.line_id, p.code AS protocol_code, s.code AS service_code, f.code AS flag_code
FROM conns c
LEFT JOIN (SELECT value, code FROM dictionary WHERE feature = 'protocol_type') p ON p.value = c.protocol_type
LEFT JOIN (SELECT value, code FROM dictionary WHERE feature = 'service') s ON s.value = c.service
LEFT JOIN (SELECT value, code FROM dictionary WHERE feature = 'flag') f ON f.value = c.flag
"""
CONNECTION_FEATURES_SQL = CONNECTIONS_CTE + (
    f"SELECT line_id, split, class_id::DOUBLE AS label, [{', '.join(src.NUMERIC_FIELDS)}]::DOUBLE[] AS features "
    "FROM labelled"
)
