"""Digit-image decision-tree queries over ``digit_lines``.

Lines are parsed once to sparse arrays with one feature width for train and
test, expanded to vectors, persisted, and shared by every tree of a sweep.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import models as ML
from tessera.operators.partitioning import settled
from tessera.session import output_dir, read_lines, read_table, write_and_read
from tessera.sources import digits as src

DEPTHS = (3, 4, 5, 6, 7, 8)
# Digit classes 0-9.
N_CLASSES = 10
BINS = (4, 8, 16, 32)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "digit_lines").select("line_id", "file_name", "line")


def read_digits(spark: SparkSession, data_dir: str, n_features: int = src.N_FEATURES) -> DataFrame:
    """Sparse digit vectors of every accepted line, one width for train and test."""
    return src.read_digits(_lines(spark, data_dir), n_features)


def rejected_digit_lines(spark: SparkSession, data_dir: str, n_features: int = src.N_FEATURES) -> DataFrame:
    """Quarantine of digit lines: ``bad_label``, ``bad_pair`` or ``bad_index``."""
    return src.rejected_digit_lines(_lines(spark, data_dir), n_features)


def _train_test(spark: SparkSession, data_dir: str, n_features: int) -> tuple[DataFrame, DataFrame]:
    vecs = ML.as_vectors(src.dense_features(read_digits(spark, data_dir, n_features)))
    vecs = vecs.select("line_id", "split", "label", "features")
    train = ML.with_classes(settled(vecs.where(F.col("split") == "train"), "line_id"), N_CLASSES).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    test = ML.spread(vecs.where(F.col("split") == "test")).persist(StorageLevel.MEMORY_AND_DISK)
    return train, test


def tree_predict(
    spark: SparkSession, data_dir: str, max_depth: int = 8, max_bins: int = 32, n_features: int = src.N_FEATURES
) -> DataFrame:
    """Fit one entropy tree on the training digits and predict every test digit."""
    train, test = _train_test(spark, data_dir, n_features)
    return ML.predictions(ML.tree(max_depth, max_bins).fit(train), test)


def _sweep(spark, data_dir, settings, n_features, column, report_dir, job):
    train, test = _train_test(spark, data_dir, n_features)

    def run(s):
        depth, bins = s
        err, acc = ML.score(ML.predictions(ML.tree(depth, bins).fit(train), test))
        return (depth if column == "max_depth" else bins, err, acc)

    rows = ML.run_parallel(settings, run)
    sweep = spark.createDataFrame(rows, f"{column} int, error double, accuracy double")
    result = write_and_read(sweep.coalesce(1), report_dir or output_dir(spark, job))
    train.unpersist()
    test.unpersist()
    return result


def digit_tree_depth_sweep(
    spark: SparkSession, data_dir: str, depths: tuple[int, ...] = DEPTHS, n_features: int = src.N_FEATURES,
    report_dir: str | None = None,
) -> DataFrame:
    """Test error and accuracy of 32-bin trees of each depth."""
    return _sweep(spark, data_dir, [(d, 32) for d in depths], n_features, "max_depth", report_dir,
                  "digit_tree_depth_sweep")


def digit_tree_bins_sweep(
    spark: SparkSession, data_dir: str, bins: tuple[int, ...] = BINS, n_features: int = src.N_FEATURES,
    report_dir: str | None = None,
) -> DataFrame:
    """Test error and accuracy of depth-8 trees with each bin count."""
    return _sweep(spark, data_dir, [(8, b) for b in bins], n_features, "max_bins", report_dir,
                  "digit_tree_bins_sweep")


# Plain-SQL statements over a view ``digit_lines``.
DIGITS_CTE = r"""
WITH staged AS (
    SELECT line_id, file_name, line, regexp_replace(coalesce(line, ''), '^\s+|\s+$', '', 'g') AS t FROM digit_lines
), items AS (
    SELECT *, string_split_regex(t, '\s+') AS it FROM staged
), parsed AS (
    SELECT line_id, line, t, it[1] AS lab, it[2:] AS pairs,
           CASE WHEN starts_with(file_name, 'digits_train') THEN 'train'
                WHEN starts_with(file_name, 'digits_test') THEN 'test' END AS split
    FROM items
), typed AS (
    SELECT *, [TRY_CAST(split_part(p, ':', 1) AS BIGINT) FOR p IN pairs] AS idx,
              [TRY_CAST(split_part(p, ':', 2) AS DOUBLE) FOR p IN pairs] AS vals
    FROM parsed
), digits_all AS (
    SELECT *, CASE
        WHEN t = '' OR starts_with(t, '#') THEN 'skipped'
        WHEN NOT regexp_full_match(lab, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_label'
        WHEN NOT coalesce(list_bool_and([regexp_full_match(p, '[+-]?[0-9]+:[+-]?[0-9]+(\.[0-9]+)?') FOR p IN pairs]), true)
            THEN 'bad_pair'
        WHEN NOT coalesce(list_bool_and([i IS NOT NULL AND i BETWEEN 1 AND 784 FOR i IN idx]), true)
          OR NOT coalesce(list_bool_and([idx[j] > idx[j - 1] FOR j IN range(2, len(idx) + 1)]), true)
            THEN 'bad_index'
        ELSE 'ok' END AS status
    FROM typed
)
"""
READ_DIGITS_SQL = DIGITS_CTE + """
SELECT line_id, split, CAST(lab AS DOUBLE) AS label, 784 AS size,
       [CAST(i - 1 AS INTEGER) FOR i IN idx] AS indices, vals AS values
FROM digits_all WHERE status = 'ok'
"""
REJECTED_DIGIT_LINES_SQL = DIGITS_CTE + (
    "SELECT line_id, line, status AS reason FROM digits_all WHERE status IN ('bad_label', 'bad_pair', 'bad_index')"
)
