"""Sparse digit images: ``label index:value ...`` lines to sparse vectors.

Checks run in a fixed order (label, pair shape, index range and order) with
native higher-order functions over the split items; the first failing check
names the reason a line is quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_PATTERN
from tessera.operators.rows import keep_rows

# An ``index:value`` item: signed integer index, signed decimal value.
PAIR_PATTERN = "^[+-]?[0-9]+:[+-]?[0-9]+(\\.[0-9]+)?\\z"
N_FEATURES = 784


def split_of(file_name):
    return (
        F.when(file_name.startswith("digits_train"), F.lit("train"))
        .when(file_name.startswith("digits_test"), F.lit("test"))
    )


def parse_digit_lines(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """Every line with ``label, size, indices, values`` and ``status``.

    ``status`` is ``ok``, ``skipped`` (empty or ``#`` after trimming),
    ``bad_label``, ``bad_pair`` or ``bad_index``.
    """
    trimmed = F.regexp_replace(F.coalesce(F.col("line"), F.lit("")), "^\\s+|\\s+$", "")
    staged = lines.select(
        "line_id", split_of(F.col("file_name")).alias("split"), "line", trimmed.alias("_t"),
    ).select("line_id", "split", "line", "_t", F.split("_t", "\\s+").alias("_items"))
    pairs = F.slice("_items", 2, F.greatest(F.size("_items") - 1, F.lit(0)))
    parts = staged.select(
        "line_id", "split", "line", "_t",
        F.get(F.col("_items"), 0).alias("_label"),
        pairs.alias("_pairs"),
    ).select(
        "line_id", "split", "line", "_t", "_label", "_pairs",
        F.transform("_pairs", lambda p: F.substring_index(p, ":", 1).try_cast("bigint")).alias("_idx"),
        F.transform("_pairs", lambda p: F.substring_index(p, ":", -1).try_cast("double")).alias("_val"),
    )
    in_range = F.forall("_idx", lambda i: i.isNotNull() & i.between(1, n_features))
    n = F.size("_idx")
    ascending = F.forall(
        F.zip_with(F.slice("_idx", 2, F.greatest(n - 1, F.lit(0))), F.slice("_idx", 1, F.greatest(n - 1, F.lit(0))),
                   lambda a, b: a > b),
        lambda ok: ok,
    )
    status = (
        F.when((F.col("_t") == "") | F.col("_t").startswith("#"), "skipped")
        .when(~F.col("_label").rlike(DECIMAL_PATTERN), "bad_label")
        .when(~F.forall("_pairs", lambda p: p.rlike(PAIR_PATTERN)), "bad_pair")
        .when(~(in_range & ascending), "bad_index")
        .otherwise("ok")
    )
    return parts.select(
        "line_id", "split", "line",
        F.col("_label").try_cast("double").alias("label"),
        F.lit(n_features).cast("int").alias("size"),
        F.transform("_idx", lambda i: F.when(i.between(1, n_features), i - 1).cast("int")).alias("indices"),
        F.col("_val").alias("values"),
        status.alias("status"),
    )


def read_digits(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    """``line_id, split, label, size, indices (0-based), values`` for accepted lines."""
    parsed = parse_digit_lines(lines, n_features).drop("line")
    return keep_rows(parsed, lambda r: r["status"] == "ok").drop("status")


def rejected_digit_lines(lines: DataFrame, n_features: int = N_FEATURES) -> DataFrame:
    parsed = parse_digit_lines(lines, n_features).select("line_id", "line", "status")
    refused = keep_rows(parsed, lambda r: r["status"].isin("bad_label", "bad_pair", "bad_index"))
    return refused.select("line_id", "line", F.col("status").alias("reason"))


def dense_features(digits: DataFrame) -> DataFrame:
    """Adds ``features array<double>`` of length ``size`` from the sparse arrays, whose indices ascend.

    Each value follows the zeros between it and the value before it, so the work is linear
    in ``size`` and needs no Python.
    """
    before = F.concat(F.array(F.lit(-1)), F.col("indices"))
    zeros = F.zip_with("indices", F.slice(before, 1, F.size("indices")), lambda i, last: F.array_repeat(F.lit(0.0), i - last - 1))
    runs = F.zip_with(zeros, "values", lambda gap, value: F.concat(gap, F.array(value)))
    rest = F.array_repeat(F.lit(0.0), F.col("size") - 1 - F.element_at(before, -1))
    return digits.withColumn("features", F.concat(F.flatten(runs), rest))
