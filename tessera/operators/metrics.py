"""Multiclass evaluation of ``(label, prediction)`` tables.

Everything derives from one aggregate, the confusion counts, whose size is the
number of class pairs that occur; per-class figures are sums over it.  A class
is every value seen as a label or as a prediction.  Zero denominators give 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def misclassified(preds: DataFrame) -> DataFrame:
    return preds.where(F.col("label") != F.col("prediction"))


def error_rate(preds: DataFrame) -> DataFrame:
    wrong = (F.col("label") != F.col("prediction")).cast("double")
    return preds.agg(F.coalesce(F.avg(wrong), F.lit(0.0)).alias("error"))


def accuracy(preds: DataFrame) -> DataFrame:
    right = (F.col("label") == F.col("prediction")).cast("double")
    return preds.agg(F.coalesce(F.avg(right), F.lit(0.0)).alias("accuracy"))


def confusion_counts(preds: DataFrame) -> DataFrame:
    """``label, prediction, n`` for each pair that occurs."""
    return preds.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def class_table(preds: DataFrame, class_col: str = "label") -> DataFrame:
    """Per class: ``support``, ``predicted``, ``tp``, ``total`` (= N) and the four metrics."""
    conf = confusion_counts(preds)
    sides = conf.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("label").alias("cls"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("predicted"),
                    F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
                ),
                F.struct(
                    F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("predicted"),
                    F.lit(0).cast("bigint").alias("tp"),
                ),
            )
        ).alias("s")
    ).select("s.*")
    per = sides.groupBy("cls").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("tp").cast("bigint").alias("tp"),
    )
    # One row per class, so this window holds as many rows as there are classes.
    per = per.withColumn("total", F.sum("support").over(Window.partitionBy()))
    tp, sup, pred, n = F.col("tp"), F.col("support"), F.col("predicted"), F.col("total")

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    return per.select(
        F.col("cls").alias(class_col), "support", "predicted", "tp", "total",
        ratio(tp, pred).alias("precision"),
        ratio(tp, sup).alias("recall"),
        ratio(pred - tp, n - sup).alias("fpr"),
        ratio(2 * tp, sup + pred).alias("f1"),
    )


def per_class(preds: DataFrame, metric: str) -> DataFrame:
    return class_table(preds).select("label", metric)


def weighted_metrics(preds: DataFrame) -> DataFrame:
    """Support-weighted averages of precision, recall, F1 and FPR."""
    t = class_table(preds)

    def weighted(m):
        return F.coalesce(F.sum(F.col(m) * F.col("support")) / F.sum("support"), F.lit(0.0)).alias(m)

    return t.agg(weighted("precision"), weighted("recall"), weighted("f1"), weighted("fpr"))
