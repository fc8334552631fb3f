"""Evaluation of tables of class scores (``scores array<double>``, ``label``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_scores(df: DataFrame, n_classes: int, scores: str = "scores", label: str = "label") -> DataFrame:
    """Rows with exactly usable scores: ``n_classes`` leading values, none NaN, label in range.

    Returns ``s`` (the first ``n_classes`` scores as doubles) and ``y`` (the label).
    """
    s = F.transform(F.slice(F.col(scores), 1, n_classes), lambda v: v.cast("double"))
    staged = df.select(s.alias("s"), F.col(label).alias("y"))
    ok = (
        F.col("s").isNotNull() & (F.size("s") == n_classes)
        & ~F.exists("s", lambda v: F.isnan(v) | v.isNull())
        & F.col("y").isNotNull() & F.col("y").between(0, n_classes - 1)
    )
    return staged.where(ok)


def argmax_accuracy(df: DataFrame, n_classes: int = 10, scores: str = "scores", label: str = "label") -> DataFrame:
    """``n, accuracy``: predict the lowest index of the highest score."""
    rows = usable_scores(df, n_classes, scores, label)
    pred = F.array_position(F.col("s"), F.array_max("s")) - 1
    return rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.avg((pred == F.col("y")).cast("double")), F.lit(0.0)).alias("accuracy"),
    )


def softmax_loss(df: DataFrame, n_classes: int = 10, scores: str = "scores", label: str = "label") -> DataFrame:
    """``n, loss``: mean of ``logsumexp(s) - s[label]``, shifted by the row maximum."""
    rows = usable_scores(df, n_classes, scores, label)
    m = F.array_max("s")
    lse = m + F.log(F.aggregate("s", F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    loss = lse - F.get(F.col("s"), F.col("y").cast("int"))
    return rows.agg(F.count(F.lit(1)).alias("n"), F.avg(loss).alias("loss"))
