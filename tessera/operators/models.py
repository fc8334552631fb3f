"""Model fitting and scoring with ``pyspark.ml`` trees, forests and k-means.

Training sets are persisted once and shared by every fit of a sweep; fits of a
sweep are submitted from a small thread pool so their Spark jobs share the
cluster instead of running one after another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.partitioning import spread

SEED = 42


def as_vectors(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace an ``array<double>`` column by an ML vector column."""
    return df.withColumn(col, array_to_vector(F.col(col)))


def with_classes(df: DataFrame, n_classes: int, col: str = "label") -> DataFrame:
    """Declare ``col`` a nominal label with ``n_classes`` values for ``pyspark.ml``.

    Without it the class count is inferred from the largest training label, so a
    class absent from the training rows would shrink the model.
    """
    meta = {"ml_attr": {"type": "nominal", "num_vals": n_classes, "name": col}}
    return df.withColumn(col, F.col(col).alias(col, metadata=meta))


def forest(n_trees: int, max_depth: int, max_bins: int = 32, seed: int = SEED) -> RandomForestClassifier:
    """Entropy random forest with a square-root feature subset per node."""
    return RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=max_bins, impurity="entropy",
        featureSubsetStrategy="sqrt", seed=seed, labelCol="label", featuresCol="features",
    )


def tree(max_depth: int, max_bins: int = 32, seed: int = SEED) -> DecisionTreeClassifier:
    """Entropy decision tree over continuous features."""
    return DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=max_bins, impurity="entropy", seed=seed, labelCol="label", featuresCol="features",
    )


def predictions(model, test: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """``keep``, ``label``, ``prediction`` for every test row."""
    return model.transform(test).select(*keep, "label", "prediction")


def run_parallel(tasks: Iterable, fn: Callable, parallelism: int = 4) -> list:
    """Apply ``fn`` to each task from a thread pool, keeping the input order."""
    tasks = list(tasks)
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(fn, tasks))


def score(preds: DataFrame) -> tuple[float, float]:
    """``(error, accuracy)`` of a prediction table in one aggregate."""
    row = preds.agg(
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    ).first()
    return (row["error"] or 0.0, row["accuracy"] or 0.0)
