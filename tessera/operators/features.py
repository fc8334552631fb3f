"""Feature preparation for the connection classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.labels import attack_category, category_id
from tessera.operators.ranking import with_position

# Largest dictionary (rows) that is broadcast for encoding; larger ones are shuffle-joined.
DICTIONARY_BROADCAST_ROWS = 1_000_000


def with_categories(conns: DataFrame) -> DataFrame:
    """Adds ``category`` and ``class_id`` from ``raw_label`` (fails on unknown training labels)."""
    cat = attack_category(F.col("raw_label"), F.col("split"))
    return conns.withColumn("category", cat).withColumn("class_id", category_id(F.col("category")))


def category_dictionary(train: DataFrame, features: list[str]) -> DataFrame:
    """``feature, value, code``: each feature's distinct values numbered from 0 in byte order.

    Codes come from one global ordering of ``(feature, value)`` minus each
    feature's first position, so no feature's values are gathered in one task.
    """
    pairs = train.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in features])).alias("p")
    ).select("p.*").where(F.col("value").isNotNull()).distinct()
    ranked = with_position(pairs, [F.col("feature"), F.col("value")])
    # One row per feature.
    firsts = ranked.groupBy("feature").agg(F.min("position").alias("_first"))
    return ranked.join(F.broadcast(firsts), "feature").select(
        "feature", "value", (F.col("position") - F.col("_first")).cast("int").alias("code")
    )


def encode_categories(df: DataFrame, dictionary: DataFrame, features: list[str]) -> DataFrame:
    """Adds ``<feature>_code`` for each feature; values without a code give null."""
    small = dictionary.count() <= DICTIONARY_BROADCAST_ROWS
    out = df
    for c in features:
        codes = dictionary.where(F.col("feature") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(F.broadcast(codes) if small else codes, c, "left")
    return out


def numeric_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Packs the given numeric columns, in order, into ``features array<double>``."""
    return df.withColumn("features", F.array(*[F.col(c).cast("double") for c in columns]))
