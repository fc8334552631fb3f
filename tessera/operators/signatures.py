"""Short combinations of field values that nearly always mean one category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _signature(fields: list[str], chosen: Column, value_of=F.col) -> Column:
    """The values of the fields whose bit is in ``chosen``, and null for the others."""
    kept = [F.when(chosen.bitwiseAND(F.lit(1 << i)) != 0, value_of(f)).alias(f) for i, f in enumerate(fields)]
    return F.struct(chosen.alias("chosen"), *kept)


def category_signatures(rows: DataFrame, fields: list[str], min_support: float, min_confidence: float) -> DataFrame:
    """``category, signature, n, n_matching, support, confidence`` of the shortest telling signatures of ``rows``.

    A signature sets some of ``fields`` (few: all combinations are tried).  Of the rows with these values,
    at least ``min_confidence`` are of the category, and of the category's rows at least ``min_support``
    have them.  Left out are signatures of which a part alone does as much.

    Rows are counted by their values first, so combinations are made of different rows only.
    """
    counts = rows.groupBy("category", *fields).agg(F.count("*").alias("n"))
    tried = counts.withColumn("chosen", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(fields) - 1))))
    found = tried.groupBy("category", _signature(fields, F.col("chosen")).alias("signature")).agg(F.sum("n").alias("n"))
    # A window holds one row for each category.
    matching = found.withColumn("n_matching", F.sum("n").over(Window.partitionBy("signature")))
    sizes = counts.groupBy("category").agg(F.sum("n").alias("size"))
    telling = matching.join(sizes, "category").select(
        "category", "signature", "n", "n_matching", (F.col("n") / F.col("size")).alias("support"), (F.col("n") / F.col("n_matching")).alias("confidence")
    ).where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))

    whole = F.col("signature.chosen")
    parts = F.filter(F.sequence(F.lit(1), whole), lambda part: (part.bitwiseAND(whole) == part) & (part != whole))
    shorter = telling.select("category", "signature", F.explode(parts).alias("part")).select(
        "category", F.col("signature").alias("longer"), _signature(fields, F.col("part"), lambda f: F.col(f"signature.{f}")).alias("signature")
    )
    needless = shorter.join(telling, ["category", "signature"], "left_semi").select("category", F.col("longer").alias("signature"))
    return telling.join(needless, ["category", "signature"], "left_anti")
