"""Two-dimensional point files in two layouts.

``.tsv`` files hold ``x<TAB>y`` with optional further tab fields.  Other files
(the padded layout) hold ``seq    x    y`` separated by runs of exactly four
spaces, optionally followed by a tab and a tag.  Parsing is one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import strict_double
from tessera.operators.rows import keep_rows

# Separator of the padded layout: a run of exactly four spaces.
PADDED_SEPARATOR = " {4}"


def parse_point_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``dataset, x, y`` (null when refused) and ``ok``."""
    line = F.coalesce(F.col("line"), F.lit(""))
    tab_fields = F.split(line, "\t")
    padded = F.split(F.substring_index(line, "\t", 1), PADDED_SEPARATOR)
    is_tsv = F.col("file_name").endswith(".tsv")
    xs = F.when(is_tsv, F.get(tab_fields, 0)).otherwise(F.get(padded, 1))
    ys = F.when(is_tsv, F.get(tab_fields, 1)).otherwise(F.get(padded, 2))
    enough = F.when(is_tsv, F.size(tab_fields) >= 2).otherwise(F.size(padded) >= 3)
    staged = lines.select(
        "line_id", F.col("file_name").alias("dataset"), "line", enough.alias("_enough"),
        strict_double(xs).alias("x"), strict_double(ys).alias("y"),
    )
    ok = F.col("_enough") & F.col("x").isNotNull() & F.col("y").isNotNull()
    return staged.select("line_id", "dataset", "line", "x", "y", ok.alias("ok"))


def read_points(lines: DataFrame) -> DataFrame:
    """``line_id, dataset, x, y`` for every accepted line (repeats kept)."""
    parsed = parse_point_lines(lines).drop("line")
    return keep_rows(parsed, lambda r: r["ok"]).drop("ok")


def rejected_point_lines(lines: DataFrame) -> DataFrame:
    """Quarantine of refused point lines: ``line_id, dataset, line, reason``."""
    parsed = parse_point_lines(lines).select("line_id", "dataset", "line", "ok")
    refused = keep_rows(parsed, lambda r: ~r["ok"])
    return refused.select("line_id", "dataset", "line", F.lit("not_a_point").alias("reason"))
