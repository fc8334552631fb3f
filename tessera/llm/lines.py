"""Removal of boilerplate lines: those that many different sites share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch
from tessera.session import read_table

#: Distinct sites from which a line counts as boilerplate.
LEAST_SITES = 5
#: Sketch size: 2**10 registers, a standard error of about 3 %.
SKETCH_LOG_SIZE = 10
#: Estimates this close to the threshold, as a share of it, are counted exactly (over four standard errors).
NEAR = 0.15

_BLANKS = " \t\x0b\x0c\r"


def _line_hash(line: Column) -> Column:
    """64-bit hash of a line without the blanks around it."""
    return F.xxhash64(F.btrim(line, F.lit(_BLANKS)))


def boilerplate_lines(lines: DataFrame, scratch: Scratch, least_sites: int = LEAST_SITES) -> DataFrame:
    """``line, home`` of every line hash on ``least_sites`` distinct sites or more.

    ``lines`` has ``doc_id, site, line`` rows; ``home`` is the smallest ``doc_id`` with the
    line.  Sites are estimated by a HyperLogLog sketch for each line, merged by
    aggregation, so a line of a billion pages costs as much as any other to shuffle.
    Only lines whose estimate is near the threshold have their distinct sites counted.
    """
    # A line of one site has equal ends of its range of sites, and needs no sketch.
    spread = lines.groupBy("line").agg(F.min("doc_id").alias("home"), (F.min("site") != F.max("site")).alias("several"))
    several = scratch.keep(spread.where("several").select("line", "home"), "several")
    estimated = scratch.keep(
        lines.join(several.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG_SIZE))).alias("sites")),
        "estimated",
    )
    margin = max(1, round(least_sites * NEAR))
    near = estimated.where(F.abs(F.col("sites") - least_sites) <= margin).select("line")
    exact = (
        lines.join(near, "line", "left_semi")
        .select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
    )
    clear = estimated.where(F.col("sites") > least_sites + margin)
    return clear.union(exact.where(F.col("sites") >= least_sites)).select("line").join(several, "line")


def drop_boilerplate(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` (``doc_id, text, source``, others) without the lines that many sites share.

    Lines end at ``\\n`` and are compared without the blanks around them.  A line on
    ``least_sites`` distinct sources or more stays in one document, the one with the
    smallest ``doc_id``, so that text which is copied as a whole is not lost, and
    goes from all others.  Every row stays, a fully copied one with what is
    left of its text, perhaps nothing; ``n_chars``, where there is such a column, is
    counted anew for changed texts.  Null sources count as no site, null texts stay
    null, and lines found only in rows without a ``doc_id`` stay.  Repeated rows are
    treated alike.
    """
    scratch = Scratch(docs.sparkSession, "lines")
    each = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    lines = scratch.keep(
        docs.select("doc_id", F.col("source").cast("string").alias("site"), F.explode(F.array_distinct(F.transform(each, _line_hash))).alias("line")),
        "lines",
    )
    common = scratch.keep(boilerplate_lines(lines, scratch, least_sites), "common")
    removed = (
        lines.join(common, "line")
        .where("home is not null and not (doc_id <=> home)")
        .groupBy(F.col("doc_id").alias("removed_from"))
        .agg(F.collect_set("line").alias("removed_lines"))
    )
    removed = scratch.keep(removed, "removed")
    scratch.drop("lines")
    # Sorted and merged at any size: what is removed grows with the corpus.
    joined = docs.join(removed.hint("merge"), docs["doc_id"].eqNullSafe(removed["removed_from"]), "left")
    gone = removed["removed_lines"]
    left = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line: ~F.array_contains(gone, _line_hash(line))), "\n")
    text = F.when(gone.isNull(), docs["text"]).otherwise(left)
    result = {"text": text}
    if "n_chars" in docs.columns:
        result["n_chars"] = F.when(gone.isNull(), docs["n_chars"]).otherwise(F.length(left)).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(result.get(c, docs[f"`{c}`"]).alias(c) for c in docs.columns))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return drop_boilerplate(read_table(spark, data_dir, "documents"))
