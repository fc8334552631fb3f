"""Streaming word counts, flight ingest and daily delay statistics.

Counts and sums are folded into a stored result table after every batch, which
rewrites only the partitions that the batch touches: a late line changes the month
it belongs to and is never dropped.  The table remembers the last batch, so one that
runs again after a stop counts once.  Ingested flights and quarantined lines are
kept by ``batch_id``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.flights import calendar_date
from tessera.operators.partitioning import spread
from tessera.operators.words import words_of
from tessera.sources.flights import accepted_flights, parse_flight_lines, rejected_lines
from tessera.sources.merged_tables import MergedTable
from tessera.streaming.common import run_stream, stream_table, write_batch

TEXT_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
FLIGHT_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
#: Partitions of the stored word counts.
WORD_PARTS = 8


def word_table(spark: SparkSession, out: str) -> MergedTable:
    return MergedTable(spark, f"{out}/word_counts", "word string, n bigint, part int", ["part"])


def delay_table(spark: SparkSession, out: str) -> MergedTable:
    schema = "flight_date date, origin string, n_flights bigint, n_delayed bigint, sum_arr_delay bigint, year int, month int"
    return MergedTable(spark, f"{out}/daily_delays", schema, ["year", "month"])


def _added_up(keys: list[str], numbers: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in numbers))


def word_counts_stream(
    spark: SparkSession, source: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Start counting words of text lines arriving under ``source``; state lives under ``out``."""
    lines = stream_table(spark, source, TEXT_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = words_of(spread(batch)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(WORD_PARTS)).cast("int"))
        word_table(spark, out).merge(counts, _added_up(["word", "part"], ["n"]), batch_id)

    return run_stream(lines, handle, f"{out}/checkpoint", trigger)


def current_word_counts(spark: SparkSession, out: str) -> DataFrame:
    return word_table(spark, out).read().drop("part")


def flight_ingest_stream(
    spark: SparkSession, source: str, out: str, na: str = "drop", trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Start parsing feed lines as they arrive: flights and quarantined lines under ``out``."""
    lines = stream_table(spark, source, FLIGHT_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both sinks read the same parse of the batch.
        lines = spread(batch.select("line_id", "line"))
        parsed = parse_flight_lines(lines, na).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(accepted_flights(parsed), f"{out}/flights", batch_id)
        write_batch(rejected_lines(parsed), f"{out}/quarantine", batch_id)
        parsed.unpersist()

    return run_stream(lines, handle, f"{out}/checkpoint", trigger)


def daily_delay_stream(
    spark: SparkSession, source: str, out: str, trigger: dict | None = None, max_files_per_trigger: int | None = None
):
    """Start per-day, per-origin delay statistics over arriving feed lines (NA delays read as 0)."""
    lines = stream_table(spark, source, FLIGHT_LINE_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flights = accepted_flights(parse_flight_lines(spread(batch.select("line_id", "line")), "zero"))
        dated = flights.select(calendar_date().alias("flight_date"), "origin", "arr_delay").where(
            F.col("flight_date").isNotNull()
        )
        parts = dated.groupBy("flight_date", "origin").agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.count_if(F.col("arr_delay") >= 15).alias("n_delayed"),
            F.sum(F.col("arr_delay").cast("bigint")).alias("sum_arr_delay"),
        )
        parts = parts.withColumns({"year": F.year("flight_date"), "month": F.month("flight_date")})
        keys, numbers = ["flight_date", "origin", "year", "month"], ["n_flights", "n_delayed", "sum_arr_delay"]
        delay_table(spark, out).merge(parts, _added_up(keys, numbers), batch_id)

    return run_stream(lines, handle, f"{out}/checkpoint", trigger)


def current_daily_delays(spark: SparkSession, out: str) -> DataFrame:
    return delay_table(spark, out).read().select(
        "flight_date", "origin", "n_flights", "n_delayed", (F.col("sum_arr_delay") / F.col("n_flights")).alias("avg_arr_delay")
    )
