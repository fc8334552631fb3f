"""Durable flight tables: a partitioned load with quarantine, and a keyed upsert.

Both jobs are safe to rerun.  The load reads every line of the feed and replaces
the whole table, so a rerun leaves one copy of every line, also of one whose
month was corrected.  The upsert merges into the stored table and rewrites only the
months that a delivery touches.  It keeps, per flight key, the row of the latest
delivery; because that is a maximum over ``(file_name, line_no)``, merging files one by one, all at once, or again after a
re-delivery gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.flights import FLIGHT_FIELDS, accepted_flights, parse_flight_lines, rejected_lines
from tessera.sources.merged_tables import MergedTable

FLIGHT_KEY = ["year", "month", "day_of_month", "carrier", "flight_num", "origin"]


def load_flights_table(lines: DataFrame, table_path: str, quarantine_path: str, na: str = "drop") -> DataFrame:
    """Write accepted flights (all 29 fields, ``line_id``, ``file_name``) partitioned
    by flight year and month, and refused lines to the quarantine table.

    ``lines`` carries ``line_id, file_name, line``.  Returns the flights table read back.
    """
    spark = lines.sparkSession
    parsed = parse_flight_lines(lines.select("line_id", "file_name", "line"), na, keep=("file_name",))
    flights = accepted_flights(parsed, keep=("file_name",))
    # Rows of one task are written month by month: one open file per task at a time.
    (
        flights.sortWithinPartitions("year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(table_path)
    )
    rejected_lines(parsed.drop("file_name")).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(flights.schema).parquet(table_path)


def latest_per_flight(rows: DataFrame) -> DataFrame:
    """One row per flight key: the one with the greatest ``(file_name, line_no)``.

    ``max_by`` is combined partially inside each task, so a key repeated across
    many deliveries is reduced before the shuffle.
    """
    others = [c for c in rows.columns if c not in FLIGHT_KEY]
    latest = F.max_by(F.struct(*others), F.struct("file_name", "line_no"))
    return rows.groupBy(*FLIGHT_KEY).agg(latest.alias("r")).select(*FLIGHT_KEY, "r.*")


def merge_delivery(stored: DataFrame | None, delivered: DataFrame) -> DataFrame:
    """Upsert ``delivered`` flights into ``stored`` (same columns) by flight key."""
    both = delivered if stored is None else stored.unionByName(delivered)
    return latest_per_flight(both)


def upsert_flights_table(lines: DataFrame, table_path: str, na: str = "drop") -> DataFrame:
    """Merge delivered files into the keyed flights table at ``table_path`` and return it read back.

    A delivery that is merged again changes nothing.
    """
    parsed = parse_flight_lines(lines.select("line_id", "file_name", "line_no", "line"), na, keep=("file_name", "line_no"))
    delivered = accepted_flights(parsed, keep=("file_name", "line_no"))
    fields = ", ".join(f"{name} {kind}" for name, kind in FLIGHT_FIELDS)
    schema = f"line_id bigint, file_name string, line_no bigint, {fields}"
    table = MergedTable(lines.sparkSession, table_path, schema, ["year", "month"])
    table.merge(delivered, latest_per_flight)
    return table.read()
