"""Queries that build durable flight tables from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.flights import FLIGHTS_CTE, flight_lines
from tessera.session import output_dir
from tessera.sources import flight_tables as FT

LOAD_COLUMNS = ["line_id", "file_name", "year", "month", "day_of_month", "origin", "dest", "carrier",
                "flight_num", "distance", "arr_delay", "dep_delay"]
UPSERT_COLUMNS = ["year", "month", "day_of_month", "carrier", "flight_num", "origin", "line_id", "file_name",
                  "dest", "distance", "arr_delay", "dep_delay", "tail_num"]


def load_flights_table(
    spark: SparkSession, data_dir: str, na: str = "drop", table_dir: str | None = None
) -> DataFrame:
    """Ingest the feed into a month-partitioned flights table plus quarantine (rerunnable)."""
    base = table_dir or output_dir(spark, "load_flights_table")
    table = FT.load_flights_table(flight_lines(spark, data_dir), f"{base}/flights", f"{base}/quarantine", na)
    return table.select(*LOAD_COLUMNS)


def upsert_flights(spark: SparkSession, data_dir: str, na: str = "drop", table_dir: str | None = None) -> DataFrame:
    """One row per flight key from the latest delivery of it."""
    base = table_dir or output_dir(spark, "upsert_flights")
    table = FT.upsert_flights_table(flight_lines(spark, data_dir), f"{base}/flights", na)
    return table.select(*UPSERT_COLUMNS)


# Plain-SQL statements over a view ``flight_lines``.
LOAD_FLIGHTS_TABLE_SQL = FLIGHTS_CTE + f"SELECT {', '.join(LOAD_COLUMNS)} FROM flights"
UPSERT_FLIGHTS_SQL = FLIGHTS_CTE + f"""
SELECT {', '.join(UPSERT_COLUMNS)} FROM flights
QUALIFY row_number() OVER (PARTITION BY year, month, day_of_month, carrier, flight_num, origin
                           ORDER BY file_name DESC, line_no DESC) = 1
"""
