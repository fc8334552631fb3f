"""Queries over the flight schedule: connections between flights, and journeys along them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import schedule as S
from tessera.plans.flights import FLIGHTS_ZERO_CTE, flights
from tessera.plans.graph import busiest_from_routes, routes_of
from tessera.session import output_dir, write_and_read
from tessera.sources.flights import FLIGHT_COLUMNS


def missed_connections(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per airport: scheduled connections between flights, and how many of them delays broke."""
    planned = S.scheduled_flights(flights(spark, data_dir, na="zero"))
    # Stored, since both sides of the join read it.
    base = report_dir or output_dir(spark, "missed_connections")
    return write_and_read(S.connection_counts(write_and_read(planned, f"{base}/schedule")), f"{base}/connections")


def earliest_arrivals(
    spark: SparkSession, data_dir: str, source: str | None = None, start: str = "2008-01-01 00:00", report_dir: str | None = None
) -> DataFrame:
    """From ``source`` (default: busiest origin) at ``start``, the earliest scheduled arrival at every airport that flights reach.

    ``itinerary`` lists the ``line_id`` of each flight of one such journey, which has the fewest flights possible.
    """
    base = report_dir or output_dir(spark, "earliest_arrivals")
    source = source if source is not None else busiest_from_routes(routes_of(spark, data_dir))
    planned = S.scheduled_flights(flights(spark, data_dir, na="zero")).select("line_id", "origin", "dest", "departs", "arrives")
    minute = (datetime.fromisoformat(start) - datetime(1970, 1, 1)).total_seconds() // 60
    # Two folders take turns: a round reads the airports of the one before.
    reached = S.earliest_arrivals(
        write_and_read(planned, f"{base}/schedule"), source or "", int(minute), lambda df, n: write_and_read(df, f"{base}/reached_{n % 2}")
    )
    day = F.date_from_unix_date(F.floor(F.col("arrives") / S.MINUTES_PER_DAY).cast("int"))
    clock = F.pmod(F.col("arrives"), F.lit(S.MINUTES_PER_DAY))
    text = F.format_string("%s %02d:%02d", day.cast("string"), F.floor(clock / 60), clock % 60)
    return reached.select("code", text.alias("arrival"), "n_flights", "itinerary")


SCHEDULE_CTE = FLIGHTS_ZERO_CTE + f"""
, planned AS (
    SELECT min(line_id) AS line_id, origin, dest, arr_delay, dep_delay,
           (TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) - DATE '1970-01-01') * 1440 AS midnight,
           crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leaves, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS lands
    FROM flights
    WHERE crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
      AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60 AND year BETWEEN 1 AND 9999
    GROUP BY {', '.join(FLIGHT_COLUMNS)}
), schedule AS (
    SELECT line_id, origin, dest, arr_delay, dep_delay, midnight + leaves AS departs,
           midnight + lands + CASE WHEN leaves - lands > 720 THEN 1440 ELSE 0 END AS arrives
    FROM planned WHERE midnight IS NOT NULL
)
"""
MISSED_CONNECTIONS_SQL = SCHEDULE_CTE + """
SELECT a.dest AS airport, count(*)::BIGINT AS n_connections,
       count(*) FILTER (WHERE b.departs + b.dep_delay - a.arrives - a.arr_delay < 30)::BIGINT AS n_missed
FROM schedule a JOIN schedule b
  ON b.origin = a.dest AND b.dest <> a.origin AND b.departs - a.arrives BETWEEN 30 AND 180
GROUP BY a.dest
"""
