"""Queries over the on-time flight feed (``flight_lines``).

Flights are the accepted lines of the feed parser.  Row-wise reports
(delays, formatted dates and times, one airport's flights) are narrow
projections; orderings over all flights use the distributed position helper.
The ``*_SQL`` constants state the same results in plain SQL over a view named
``flight_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.flights import flight_date_text, flight_times_text, total_delay
from tessera.operators.ranking import small_top_positions, with_position
from tessera.session import read_lines, read_table
from tessera.sources import flights as src


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "flight_lines")


def flights(spark: SparkSession, data_dir: str, na: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    lines = flight_lines(spark, data_dir).select("line_id", *keep, "line")
    return src.read_flights(lines, na, keep)


def busiest_origin(flights_df: DataFrame) -> str | None:
    """The origin with the most flights, ties to the smallest code."""
    row = (
        flights_df.groupBy("origin").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("origin")).select("origin").first()
    )
    return row["origin"] if row else None


def read_flights(spark: SparkSession, data_dir: str, na: str = "drop") -> DataFrame:
    """Typed flight records of every accepted feed line."""
    return flights(spark, data_dir, na)


def rejected_flight_lines(spark: SparkSession, data_dir: str, na: str = "drop") -> DataFrame:
    """Quarantine: refused feed lines with ``too_few_fields`` or ``bad_integer``."""
    lines = flight_lines(spark, data_dir).select("line_id", "line")
    return src.rejected_flight_lines(lines, na)


def total_delays(spark: SparkSession, data_dir: str, na: str = "drop") -> DataFrame:
    """Per flight: ``total_delay``, the sum of the five delay causes."""
    return flights(spark, data_dir, na).select("line_id", total_delay().alias("total_delay"))


def format_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: its stored date and weekday as ``YYYY-MM-DD (Weekday)``."""
    return flights(spark, data_dir).select("line_id", flight_date_text().alias("date_text"))


def format_flight_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: its eleven time and duration fields as ``(a,b,...)``."""
    return flights(spark, data_dir).select("line_id", flight_times_text().alias("times_text"))


def flights_from_origin(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Flights leaving ``origin`` (default: the busiest origin)."""
    fl = flights(spark, data_dir)
    origin = origin if origin is not None else busiest_origin(fl)
    return fl.where(F.col("origin") == F.lit(origin)).select("line_id", "origin", "dest", "distance", "arr_delay")


def delay_profiles_of(flights_df: DataFrame, origin: str | None) -> DataFrame:
    return (
        flights_df.where(F.col("origin") == F.lit(origin))
        .select("carrier_delay", "weather_delay", "nas_delay", "late_aircraft_delay", "security_delay", "dest")
        .distinct()
    )


def delay_profiles(spark: SparkSession, data_dir: str, origin: str | None = None) -> DataFrame:
    """Distinct (five delay causes, destination) among flights from ``origin``."""
    fl = flights(spark, data_dir)
    origin = origin if origin is not None else busiest_origin(fl)
    return delay_profiles_of(fl, origin)


def worst_delays_of(flights_df: DataFrame, origin: str | None, k: int = 5) -> DataFrame:
    totals = delay_profiles_of(flights_df, origin).select(total_delay().alias("total_delay"), "dest")
    return small_top_positions(totals, [F.desc("total_delay"), F.asc("dest")], k)


def worst_delays(spark: SparkSession, data_dir: str, origin: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` largest total delays among distinct delay profiles from ``origin``."""
    fl = flights(spark, data_dir)
    origin = origin if origin is not None else busiest_origin(fl)
    return worst_delays_of(fl, origin, k)


def flights_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight in stored calendar order (ties by line id) with its position."""
    fl = flights(spark, data_dir).select("line_id", "year", "month", "day_of_month")
    return with_position(fl, [F.col("year"), F.col("month"), F.col("day_of_month"), F.col("line_id")])


def flights_by_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight ordered by departure then arrival times (ties by line id)."""
    fl = flights(spark, data_dir).select("line_id", "dep_time", "crs_dep_time", "arr_time", "crs_arr_time")
    return with_position(
        fl, [F.col("dep_time"), F.col("crs_dep_time"), F.col("arr_time"), F.col("crs_arr_time"), F.col("line_id")]
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Per origin: exact flight count, approximate median and 90th percentile arrival delay.

    ``percentile_approx`` keeps a mergeable quantile sketch per origin inside each
    task, so a hub airport is summarised before the shuffle; with
    ``accuracy=1000`` the rank error is at most 0.1% of the group size, and each
    sketch stays a few thousand entries however many flights an origin has.
    """
    fl = flights(spark, data_dir, na="zero")
    return fl.groupBy("origin").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.percentile_approx("arr_delay", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("arr_delay", 0.9, accuracy).cast("int").alias("p90"),
    )


# ---------------------------------------------------------------------------
# Plain-SQL statements over a view ``flight_lines``.


def flight_parse_sql(na: str = "drop") -> str:
    """CTEs ``flights_all`` (every line with ``status``) and ``flights`` (accepted)."""
    cols = []
    for i, (name, kind) in enumerate(src.FLIGHT_FIELDS):
        f = f"f[{i + 1}]"
        if kind == "string":
            cols.append(f"{f} AS {name}")
            continue
        if na == "zero" and name in src.DELAY_CAUSES:
            f = f"(CASE WHEN {f} = 'NA' THEN '0' ELSE {f} END)"
        cols.append(
            f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) "
            f"BETWEEN -2147483648 AND 2147483647 THEN CAST({f} AS INTEGER) END AS {name}"
        )
    int_null = " OR ".join(f"{n} IS NULL" for n, k in src.FLIGHT_FIELDS if k == "int")
    names = ", ".join(src.FLIGHT_COLUMNS)
    return rf"""
WITH split AS (
    SELECT line_id, file_name, line_no, line,
           string_split_regex(regexp_replace(coalesce(line, ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'),
                              '[ \t\r\n]*,[ \t\r\n]*') AS f
    FROM flight_lines
), parsed AS (
    SELECT line_id, file_name, line_no, line, f[1] = 'Year' AS is_header, len(f) AS nf, {", ".join(cols)}
    FROM split
), flights_all AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN nf < 29 THEN 'too_few_fields'
                   WHEN {int_null} THEN 'bad_integer' ELSE 'ok' END AS status
    FROM parsed
), flights AS (
    SELECT line_id, file_name, line_no, {names} FROM flights_all WHERE status = 'ok'
), busiest AS (
    SELECT origin FROM flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1
), routes AS (
    SELECT origin, dest, min(distance) AS distance, count(*)::BIGINT AS n_flights FROM flights GROUP BY origin, dest
)
"""


FLIGHTS_CTE = flight_parse_sql("drop")
FLIGHTS_ZERO_CTE = flight_parse_sql("zero")
_TOTAL = (
    "TRY_CAST(carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay AS INTEGER)"
)

READ_FLIGHTS_SQL = FLIGHTS_CTE + f"SELECT line_id, {', '.join(src.FLIGHT_COLUMNS)} FROM flights"
REJECTED_FLIGHT_LINES_SQL = FLIGHTS_CTE + (
    "SELECT line_id, line, status AS reason FROM flights_all WHERE status IN ('too_few_fields', 'bad_integer')"
)
TOTAL_DELAYS_SQL = FLIGHTS_CTE + f"SELECT line_id, {_TOTAL} AS total_delay FROM flights"
FORMAT_FLIGHT_DATES_SQL = FLIGHTS_CTE + (
    "SELECT line_id, CASE WHEN day_of_week BETWEEN 1 AND 7 THEN printf('%04d-%02d-%02d (%s)', year, month, "
    "day_of_month, ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][day_of_week]) "
    "END AS date_text FROM flights"
)
FORMAT_FLIGHT_TIMES_SQL = FLIGHTS_CTE + (
    "SELECT line_id, '(' || concat_ws(',', dep_time, crs_dep_time, arr_time, crs_arr_time, actual_elapsed, "
    "crs_elapsed, air_time, arr_delay, dep_delay, taxi_in, taxi_out) || ')' AS times_text FROM flights"
)
FLIGHTS_FROM_ORIGIN_SQL = FLIGHTS_CTE + (
    "SELECT line_id, origin, dest, distance, arr_delay FROM flights WHERE origin = (SELECT origin FROM busiest)"
)
DELAY_PROFILES_SQL = FLIGHTS_CTE + (
    "SELECT DISTINCT carrier_delay, weather_delay, nas_delay, late_aircraft_delay, security_delay, dest "
    "FROM flights WHERE origin = (SELECT origin FROM busiest)"
)
WORST_DELAYS_SQL = FLIGHTS_CTE + f"""
, profiles AS (
    SELECT DISTINCT carrier_delay, weather_delay, nas_delay, late_aircraft_delay, security_delay, dest
    FROM flights WHERE origin = (SELECT origin FROM busiest)
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY total_delay DESC, dest)::INTEGER AS position, total_delay, dest
    FROM (SELECT {_TOTAL} AS total_delay, dest FROM profiles)
) WHERE position <= 5
"""
FLIGHTS_BY_DATE_SQL = FLIGHTS_CTE + (
    "SELECT row_number() OVER (ORDER BY year, month, day_of_month, line_id)::BIGINT AS position, "
    "line_id, year, month, day_of_month FROM flights"
)
FLIGHTS_BY_TIMES_SQL = FLIGHTS_CTE + (
    "SELECT row_number() OVER (ORDER BY dep_time, crs_dep_time, arr_time, crs_arr_time, line_id)::BIGINT "
    "AS position, line_id, dep_time, crs_dep_time, arr_time, crs_arr_time FROM flights"
)
