"""How punctual airlines are, cancelled and diverted flights included, and which flights will be late.

The flight parser refuses lines with ``NA`` in a time or delay, which cancelled
and diverted flights carry; the first job types only the fields that it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lateness import LATE_MINUTES, late_arrival_chances
from tessera.operators.rows import keep_rows
from tessera.plans.flights import FLIGHTS_CTE, flight_lines, flights
from tessera.sources.flight_tables import FLIGHT_KEY
from tessera.sources.flights import FLIGHT_COLUMNS, N_FIELDS, split_fields

#: Why a flight was cancelled, by its code.
CANCELLATION_CODES = {"A": "by_carrier", "B": "by_weather", "C": "by_nas", "D": "by_security"}


def _text(name: str) -> Column:
    return F.get("fields", F.lit(FLIGHT_COLUMNS.index(name)))


def _integer(name: str) -> Column:
    text = _text(name)
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int")).alias(name)


def flight_outcomes(lines: DataFrame) -> DataFrame:
    """The latest version of each flight in ``lines`` (``file_name, line_no, line_id, line``).

    A flight is known by its date, carrier, number and origin.  Lines without
    those, or without a plain answer to whether it was cancelled or diverted, are left out.
    """
    place = ["file_name", "line_no", "line_id"]
    needed = ["year", "month", "day_of_month", "flight_num", "cancelled", "diverted"]
    typed = lines.select(*place, split_fields(F.col("line")).alias("fields")).select(
        *place, *map(_integer, [*needed, "arr_delay"]), F.size("fields").alias("n_fields"),
        *(_text(name).alias(name) for name in ("carrier", "origin", "cancellation_code")),
    )
    usable = keep_rows(typed, lambda r: (r["n_fields"] >= N_FIELDS) & ~F.exists(F.array(*(r[c] for c in needed)), F.isnull))
    latest = F.max_by(F.struct("cancelled", "cancellation_code", "diverted", "arr_delay"), F.struct(*place))
    return usable.groupBy(*FLIGHT_KEY).agg(latest.alias("latest")).select(*FLIGHT_KEY, "latest.*")


def carrier_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and month: flights on time, late, diverted, and cancelled by cause."""
    cancelled, diverted = F.col("cancelled") == 1, F.col("diverted") == 1
    flown = ~cancelled & ~diverted
    counts = flight_outcomes(flight_lines(spark, data_dir)).groupBy("year", "month", "carrier").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(cancelled).alias("n_cancelled"),
        *(F.count_if(cancelled & (F.col("cancellation_code") == c)).alias(name) for c, name in CANCELLATION_CODES.items()),
        F.count_if(diverted & ~cancelled).alias("n_diverted"),
        F.count_if(flown & (F.col("arr_delay") >= LATE_MINUTES)).alias("n_late"),
        F.count_if(flown & (F.col("arr_delay") < LATE_MINUTES)).alias("n_on_time"),
    )
    return counts.withColumn("on_time_share", F.col("n_on_time") / F.col("n_flights"))


def predict_late_arrivals(spark: SparkSession, data_dir: str, test_year: int = 2008) -> DataFrame:
    """For each flight from ``test_year`` on, the chance at take-off that it arrives late."""
    return late_arrival_chances(flights(spark, data_dir, na="zero"), test_year)


# The same result in plain SQL over a view ``flight_lines``.
CARRIER_RELIABILITY_SQL = FLIGHTS_CTE + """
, versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY year, month, day_of_month, carrier, flight_num, origin ORDER BY file_name DESC, line_no DESC, line_id DESC
    ) AS version
    FROM parsed
    WHERE nf >= 29 AND year IS NOT NULL AND month IS NOT NULL AND day_of_month IS NOT NULL AND flight_num IS NOT NULL
      AND cancelled IS NOT NULL AND diverted IS NOT NULL
), counts AS (
    SELECT year, month, carrier, count(*)::BIGINT AS n_flights,
           count(*) FILTER (WHERE cancelled = 1)::BIGINT AS n_cancelled,
           count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'A')::BIGINT AS by_carrier,
           count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'B')::BIGINT AS by_weather,
           count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'C')::BIGINT AS by_nas,
           count(*) FILTER (WHERE cancelled = 1 AND cancellation_code = 'D')::BIGINT AS by_security,
           count(*) FILTER (WHERE cancelled <> 1 AND diverted = 1)::BIGINT AS n_diverted,
           count(*) FILTER (WHERE cancelled <> 1 AND diverted <> 1 AND arr_delay >= 15)::BIGINT AS n_late,
           count(*) FILTER (WHERE cancelled <> 1 AND diverted <> 1 AND arr_delay < 15)::BIGINT AS n_on_time
    FROM versions WHERE version = 1 GROUP BY year, month, carrier
)
SELECT *, n_on_time / n_flights AS on_time_share FROM counts
"""
