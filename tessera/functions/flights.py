"""Column expressions over typed flights and routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names for the stored day_of_week, 1 = Monday ... 7 = Sunday.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# The eleven time and duration fields, in the order they are rendered.
TIME_FIELDS = [
    "dep_time", "crs_dep_time", "arr_time", "crs_arr_time", "actual_elapsed", "crs_elapsed",
    "air_time", "arr_delay", "dep_delay", "taxi_in", "taxi_out",
]
# Sentence pattern of a route description (two spaces after "Distance").
ROUTE_SENTENCE = "Distance  from %s to %s is %d."


def total_delay() -> Column:
    """Sum of the five delay causes (null if it leaves the 32-bit range)."""
    wide = (
        F.col("carrier_delay").cast("bigint") + F.col("weather_delay") + F.col("nas_delay")
        + F.col("security_delay") + F.col("late_aircraft_delay")
    )
    return wide.try_cast("int")


def flight_date_text() -> Column:
    """``YYYY-MM-DD (Weekday)`` from the stored fields; null for a weekday outside 1-7."""
    dow = F.col("day_of_week")
    name = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), dow)
    return F.when(
        dow.between(1, 7),
        F.format_string("%04d-%02d-%02d (%s)", "year", "month", "day_of_month", name),
    )


def flight_times_text() -> Column:
    """The eleven time fields joined by commas inside parentheses."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in TIME_FIELDS]), F.lit(")"))


def route_sentence(origin: str = "origin", dest: str = "dest", distance: str = "distance") -> Column:
    return F.format_string(ROUTE_SENTENCE, F.col(origin), F.col(dest), F.col(distance))


def vertex_id(code: Column) -> Column:
    """64-bit surrogate key of an airport code (xxHash64, the same in every run)."""
    return F.xxhash64(code)


def calendar_date() -> Column:
    """Calendar date of the stored year, month and day; null when not a real date."""
    ts = F.try_make_timestamp(F.col("year"), F.col("month"), F.col("day_of_month"), F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def clock_minutes(hhmm: str) -> Column:
    """Minutes after midnight of an ``hhmm`` number from 0 to 2400; null if it is not a clock time."""
    value = F.col(hhmm)
    return F.when(value.between(0, 2400) & (value % 100 < 60), F.floor(value / 100) * 60 + value % 100)
