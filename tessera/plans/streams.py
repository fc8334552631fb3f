"""Streaming queries run to completion over a table folder.

Each query starts its stream with an ``availableNow`` trigger (everything that
has arrived, in as many micro-batches as the source yields), waits for it, and
returns the result table.  Running it again with the same ``state_dir``
resumes from the stored progress and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.flights import FLIGHTS_ZERO_CTE
from tessera.plans.text import WORD_COUNTS_SQL
from tessera.plans.flights import FLIGHTS_CTE
from tessera.session import output_dir, table_path
from tessera.streaming import jobs
from tessera.streaming.common import read_sink

INGEST_COLUMNS = ["line_id", "year", "month", "day_of_month", "origin", "dest", "distance", "arr_delay"]


def streaming_word_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Word counts kept current while text lines arrive; returns the counts so far."""
    out = state_dir or output_dir(spark, "streaming_word_counts")
    jobs.word_counts_stream(spark, table_path(data_dir, "text_lines"), out).awaitTermination()
    return jobs.current_word_counts(spark, out)


def streaming_flight_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Parse the feed as lines arrive into flights and quarantine tables; returns the flights."""
    out = state_dir or output_dir(spark, "streaming_flight_ingest")
    jobs.flight_ingest_stream(spark, table_path(data_dir, "flight_lines"), out).awaitTermination()
    schema = "line_id bigint, " + ", ".join(f"{c} {'string' if c in ('origin', 'dest') else 'int'}" for c in INGEST_COLUMNS[1:])
    return read_sink(spark, f"{out}/flights", schema).select(*INGEST_COLUMNS)


def daily_delay_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per day and origin: flights, delayed flights and mean arrival delay, kept current as lines arrive."""
    out = state_dir or output_dir(spark, "daily_delay_stream")
    jobs.daily_delay_stream(spark, table_path(data_dir, "flight_lines"), out).awaitTermination()
    return jobs.current_daily_delays(spark, out)


# Plain-SQL statements of the final results.
STREAMING_WORD_COUNTS_SQL = WORD_COUNTS_SQL
STREAMING_FLIGHT_INGEST_SQL = FLIGHTS_CTE + f"SELECT {', '.join(INGEST_COLUMNS)} FROM flights"
DAILY_DELAY_STREAM_SQL = FLIGHTS_ZERO_CTE + """
, dated AS (
    SELECT TRY_CAST(printf('%04d-%02d-%02d', year, month, day_of_month) AS DATE) AS flight_date, origin, arr_delay
    FROM flights WHERE year BETWEEN 1 AND 9999
)
SELECT flight_date, origin, count(*)::BIGINT AS n_flights, count(*) FILTER (WHERE arr_delay >= 15)::BIGINT AS n_delayed,
       avg(arr_delay)::DOUBLE AS avg_arr_delay
FROM dated WHERE flight_date IS NOT NULL GROUP BY flight_date, origin
"""
