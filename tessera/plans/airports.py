"""Queries over the delivered airport list (``airport_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import read_table
from tessera.sources import airports as src


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed airports of every valid line; repeats and repeated codes stay."""
    return src.read_airports(read_table(spark, data_dir, "airport_lines"))


def rejected_airport_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of airport lines: ``bad_coordinate`` or ``invalid_line``."""
    return src.rejected_airport_lines(read_table(spark, data_dir, "airport_lines"))


# Plain-SQL statement of the parser over a view ``airport_lines``.
_QUOTED = r'"((?:[^"\\]|\\.)*)"'
_EITHER = rf'(?:{_QUOTED}|([^",]*))'
_FIELDS = [_QUOTED, _QUOTED, _EITHER, _EITHER, _QUOTED, '([^",]*)', '([^",]*)']
_SHAPE = r"^\s*" + r"\s*,\s*".join(_FIELDS) + r"\s*$"
_COORD = src.COORDINATE_PATTERN


def _g(*groups: int) -> str:
    raw = " || ".join(f"regexp_extract(coalesce(line, ''), '{_SHAPE}', {g})" for g in groups)
    return rf"""regexp_replace(replace({raw}, '\"', '"'), '^\s+|\s+$', '', 'g')"""


AIRPORTS_CTE = rf"""
WITH staged AS (
    SELECT line_no, line,
           regexp_matches(coalesce(line, ''), '{src.HEADER_PATTERN}') AS is_header,
           regexp_matches(coalesce(line, ''), '{_SHAPE}') AS shape,
           {_g(1)} AS iata, {_g(2)} AS airport, {_g(3, 4)} AS city, {_g(5, 6)} AS state, {_g(7)} AS country,
           regexp_replace(regexp_extract(coalesce(line, ''), '{_SHAPE}', 8), '^\s+|\s+$', '', 'g') AS lat,
           regexp_replace(regexp_extract(coalesce(line, ''), '{_SHAPE}', 9), '^\s+|\s+$', '', 'g') AS lon
    FROM airport_lines
), airports_all AS (
    SELECT *, CASE WHEN is_header THEN 'header' WHEN NOT shape THEN 'invalid_line'
                   WHEN NOT (regexp_matches(lat, '{_COORD}') AND regexp_matches(lon, '{_COORD}'))
                   THEN 'bad_coordinate' ELSE 'ok' END AS status
    FROM staged
), airports AS (
    SELECT line_no, iata, airport, city, state, country,
           TRY_CAST(lat AS FLOAT) AS latitude, TRY_CAST(lon AS FLOAT) AS longitude
    FROM airports_all WHERE status = 'ok'
)
"""
READ_AIRPORTS_SQL = AIRPORTS_CTE + "SELECT * FROM airports"
REJECTED_AIRPORT_LINES_SQL = AIRPORTS_CTE + (
    "SELECT line_no, line, status AS reason FROM airports_all WHERE status IN ('bad_coordinate', 'invalid_line')"
)
