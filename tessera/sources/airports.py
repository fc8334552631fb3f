"""Airport list: quoted CSV-like lines to typed airports.

A valid line has seven comma-separated fields with optional blanks around the
commas: quoted ``iata``, ``airport`` and ``country``; ``city`` and ``state``
quoted or bare; bare numeric ``latitude`` and ``longitude``.  Inside quotes
``\\"`` stands for a quote.  The whole shape is one regular expression, so the
parser is a single narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.rows import keep_rows

# A quoted value, group = its raw text.  Nothing in it is tried twice, so long values need no deep stack.
_Q = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_QB = r'(?:' + _Q + r'|([^",]*))'    # quoted or bare value (two groups)
_BARE = r'([^",]*)'
_SEP = r"\s*,\s*"
# Full-line shape of an airport record; groups 1-9 hold the field texts.
AIRPORT_SHAPE = r"^\s*" + _SEP.join([_Q, _Q, _QB, _QB, _Q, _BARE, _BARE]) + r"\s*$"
# A coordinate: optional minus, digits with at most one dot, at least one digit.
COORDINATE_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
HEADER_PATTERN = r'^\s*"iata"\s*(,|$)'
BLANK_EDGES = r"^\s+|\s+$"


def _text(*groups: int) -> Column:
    raw = F.concat(*[F.regexp_extract(F.col("line"), AIRPORT_SHAPE, g) for g in groups])
    return F.regexp_replace(F.replace(raw, F.lit('\\"'), F.lit('"')), BLANK_EDGES, "")


def _coordinate(group: int) -> Column:
    return F.regexp_replace(F.regexp_extract(F.col("line"), AIRPORT_SHAPE, group), BLANK_EDGES, "")


def parse_airport_lines(lines: DataFrame) -> DataFrame:
    """All lines with typed fields and ``status``: ok, header, bad_coordinate or invalid_line."""
    line = F.coalesce(F.col("line"), F.lit(""))
    staged = lines.select(
        "line_no",
        "line",
        line.rlike(HEADER_PATTERN).alias("_header"),
        line.rlike(AIRPORT_SHAPE).alias("_shape"),
        _text(1).alias("iata"),
        _text(2).alias("airport"),
        _text(3, 4).alias("city"),
        _text(5, 6).alias("state"),
        _text(7).alias("country"),
        _coordinate(8).alias("_lat"),
        _coordinate(9).alias("_lon"),
    )
    good_coords = F.col("_lat").rlike(COORDINATE_PATTERN) & F.col("_lon").rlike(COORDINATE_PATTERN)
    status = (
        F.when(F.col("_header"), "header")
        .when(~F.col("_shape"), "invalid_line")
        .when(~good_coords, "bad_coordinate")
        .otherwise("ok")
    )
    return staged.select(
        "line_no", "line", "iata", "airport", "city", "state", "country",
        F.col("_lat").try_cast("float").alias("latitude"),
        F.col("_lon").try_cast("float").alias("longitude"),
        status.alias("status"),
    )


def read_airports(lines: DataFrame) -> DataFrame:
    """One typed row per valid airport line (repeats kept)."""
    return keep_rows(parse_airport_lines(lines).drop("line"), lambda r: r["status"] == "ok").drop("status")


def rejected_airport_lines(lines: DataFrame) -> DataFrame:
    parsed = parse_airport_lines(lines).select("line_no", "line", "status")
    refused = keep_rows(parsed, lambda r: r["status"].isin("bad_coordinate", "invalid_line"))
    return refused.select("line_no", "line", F.col("status").alias("reason"))


def first_listing(airports: DataFrame) -> DataFrame:
    """One row per code: the listing with the smallest ``line_no``."""
    return airports.groupBy("iata").agg(
        F.min_by(F.struct("airport", "city"), F.col("line_no")).alias("a")
    ).select("iata", "a.airport", "a.city")
