"""On-time flight feed: raw CSV lines to typed flight records.

Each line is trimmed, split at commas with any surrounding whitespace, and
typed field by field with native expressions.  A line is accepted only when
every integer field parses; refused lines are kept, with a reason, for the
quarantine table.  Parsing is a narrow projection: no shuffle, and the work is
spread over however many tasks read the line table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.rows import keep_rows

# The 29 fields of a feed line, in order, with their types.
FLIGHT_FIELDS = [
    ("year", "int"),
    ("month", "int"),
    ("day_of_month", "int"),
    ("day_of_week", "int"),
    ("dep_time", "int"),
    ("crs_dep_time", "int"),
    ("arr_time", "int"),
    ("crs_arr_time", "int"),
    ("carrier", "string"),
    ("flight_num", "int"),
    ("tail_num", "string"),
    ("actual_elapsed", "int"),
    ("crs_elapsed", "int"),
    ("air_time", "int"),
    ("arr_delay", "int"),
    ("dep_delay", "int"),
    ("origin", "string"),
    ("dest", "string"),
    ("distance", "int"),
    ("taxi_in", "int"),
    ("taxi_out", "int"),
    ("cancelled", "int"),
    ("cancellation_code", "string"),
    ("diverted", "int"),
    ("carrier_delay", "int"),
    ("weather_delay", "int"),
    ("nas_delay", "int"),
    ("security_delay", "int"),
    ("late_aircraft_delay", "int"),
]
FLIGHT_COLUMNS = [name for name, _ in FLIGHT_FIELDS]
DELAY_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
N_FIELDS = len(FLIGHT_FIELDS)
HEADER_FIRST_FIELD = "Year"
BLANKS = "[ \\t\\r\\n]"
NA_MODES = ("drop", "zero")


def split_fields(line: Column) -> Column:
    """Fields of a feed line, without the blanks around them."""
    trimmed = F.regexp_replace(F.coalesce(line, F.lit("")), f"^{BLANKS}+|{BLANKS}+$", "")
    return F.split(trimmed, f"{BLANKS}*,{BLANKS}*")


def parse_flight_lines(lines: DataFrame, na: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every line of ``lines`` (``line_id, line`` plus ``keep`` columns).

    Returns ``line_id``, ``keep``, ``line``, the 29 typed fields and ``status``:
    ``ok``, ``header``, ``too_few_fields`` or ``bad_integer``.  With
    ``na='zero'`` a literal ``NA`` in one of the five delay causes reads as 0.
    """
    if na not in NA_MODES:
        raise ValueError(f"na must be one of {NA_MODES}, got {na!r}")
    split = lines.select("line_id", *keep, "line", split_fields(F.col("line")).alias("_f"))
    # The integer fields are checked together: their texts, comma-joined, must
    # match one pattern (a missing field shortens the join and fails it).  Only
    # then are they typed with try_cast (null outside the 32-bit range); casting
    # text such as NA would cost an exception per field.  They travel as one
    # array so the plan stays small for the optimizer.
    int_texts = []
    for i, (name, kind) in enumerate(FLIGHT_FIELDS):
        if kind != "int":
            continue
        raw = F.get(F.col("_f"), i)
        if na == "zero" and name in DELAY_CAUSES:
            raw = F.when(raw == "NA", F.lit("0")).otherwise(raw)
        int_texts.append(raw)
    n_ints = len(int_texts)
    joined_pattern = f"^([+-]?[0-9]+,){{{n_ints - 1}}}[+-]?[0-9]+$"
    shape = F.concat_ws(",", *int_texts).rlike(joined_pattern)
    ints = F.when(shape, F.array(*[t.try_cast("int") for t in int_texts]))
    staged = split.select(
        "line_id", *keep, "line",
        (F.get(F.col("_f"), 0) == HEADER_FIRST_FIELD).alias("_header"),
        F.size("_f").alias("_n"),
        "_f",
        ints.alias("_w"),
    )
    typed: list[Column] = []
    k = 0
    for i, (name, kind) in enumerate(FLIGHT_FIELDS):
        if kind == "string":
            typed.append(F.get(F.col("_f"), i).alias(name))
        else:
            typed.append(F.get(F.col("_w"), k).alias(name))
            k += 1
    all_ints = F.col("_w").isNotNull() & (F.size(F.array_compact("_w")) == n_ints)
    status = (
        F.when(F.col("_header"), "header")
        .when(F.col("_n") < N_FIELDS, "too_few_fields")
        .when(~all_ints, "bad_integer")
        .otherwise("ok")
    )
    parsed = staged.select("line_id", *keep, "line", *typed, status.alias("status"))
    return parsed


def accepted_flights(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    ok = keep_rows(parsed.drop("line"), lambda r: r["status"] == "ok")
    return ok.select("line_id", *keep, *FLIGHT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    refused = keep_rows(
        parsed.select("line_id", "line", "status"), lambda r: r["status"].isin("too_few_fields", "bad_integer")
    )
    return refused.select("line_id", "line", F.col("status").alias("reason"))


def read_flights(lines: DataFrame, na: str = "drop", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flights: one row per accepted line, ``line_id`` then the 29 fields."""
    return accepted_flights(parse_flight_lines(lines, na, keep), keep)


def rejected_flight_lines(lines: DataFrame, na: str = "drop") -> DataFrame:
    """``line_id, line, reason`` for every line that is neither a header nor accepted."""
    return rejected_lines(parse_flight_lines(lines, na))
