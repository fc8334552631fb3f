"""Every line of a raw table is accounted for exactly once by its parser."""

from pyspark.sql import functions as F

from tessera.session import read_table
from tessera.sources import airports, connections, digits, flights, points


def _statuses(df):
    return {r["status"]: r["n"] for r in df.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_flight_lines_law(spark, odd_dir):
    lines = read_table(spark, odd_dir, "flight_lines")
    parsed = flights.parse_flight_lines(lines.select("line_id", "line"))
    counts = _statuses(parsed)
    accepted = flights.read_flights(lines.select("line_id", "line")).count()
    rejected = flights.rejected_flight_lines(lines.select("line_id", "line")).count()
    assert accepted + rejected + counts.get("header", 0) == lines.count()
    assert parsed.select("line_id").distinct().count() == lines.count()


def test_airport_lines_law(spark, odd_dir):
    lines = read_table(spark, odd_dir, "airport_lines")
    counts = _statuses(airports.parse_airport_lines(lines))
    assert airports.read_airports(lines).count() + airports.rejected_airport_lines(lines).count() + counts.get(
        "header", 0) == lines.count()


def test_connection_lines_law(spark, odd_dir):
    lines = read_table(spark, odd_dir, "conn_lines")
    assert connections.read_connections(lines).count() + connections.rejected_connection_lines(lines).count() == lines.count()


def test_digit_lines_law(spark, odd_dir):
    lines = read_table(spark, odd_dir, "digit_lines")
    counts = _statuses(digits.parse_digit_lines(lines))
    accepted = digits.read_digits(lines).count()
    assert accepted + digits.rejected_digit_lines(lines).count() + counts.get("skipped", 0) == lines.count()
    widths = digits.read_digits(lines).select(F.max(F.array_max("indices")).alias("m")).first().m
    assert widths is None or widths < digits.N_FEATURES


def test_point_lines_law(spark, odd_dir):
    lines = read_table(spark, odd_dir, "point_lines")
    assert points.read_points(lines).count() + points.rejected_point_lines(lines).count() == lines.count()


def test_long_quoted_fields_and_trailing_returns(spark):
    from tessera.sources import airports, points

    name, quotes = "x" * 100_000, '\\"' * 10_000
    lines = [f'"AAA","{name}","b","c","USA",1.5,2.5', f'"BBB","{quotes}","b","c","USA",1.5,2.5']
    df = spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")
    found = {r.iata: r.airport for r in airports.read_airports(df).collect()}
    assert found == {"AAA": name, "BBB": '"' * 10_000}
    df = spark.createDataFrame([(1, "points_b.tsv", "1.5\t2\r"), (2, "points_b.tsv", "1.5\t2")], "line_id bigint, file_name string, line string")
    assert [r.line_id for r in points.read_points(df).collect()] == [2]
