import pytest
from pyspark.sql import Row

from tessera.plans import airports as A
from tessera.plans import flights as FL
from tessera.plans import graph as GR
from tessera.sources import flights as src
from tests.oracle import assert_matches, connect


@pytest.fixture(scope="module")
def con(medium_dir):
    return connect(medium_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (FL.read_flights, FL.READ_FLIGHTS_SQL),
        (FL.rejected_flight_lines, FL.REJECTED_FLIGHT_LINES_SQL),
        (FL.total_delays, FL.TOTAL_DELAYS_SQL),
        (FL.format_flight_dates, FL.FORMAT_FLIGHT_DATES_SQL),
        (FL.format_flight_times, FL.FORMAT_FLIGHT_TIMES_SQL),
        (FL.flights_from_origin, FL.FLIGHTS_FROM_ORIGIN_SQL),
        (FL.delay_profiles, FL.DELAY_PROFILES_SQL),
        (FL.worst_delays, FL.WORST_DELAYS_SQL),
        (FL.flights_by_date, FL.FLIGHTS_BY_DATE_SQL),
        (FL.flights_by_times, FL.FLIGHTS_BY_TIMES_SQL),
        (GR.merge_routes, GR.MERGE_ROUTES_SQL),
        (GR.long_routes, GR.LONG_ROUTES_SQL),
        (GR.describe_routes, GR.DESCRIBE_ROUTES_SQL),
        (GR.distinct_airports, GR.DISTINCT_AIRPORTS_SQL),
        (GR.graph_size, GR.GRAPH_SIZE_SQL),
        (GR.longest_routes, GR.LONGEST_ROUTES_SQL),
        (GR.in_degree_ranking, GR.IN_DEGREE_RANKING_SQL),
        (GR.out_degree_ranking, GR.OUT_DEGREE_RANKING_SQL),
        (GR.total_degree_ranking, GR.TOTAL_DEGREE_RANKING_SQL),
        (A.read_airports, A.READ_AIRPORTS_SQL),
        (A.rejected_airport_lines, A.REJECTED_AIRPORT_LINES_SQL),
        (GR.route_triplets, GR.ROUTE_TRIPLETS_SQL),
        (GR.route_delay_summary, GR.ROUTE_DELAY_SUMMARY_SQL),
    ],
)
def test_flight_queries_match_sql(spark, medium_dir, con, query, sql):
    assert_matches(query(spark, medium_dir), con, sql)


GOOD = "2008,1,3,4,1141,1100,1341,1300,AO,7351,N13,120,120,100,41,41,A21,A37,1193,8,12,0,,0,10,5,0,5,40"


def _parse(spark, lines, na="drop"):
    df = spark.createDataFrame([Row(line_id=i, line=l) for i, l in enumerate(lines)], "line_id long, line string")
    return {r.line_id: r.status for r in src.parse_flight_lines(df, na).collect()}


def test_flight_line_cases(spark):
    fields = GOOD.split(",")
    spaced = " , ".join(fields)
    extra = GOOD + ",X9"
    short = ",".join(fields[:28])
    na_delay = ",".join(fields[:24] + ["NA"] * 5)
    bad = [",".join(fields[:18] + [v] + fields[19:]) for v in ["NA", "1.0", "", "3000000000"]]
    lines = ["Year,Month", GOOD, "  " + spaced + " \r", extra, short, na_delay] + bad + ["junk", ""]
    got = _parse(spark, lines)
    assert got[0] == "header"
    assert [got[i] for i in (1, 2, 3)] == ["ok"] * 3
    assert got[4] == "too_few_fields" and got[10] == "too_few_fields" and got[11] == "too_few_fields"
    assert got[5] == "bad_integer"
    assert [got[i] for i in range(6, 10)] == ["bad_integer"] * 4
    assert _parse(spark, [na_delay], na="zero")[0] == "ok"


def test_accepted_plus_rejected_plus_headers_is_every_line(spark, odd_dir):
    lines = FL.flight_lines(spark, odd_dir)
    parsed = src.parse_flight_lines(lines.select("line_id", "line"))
    counts = {r.status: r["count"] for r in parsed.groupBy("status").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert FL.read_flights(spark, odd_dir).count() == counts["ok"]


def test_airport_cases(spark):
    from tessera.sources.airports import parse_airport_lines
    # Made-up airport lines for the test.
    rows = [
        '"A01","North Field ","Alton","S1","USA",25.25,-119.5',
        '"A02","Strip",NA,NA,"USA",25.5,-119',
        '"A03","The \\"Old\\" Field","Bray","S3","USA",25.75,-118.5',
        '"A04","Bad","Cole","S4","USA",1.2.3,-118',
        '"iata","airport","city","state","country","lat","long"',
        "",
        '"A05" , "Spaced" , "Town" , "S5" , "USA" , 4O.1 , 2',
    ]
    df = spark.createDataFrame([Row(line_no=i, line=l) for i, l in enumerate(rows)], "line_no long, line string")
    got = {r.line_no: r for r in parse_airport_lines(df).collect()}
    assert got[0].status == "ok" and got[0].airport == "North Field" and got[0].latitude == pytest.approx(25.25)
    assert got[1].status == "ok" and got[1].city == "NA" and got[1].state == "NA"
    assert got[2].status == "ok" and got[2].airport == 'The "Old" Field'
    assert got[3].status == "bad_coordinate" and got[6].status == "bad_coordinate"
    assert got[4].status == "header" and got[5].status == "invalid_line"


def test_approx_quantiles_within_rank_error(spark, medium_dir):
    import math
    got = {r.origin: r for r in FL.approx_delay_quantiles(spark, medium_dir).collect()}
    values = {}
    for r in FL.flights(spark, medium_dir, na="zero").select("origin", "arr_delay").collect():
        values.setdefault(r.origin, []).append(r.arr_delay)
    assert set(got) == set(values)
    for origin, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[origin]
        assert row.n_flights == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
