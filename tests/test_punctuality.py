from tessera.plans import punctuality as P
from tests.oracle import assert_matches, connect


def test_carrier_reliability_matches_sql(spark, medium_dir):
    assert_matches(P.carrier_reliability(spark, medium_dir), connect(medium_dir), P.CARRIER_RELIABILITY_SQL)


def test_outcomes_of_odd_flights(spark, scratch):
    # Made-up feed lines: the latest version counts, and NA times are no obstacle.
    line = "2008,1,3,4,NA,1955,NA,2225,WN,{number},N1,NA,150,NA,{late},NA,IAD,TPA,810,NA,NA,{cancelled},{code},{diverted},NA,NA,NA,NA,NA"
    cases = [(1, 20, 0, "", 0), (1, 3, 0, "", 0), (2, "NA", 1, "B", 0), (3, "NA", 0, "", 1), (4, 15, 0, "", 0), (5, 1, "NA", "", 0), (6, "NA", 1, "", 1)]
    rows = [
        (i, "a", i, line.format(number=n, late=late, cancelled=c, code=code, diverted=d))
        for i, (n, late, c, code, d) in enumerate(cases)
    ]
    rows.append((99, "a", 99, "Year,Month"))
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string").write.parquet(f"{scratch}/flight_lines.parquet")
    (found,) = P.carrier_reliability(spark, scratch).collect()
    assert found.asDict() == {
        "year": 2008, "month": 1, "carrier": "WN", "n_flights": 5, "n_cancelled": 2, "by_carrier": 0, "by_weather": 1,
        "by_nas": 0, "by_security": 0, "n_diverted": 1, "n_late": 1, "n_on_time": 1, "on_time_share": 0.2,
    }
