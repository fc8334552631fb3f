"""Connections between scheduled flights."""

import random
from collections import Counter
from datetime import datetime, timedelta

from tessera.operators import schedule as S
from tessera.plans import schedule as P
from tessera.plans.graph import busiest_from_routes, routes_of
from tessera.session import write_and_read
from tests.oracle import assert_matches, connect


def test_missed_connections_match_sql(spark, small_dir, medium_dir, odd_dir, scratch):
    for i, folder in enumerate((small_dir, medium_dir, odd_dir)):
        assert_matches(P.missed_connections(spark, folder, f"{scratch}/{i}"), connect(folder), P.MISSED_CONNECTIONS_SQL)


def test_connections_match_a_plain_count(spark):
    chosen = random.Random(5)
    flights = [
        (i, chosen.choice("ABC"), chosen.choice("ABC"), chosen.randrange(-20, 90), chosen.randrange(-20, 90), t, t + chosen.randrange(20, 300))
        for i, t in enumerate(chosen.randrange(-2000, 2000) for _ in range(300))
    ]
    frame = spark.createDataFrame(
        flights, "line_id int, origin string, dest string, arr_delay int, dep_delay int, departs bigint, arrives bigint"
    )
    every, missed = Counter(), Counter()
    for _, came_from, airport, late, _, _, arrives in flights:
        for _, origin, dest, _, leaves_late, departs, _ in flights:
            if origin == airport and dest != came_from and 30 <= departs - arrives <= 180:
                every[airport] += 1
                missed[airport] += departs + leaves_late - arrives - late < 30
    found = S.connection_counts(frame).collect()
    assert {r.airport: (r.n_connections, r.n_missed) for r in found} == {a: (n, missed[a]) for a, n in every.items()}


def test_flights_on_the_time_line(spark):
    columns = "line_id int, year int, month int, day_of_month int, crs_dep_time int, crs_arr_time int, origin string, dest string, arr_delay int, dep_delay int"
    day = 13_879 * 1440  # 1 January 2008
    cases = {
        (2008, 1, 1, 930, 1105): (day + 570, day + 665),
        (2008, 1, 1, 2330, 45): (day + 1410, day + 1485),
        (2008, 1, 1, 2200, 2400): (day + 1320, day + 1440),
        (2008, 1, 1, 1000, 940): (day + 600, day + 580),  # into an earlier time zone
        (2008, 2, 30, 930, 1105): None,
        (2008, 1, 1, 960, 1105): None,
        (2008, 1, 1, 930, 2401): None,
    }
    rows = [(i, *case, "A", "B", 0, 0) for i, case in enumerate(cases)] + [(99, *next(iter(cases)), "A", "B", 0, 0)]
    found = S.scheduled_flights(spark.createDataFrame(rows, columns)).collect()
    assert {r.line_id: (r.departs, r.arrives) for r in found} == {i: t for i, t in enumerate(cases.values()) if t}


def _plain_arrivals(flights, source, start):
    """Earliest arrival and fewest flights by airport, trying every flight after every number of flights."""
    best = {}
    before = {source: start - 30}
    for n in range(1, len(flights) + 1):
        after = dict(before)
        for _, origin, dest, departs, arrives in flights:
            if dest != source and origin in before and departs >= before[origin] + 30 and arrives < after.get(dest, 10 ** 9):
                after[dest] = arrives
                best[dest] = (arrives, n)
        if after == before:
            break
        before = after
    return best


def test_earliest_arrivals_match_a_plain_search(spark, scratch):
    chosen = random.Random(8)
    # Some flights land before they leave, in an earlier time zone.
    flights = [
        (i, chosen.choice("ABCDEFGHIJ"), chosen.choice("ABCDEFGHIJ"), t, t + chosen.randrange(-60, 400))
        for i, t in enumerate(chosen.randrange(0, 3000) for _ in range(150))
    ]
    frame = spark.createDataFrame(flights, "line_id bigint, origin string, dest string, departs bigint, arrives bigint")
    by_id = {f[0]: f for f in flights}
    for start in (0, 700, 5000):
        folder = f"{scratch}/{start}"
        found = S.earliest_arrivals(frame, "A", start, lambda df, n: write_and_read(df, f"{folder}/{n % 2}")).collect()
        assert {r.code: (r.arrives, r.n_flights) for r in found} == _plain_arrivals(flights, "A", start)
        for r in found:
            place, ready = "A", start
            for line_id in r.itinerary:
                _, origin, dest, departs, arrives = by_id[line_id]
                assert origin == place and departs >= ready and dest != "A"
                place, ready = dest, arrives + 30
            assert (place, ready - 30, len(r.itinerary)) == (r.code, r.arrives, r.n_flights)


def test_journeys_of_the_tables_match_a_plain_search(spark, small_dir, odd_dir, scratch):
    for i, folder in enumerate((small_dir, odd_dir)):
        rows = P.earliest_arrivals(spark, folder, report_dir=f"{scratch}/{i}").collect()
        flights = [tuple(r) for r in spark.read.parquet(f"{scratch}/{i}/schedule").collect()]
        source = busiest_from_routes(routes_of(spark, folder))
        start = datetime(2008, 1, 1)
        want = _plain_arrivals(flights, source, int((start - datetime(1970, 1, 1)).total_seconds()) // 60)
        texts = {code: (str(datetime(1970, 1, 1) + timedelta(minutes=t))[:16], n) for code, (t, n) in want.items()}
        assert {r.code: (r.arrival, r.n_flights) for r in rows} == texts
