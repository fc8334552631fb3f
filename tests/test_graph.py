import heapq
import random

import pytest
from pyspark.sql import Row

from tessera.operators import graph as G
from tessera.plans import flights as FL
from tessera.plans import graph as GR

# Small multigraph: parallel edge 1->2, a sink (4) and a source-only vertex (5).
EDGES = [(1, 2, 100), (1, 2, 100), (1, 3, 1500), (2, 1, 100), (2, 3, 200), (3, 1, 1500), (3, 4, 1000), (5, 1, 50)]
# PageRank of the same graph from Spark GraphX at tolerance 0.001.
GRAPHX_RANKS = {"1": 1.537691, "2": 1.158605, "3": 1.214173, "4": 0.802285, "5": 0.287247}


@pytest.fixture()
def small_flights(spark):
    return spark.createDataFrame(
        [Row(origin=str(a), dest=str(b), distance=d) for a, b, d in EDGES], "origin string, dest string, distance int"
    )


def test_small_graph_degrees_and_size(small_flights):
    routes = G.merge_routes(small_flights)
    size = G.graph_size(routes).first()
    assert (size.n_flights, size.n_airports, size.n_routes, size.n_long_routes) == (8, 5, 7, 2)
    assert {r.code: r.degree for r in G.in_degrees(routes).collect()} == {"1": 3, "2": 2, "3": 2, "4": 1}
    assert {r.code: r.degree for r in G.out_degrees(routes).collect()} == {"1": 3, "2": 2, "3": 2, "5": 1}
    assert {r.code: r.degree for r in G.total_degrees(routes).collect()} == {"1": 6, "2": 4, "3": 4, "4": 1, "5": 1}


def test_small_graph_pagerank_matches_graphx(small_flights):
    routes = G.merge_routes(small_flights)
    ranks = {r.code: r.rank for r in G.pagerank(routes, G.distinct_airports(routes)).collect()}
    for code, want in GRAPHX_RANKS.items():
        assert ranks[code] == pytest.approx(want, abs=1e-6)
    assert sum(ranks.values()) == pytest.approx(5.0)


def test_small_graph_shortest_paths(small_flights):
    routes = G.merge_routes(small_flights)
    got = {r.code: (r.distance, r.hops, r.path) for r in G.shortest_paths(routes, G.distinct_airports(routes), "1").collect()}
    assert got["1"] == (0, 0, ["1"])
    assert got["2"] == (100, 1, ["1", "2"])
    assert got["3"] == (300, 2, ["1", "2", "3"])
    assert got["4"] == (1300, 3, ["1", "2", "3", "4"])
    assert got["5"] == (None, None, None)


def _dijkstra(edges, source):
    """Brute-force Dijkstra over (distance, hops, path) labels, smallest first."""
    adj = {}
    for a, b, w in edges:
        adj.setdefault(a, []).append((b, w))
    best = {source: (0, 0, [source])}
    heap = [(0, 0, [source])]
    while heap:
        d, h, p = heapq.heappop(heap)
        u = p[-1]
        if best.get(u) != (d, h, p):
            continue
        for v, w in adj.get(u, []):
            cand = (d + w, h + 1, p + [v])
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(heap, cand)
    return best


def test_shortest_paths_match_brute_force(spark, medium_dir):
    fl = FL.flights(spark, medium_dir)
    edges = [(r.origin, r.dest, r.distance) for r in fl.select("origin", "dest", "distance").distinct().collect()]
    source = FL.busiest_origin(fl)
    want = _dijkstra(edges, source)
    got = GR.shortest_paths(spark, medium_dir).collect()
    codes = {a for a, _, _ in edges} | {b for _, b, _ in edges}
    assert {r.code for r in got} == codes
    for r in got:
        if r.code in want:
            assert (r.distance, r.hops, list(r.path)) == tuple(want[r.code][:2]) + (want[r.code][2],)
        else:
            assert r.distance is None and r.path is None


def test_pagerank_laws(spark, medium_dir):
    ranks = GR.pagerank(spark, medium_dir).collect()
    n = GR.graph_size(spark, medium_dir).first().n_airports
    assert len(ranks) == n and sum(r.rank for r in ranks) == pytest.approx(n)
    top = GR.top_airports_by_rank(spark, medium_dir).collect()
    assert [r.position for r in sorted(top, key=lambda r: r.position)] == list(range(1, 11))


def test_network_summary_is_consistent(spark, medium_dir, scratch):
    s = GR.flight_network_summary(spark, medium_dir, report_dir=scratch).first()
    size = GR.graph_size(spark, medium_dir).first()
    assert (s.n_flights, s.n_airports, s.n_routes, s.n_long_routes) == tuple(size)
    path = GR.path_between(spark, medium_dir).first()
    assert s.path_miles == path.distance
    assert s.busiest == GR.total_degree_ranking(spark, medium_dir).where("position = 1").first().code


def test_vertex_ids_unique(spark, medium_dir):
    ids = GR.vertex_ids(spark, medium_dir).collect()
    assert len({r.vertex_id for r in ids}) == len(ids)


def test_distributed_state_rounds_give_the_same_answers(small_flights, monkeypatch):
    routes = G.merge_routes(small_flights)
    verts = G.distinct_airports(routes)
    local = {r.code: r.rank for r in G.pagerank(routes, verts).collect()}
    paths = {r.code: (r.distance, r.hops, r.path) for r in G.shortest_paths(routes, verts, "1").collect()}
    monkeypatch.setattr(G, "STATE_BROADCAST_MAX_VERTICES", 0)
    monkeypatch.setattr(G, "BROADCAST_MAX_ROWS", 0)
    spread = {r.code: r.rank for r in G.pagerank(routes, verts).collect()}
    assert spread == pytest.approx(local)
    assert {r.code: (r.distance, r.hops, r.path) for r in G.shortest_paths(routes, verts, "1").collect()} == paths


def test_shortest_path_ties(spark):
    # S->A->T and S->B->T both 10 miles in 2 hops: the smaller code list wins.
    # S->T direct is also 10 miles: one hop beats two.  S->C->D->E equals S->E's 30 miles with more hops.
    edges = [("S", "A", 5), ("A", "T", 5), ("S", "B", 5), ("B", "T", 5), ("S", "C", 10), ("C", "D", 10),
             ("D", "E", 10), ("S", "E", 30), ("B", "X", 1), ("A", "X", 1)]
    df = spark.createDataFrame([Row(origin=a, dest=b, distance=d) for a, b, d in edges])
    routes = G.merge_routes(df)
    got = {r.code: (r.distance, r.hops, r.path) for r in G.shortest_paths(routes, G.distinct_airports(routes), "S").collect()}
    assert got["T"] == (10, 2, ["S", "A", "T"])
    assert got["X"] == (6, 2, ["S", "A", "X"])
    assert got["E"] == (30, 1, ["S", "E"])
    with_direct = G.merge_routes(df.unionByName(spark.createDataFrame([Row(origin="S", dest="T", distance=10)])))
    got2 = {r.code: (r.distance, r.hops, r.path) for r in G.shortest_paths(with_direct, G.distinct_airports(with_direct), "S").collect()}
    assert got2["T"] == (10, 1, ["S", "T"])


def test_busiest_origin_from_routes_equals_flight_count(spark, medium_dir):
    fl = FL.flights(spark, medium_dir)
    assert GR.busiest_from_routes(G.merge_routes(fl)) == FL.busiest_origin(fl)


def test_pagerank_matches_recursive_sql(spark, medium_dir):
    from tests.oracle import assert_matches, connect
    con = connect(medium_dir)
    assert_matches(GR.pagerank(spark, medium_dir), con, GR.PAGERANK_SQL)
    assert_matches(GR.top_airports_by_rank(spark, medium_dir), con, GR.TOP_AIRPORTS_BY_RANK_SQL)


def test_paths_match_recursive_sql(spark, medium_dir):
    from tests.oracle import assert_matches, connect
    con = connect(medium_dir)
    assert_matches(GR.shortest_paths(spark, medium_dir), con, GR.SHORTEST_PATHS_SQL)
    assert_matches(GR.path_between(spark, medium_dir), con, GR.PATH_BETWEEN_SQL)


def test_network_summary_matches_sql(spark, medium_dir, scratch):
    from tests.oracle import assert_matches, connect
    summary = GR.flight_network_summary(spark, medium_dir, report_dir=scratch)
    assert_matches(summary, connect(medium_dir), GR.FLIGHT_NETWORK_SUMMARY_SQL)


def _hops(edges, source):
    """Fewest flights from ``source`` to every airport that it reaches."""
    found, level = {source: 0}, [source]
    while level:
        level = sorted({b for a, b in edges if a in level} - set(found))
        found.update(dict.fromkeys(level, max(found.values()) + 1))
    return found


@pytest.mark.parametrize("n_airports, n_flights, rounds", [(12, 25, 1), (90, 170, 4), (150, 160, 2)])
def test_closure_impact_matches_a_plain_search(spark, n_airports, n_flights, rounds):
    chosen = random.Random(n_airports)
    edges = {(f"A{chosen.randrange(n_airports):03}", f"A{chosen.randrange(n_airports):03}") for _ in range(n_flights)}
    flights = spark.createDataFrame([(a, b, 1) for a, b in sorted(edges) * 2], "origin string, dest string, distance int")
    routes = G.merge_routes(flights)
    codes = {c for e in edges for c in e}
    closed = max(sorted(codes), key=lambda c: sum(e.count(c) for e in edges))
    open_edges = {e for e in edges if closed not in e}
    want = {}
    for v in codes - {closed}:
        before, after = _hops(edges, v), _hops(open_edges, v)
        targets = set(after) - {v}
        want[v] = (len(set(before) - {v, closed}), len(targets), sum(after[t] > before[t] for t in targets))
    found = G.closure_impact(routes, G.distinct_airports(routes), closed, rounds).collect()
    assert {r.code: tuple(r)[1:] for r in found} == want
    assert len(found) == len(want)


def test_closure_impact_of_the_busiest_airport(spark, small_dir, scratch):
    busiest = GR.total_degree_ranking(spark, small_dir).where("position = 1").first().code
    impact = GR.closure_impact(spark, small_dir, report_dir=scratch).collect()
    assert {r.code for r in impact} == {r.code for r in GR.distinct_airports(spark, small_dir).collect()} - {busiest}
    assert all(r.n_longer <= r.reachable_after <= r.reachable_before for r in impact)
