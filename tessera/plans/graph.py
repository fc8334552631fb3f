"""Flight-network queries: routes, degrees, PageRank, shortest paths, summary.

The network is built from the accepted flights: one directed edge per flight.
Everything downstream starts from ``merge_routes`` (one row per ordered airport
pair with its flight count), which is a partial + final aggregate and is far
smaller than the flights; degrees, sizes and PageRank weights are sums over it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.flights import route_sentence
from tessera.operators import graph as G
from tessera.operators.models import run_parallel
from tessera.operators.ranking import small_top_positions, with_position
from tessera.plans.flights import FLIGHTS_CTE, FLIGHTS_ZERO_CTE, flights, worst_delays_of
from tessera.session import output_dir, read_table, write_and_read
from tessera.plans.airports import AIRPORTS_CTE
from tessera.sources.airports import first_listing, read_airports
from tessera.sources.flights import DELAY_CAUSES


def routes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.merge_routes(flights(spark, data_dir).select("origin", "dest", "distance"))


def merge_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One route per ordered airport pair: least distance and flight count."""
    return routes_of(spark, data_dir)


def long_routes(spark: SparkSession, data_dir: str, miles: int = 1000) -> DataFrame:
    """Routes strictly longer than ``miles``: ``origin, dest, distance, n_flights``."""
    return G.long_routes(routes_of(spark, data_dir), miles)


def describe_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per route naming both airports and the distance."""
    return routes_of(spark, data_dir).select("origin", "dest", route_sentence().alias("sentence"))


def distinct_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every code seen as origin or destination of a parsed flight."""
    return G.distinct_airports(routes_of(spark, data_dir))


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """64-bit id per airport code; the job fails loudly on an id collision."""
    return G.vertex_ids(distinct_airports(spark, data_dir))


def graph_size(spark: SparkSession, data_dir: str, miles: int = 1000) -> DataFrame:
    """One row: flights, airports, routes and routes longer than ``miles``."""
    return G.graph_size(routes_of(spark, data_dir), miles)


def longest_routes_of(routes: DataFrame, miles: int = 1000) -> DataFrame:
    ranked = with_position(
        G.long_routes(routes, miles).select("origin", "dest", "distance"),
        [F.desc("distance"), F.asc("origin"), F.asc("dest")],
    )
    return ranked.select("position", "origin", "dest", "distance", route_sentence().alias("sentence"))


def longest_routes(spark: SparkSession, data_dir: str, miles: int = 1000) -> DataFrame:
    """Routes over ``miles``, longest first, each with its sentence."""
    return longest_routes_of(routes_of(spark, data_dir), miles)


def _ranking(degrees: DataFrame) -> DataFrame:
    return with_position(degrees, [F.desc("degree"), F.asc("code")]).select("position", "code", "degree")


def in_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport with arriving flights, ranked by their number, then code."""
    return _ranking(G.in_degrees(routes_of(spark, data_dir)))


def out_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport with departing flights, ranked by their number, then code."""
    return _ranking(G.out_degrees(routes_of(spark, data_dir)))


def total_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport ranked by arriving plus departing flights, then code."""
    return _ranking(G.total_degrees(routes_of(spark, data_dir)))


def pagerank_of(routes: DataFrame, tol: float = 0.001) -> DataFrame:
    return G.pagerank(routes, G.distinct_airports(routes), tol=tol)


def closure_impact(
    spark: SparkSession, data_dir: str, closed: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """What closing one airport, by default the busiest, does to every other airport's connections."""
    routes = routes_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    if closed is None:
        busiest = G.total_degrees(routes).orderBy(F.desc("degree"), F.asc("code")).first()
        closed = busiest["code"] if busiest else ""
    impact = G.closure_impact(routes, G.distinct_airports(routes), closed)
    report = write_and_read(impact, report_dir or output_dir(spark, "closure_impact"))
    routes.unpersist()
    return report


def pagerank(spark: SparkSession, data_dir: str, tol: float = 0.001) -> DataFrame:
    """Delta-propagation PageRank of every airport (tolerance ``tol``)."""
    routes = routes_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return pagerank_of(routes, tol)


def top_by_rank(ranks: DataFrame, k: int = 10) -> DataFrame:
    ordered = ranks.withColumn("_r", F.round("rank", 6))
    return small_top_positions(ordered, [F.desc("_r"), F.asc("code")], k).select("position", "code", "rank")


def top_airports_by_rank(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` airports with the highest PageRank (rounded to 6 places; ties by code)."""
    return top_by_rank(pagerank(spark, data_dir), k)


def busiest_from_routes(routes: DataFrame) -> str | None:
    """The origin with the most flights (ties to the smallest code), from merged routes.

    Equal to counting flights per origin, but reads the small routes table
    instead of another pass over every flight.
    """
    row = G.out_degrees(routes).orderBy(F.desc("degree"), F.asc("code")).select("code").first()
    return row["code"] if row else None


def default_target(routes: DataFrame, source: str | None) -> str | None:
    """The code other than ``source`` with the most arriving flights (ties: smallest)."""
    row = (
        G.in_degrees(routes).where(F.col("code") != F.lit(source))
        .orderBy(F.desc("degree"), F.asc("code")).select("code").first()
    )
    return row["code"] if row else None


def shortest_paths(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Least-distance path from ``source`` (default: busiest origin) to every airport."""
    routes = routes_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    source = source if source is not None else busiest_from_routes(routes)
    return G.shortest_paths(routes, G.distinct_airports(routes), source)


def path_between_of(routes: DataFrame, source: str | None, target: str | None) -> DataFrame:
    spark = routes.sparkSession
    ends = spark.createDataFrame([(source, target)], "source string, target string")
    if source is None:
        paths = spark.createDataFrame([], "code string, distance bigint, hops int, path array<string>")
    else:
        paths = G.shortest_paths(routes, G.distinct_airports(routes), source)
    return ends.join(paths, ends["target"] == paths["code"], "left").select(
        "source", "target", "distance", "hops", "path"
    )


def path_between(
    spark: SparkSession, data_dir: str, source: str | None = None, target: str | None = None
) -> DataFrame:
    """Shortest route from ``source`` (default busiest origin) to ``target``
    (default the most-arrived-at other airport)."""
    routes = routes_of(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    source = source if source is not None else busiest_from_routes(routes)
    target = target if target is not None else default_target(routes, source)
    return path_between_of(routes, source, target)


def route_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route with both endpoints' airport name and city (first listing wins)."""
    routes = routes_of(spark, data_dir)
    listed = first_listing(read_airports(read_table(spark, data_dir, "airport_lines")))
    o = listed.select(F.col("iata").alias("origin"), F.col("airport").alias("origin_airport"),
                      F.col("city").alias("origin_city"))
    d = listed.select(F.col("iata").alias("dest"), F.col("airport").alias("dest_airport"),
                      F.col("city").alias("dest_city"))
    return routes.join(o, "origin", "left").join(d, "dest", "left").select(
        "origin", "dest", "distance", "origin_airport", "origin_city", "dest_airport", "dest_city"
    )


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: flights, mean arrival delay and share delayed 15+ minutes, with airport names.

    Flights are read with NA delay causes as 0, so every flight with an arrival
    delay counts; the per-route sums are partial aggregates, so a hub's routes
    are combined inside each task before the shuffle.
    """
    fl = flights(spark, data_dir, na="zero")
    per_route = fl.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.avg("arr_delay").alias("avg_arr_delay"),
        F.avg((F.col("arr_delay") >= 15).cast("double")).alias("delayed_share"),
    )
    listed = first_listing(read_airports(read_table(spark, data_dir, "airport_lines")))
    o = listed.select(F.col("iata").alias("origin"), F.col("airport").alias("origin_airport"))
    d = listed.select(F.col("iata").alias("dest"), F.col("airport").alias("dest_airport"))
    return per_route.join(o, "origin", "left").join(d, "dest", "left").select(
        "origin", "dest", "origin_airport", "dest_airport", "n_flights", "avg_arr_delay", "delayed_share"
    )


def flight_network_summary(
    spark: SparkSession,
    data_dir: str,
    origin: str | None = None,
    source: str | None = None,
    target: str | None = None,
    miles: int = 1000,
    report_dir: str | None = None,
) -> DataFrame:
    """Whole flight-graph job.

    Parses the feed once, keeps the flights and merged routes in memory, writes
    the long-route report, top ten airports by PageRank, worst delays from the
    chosen origin, the three degree rankings and the chosen shortest path as
    tables under ``report_dir``, and returns one row of headline values.
    """
    base = report_dir or output_dir(spark, "flight_network_summary")
    used = flights(spark, data_dir).select("origin", "dest", "distance", *DELAY_CAUSES)
    fl = used.persist(StorageLevel.MEMORY_AND_DISK)
    routes = G.merge_routes(fl.select("origin", "dest", "distance")).persist(StorageLevel.MEMORY_AND_DISK)
    busiest_from = busiest_from_routes(routes)
    origin = origin if origin is not None else busiest_from
    source = source if source is not None else busiest_from
    target = target if target is not None else default_target(routes, source)

    def save(df: DataFrame, name: str) -> DataFrame:
        path = f"{base}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    # The reports are independent; the iterative ones are latency-bound, so all
    # are submitted at once and share the cluster.
    tasks = {
        "graph_size": lambda: G.graph_size(routes, miles).first(),
        "longest_routes": lambda: save(longest_routes_of(routes, miles), "longest_routes"),
        "top_airports_by_rank": lambda: save(top_by_rank(pagerank_of(routes)), "top_airports_by_rank"),
        "worst_delays": lambda: save(worst_delays_of(fl, origin), "worst_delays"),
        "in_degree_ranking": lambda: save(_ranking(G.in_degrees(routes)), "in_degree_ranking"),
        "out_degree_ranking": lambda: save(_ranking(G.out_degrees(routes)), "out_degree_ranking"),
        "total_degree_ranking": lambda: save(_ranking(G.total_degrees(routes)), "total_degree_ranking"),
        "path_between": lambda: save(path_between_of(routes, source, target), "path_between"),
    }
    done = dict(zip(tasks, run_parallel(list(tasks.values()), lambda fn: fn(), parallelism=len(tasks))))
    size, top, worst, total, path = (
        done["graph_size"], done["top_airports_by_rank"], done["worst_delays"], done["total_degree_ranking"],
        done["path_between"],
    )

    def first_of(df: DataFrame, col: str):
        row = df.where(F.col("position") == 1).select(col).first()
        return row[col] if row else None

    path_row = path.select("distance").first()
    summary = spark.createDataFrame(
        [(
            size["n_flights"], size["n_airports"], size["n_routes"], size["n_long_routes"],
            first_of(top, "code"), first_of(total, "code"), first_of(worst, "total_delay"),
            path_row["distance"] if path_row else None,
        )],
        "n_flights bigint, n_airports bigint, n_routes bigint, n_long_routes bigint, top_ranked string, "
        "busiest string, worst_total_delay int, path_miles bigint",
    )
    result = save(summary, "summary")
    fl.unpersist()
    routes.unpersist()
    return result


# ---------------------------------------------------------------------------
# Plain-SQL statements over views ``flight_lines`` and ``airport_lines``.

MERGE_ROUTES_SQL = FLIGHTS_CTE + "SELECT origin, dest, distance, n_flights FROM routes"
LONG_ROUTES_SQL = FLIGHTS_CTE + "SELECT origin, dest, distance, n_flights FROM routes WHERE distance > 1000"
DESCRIBE_ROUTES_SQL = FLIGHTS_CTE + (
    "SELECT origin, dest, printf('Distance  from %s to %s is %d.', origin, dest, distance) AS sentence FROM routes"
)
DISTINCT_AIRPORTS_SQL = FLIGHTS_CTE + "SELECT origin AS code FROM flights UNION SELECT dest FROM flights"
GRAPH_SIZE_SQL = FLIGHTS_CTE + """
SELECT (SELECT count(*) FROM flights)::BIGINT AS n_flights,
       (SELECT count(*) FROM (SELECT origin FROM flights UNION SELECT dest FROM flights))::BIGINT AS n_airports,
       (SELECT count(*) FROM routes)::BIGINT AS n_routes,
       (SELECT count(*) FROM routes WHERE distance > 1000)::BIGINT AS n_long_routes
"""
LONGEST_ROUTES_SQL = FLIGHTS_CTE + """
SELECT row_number() OVER (ORDER BY distance DESC, origin, dest)::BIGINT AS position, origin, dest, distance,
       printf('Distance  from %s to %s is %d.', origin, dest, distance) AS sentence
FROM routes WHERE distance > 1000
"""
_DEGREE_RANKING = """
SELECT row_number() OVER (ORDER BY degree DESC, code)::BIGINT AS position, code, degree
FROM (SELECT {code} AS code, count(*)::BIGINT AS degree FROM {source} GROUP BY 1)
"""
IN_DEGREE_RANKING_SQL = FLIGHTS_CTE + _DEGREE_RANKING.format(code="dest", source="flights")
OUT_DEGREE_RANKING_SQL = FLIGHTS_CTE + _DEGREE_RANKING.format(code="origin", source="flights")
TOTAL_DEGREE_RANKING_SQL = FLIGHTS_CTE + _DEGREE_RANKING.format(
    code="code", source="(SELECT origin AS code FROM flights UNION ALL SELECT dest FROM flights)"
)

ROUTE_TRIPLETS_SQL = FLIGHTS_CTE.rstrip().rstrip(")") + ")" + ", " + AIRPORTS_CTE.strip()[len("WITH "):] + """
, listed AS (
    SELECT iata, arg_min(airport, line_no) AS airport, arg_min(city, line_no) AS city FROM airports GROUP BY iata
)
SELECT r.origin, r.dest, r.distance, o.airport AS origin_airport, o.city AS origin_city,
       d.airport AS dest_airport, d.city AS dest_city
FROM routes r LEFT JOIN listed o ON o.iata = r.origin LEFT JOIN listed d ON d.iata = r.dest
"""

ROUTE_DELAY_SUMMARY_SQL = FLIGHTS_ZERO_CTE.rstrip().rstrip(")") + ")" + ", " + AIRPORTS_CTE.strip()[len("WITH "):] + """
, listed AS (
    SELECT iata, arg_min(airport, line_no) AS airport FROM airports GROUP BY iata
), per_route AS (
    SELECT origin, dest, count(*)::BIGINT AS n_flights, avg(arr_delay)::DOUBLE AS avg_arr_delay,
           avg(CASE WHEN arr_delay >= 15 THEN 1.0 ELSE 0.0 END)::DOUBLE AS delayed_share
    FROM flights GROUP BY origin, dest
)
SELECT r.origin, r.dest, o.airport AS origin_airport, d.airport AS dest_airport, r.n_flights, r.avg_arr_delay,
       r.delayed_share
FROM per_route r LEFT JOIN listed o ON o.iata = r.origin LEFT JOIN listed d ON d.iata = r.dest
"""

# PageRank by delta propagation as a recursive query: each step reads only the
# previous step's rows, and stops after the first step without a delta above
# the tolerance.
_PAGERANK_CTE = FLIGHTS_CTE.rstrip().rstrip(")") + """)
, verts AS (SELECT origin AS code FROM flights UNION SELECT dest FROM flights)
, links AS (
    SELECT origin AS src, dest AS dst,
           n_flights::DOUBLE / sum(n_flights) OVER (PARTITION BY origin) * 0.85 AS share, false AS is_self
    FROM routes
    UNION ALL SELECT code, code, NULL, true FROM verts
)
, deltas AS (
    WITH RECURSIVE it(i, code, rank, delta) AS (
        SELECT 0, code, 0.15::DOUBLE, 0.15::DOUBLE FROM verts
        UNION ALL
        SELECT p.i + 1, l.dst,
               sum(CASE WHEN l.is_self THEN p.rank ELSE 0.0 END)
                 + sum(CASE WHEN NOT l.is_self AND p.delta > 0.001 THEN p.delta * l.share ELSE 0.0 END),
               sum(CASE WHEN NOT l.is_self AND p.delta > 0.001 THEN p.delta * l.share ELSE 0.0 END)
        FROM (SELECT *, max(delta) OVER () AS top FROM it) p JOIN links l ON l.src = p.code
        WHERE p.top > 0.001
        GROUP BY p.i, l.dst
    )
    SELECT code, rank FROM it WHERE i = (SELECT max(i) FROM it)
)
, ranks AS (
    SELECT code, rank * (SELECT count(*) FROM deltas) / (SELECT sum(rank) FROM deltas) AS rank FROM deltas
)
"""
PAGERANK_SQL = _PAGERANK_CTE + "SELECT code, rank FROM ranks"
TOP_AIRPORTS_BY_RANK_SQL = _PAGERANK_CTE + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY round(rank, 6) DESC, code)::INTEGER AS position, code, rank FROM ranks
) WHERE position <= 10
"""

# Shortest paths as a keyed recursive query: each step relaxes the out-routes of
# the vertices whose label changed in the previous step and keeps, per vertex,
# the least (distance, hops, path) label.
_SHORTEST_PATHS_CTE = FLIGHTS_CTE.rstrip().rstrip(")") + """)
, verts AS (SELECT origin AS code FROM flights UNION SELECT dest FROM flights)
, src AS (SELECT origin AS code FROM routes GROUP BY origin ORDER BY sum(n_flights) DESC, origin LIMIT 1)
, tgt AS (
    SELECT dest AS code FROM routes WHERE dest <> (SELECT code FROM src)
    GROUP BY dest ORDER BY sum(n_flights) DESC, dest LIMIT 1
)
, best AS (
    WITH RECURSIVE sp(code, distance, hops, path) USING KEY (code) AS (
        SELECT code, 0::BIGINT, 0, [code] FROM src
        UNION
        SELECT code, distance, hops, path FROM (
            SELECT r.dest AS code, p.distance + r.distance AS distance, p.hops + 1 AS hops,
                   list_append(p.path, r.dest) AS path
            FROM sp p JOIN routes r ON r.origin = p.code
            LEFT JOIN recurring.sp b ON b.code = r.dest
            WHERE b.code IS NULL
               OR (p.distance + r.distance, p.hops + 1, list_append(p.path, r.dest)) < (b.distance, b.hops, b.path)
            QUALIFY row_number() OVER (PARTITION BY r.dest ORDER BY p.distance + r.distance, p.hops + 1,
                                       list_append(p.path, r.dest)) = 1
        )
    )
    SELECT * FROM sp
)
"""
SHORTEST_PATHS_SQL = _SHORTEST_PATHS_CTE + """
SELECT v.code, b.distance::BIGINT AS distance, b.hops::INTEGER AS hops, b.path
FROM verts v LEFT JOIN best b USING (code)
"""
PATH_BETWEEN_SQL = _SHORTEST_PATHS_CTE + """
SELECT (SELECT code FROM src) AS source, (SELECT code FROM tgt) AS target,
       b.distance::BIGINT AS distance, b.hops::INTEGER AS hops, b.path
FROM (SELECT 1 AS one) o LEFT JOIN best b ON b.code = (SELECT code FROM tgt)
"""

_TOTAL_SQL = (
    "TRY_CAST(carrier_delay::BIGINT + weather_delay + nas_delay + security_delay + late_aircraft_delay AS INTEGER)"
)
FLIGHT_NETWORK_SUMMARY_SQL = _PAGERANK_CTE.rstrip() + "\n" + _SHORTEST_PATHS_CTE[_SHORTEST_PATHS_CTE.index(", src AS"):] + f"""
, profiles AS (
    SELECT DISTINCT carrier_delay, weather_delay, nas_delay, late_aircraft_delay, security_delay, dest
    FROM flights WHERE origin = (SELECT code FROM src)
)
SELECT (SELECT count(*) FROM flights)::BIGINT AS n_flights,
       (SELECT count(*) FROM verts)::BIGINT AS n_airports,
       (SELECT count(*) FROM routes)::BIGINT AS n_routes,
       (SELECT count(*) FROM routes WHERE distance > 1000)::BIGINT AS n_long_routes,
       (SELECT code FROM ranks ORDER BY round(rank, 6) DESC, code LIMIT 1) AS top_ranked,
       (SELECT code FROM (SELECT origin AS code FROM flights UNION ALL SELECT dest FROM flights)
        GROUP BY code ORDER BY count(*) DESC, code LIMIT 1) AS busiest,
       (SELECT max({_TOTAL_SQL}) FROM profiles) AS worst_total_delay,
       (SELECT b.distance FROM best b WHERE b.code = (SELECT code FROM tgt))::BIGINT AS path_miles
"""
