"""Flight-network operators on a graph held as DataFrames.

Edges are flights (``origin -> dest``, one per row, parallel edges kept) and
vertices are airport codes.  Aggregations pre-combine inside each task, so a
hub airport that owns a large share of the flights never lands whole in one
task before the shuffle.  The iterative algorithms (PageRank, shortest paths)
run a few rounds per Spark job, write their per-vertex state as a table in the
session's shared checkpoint folder between jobs (short plans, and a lost
executor costs at most one job of rounds), and bring only loop-control
scalars to the driver.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.flights import vertex_id
from tessera.operators.ranking import with_position
from tessera.session import checkpoint_dir


def merge_routes(flights: DataFrame) -> DataFrame:
    """One row per ordered ``(origin, dest)``: smallest ``distance`` and ``n_flights``."""
    return flights.groupBy("origin", "dest").agg(
        F.min("distance").alias("distance"), F.count(F.lit(1)).alias("n_flights")
    )


def long_routes(routes: DataFrame, miles: int = 1000) -> DataFrame:
    """Routes strictly longer than ``miles``."""
    return routes.where(F.col("distance") > miles)


def distinct_airports(routes: DataFrame) -> DataFrame:
    """Every code seen as origin or destination (from flights or merged routes)."""
    ends = routes.select(F.explode(F.array("origin", "dest")).alias("code"))
    return ends.distinct()


def graph_size(routes: DataFrame, miles: int = 1000) -> DataFrame:
    """``n_flights, n_airports, n_routes, n_long_routes`` in one aggregate over routes."""
    ends = routes.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("code"), F.lit(True).alias("first")),
                F.struct(F.col("dest").alias("code"), F.lit(False).alias("first")),
            )
        ).alias("e"),
        "distance",
        "n_flights",
    )
    first = F.col("e.first")
    return ends.agg(
        F.coalesce(F.sum(F.when(first, F.col("n_flights"))), F.lit(0)).cast("bigint").alias("n_flights"),
        F.count_distinct(F.col("e.code")).alias("n_airports"),
        F.count_if(first).alias("n_routes"),
        F.count_if(first & (F.col("distance") > miles)).alias("n_long_routes"),
    )


def in_degrees(routes: DataFrame) -> DataFrame:
    """``code, degree``: arriving flights per destination."""
    return routes.groupBy(F.col("dest").alias("code")).agg(F.sum("n_flights").cast("bigint").alias("degree"))


def out_degrees(routes: DataFrame) -> DataFrame:
    """``code, degree``: departing flights per origin."""
    return routes.groupBy(F.col("origin").alias("code")).agg(F.sum("n_flights").cast("bigint").alias("degree"))


def total_degrees(routes: DataFrame) -> DataFrame:
    """``code, degree``: arriving plus departing flights (a self-loop counts twice)."""
    ends = routes.select(F.explode(F.array("origin", "dest")).alias("code"), "n_flights")
    return ends.groupBy("code").agg(F.sum("n_flights").cast("bigint").alias("degree"))


def vertex_ids(airports: DataFrame) -> DataFrame:
    """``code, vertex_id``; raises if two distinct codes share an id."""
    ids = airports.select("code", vertex_id(F.col("code")).alias("vertex_id"))
    clashes = ids.groupBy("vertex_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("code").alias("codes"))
    clash = clashes.where(F.col("n") > 1).select("codes").limit(5).collect()
    if clash:
        raise ValueError(f"vertex id collision between codes {[r.codes for r in clash]}")
    return ids


# Largest edge table (rows) that is broadcast to every task; above it the
# loops use a shuffle join instead.
BROADCAST_MAX_ROWS = 2_000_000


class LoopState:
    """Holds the state of an iterative job as a table written after each job.

    The state is written as Parquet under a folder of its own in the session's
    shared checkpoint folder and read back, so every job starts from a short
    plan (a file scan), survives the loss of any executor, and the driver only
    reads the loop-control value.
    """

    def __init__(self, spark, job: str, rows_per_file: int = 1_000_000):
        self.spark = spark
        self.base = f"{checkpoint_dir(spark).rstrip('/')}/tessera-loops/{job}-{uuid.uuid4().hex}"
        self.rounds = 0
        self.rows_per_file = rows_per_file
        self.files: int | None = None

    def advance(self, df: DataFrame, control: Column) -> tuple[DataFrame, object]:
        """Write ``df`` as round state, read it back and evaluate ``control`` on it.

        The state is written as about one file per ``rows_per_file`` rows (of
        the first state, then of the previous round), so a small state is one
        task per stage and a large one stays spread over many.
        """
        path = f"{self.base}/round-{self.rounds:05d}"
        self.rounds += 1
        if self.files is None:
            self.files = max(1, -(-df.count() // self.rows_per_file))
        df.coalesce(self.files).write.mode("overwrite").parquet(path)
        state = self.spark.read.parquet(path)
        row = state.agg(control.alias("v"), F.count(F.lit(1)).alias("n")).first()
        self.files = max(1, -(-row["n"] // self.rows_per_file))
        return state, row["v"]


# Largest vertex count whose per-round state is broadcast to the edge tasks.
STATE_BROADCAST_MAX_VERTICES = 1_000_000
# Edge-table rows per partition when edges are laid out by destination.
EDGE_ROWS_PER_PARTITION = 1_000_000


def _with_self_entries(edges: DataFrame, vertices: DataFrame, payload: str) -> DataFrame:
    """Edges plus one ``is_self`` entry per vertex, so a round reads its state once."""
    real = edges.select("src", "dst", payload, F.lit(False).alias("is_self"))
    own = vertices.select(
        F.col("code").alias("src"), F.col("code").alias("dst"),
        F.lit(None).cast(edges.schema[payload].dataType).alias(payload), F.lit(True).alias("is_self"),
    )
    return real.unionByName(own)


class _RoundPlan:
    """How one round joins the vertex state with the edge table.

    With at most ``STATE_BROADCAST_MAX_VERTICES`` vertices the edges are laid
    out once by destination and cached, and each round broadcasts the state:
    the join is map-side and the per-destination aggregate needs no shuffle.
    Beyond that bound the state stays distributed: the edges are broadcast if
    small enough, and each round shuffles its messages by destination.
    """

    def __init__(self, table: DataFrame, n_vertices: int):
        self.broadcast_state = n_vertices <= STATE_BROADCAST_MAX_VERTICES
        rows = table.count()
        if self.broadcast_state:
            parts = max(1, -(-rows // EDGE_ROWS_PER_PARTITION))
            self.edges = table.repartition(parts, "dst").persist(StorageLevel.MEMORY_AND_DISK)
        else:
            self.edges = table.persist(StorageLevel.MEMORY_AND_DISK)
        self.edges_b = F.broadcast(self.edges) if (not self.broadcast_state and rows <= BROADCAST_MAX_ROWS) else self.edges

    def join(self, state: DataFrame) -> DataFrame:
        if self.broadcast_state:
            return self.edges.join(F.broadcast(state), F.col("code") == F.col("src"))
        return state.join(self.edges_b, F.col("code") == F.col("src"))

    def release(self) -> None:
        self.edges.unpersist()


def pagerank(
    routes: DataFrame,
    vertices: DataFrame,
    tol: float = 0.001,
    reset: float = 0.15,
    max_rounds: int = 10_000,
    rounds_per_job: int = 4,
) -> DataFrame:
    """Delta-propagation PageRank on the flight multigraph.

    ``routes`` carries ``origin, dest, n_flights``; the share of ``u``'s flights
    that go to ``v`` is the transition weight.  Every vertex starts with rank and
    delta ``reset``.  Each round only vertices whose delta exceeds ``tol`` send
    ``(1 - reset) * delta * share`` along their out-edges; the sums become the
    new deltas and are added to the ranks.  The loop ends after the first round
    in which no delta exceeds ``tol``; ranks are then scaled to sum to the
    number of vertices.

    ``rounds_per_job`` rounds are planned into one job before the state is
    written; rounds after convergence send nothing and change nothing, so the
    result is the same.  Returns ``code, rank``.
    """
    out_w = routes.groupBy("origin").agg(F.sum("n_flights").alias("_out"))
    links = routes.join(out_w, "origin").select(
        F.col("origin").alias("src"),
        F.col("dest").alias("dst"),
        (F.col("n_flights") / F.col("_out") * (1.0 - reset)).alias("share"),
    )
    vertices = vertices.persist(StorageLevel.MEMORY_AND_DISK)
    n_vertices = vertices.count()
    plan = _RoundPlan(_with_self_entries(links, vertices, "share"), n_vertices)
    loop = LoopState(routes.sparkSession, "pagerank")
    state, active = loop.advance(
        vertices.select("code", F.lit(reset).alias("rank"), F.lit(reset).alias("delta")),
        F.count_if(F.col("delta") > tol),
    )
    done = 0
    while active:
        if done >= max_rounds:
            raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
        step = state
        for _ in range(rounds_per_job):
            joined = plan.join(step)
            step = joined.groupBy(F.col("dst").alias("code")).agg(
                F.sum(F.when(F.col("is_self"), F.col("rank")).otherwise(F.lit(0.0))).alias("old"),
                F.sum(
                    F.when(~F.col("is_self") & (F.col("delta") > tol), F.col("delta") * F.col("share"))
                    .otherwise(F.lit(0.0))
                ).alias("delta"),
            ).select("code", (F.col("old") + F.col("delta")).alias("rank"), "delta")
        done += rounds_per_job
        state, active = loop.advance(step, F.count_if(F.col("delta") > tol))
    plan.release()
    totals = state.agg(F.sum("rank").alias("s"), F.count(F.lit(1)).alias("n")).first()
    scale = totals["n"] / totals["s"] if totals["s"] else 0.0
    return state.select("code", (F.col("rank") * F.lit(scale)).alias("rank"))


def shortest_paths(routes: DataFrame, vertices: DataFrame, source: str, rounds_per_job: int = 4) -> DataFrame:
    """Single-source shortest paths by frontier Bellman-Ford.

    ``routes`` carries ``origin, dest, distance`` (the least distance of the
    pair's flights, which is the only one a shortest path can use).  Labels are
    ``(distance, hops, path)`` compared in that order, so ties go to fewer hops
    and then to the smaller code list.  Each round relaxes only the out-edges of
    vertices whose label just improved and keeps the least label per vertex.
    ``rounds_per_job`` rounds run in one job; once nothing improves, further
    rounds change nothing.  A negative cycle is reported after ``|V|`` rounds.
    Returns one row per vertex: ``code, distance bigint, hops int,
    path array<string>`` (nulls when unreachable).
    """
    spark = routes.sparkSession
    edges = routes.select(
        F.col("origin").alias("src"), F.col("dest").alias("dst"), F.col("distance").cast("bigint").alias("w")
    )
    vertices = vertices.persist(StorageLevel.MEMORY_AND_DISK)
    n_vertices = vertices.count()
    plan = _RoundPlan(_with_self_entries(edges, vertices, "w"), n_vertices)
    label_type = "struct<distance:bigint,hops:int,path:array<string>>"
    start = spark.createDataFrame([(source, (0, 0, [source]), True)], f"code string, label {label_type}, fresh boolean")
    loop = LoopState(spark, "shortest_paths")
    best, fresh = loop.advance(start, F.count_if("fresh"))
    done = 0
    while fresh:
        if done > n_vertices + rounds_per_job:
            raise ValueError("negative cycle reachable from the source")
        step = best
        for _ in range(rounds_per_job):
            joined = plan.join(step)
            offer = F.struct(
                (F.col("label.distance") + F.col("w")).alias("distance"),
                (F.col("label.hops") + 1).alias("hops"),
                F.concat(F.col("label.path"), F.array(F.col("dst"))).alias("path"),
            )
            parts = joined.where(F.col("is_self") | F.col("fresh")).select(
                "dst",
                F.when(F.col("is_self"), F.col("label")).otherwise(offer).alias("label"),
                F.col("is_self").alias("held"),
            )
            step = parts.groupBy(F.col("dst").alias("code")).agg(
                F.min("label").alias("label"), F.min(F.when(F.col("held"), F.col("label"))).alias("old")
            ).select("code", "label", (F.col("old").isNull() | (F.col("label") < F.col("old"))).alias("fresh"))
        done += rounds_per_job
        best, fresh = loop.advance(step, F.count_if("fresh"))
    plan.release()
    return vertices.join(best, "code", "left").select(
        "code",
        F.col("label.distance").alias("distance"),
        F.col("label.hops").alias("hops"),
        F.col("label.path").alias("path"),
    )


def closure_impact(routes: DataFrame, vertices: DataFrame, closed: str, rounds_per_job: int = 4) -> DataFrame:
    """What closing the airport ``closed`` does to the connections of every other one.

    Returns ``code, reachable_before, reachable_after, n_longer``: airports that flights lead
    to with and without ``closed``, and those still reached that then take more flights.
    Neither an airport itself nor ``closed`` counts as reached.

    All airports search at once.  Each holds the airports it reaches as bits, in rows of 64;
    in a round it takes over the bits of those it flies to, merged by ``bit_or``.  Both
    searches run in the same rounds, so an airport whose bit comes later to the second
    one is further away without ``closed``.
    """
    bit = F.col("position") - 1
    targets = with_position(vertices.select("code"), [F.asc("code")])
    start = targets.select(
        "code", F.floor(bit / 64).alias("block"), F.expr("shiftleft(1L, cast((position - 1) % 64 as int))").alias("before")
    )
    none = F.lit(0).cast("bigint")
    kept = F.col("code") != closed
    own = start.where(kept).select("code", F.col("block").alias("own_block"), F.col("before").alias("own_bit"))
    gone = start.where(~kept).select("block", F.col("before").alias("closed_bit"))
    links = (
        routes.where("origin != dest").select("origin", "dest", F.lit(False).alias("is_self")).distinct()
        .union(vertices.select("code", "code", F.lit(True)))
        .withColumn("stays", (F.col("origin") != closed) & (F.col("dest") != closed))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    loop = LoopState(routes.sparkSession, "closure_impact")
    control = F.sum(F.bit_count("before") + F.bit_count("after"))
    state, reached = loop.advance(start.select("*", F.when(kept, F.col("before")).otherwise(none).alias("after"), none.alias("longer")), control)
    known = -1
    while reached != known:
        step = state
        for _ in range(rounds_per_job):
            merged = links.join(step, F.col("dest") == F.col("code")).groupBy("origin", "block").agg(
                F.bit_or("before").alias("before"),
                F.coalesce(F.bit_or(F.when(F.col("stays"), F.col("after"))), none).alias("after"),
                F.coalesce(F.bit_or(F.when(F.col("is_self"), F.col("before"))), none).alias("held"),
                F.coalesce(F.bit_or(F.when(F.col("is_self"), F.col("longer"))), none).alias("longer"),
            )
            late = F.col("before").bitwiseAND(F.bitwise_not("held")).bitwiseAND(F.bitwise_not("after"))
            step = merged.select(
                F.col("origin").alias("code"), "block", "before", "after", F.col("longer").bitwiseOR(late).alias("longer")
            )
        known = reached
        state, reached = loop.advance(step, control)
    links.unpersist()
    others = (
        state.where(kept).join(own, "code").join(F.broadcast(gone), "block", "left")
        .withColumn("aside", F.coalesce("closed_bit", none).bitwiseOR(F.when(F.col("block") == F.col("own_block"), F.col("own_bit")).otherwise(none)))
    )

    def counted(bits: Column) -> Column:
        return F.sum(F.bit_count(bits.bitwiseAND(F.bitwise_not("aside")))).cast("bigint")

    return others.groupBy("code").agg(
        counted(F.col("before")).alias("reachable_before"),
        counted(F.col("after")).alias("reachable_after"),
        counted(F.col("longer").bitwiseAND(F.col("after"))).alias("n_longer"),
    )
