"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import Scratch


def _hang_on_smallest(edges: DataFrame, keep_centre: bool) -> DataFrame:
    """Replace the edges ``high -> low`` of every ``high`` node by edges to its smallest neighbour."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(least, "high")
    ends = F.array("high", "low") if keep_centre else F.array("low")
    return joined.select(F.explode(ends).alias("high"), F.col("least").alias("low")).where("high > low")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (``a, b``: comparable, not null).

    ``component`` is the smallest node that can be reached.  Two steps alternate:
    every node's larger neighbours, then its smaller ones, are linked to the
    smallest node next to it.  The number of edges never grows, and the number of
    rounds grows with the logarithm of the graph.  Each round's edges are written
    to the shared folder and the round before is removed.  Loops and repeated
    edges are ignored; no edges give no rows.
    """
    state = scratch.keep(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(),
        "edges-0",
    )
    size = F.struct(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003))
    before, turn = state.agg(size).first()[0], 0
    while before[0]:
        turn += 1
        both = state.union(state.select("low", "high"))
        # Larger neighbours of a node hang on the smallest of the node and its neighbours.
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        large = (
            both.where("low > high")
            .join(least, "high")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        state = scratch.keep(_hang_on_smallest(large, keep_centre=True).distinct(), f"edges-{turn}")
        scratch.drop(f"edges-{turn - 1}")
        now = state.agg(size).first()[0]
        if now == before:
            break
        before = now
    nodes = state.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(state.select("low", "low").distinct())
