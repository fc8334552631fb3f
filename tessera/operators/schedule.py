"""Scheduled flights on a time line, the connections between them, and journeys along them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.flights import calendar_date, clock_minutes

MINUTES_PER_DAY = 1440
#: Minutes between arrival and departure that make a scheduled connection.
SHORTEST_TRANSFER, LONGEST_TRANSFER = 30, 180


def scheduled_flights(flights: DataFrame) -> DataFrame:
    """Different flights with a real date and clock times, on a time line of minutes.

    ``departs`` and ``arrives`` count minutes of local time since 1970.  An arrival
    over 12 hours earlier on the clock than the departure is on the next day.
    Rows that differ in ``line_id`` alone count once, with the smallest id.
    """
    # A digest stands for the 29 fields, so the rows are told apart by a short key.
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in flights.columns if c != "line_id"]
    midnight = F.unix_date(calendar_date()).cast("bigint") * MINUTES_PER_DAY
    leaves, lands = clock_minutes("crs_dep_time"), clock_minutes("crs_arr_time")
    overnight = F.when(leaves - lands > MINUTES_PER_DAY // 2, MINUTES_PER_DAY).otherwise(0)
    placed = flights.select(
        "line_id", "origin", "dest", "arr_delay", "dep_delay",
        (midnight + leaves).alias("departs"),
        (midnight + lands + overnight).alias("arrives"),
        F.md5(F.concat_ws("\x1f", *fields)).alias("record"),
    ).where("departs is not null and arrives is not null")
    values = F.struct("line_id", "origin", "dest", "arr_delay", "dep_delay", "departs", "arrives")
    return placed.groupBy("record").agg(F.min(values).alias("f")).select("f.*")


def connection_counts(flights: DataFrame, shortest: int = SHORTEST_TRANSFER, longest: int = LONGEST_TRANSFER) -> DataFrame:
    """``airport, n_connections, n_missed`` over the ``flights`` of :func:`scheduled_flights`.

    A connection leaves ``shortest`` to ``longest`` minutes after an arrival, and not back to
    where that came from.  It is missed if delays leave less than ``shortest`` minutes.

    Flights meet by airport and time slot, so a busy airport is many groups and each
    arrival looks into two slots.  Pairs are counted where they are joined; what is
    shuffled afterwards is one count for each airport and task.
    """
    slot = longest - shortest or 1
    arrivals = flights.select(
        F.col("dest").alias("airport"), F.col("origin").alias("came_from"), "arrives",
        (F.col("arrives") + F.col("arr_delay")).alias("arrived"),
        F.explode(
            F.sequence(F.floor((F.col("arrives") + shortest) / slot), F.floor((F.col("arrives") + longest) / slot))
        ).alias("slot"),
    )
    departures = flights.select(
        F.col("origin").alias("airport"), F.col("dest").alias("goes_to"), "departs",
        (F.col("departs") + F.col("dep_delay")).alias("departed"),
        F.floor(F.col("departs") / slot).alias("slot"),
    )
    pairs = arrivals.join(departures, ["airport", "slot"]).where(
        (F.col("departs") - F.col("arrives")).between(shortest, longest) & (F.col("goes_to") != F.col("came_from"))
    )
    return pairs.groupBy("airport").agg(
        F.count("*").alias("n_connections"),
        F.count_if(F.col("departed") - F.col("arrived") < shortest).alias("n_missed"),
    )


def earliest_arrivals(
    flights: DataFrame, source: str, start: int, store: Callable[[DataFrame, int], DataFrame], transfer: int = SHORTEST_TRANSFER
) -> DataFrame:
    """``code, arrives, n_flights, itinerary``: the earliest arrival at each airport that a journey from ``source`` reaches.

    ``flights`` are those of :func:`scheduled_flights`; ``start`` is a minute of their time line.  Further
    flights leave at least ``transfer`` minutes after the arrival before them, and none returns to ``source``.

    Round k finds the airports that k flights reach earlier than fewer flights do.  Only
    those found in the round before can lead to them, so a round joins the flights with a
    few airports, and a hub's flights are reduced to one for each destination before the shuffle.
    ``store`` keeps the airports of a round, whose number it is given, and returns them.
    """
    onward = flights.where((F.col("dest") != source) & (F.col("origin") != source))
    first = flights.where((F.col("origin") == source) & (F.col("dest") != source) & (F.col("departs") >= start))
    offers = first.select("dest", "arrives", F.array("line_id").alias("itinerary"))
    held = None
    n = 1
    while True:
        found = offers.groupBy("dest").agg(F.min(F.struct("arrives", "itinerary")).alias("f")).select(
            F.col("dest").alias("code"), "f.arrives", F.lit(n).alias("n_flights"), "f.itinerary"
        )
        if held is not None:
            # Of two offers for an airport the earlier counts; at the same time, the one of fewer flights.
            found = held.unionByName(found).groupBy("code").agg(
                F.min(F.struct("arrives", "n_flights", "itinerary")).alias("f")
            ).select("code", "f.*")
        held = store(found, n)
        latest = held.where(F.col("n_flights") == n)
        if latest.isEmpty():
            return held
        reached = latest.select(F.col("code").alias("origin"), (F.col("arrives") + transfer).alias("ready"), "itinerary")
        offers = onward.join(reached, "origin").where(F.col("departs") >= F.col("ready")).select(
            "dest", "arrives", F.concat("itinerary", F.array("line_id")).alias("itinerary")
        )
        n += 1
