"""Measures of the route network: missing legs, fewest legs and delay by station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions import strict_date
from hangar.operators.flights import is_asset_flight, is_cancelled
from hangar.operators.ordering import deal_out, materialize
from hangar.sources.tables import RAW_COLUMNS


def line_digest(*columns: str) -> Column:
    """16 bytes that stand for the text of all ``columns``, to tell whole lines apart without moving them.

    The lengths come first, which keeps NULL from empty text and each text in its column.
    """
    lengths = [F.coalesce(F.octet_length(c).cast("string"), F.lit("-")) for c in columns]
    return F.unhex(F.left(F.sha2(F.concat_ws(",", *lengths, *columns), 256), F.lit(32)))


def missing_legs(priced: DataFrame) -> DataFrame:
    """Aircraft days whose legs form no route, and the least number of legs missing.

    Legs form one route when each can start where the one before ended. The
    airports that a day's legs join, in whatever direction, form groups. A
    group needs as many routes as departures exceed arrivals at its airports,
    one at least, and each further route needs one more leg to reach it.
    Repeated lines are one leg; they are told by a digest of all columns. A
    day is known by its distinct connections, however many flights there are.
    """
    legs = priced.where(is_asset_flight() & ~is_cancelled()).select(
        "tail_key", strict_date("FlightDate").alias("FlightDate"), "Origin", "Dest", line_digest(*RAW_COLUMNS).alias("line")
    )
    # Dealt out by aircraft and day once, which serves all that follows.
    legs = deal_out(legs, priced.count(), "tail_key", "FlightDate").distinct()
    connections = legs.groupBy("tail_key", "FlightDate", "Origin", "Dest").agg(F.count("*").alias("n"))
    days = connections.groupBy("tail_key", "FlightDate").agg(
        F.sum("n").alias("legs"), F.collect_list(F.struct("Origin", "Dest", "n")).alias("flown")
    )
    # Each connection joins the groups that it touches.
    groups = F.expr("""
        aggregate(flown, cast(array() as array<array<string>>), (groups, leg) -> concat(
            filter(groups, g -> not arrays_overlap(g, array(leg.Origin, leg.Dest))),
            array(array_distinct(concat(array(leg.Origin, leg.Dest),
                flatten(filter(groups, g -> arrays_overlap(g, array(leg.Origin, leg.Dest)))))))))""")
    routes = F.expr("""
        aggregate(groups, 0L, (total, g) -> total + greatest(1L, aggregate(g, 0L, (more, airport) -> more + greatest(0L,
            aggregate(flown, 0L, (left, leg) -> left + if(leg.Origin = airport, leg.n, 0L) - if(leg.Dest = airport, leg.n, 0L))))))""")
    return (
        days.withColumn("groups", groups)
        .select("tail_key", "FlightDate", "legs", (routes - 1).alias("missing_legs"))
        .where("missing_legs > 0")
    )


def fewest_legs(priced: DataFrame) -> DataFrame:
    """The least number of connections from each airport to every other; NULL where none lead there.

    Searches from all airports at once: in each round, the pairs reached last
    are joined with the connections that go on from there, until no new pair
    turns up. Flights are cut to distinct connections first; the pairs of
    airports, not the flights, set the size of all that follows.
    """
    flown = ~is_cancelled() & ~F.coalesce(F.col("diverted_flag") == 1, F.lit(False))
    seen = materialize(priced.groupBy("Origin", "Dest").agg(F.bool_or(flown).alias("flown")))
    connections = seen.where("flown and Origin <> Dest").select("Origin", "Dest")
    reached = connections.withColumn("legs", F.lit(1))
    latest, legs = reached, 1
    while not latest.isEmpty():
        legs += 1
        onward = connections.select(F.col("Origin").alias("Dest"), F.col("Dest").alias("_next"))
        latest = materialize(
            latest.join(onward, "Dest").where("_next <> Origin").select("Origin", F.col("_next").alias("Dest")).distinct()
            .join(reached, ["Origin", "Dest"], "left_anti").withColumn("legs", F.lit(legs))
        )
        reached = reached.unionByName(latest)
    airports = seen.select(F.explode(F.array("Origin", "Dest")).alias("Origin")).where("Origin is not null").distinct()
    # The result has a row for each pair of airports, so here they are all formed.
    pairs = airports.crossJoin(airports.withColumnRenamed("Origin", "Dest")).where("Origin <> Dest")
    return pairs.join(reached, ["Origin", "Dest"], "left")


def station_delay_index(priced: DataFrame) -> DataFrame:
    """Carrier-caused delay of each departure airport against what its mix of carriers has anywhere.

    The expected minutes give each flight its carrier's average; an index
    above 1 means more delay than that. One read of the flights, rolled up
    to airports and carriers.
    """
    minutes = F.greatest(F.coalesce("carrier_delay", F.lit(0)), F.lit(0)).cast("bigint")
    mix = materialize(
        priced.groupBy("Origin", "Reporting_Airline").agg(F.count("*").alias("flights"), F.sum(minutes).alias("minutes"))
    )
    rates = mix.groupBy(F.col("Reporting_Airline").alias("_carrier")).agg((F.sum("minutes") / F.sum("flights")).alias("rate"))
    expected = F.sum(F.col("flights") * F.col("rate"))
    return (
        mix.join(rates, F.col("Reporting_Airline").eqNullSafe(F.col("_carrier")))
        .groupBy("Origin")
        .agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("delay_minutes"), expected.alias("expected_minutes"))
        .withColumn("delay_index", F.try_divide("delay_minutes", "expected_minutes"))
    )
