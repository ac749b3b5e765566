"""Registrations compared: mistyped tails, the record in force on a day, and two registries side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import registry_key, strict_date
from hangar.functions.tails import strip_edge_space

BLANK_KEY = "N"  # the key of a blank registration


def _with_one_left_out(keys: DataFrame, key: str) -> DataFrame:
    """Each key as it is (``at`` 0) and with the character ``at`` each place left out."""
    place = lambda i: F.struct(
        i.alias("at"), F.substr(key, i, F.lit(1)).alias("out"),
        F.concat(F.substr(key, F.lit(1), i - 1), F.substr(key, i + 1)).alias("rest"),
    )
    whole = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("out"), F.col(key).alias("rest")))
    shorter = F.when(F.length(key) > 0, F.transform(F.sequence(F.lit(1), F.length(key)), place))
    return keys.select(key, F.inline(F.concat(whole, F.coalesce(shorter, F.array().cast("array<struct<at:int,out:string,rest:string>>")))))


def near_misses(assets: DataFrame, registered: DataFrame) -> DataFrame:
    """For each unregistered asset, the registered keys that are one typing error away.

    ``error`` says what the asset's key has compared with the registered one:
    a character 'missing', one 'extra', one 'wrong' or two neighbours
    'swapped'. Keys that differ by one error are equal after leaving out one
    character from either or both, so they meet by an equality join on these
    shorter forms. An asset without such a key has one row with NULLs.
    ``registered_flown`` tells whether the registered key itself flies.
    """
    ghosts = assets.select("tail_key", "flights").join(registered, "tail_key", "left_anti")
    known = registered.where(F.col("tail_key") != BLANK_KEY).select(F.col("tail_key").alias("registered_key"))
    ours = _with_one_left_out(ghosts.select("tail_key"), "tail_key").toDF("tail_key", "a_at", "a_out", "rest")
    theirs = _with_one_left_out(known, "registered_key").toDF("registered_key", "b_at", "b_out", "rest")
    apart = F.abs(F.col("a_at") - F.col("b_at"))
    error = (
        F.when(F.col("a_at") == 0, "missing")
        .when(F.col("b_at") == 0, "extra")
        .when(apart == 0, "wrong")
        .when((apart == 1) & (F.col("a_out") == F.col("b_out")), F.lit("swapped"))
    )
    # With the same character left out at neighbouring places, the one between has changed sides.
    pairs = ours.join(theirs, "rest").select("tail_key", "registered_key", error.alias("error")).where("error is not null").distinct()
    flown = assets.select(F.col("tail_key").alias("registered_key"), F.lit(True).alias("_flown"))
    matched = pairs.join(flown, "registered_key", "left")
    return ghosts.join(matched, "tail_key", "left").select(
        "tail_key", "registered_key", "error", "flights",
        F.when(F.col("registered_key").isNotNull(), F.coalesce("_flown", F.lit(False))).alias("registered_flown"),
    )


def status_on_flight_day(priced: DataFrame, extract: DataFrame) -> DataFrame:
    """Every flight with the registry record in force on its day.

    That is the aircraft's latest record (``updated_at``) up to the end of
    that day, the one with the least status of several; without one, status
    and time are NULL. Flights are first cut to aircraft and dates, which are
    put in one order with the records, so however often an aircraft flies,
    the ordered pass sees each of its dates once.
    """
    flights = priced.select("source_file", strict_date("FlightDate").alias("FlightDate"), "tail_key", F.col("mrl").alias("MRL_Liability"))
    record = F.struct("updated_at", "status")
    days = flights.select("tail_key", "FlightDate").distinct().select("tail_key", F.col("FlightDate").alias("day"), F.lit(None).alias("record"))
    records = (
        extract.select(registry_key("Tail_Number").alias("tail_key"), F.to_date("updated_at").alias("day"), "updated_at", "status")
        .join(days.select("tail_key").distinct(), "tail_key", "left_semi")
        .groupBy("tail_key", "day", "updated_at").agg(F.min("status").alias("status"))
        .groupBy("tail_key", "day").agg(F.max(record).alias("record"))
    )
    # A day's record comes before its flights.
    until = Window.partitionBy("tail_key").orderBy("day", F.col("record").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_force = (
        records.unionByName(days).withColumn("in_force", F.last("record", ignorenulls=True).over(until))
        .where(F.col("record").isNull()).select("tail_key", F.col("day").alias("FlightDate"), "in_force")
    )
    return flights.join(in_force, ["tail_key", "FlightDate"], "left").select(
        "source_file", "FlightDate", "tail_key", "MRL_Liability", "in_force.status", "in_force.updated_at"
    )


def compare_registries(enriched: DataFrame, extract: DataFrame) -> DataFrame:
    """Per registration, whether both registries list it and agree on its details.

    ``enriched`` holds the master's lines with their model, ``extract`` the
    ready-made registry. A detail agrees if the lines on both sides share a
    known value, and is NULL if a side knows none. Text counts without outer
    white space, seats and years as integers.
    """
    text = lambda c: F.nullif(strip_edge_space(c), F.lit(""))
    whole = lambda c: strip_edge_space(F.col(c).cast("string")).try_cast("int")
    details = ("mfr", "model", "seats", "year")

    def side(df: DataFrame, name: str, key: str, mfr: str, model: str, seats: str, year: str) -> DataFrame:
        values: list[Column] = [text(mfr), text(model), whole(seats), whole(year)]
        keyed = df.select(registry_key(key).alias("tail_key"), *[v.alias(d) for v, d in zip(values, details, strict=True)])
        return keyed.where(F.col("tail_key") != BLANK_KEY).groupBy("tail_key").agg(
            F.lit(name).alias(name), *[F.collect_set(d).alias(f"{name}_{d}") for d in details]
        )

    both = side(enriched, "master", "n_number", "mfr", "model", "no_seats", "year_mfr").join(
        side(extract, "extract", "Tail_Number", "manufacturer", "model", "seats", "year_mfr"), "tail_key", "full_outer"
    )

    def same(detail: str) -> Column:
        ours, theirs = f"master_{detail}", f"extract_{detail}"
        return F.when((F.size(ours) > 0) & (F.size(theirs) > 0), F.arrays_overlap(ours, theirs)).alias(f"same_{detail}")

    found = F.when(F.col("master").isNull(), F.col("extract")).when(F.col("extract").isNull(), F.col("master")).otherwise(F.lit("both"))
    return both.select("tail_key", found.alias("found_in"), *[same(d) for d in details])
