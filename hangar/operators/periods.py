"""Measures over periods: flying spells, subtotals by month, and estimates for any run of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import DEFAULT_RATES, Rates, cost_from_minutes, liability_from_totals, strict_date
from hangar.operators.audit import checked_broadcast
from hangar.operators.flights import is_asset_flight, is_cancelled, is_completed
from hangar.operators.ordering import materialize
from hangar.operators.quality import airport_labels

SLICERS = {"carrier": "Reporting_Airline", "state": "state", "month": "month"}
#: Airports whose states are broadcast; with more, the flights are joined by a shuffle.
AIRPORT_BROADCAST_ROWS = 500_000


def flying_spells(priced: DataFrame, limit_days: int = 7, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Each asset's periods of service and the idle days after each.

    Flown dates at most ``limit_days`` apart belong to one spell (a session
    window). Flights are rolled up to days first. Cancelled flights don't
    count as flown. ``idle_days`` is NULL for an asset's last spell.
    """
    daily = (
        priced.where(is_asset_flight() & ~is_cancelled())
        .groupBy("tail_key", strict_date("FlightDate").alias("_date"))
        .agg(F.count("*").alias("_n"), F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
    )
    # Half a day more than the limit: clock changes don't matter then, and dates exactly that far apart meet.
    session = F.session_window(F.col("_date").cast("timestamp"), f"{limit_days * 24 + 12} hours")
    spells = daily.groupBy("tail_key", session).agg(
        F.min("_date").alias("first_date"), F.max("_date").alias("last_date"), F.sum("_n").alias("flights"),
        liability_from_totals(F.sum("_m"), F.sum("_c"), rates).alias("mrl"),
    )
    following = F.lead("first_date").over(Window.partitionBy("tail_key").orderBy("first_date"))
    return spells.select(
        "tail_key", "first_date", "last_date", "flights", "mrl", (F.date_diff(following, "last_date") - 1).alias("idle_days")
    )


def liability_subtotals(priced: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Flights, liability, delay cost and aircraft for every combination of carrier, state and month.

    ``grouped_by`` names the columns of a row's group, so that a subtotal and
    a group whose state is unknown stay apart. An airport's state is the
    least name seen with its code. Flights are rolled up to aircraft within
    the finest groups before the eight groupings multiply them.
    """
    states = materialize(airport_labels(priced).groupBy("AirportCode").agg(F.min("State").alias("state")))
    states = checked_broadcast(states, AIRPORT_BROADCAST_ROWS)
    finest = (
        priced.join(states, priced["Origin"] == states["AirportCode"], "left")
        .groupBy("Reporting_Airline", "state", F.trunc(strict_date("FlightDate"), "month").alias("month"), "tail_key")
        .agg(F.count("*").alias("_n"), *[F.sum(c).alias(c) for c in ("air_minutes", "cycles", "delay_minutes")])
    )
    used = [F.when(F.grouping(column) == 0, F.lit(name)) for name, column in SLICERS.items()]
    totals = finest.cube(*SLICERS.values()).agg(
        F.concat_ws("+", *used).alias("_used"),
        F.sum("_n").alias("flights"),
        liability_from_totals(F.sum("air_minutes"), F.sum("cycles"), rates).alias("mrl"),
        cost_from_minutes(F.sum("delay_minutes"), rates).alias("delay_cost"),
        F.count_distinct(F.when(is_asset_flight(), F.col("tail_key"))).alias("aircraft"),
    )
    named = F.when(F.col("_used") == "", "all").otherwise(F.col("_used"))
    return totals.where(F.col("flights") > 0).select(named.alias("grouped_by"), *SLICERS.values(), "flights", "mrl", "delay_cost", "aircraft")


def monthly_summaries(priced: DataFrame, log_size: int = 14, delay_size: int = 1000) -> DataFrame:
    """One row per carrier and month from which any run of months can be answered.

    ``aircraft`` is a sketch of the distinct assets (errs by about 0.8 %) and
    ``delays`` one of the completed flights' arrival delays (ranks err by
    about 0.3 %); both merge without growing. ``completed`` is exact.
    """
    return priced.groupBy("Reporting_Airline", F.trunc(strict_date("FlightDate"), "month").alias("month")).agg(
        F.hll_sketch_agg(F.when(is_asset_flight(), F.col("tail_key")), log_size).alias("aircraft"),
        F.count_if(is_completed()).alias("completed"),
        F.kll_sketch_agg_bigint(F.when(is_completed(), F.col("arr_delay").cast("bigint")), delay_size).alias("delays"),
    )


def estimate_periods(summaries: DataFrame) -> DataFrame:
    """Distinct aircraft and delay percentiles per carrier for every run of months, from the summaries alone."""
    months = summaries.agg(F.min("month").alias("_from"), F.max("month").alias("_to")).where("_from is not null")
    month = F.explode(F.expr("sequence(_from, _to, interval 1 month)"))
    periods = months.select("_to", month.alias("first_month")).select(
        "first_month", F.explode(F.expr("sequence(first_month, _to, interval 1 month)")).alias("last_month")
    )
    merged = (
        # A month is part of some hundred periods a decade; there are few months.
        summaries.join(F.broadcast(periods), F.col("month").between(F.col("first_month"), F.col("last_month")))
        .groupBy("Reporting_Airline", "first_month", "last_month")
        .agg(F.hll_union_agg("aircraft").alias("aircraft"), F.sum("completed").alias("completed"), F.kll_merge_agg_bigint("delays").alias("delays"))
    )
    at = lambda q: F.when(F.col("completed") > 0, F.kll_sketch_get_quantile_bigint("delays", F.lit(q))).cast("int")
    return merged.select(
        "Reporting_Airline", "first_month", "last_month", F.hll_sketch_estimate("aircraft").cast("double").alias("approx_aircraft"),
        "completed", at(0.5).alias("p50"), at(0.9).alias("p90"), at(0.99).alias("p99"),
    )
