"""Carrier-level and fleet-wide measures.

Each measure is one grouped aggregation over the priced flights, with
map-side partial aggregation; ranks and shares are computed on the
aggregated carriers (a few dozen rows), never on flight rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import (
    DEFAULT_RATES,
    UNKNOWN_KEY,
    Rates,
    cost_from_minutes,
    liability_from_totals,
    strict_date,
)
from hangar.operators.assets import DEFAULT_THRESHOLD, at_risk, carrier_risk
from hangar.operators.flights import CAUSE_COLUMNS, is_asset_flight, is_cancelled, is_completed
from hangar.operators.ordering import materialize
from hangar.operators.scalars import with_scalars

ON_TIME_GRACE = 15
CARRIER = "Reporting_Airline"
# Measures group by carrier unless the caller passes other columns.
BY_CARRIER = (CARRIER,)


def _pos(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0))


def _mrl(rates: Rates = DEFAULT_RATES) -> Column:
    """MRL of a group, priced once from integer totals."""
    return liability_from_totals(F.sum("air_minutes"), F.sum("cycles"), rates)


def _disrupted(grace: int = 0) -> Column:
    return is_cancelled() | F.coalesce(F.col("carrier_delay") > grace, F.lit(False))


def on_time_performance(
    priced: DataFrame, by: Sequence[str] = BY_CARRIER, grace: int = ON_TIME_GRACE
) -> DataFrame:
    """Share of completed flights arriving less than ``grace`` minutes late."""
    return priced.groupBy(*by).agg(
        F.count_if(is_completed()).alias("completed"),
        F.count_if(is_completed() & (F.col("arr_delay") < grace)).alias("on_time"),
    ).select(
        *by,
        "completed",
        "on_time",
        F.when(F.col("completed") > 0, F.col("on_time") / F.col("completed")).alias("otp"),
    )


def dispatch_reliability(
    priced: DataFrame, by: Sequence[str] = BY_CARRIER, grace: int = 0
) -> DataFrame:
    """1 minus the share of flights cancelled or with carrier delay above ``grace``."""
    return priced.groupBy(*by).agg(
        F.count("*").alias("flights"),
        F.count_if(_disrupted(grace)).alias("disrupted"),
    ).select(
        *by,
        "flights",
        "disrupted",
        (1.0 - F.col("disrupted") / F.col("flights")).alias("tdr"),
    )


def avg_technical_delay(priced: DataFrame, by: Sequence[str] = BY_CARRIER) -> DataFrame:
    """Mean carrier-caused delay over flights that have some."""
    return (
        priced.where(F.col("carrier_delay") > 0)
        .groupBy(*by)
        .agg(
            F.count("*").alias("events"),
            F.sum("carrier_delay").cast("bigint").alias("minutes"),
        )
        .select(*by, "events", "minutes", (F.col("minutes") / F.col("events")).alias("avg_minutes"))
    )


def controllability_ratio(
    priced: DataFrame,
    by: Sequence[str] = BY_CARRIER,
    rates: Rates = DEFAULT_RATES,
    controllable: Sequence[str] = ("carrier_delay",),
    late_aircraft: Sequence[str] = ("late_aircraft_delay",),
) -> DataFrame:
    """Controllable delay cost against external and late-aircraft cost.

    ``controllable`` and ``late_aircraft`` name cause columns of the priced
    view; every other cause counts as external. Only positive minutes count.
    """
    external = [c for c in CAUSE_COLUMNS if c not in controllable and c not in late_aircraft]

    def total(cols: Sequence[str]) -> Column:
        return sum((_pos(c) for c in cols[1:]), _pos(cols[0])) if cols else F.lit(0)

    agg = priced.groupBy(*by).agg(
        F.sum(total(list(controllable))).alias("_c"),
        F.sum(total(external)).alias("_e"),
        F.sum(total(list(late_aircraft))).alias("_l"),
    )
    everything = F.col("_c") + F.col("_e") + F.col("_l")
    return agg.select(
        *by,
        cost_from_minutes(F.col("_c"), rates).alias("controllable_cost"),
        cost_from_minutes(F.col("_e"), rates).alias("external_cost"),
        cost_from_minutes(F.col("_l"), rates).alias("late_aircraft_cost"),
        F.when(everything != 0, F.col("_c") / everything).alias("ratio"),
    )


def carrier_delay_cost(
    priced: DataFrame, by: Sequence[str] = BY_CARRIER, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Groups (carriers by default) ranked by arrival-delay cost, with their share."""
    agg = priced.groupBy(*by).agg(F.sum("delay_minutes").alias("_m"))
    total = agg.agg(F.sum("_m").alias("_t"))
    # Ranking runs over the aggregated carriers only.
    w = Window.orderBy(F.col("_m").desc())
    return with_scalars(agg, total).select(
        *by,
        cost_from_minutes(F.col("_m"), rates).alias("delay_cost"),
        F.when(F.col("_t") != 0, F.col("_m") / F.col("_t")).alias("share"),
        F.rank().over(w).cast("int").alias("cost_rank"),
    )


# Delay causes as the delay fact labels them, with the priced column behind each.
CAUSE_LABELS = (
    ("Carrier Delay", "carrier_delay"),
    ("Weather Delay", "weather_delay"),
    ("NAS Delay", "nas_delay"),
    ("Security Delay", "security_delay"),
    ("Late Aircraft Delay", "late_aircraft_delay"),
)


def delay_decomposition(priced: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Events, minutes and share of minutes per delay cause (optionally per group).

    Only positive cause minutes count, as in the delay fact. Flight rows are
    unpivoted to (cause, minutes) and aggregated with partial aggregation;
    shares are taken over the aggregated causes of each group.
    """
    causes = priced.select(
        *by,
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias("delay_type"), F.col(c).alias("_minutes"))
                    for label, c in CAUSE_LABELS
                ]
            )
        ),
    ).where(F.col("_minutes") > 0)
    agg = causes.groupBy(*by, "delay_type").agg(
        F.count("*").alias("events"), F.sum("_minutes").cast("bigint").alias("minutes")
    )
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    total = F.sum("minutes").over(group)
    return agg.select(
        *by,
        "delay_type",
        "events",
        "minutes",
        F.when(total != 0, F.col("minutes") / total).alias("minute_share"),
    )


def liability_by_state(
    priced: DataFrame, role: str = "origin", rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """MRL, flights and shares by the state of each flight's origin (or destination).

    One read of the flights: each flight contributes its origin and its
    destination label, and only the chosen endpoint carries the flight's
    counts. Per airport code that gives the least state seen in either role
    and the code's totals; codes then roll up to states.
    """
    counted = {"origin": 1, "destination": 0, "dest": 0}[role]
    zero = F.lit(0).cast("bigint")

    def endpoint(code: str, state: str, carries: bool):
        return F.struct(
            F.col(code).alias("code"),
            F.col(state).alias("state"),
            (F.lit(1) if carries else F.lit(0)).cast("bigint").alias("f"),
            (F.col("air_minutes").cast("bigint") if carries else zero).alias("m"),
            (F.col("cycles").cast("bigint") if carries else zero).alias("c"),
        )

    labels = priced.select(
        F.inline(
            F.array(
                endpoint("Origin", "OriginStateName", counted == 1),
                endpoint("Dest", "DestStateName", counted == 0),
            )
        )
    )
    per_code = labels.groupBy("code").agg(
        F.min("state").alias("_state"),
        F.sum("f").alias("_f"),
        F.sum("m").alias("_min"),
        F.sum("c").alias("_cyc"),
    )
    by_state = (
        per_code.where(F.col("_f") > 0)
        .groupBy(F.when(F.col("code").isNotNull(), F.col("_state")).alias("state"))
        .agg(
            F.sum("_f").cast("bigint").alias("flights"),
            F.sum("_min").alias("_min"),
            F.sum("_cyc").alias("_cyc"),
        )
        .select(
            "state",
            "flights",
            liability_from_totals(F.col("_min"), F.col("_cyc"), rates).alias("mrl"),
        )
    )
    totals = by_state.agg(F.sum("mrl").alias("_tm"), F.sum("flights").alias("_tf"))
    return with_scalars(by_state, totals).select(
        "state",
        "mrl",
        "flights",
        (F.col("mrl") / F.col("flights")).alias("mrl_per_flight"),
        F.when(F.col("_tm") != 0, F.col("mrl") / F.col("_tm")).alias("mrl_share"),
        (F.col("flights") / F.col("_tf")).alias("flight_share"),
    )


def phantom_liability(
    priced: DataFrame, by: Sequence[str] = BY_CARRIER, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Cycle charges a uniform formula would accrue on cancelled flights,
    and separately on uncancelled flights without air time."""
    no_air = ~is_cancelled() & F.col("air_time").isNull()
    return priced.groupBy(*by).agg(
        F.count_if(is_cancelled()).alias("cancelled_flights"),
        F.count_if(no_air).alias("no_airtime_flights"),
    ).select(
        *by,
        "cancelled_flights",
        (F.col("cancelled_flights") * F.lit(rates.per_cycle)).alias("phantom_liability"),
        "no_airtime_flights",
        (F.col("no_airtime_flights") * F.lit(rates.per_cycle)).alias("no_airtime_liability"),
    )


def _otp(completed: Column, on_time: Column) -> Column:
    return F.when(completed > 0, on_time / completed)


def carrier_scorecard(
    priced: DataFrame, threshold: float = DEFAULT_THRESHOLD, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Volume, liability, delay cost, punctuality, reliability and risk per carrier."""
    base = priced.groupBy(CARRIER).agg(
        F.count("*").alias("flights"),
        _mrl(rates).alias("mrl"),
        cost_from_minutes(F.sum("delay_minutes"), rates).alias("delay_cost"),
        F.count_if(is_completed()).alias("_c"),
        F.count_if(is_completed() & (F.col("arr_delay") < ON_TIME_GRACE)).alias("_o"),
        F.count_if(_disrupted()).alias("_d"),
    )
    risk = carrier_risk(priced, threshold, rates).select(
        CARRIER, F.col("at_risk").alias("_r")
    )
    return base.join(risk, base[CARRIER].eqNullSafe(risk[CARRIER]), "left").select(
        base[CARRIER],
        "flights",
        "mrl",
        "delay_cost",
        _otp(F.col("_c"), F.col("_o")).alias("otp"),
        (1.0 - F.col("_d") / F.col("flights")).alias("tdr"),
        F.coalesce(F.col("_r"), F.lit(0)).cast("bigint").alias("at_risk_aircraft"),
    )


def _key_rollup(priced: DataFrame) -> DataFrame:
    """Accruing minutes and cycles per flight key (missing tails included), checkpointed.

    One row per aircraft: small next to the flights, and read by several
    figures (registered aircraft flown, ghosts, aircraft at risk).
    """
    return materialize(
        priced.where(F.col("tail_key").isNotNull())
        .groupBy("tail_key")
        .agg(F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
    )


def _airports(priced: DataFrame) -> DataFrame:
    return (
        priced.select(F.explode(F.array("Origin", "Dest")).alias("_code"))
        .where(F.col("_code").isNotNull())
        .distinct()
        .agg(F.count("*").alias("airports"))
    )


def _fleet_counts(priced: DataFrame, registered: DataFrame) -> DataFrame:
    """One row: registered aircraft flown and airports, from one pass over the flights."""
    value = lambda kind, c: F.struct(F.lit(kind).alias("kind"), F.col(c).alias("tail_key"))
    values = (
        priced.select(F.inline(F.array(value("aircraft", "tail_key"), value("airport", "Origin"), value("airport", "Dest"))))
        .where(F.col("tail_key").isNotNull())
        .distinct()
    )
    airport = F.col("kind") == "airport"
    return values.join(registered.withColumn("_known", F.lit(True)), "tail_key", "left").agg(
        F.count_if(~airport & F.col("_known").isNotNull()).alias("registered_aircraft"),
        F.count_if(airport).alias("airports"),
    )


def fleet_summary(
    priced: DataFrame,
    registered: DataFrame,
    rates: Rates = DEFAULT_RATES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Headline totals: MRL, delay cost, registered aircraft, carriers, airports.

    With ``by`` (for example carrier or month columns) there is one row per
    group; each distinct count is taken within the group.
    """
    if not by:
        totals = priced.agg(
            _mrl(rates).alias("Total_MRL"),
            cost_from_minutes(F.sum("delay_minutes"), rates).alias("Total_Delay_Cost"),
            F.count_distinct(CARRIER).alias("Carriers"),
        )
        return with_scalars(totals, _fleet_counts(priced, registered)).select(
            "Total_MRL",
            "Total_Delay_Cost",
            F.col("registered_aircraft").alias("Registered_Aircraft"),
            "Carriers",
            F.col("airports").alias("Airports"),
        )
    totals = priced.groupBy(*by).agg(
        _mrl(rates).alias("Total_MRL"),
        cost_from_minutes(F.sum("delay_minutes"), rates).alias("Total_Delay_Cost"),
        F.count_distinct(CARRIER).alias("Carriers"),
    )
    reg = (
        priced.where(F.col("tail_key").isNotNull())
        .select(*by, "tail_key")
        .distinct()
        .join(registered, "tail_key", "left_semi")
        .groupBy(*by)
        .agg(F.count("*").alias("Registered_Aircraft"))
    )
    airports = (
        priced.select(*by, F.explode(F.array("Origin", "Dest")).alias("_code"))
        .where(F.col("_code").isNotNull())
        .distinct()
        .groupBy(*by)
        .agg(F.count("*").alias("Airports"))
    )
    out = totals
    for part, name in ((reg, "Registered_Aircraft"), (airports, "Airports")):
        renamed = part.select(*[F.col(c).alias(f"_k_{c}") for c in by], name)
        cond = [out[c].eqNullSafe(renamed[f"_k_{c}"]) for c in by]
        out = out.join(renamed, cond, "left").drop(*[f"_k_{c}" for c in by])
    return out.select(
        *by,
        "Total_MRL",
        "Total_Delay_Cost",
        F.coalesce(F.col("Registered_Aircraft"), F.lit(0)).alias("Registered_Aircraft"),
        "Carriers",
        F.coalesce(F.col("Airports"), F.lit(0)).alias("Airports"),
    )


def executive_overview(
    priced: DataFrame,
    registered: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rates: Rates = DEFAULT_RATES,
) -> DataFrame:
    """The headline row combining the fleet-wide figures of the other measures.

    Three reads of the flights: one aggregate for the totals and carriers,
    one for the airports, and one per-aircraft rollup (checkpointed) that
    gives the registered, ghost and at-risk counts.
    """
    causes = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]
    totals = priced.agg(
        _mrl(rates).alias("total_mrl"),
        cost_from_minutes(F.sum("delay_minutes"), rates).alias("total_delay_cost"),
        F.count_distinct(CARRIER).alias("carriers"),
        F.count("*").alias("_rows"),
        F.count_if(is_cancelled()).alias("_cancelled"),
        F.count_if(_disrupted()).alias("_disrupted"),
        F.count_if(is_completed()).alias("_completed"),
        F.count_if(is_completed() & (F.col("arr_delay") < ON_TIME_GRACE)).alias("_on_time"),
        F.sum(_pos("carrier_delay")).alias("_carrier_min"),
        F.sum(sum((_pos(c) for c in causes[1:]), _pos(causes[0]))).alias("_cause_min"),
        F.count_if(F.col("carrier_delay") > 0).alias("_carrier_events"),
    )
    keys = _key_rollup(priced)
    mrl = liability_from_totals(F.col("_m"), F.col("_c"), rates)
    registered_flown = keys.join(registered, "tail_key", "left_semi").agg(
        F.count("*").alias("registered_aircraft")
    )
    ghosts = keys.join(registered, "tail_key", "left_anti").agg(F.count("*").alias("ghosts"))
    risk = keys.where(F.col("tail_key") != UNKNOWN_KEY).agg(
        F.count_if(at_risk(mrl, threshold)).alias("at_risk")
    )
    row = totals
    for part in (registered_flown, _airports(priced), risk, ghosts):
        row = with_scalars(row, part)
    return row.select(
        "total_mrl",
        "total_delay_cost",
        "registered_aircraft",
        "carriers",
        "airports",
        "at_risk",
        "ghosts",
        (F.col("_cancelled") * F.lit(rates.per_cycle)).alias("phantom_liability"),
        F.when(F.col("_rows") > 0, 1.0 - F.col("_disrupted") / F.col("_rows")).alias("tdr"),
        _otp(F.col("_completed"), F.col("_on_time")).alias("otp"),
        F.when(F.col("_cause_min") != 0, F.col("_carrier_min") / F.col("_cause_min")).alias(
            "carrier_share"
        ),
        F.when(
            F.col("_carrier_events") > 0, F.col("_carrier_min") / F.col("_carrier_events")
        ).alias("avg_technical_delay"),
    )


def silver_run_report(priced: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Control totals after the silver build: rows, aircraft, MRL, cancellations."""
    return priced.agg(
        F.count("*").alias("Total_Rows"),
        F.count_distinct("tail").alias("Unique_Aircraft"),
        _mrl(rates).alias("Total_MRL_Liability"),
        F.count_if(is_cancelled()).alias("Cancelled_Flights"),
    )


def approx_monthly_fleet_size(priced: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate distinct aircraft per carrier and month.

    The sketch counts small groups exactly and errs by about 0.8 % in large ones.
    """
    return (
        priced.where(is_asset_flight())
        .groupBy(CARRIER, F.trunc(strict_date("FlightDate"), "month").alias("month"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("tail_key", F.lit(log_size))).cast("double").alias("approx_aircraft"))
    )


def approx_delay_percentiles(priced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival delay per carrier."""
    q = F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], accuracy)
    agg = priced.where(is_completed()).groupBy(CARRIER).agg(
        F.count("*").alias("flights"), q.alias("_q")
    )
    return agg.select(
        CARRIER,
        "flights",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )
