"""Per-aircraft (asset) risk measures.

An asset is one registration key of the flown fleet, the missing-tail key
left out. :func:`asset_rollup` aggregates flights to one row per asset with
map-side partial aggregation, so a heavily flown aircraft only adds one
partial row per input partition to the shuffle. Every other measure here
starts from that rollup, which is small next to the flights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import DEFAULT_RATES, Rates, cost_from_minutes, liability_from_totals
from hangar.operators.flights import is_asset_flight
from hangar.operators.ordering import exact_quantiles, kth_smallest, materialize, ordered_scan
from hangar.operators.scalars import with_scalars

DEFAULT_THRESHOLD = 900000.0
AT_RISK_COLOR = "#D92525"
OK_COLOR = "#114477"
AT_RISK_STATUS = "OVERHAUL REQUIRED"
OK_STATUS = "OPERATIONAL"
SWEEP_THRESHOLDS = (600000.0, 700000.0, 800000.0, 900000.0, 1000000.0)
HEALTH_TARGET = 0.662


def asset_totals() -> list[Column]:
    """Aggregate expressions shared by rollups at any grain."""
    return [
        F.count("*").alias("flights"),
        F.sum("cycles").cast("bigint").alias("cycles"),
        F.sum("air_minutes").cast("bigint").alias("air_minutes"),
        F.sum("delay_minutes").cast("bigint").alias("delay_minutes"),
    ]


def asset_rollup(priced: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """One row per asset: flights, accruing cycles and minutes, MRL, delay."""
    agg = (
        priced.where(is_asset_flight())
        .groupBy("tail_key")
        .agg(*asset_totals())
    )
    return agg.select(
        "tail_key",
        "flights",
        "cycles",
        "air_minutes",
        liability_from_totals(F.col("air_minutes"), F.col("cycles"), rates).alias("mrl"),
        "delay_minutes",
        cost_from_minutes(F.col("delay_minutes"), rates).alias("delay_cost"),
    )


def at_risk(mrl: Column, threshold: float) -> Column:
    return mrl > F.lit(float(threshold))


def classify_risk(assets: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Flag, colour and status of each asset against the liability threshold."""
    risk = at_risk(F.col("mrl"), threshold)
    return assets.select(
        "tail_key",
        "mrl",
        risk.alias("at_risk"),
        F.when(risk, F.lit(AT_RISK_COLOR)).otherwise(F.lit(OK_COLOR)).alias("color"),
        F.when(risk, F.lit(AT_RISK_STATUS)).otherwise(F.lit(OK_STATUS)).alias("status"),
    )


def critical_assets(
    assets: DataFrame,
    mrl_limit: float | None = None,
    delay_limit: float | None = None,
    quantile: float = 0.99,
) -> DataFrame:
    """The kill zone: assets strictly above both limits.

    An omitted limit is the exact ``quantile`` of that measure over all
    assets, computed without gathering the assets in one task.
    """
    if mrl_limit is None or delay_limit is None:
        assets = materialize(assets.select("tail_key", "mrl", "delay_minutes"))
    limits = []
    if mrl_limit is None:
        limits.append(exact_quantiles(assets, "mrl", {"mrl_limit": quantile}))
    if delay_limit is None:
        limits.append(
            exact_quantiles(assets, "delay_minutes", {"delay_limit": quantile})
        )
    scalars = None
    for one in limits:
        scalars = one if scalars is None else with_scalars(scalars, one)
    base = assets.select("tail_key", "mrl", "delay_minutes")
    if scalars is not None:
        base = with_scalars(base, scalars)
    if mrl_limit is not None:
        base = base.withColumn("mrl_limit", F.lit(float(mrl_limit)))
    if delay_limit is not None:
        base = base.withColumn("delay_limit", F.lit(float(delay_limit)))
    return base.where(
        (F.col("mrl") > F.col("mrl_limit"))
        & (F.col("delay_minutes") > F.col("delay_limit"))
    ).select("tail_key", "mrl", "delay_minutes", "mrl_limit", "delay_limit")


def approx_limits(assets: DataFrame, quantile: float = 0.99, accuracy: int = 10000) -> DataFrame:
    """One row: sketch-based ``quantile`` of asset MRL and of delay minutes.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error within
    1/A of the asset count, far inside half a percentile.
    """
    return assets.agg(
        F.percentile_approx("mrl", quantile, accuracy).cast("double").alias("mrl_limit"),
        F.percentile_approx("delay_minutes", quantile, accuracy)
        .cast("double")
        .alias("delay_limit"),
    )


def approx_critical_assets(
    assets: DataFrame, quantile: float = 0.99, accuracy: int = 10000
) -> DataFrame:
    """The kill zone with sketch-based limits (:func:`approx_limits`), for very large fleets."""
    assets = materialize(assets.select("tail_key", "mrl", "delay_minutes"))
    return (
        with_scalars(assets, approx_limits(assets, quantile, accuracy))
        .where(
            (F.col("mrl") > F.col("mrl_limit"))
            & (F.col("delay_minutes") > F.col("delay_limit"))
        )
        .select("tail_key", "mrl", "delay_minutes", "mrl_limit", "delay_limit")
    )


def threshold_sweep(
    assets: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """At-risk count and liability at each threshold, and the change between them.

    Each asset is counted once in the band of thresholds it exceeds (band j:
    above exactly the j smallest thresholds), then the bands are summed from
    the top. This reads the assets once, without pairing every asset with
    every threshold.
    """
    ts = sorted(float(t) for t in thresholds)
    band = F.lit(0)
    for t in ts:
        band = band + F.when(F.col("mrl") > F.lit(t), F.lit(1)).otherwise(F.lit(0))
    bands = assets.groupBy(band.alias("band")).agg(
        F.count("*").alias("n"), F.sum("mrl").alias("s")
    )
    grid = assets.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("idx"), F.lit(t).alias("threshold"))
                    for i, t in enumerate(ts)
                ]
            )
        )
    )
    # Both sides have at most len(thresholds) + 1 rows.
    joined = grid.join(F.broadcast(bands), F.col("band") >= F.col("idx"), "left")
    per = joined.groupBy("idx", "threshold").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("at_risk"),
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("at_risk_mrl"),
    )
    w = Window.orderBy("idx")
    return per.select(
        "threshold",
        "at_risk",
        "at_risk_mrl",
        (F.col("at_risk") - F.lag("at_risk").over(w)).alias("change"),
    )


def maintenance_priority(
    assets: DataFrame, threshold: float = DEFAULT_THRESHOLD, k: int | None = None
) -> DataFrame:
    """At-risk assets ranked by MRL (highest first, ties by tail key)."""
    risky = materialize(assets.where(at_risk(F.col("mrl"), threshold)).select("tail_key", "mrl"))
    ranked = ordered_scan(
        risky, [F.col("mrl").desc(), F.col("tail_key").asc()], position="priority"
    )
    out = ranked.select(
        F.col("priority").cast("int").alias("priority"),
        "tail_key",
        "mrl",
        F.lit(AT_RISK_STATUS).alias("status"),
    )
    if k is not None:
        out = out.where(F.col("priority") <= k)
    return out


def registered_assets(assets: DataFrame, registered_keys: DataFrame) -> DataFrame:
    """Assets whose key is in the registered fleet (a semi join)."""
    return assets.join(
        registered_keys.select(F.col("tail_key").alias("_rk")),
        F.col("tail_key") == F.col("_rk"),
        "left_semi",
    )


def fleet_health(
    assets: DataFrame, registered_keys: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Share of registered, flown assets that are not at risk."""
    reg = registered_assets(assets, registered_keys)
    return reg.agg(
        F.count("*").alias("registered_assets"),
        F.count_if(~at_risk(F.col("mrl"), threshold)).alias("healthy"),
    ).select(
        "registered_assets",
        "healthy",
        F.try_divide(F.col("healthy").cast("double"), F.col("registered_assets")).alias(
            "fleet_health"
        ),
    )


def health_target_threshold(
    assets: DataFrame, registered_keys: DataFrame, target: float = HEALTH_TARGET
) -> DataFrame:
    """The least asset MRL at which the registered fleet's health reaches ``target``.

    Health at t is the share of registered assets with MRL <= t; the answer
    is the k-th smallest MRL for the least k with k/n >= target.
    """
    reg = materialize(registered_assets(assets, registered_keys).select("mrl"))
    n = F.col("_n")
    k = F.ceil(n.cast("double") * F.lit(float(target))).cast("bigint")
    # n*target is rounded in floating point: step k so that it is the least
    # integer with k/n >= target as the division itself evaluates.
    t = F.lit(float(target))
    k = F.when((k - 1).cast("double") / n >= t, k - 1).otherwise(k)
    k = F.when(k.cast("double") / n < t, k + 1).otherwise(k)
    k = F.greatest(k, F.lit(1))
    picked = kth_smallest(reg, "mrl", k)
    threshold_row = picked.select(
        F.when(F.col("_n") > 0, F.col("value")).alias("threshold"),
        F.col("_n").cast("bigint").alias("registered_assets"),
    )
    healthy = with_scalars(reg, threshold_row).agg(
        F.count_if(F.col("mrl") <= F.col("threshold")).alias("_healthy")
    )
    return with_scalars(threshold_row, healthy).select(
        "threshold",
        F.when(
            F.col("registered_assets") > 0,
            F.col("_healthy").cast("double") / F.col("registered_assets"),
        ).alias("fleet_health"),
        "registered_assets",
    )


def cost_concentration(
    assets: DataFrame, measure: str = "delay_cost", top: float = 0.2
) -> DataFrame:
    """Pareto curve of ``measure`` across assets, flagging the top share of the fleet."""
    base = materialize(assets.select("tail_key", F.col(measure).alias("_m")))
    scanned = ordered_scan(
        base,
        [F.col("_m").desc(), F.col("tail_key").asc()],
        sums=["_m"],
        position="position",
    )
    totals = base.agg(
        F.count("*").alias("_n"), F.sum("_m").alias("_total")
    )
    joined = with_scalars(scanned, totals)
    return joined.select(
        "tail_key",
        F.col("_m").alias(measure),
        F.col("position").cast("int").alias("position"),
        (F.col("position") / F.col("_n")).alias("cum_fleet_share"),
        F.when(
            F.col("_total") != 0, F.col("running__m") / F.col("_total")
        ).alias("cum_cost_share"),
        (F.col("position") <= F.ceil(F.col("_n") * F.lit(float(top)))).alias("in_top"),
    )


def carrier_risk(
    priced: DataFrame, threshold: float = DEFAULT_THRESHOLD, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Per carrier: distinct assets flown, those at risk, and their share.

    An asset is classed on its total MRL over all carriers and counts once for
    every carrier that flew it. Both come from one (carrier, asset) rollup of
    the flights, checkpointed because it is read twice.
    """
    pairs = materialize(
        priced.where(is_asset_flight())
        .groupBy("Reporting_Airline", "tail_key")
        .agg(F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
    )
    flags = pairs.groupBy("tail_key").agg(
        at_risk(
            liability_from_totals(F.sum("_m"), F.sum("_c"), rates), threshold
        ).alias("_risk")
    )
    flagged = pairs.select("Reporting_Airline", "tail_key").join(flags, "tail_key")
    return flagged.groupBy("Reporting_Airline").agg(
        F.count("*").alias("aircraft"),
        F.count_if("_risk").alias("at_risk"),
    ).select(
        "Reporting_Airline",
        "aircraft",
        "at_risk",
        (F.col("at_risk") / F.col("aircraft")).alias("at_risk_share"),
    )


def asset_profile(
    assets: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    tails: Sequence[str] | None = None,
) -> DataFrame:
    """Per asset: MRL, remaining budget, variance from the fleet mean, status.

    The fleet mean is taken over all assets before an optional drill-through
    to ``tails`` (registration keys).
    """
    mean = assets.agg(F.avg("mrl").alias("_mean"))
    risk = at_risk(F.col("mrl"), threshold)
    chosen = assets.select("tail_key", "mrl")
    if tails is not None:
        chosen = chosen.where(F.col("tail_key").isin(list(tails)))
    return with_scalars(chosen, mean).select(
        "tail_key",
        "mrl",
        (F.lit(float(threshold)) - F.col("mrl")).alias("remaining_budget"),
        (F.col("mrl") - F.col("_mean")).alias("variance"),
        F.when(F.col("_mean") != 0, (F.col("mrl") - F.col("_mean")) / F.col("_mean")).alias(
            "variance_pct"
        ),
        F.when(risk, F.lit(AT_RISK_STATUS)).otherwise(F.lit(OK_STATUS)).alias("status"),
    )


def asset_delay_breakdown(priced: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Per asset: MRL, delay minutes and positive minutes by cause.

    Cause minutes are summed on the flight rows in the same aggregation as
    the MRL, so the liability is not multiplied by the number of causes.
    """
    def pos(c: str) -> Column:
        return F.sum(F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0))).cast("bigint")

    agg = (
        priced.where(is_asset_flight())
        .groupBy("tail_key")
        .agg(
            F.sum("cycles").cast("bigint").alias("_cycles"),
            F.sum("air_minutes").cast("bigint").alias("_minutes"),
            F.sum("delay_minutes").cast("bigint").alias("delay_minutes"),
            pos("carrier_delay").alias("carrier"),
            pos("weather_delay").alias("weather"),
            pos("nas_delay").alias("nas"),
            pos("security_delay").alias("security"),
            pos("late_aircraft_delay").alias("late_aircraft"),
        )
    )
    return agg.select(
        "tail_key",
        liability_from_totals(F.col("_minutes"), F.col("_cycles"), rates).alias("mrl"),
        "delay_minutes",
        "carrier",
        "weather",
        "nas",
        "security",
        "late_aircraft",
    )


def group_burn_rate(
    priced: DataFrame, by: Sequence[str] = ("Reporting_Airline",), rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """MRL per accruing air hour for any grouping of flights (carrier, month, model)."""
    agg = priced.groupBy(*by).agg(
        F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c")
    )
    hours = F.col("_m").cast("double") / 60.0
    mrl = liability_from_totals(F.col("_m"), F.col("_c"), rates)
    return agg.select(
        *by,
        mrl.alias("mrl"),
        hours.alias("air_hours"),
        F.when(hours != 0, mrl / hours).alias("burn_rate"),
    )


def burn_rate(assets: DataFrame) -> DataFrame:
    """MRL per accruing air hour of each asset; NULL without air hours."""
    hours = F.col("air_minutes").cast("double") / 60.0
    return assets.select(
        "tail_key",
        "mrl",
        hours.alias("air_hours"),
        F.when(hours != 0, F.col("mrl") / hours).alias("burn_rate"),
    )
