"""Liability over time: monthly and daily accrual against a reserve.

Flights are aggregated to months or days first (partial aggregation absorbs
any hot date); running totals then run over those few hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangar.functions import DEFAULT_RATES, Rates, cost_from_minutes, liability_from_totals, strict_date
from hangar.operators.assets import DEFAULT_THRESHOLD
from hangar.operators.flights import is_asset_flight
from hangar.operators.ordering import materialize
from hangar.operators.scalars import with_scalars

DEFAULT_RESERVE = 1.5e9
BURN_WINDOW_DAYS = 30
FORECAST_HORIZON_DAYS = 3650


def _dated(priced: DataFrame) -> DataFrame:
    return priced.withColumn("_date", strict_date("FlightDate"))


def _mrl(rates: Rates):
    return liability_from_totals(F.sum("air_minutes"), F.sum("cycles"), rates)


def daily_liability(priced: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Per flight date: flights, MRL and delay cost."""
    return _dated(priced).groupBy(F.col("_date").alias("FlightDate")).agg(
        F.count("*").alias("flights"),
        _mrl(rates).alias("mrl"),
        cost_from_minutes(F.sum("delay_minutes"), rates).alias("delay_cost"),
    )


def cumulative_liability(
    priced: DataFrame,
    reserve: float = DEFAULT_RESERVE,
    rates: Rates = DEFAULT_RATES,
    grain: str = "month",
) -> DataFrame:
    """Period MRL, its running total, headroom against the reserve and a breach flag.

    ``grain`` is ``day``, ``week``, ``month``, ``quarter`` or ``year``; the
    period column is named after it (``month`` by default).
    """
    period = F.col("_date") if grain == "day" else F.trunc("_date", grain)
    monthly = (
        _dated(priced)
        .groupBy(period.alias(grain))
        .agg(F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
    )
    # Running totals over at most one row per period.
    w = Window.orderBy(grain).rowsBetween(Window.unboundedPreceding, 0)
    run = monthly.select(
        grain,
        liability_from_totals(F.col("_m"), F.col("_c"), rates).alias("period_mrl"),
        liability_from_totals(F.sum("_m").over(w), F.sum("_c").over(w), rates).alias(
            "cumulative_mrl"
        ),
    )
    return run.select(
        grain,
        "period_mrl",
        "cumulative_mrl",
        (F.lit(float(reserve)) - F.col("cumulative_mrl")).alias("headroom"),
        (F.col("cumulative_mrl") > F.lit(float(reserve))).alias("breached"),
    )


def months_to_inflection(
    priced: DataFrame,
    reserve: float = DEFAULT_RESERVE,
    days: int = BURN_WINDOW_DAYS,
    rates: Rates = DEFAULT_RATES,
) -> DataFrame:
    """Per date: months until the reserve is used up at the trailing 30-day burn."""
    daily = (
        _dated(priced)
        .groupBy(F.col("_date").alias("FlightDate"))
        .agg(F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
        .withColumn("_day", F.unix_date("FlightDate"))
    )
    upto = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    first = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    out = daily.select(
        "FlightDate",
        liability_from_totals(F.col("_m"), F.col("_c"), rates).alias("daily_mrl"),
        liability_from_totals(F.sum("_m").over(upto), F.sum("_c").over(upto), rates).alias(
            "cumulative_mrl"
        ),
        liability_from_totals(
            F.sum("_m").over(trailing), F.sum("_c").over(trailing), rates
        ).alias("burn_30"),
        (F.col("_day") - F.min("_day").over(first)).alias("_since"),
    )
    left = F.greatest(F.lit(float(reserve)) - F.col("cumulative_mrl"), F.lit(0.0))
    return out.select(
        "FlightDate",
        "daily_mrl",
        "cumulative_mrl",
        "burn_30",
        F.when(
            (F.col("burn_30") != 0) & (F.col("_since") >= days - 1),
            left / F.col("burn_30"),
        ).alias("months_left"),
    )


def asset_monthly_trend(
    priced: DataFrame, year: int | None = None, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """Per asset and month: MRL, delay, and running MRL; idle months are 0.

    Covers ``year``, or every year from the earliest flight to the latest. Each
    asset's months are generated per asset row (no join against a
    calendar), then matched to its monthly totals on (asset, month).
    """
    dated = _dated(priced).where(is_asset_flight())
    # At most twelve rows per aircraft, read by three passes below.
    monthly = materialize(
        dated.groupBy("tail_key", F.trunc("_date", "month").alias("month")).agg(
            F.sum("air_minutes").alias("_m"),
            F.sum("cycles").alias("_c"),
            F.sum("delay_minutes").cast("bigint").alias("_d"),
        )
    )
    assets = monthly.select("tail_key").distinct()
    if year is None:
        # Read from the monthly totals, which the plan computes anyway.
        years = monthly.agg(F.year(F.min("month")).alias("_from"), F.year(F.max("month")).alias("_to"))
    else:
        years = dated.sparkSession.range(1).select(F.lit(int(year)).alias("_from"), F.lit(int(year)).alias("_to"))
    grid = with_scalars(assets, years).select(
        "tail_key",
        F.explode(
            F.sequence(
                F.make_date(F.col("_from"), F.lit(1), F.lit(1)),
                F.make_date(F.col("_to"), F.lit(12), F.lit(1)),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    filled = grid.join(monthly, ["tail_key", "month"], "left").select(
        "tail_key",
        "month",
        F.coalesce(F.col("_m"), F.lit(0)).alias("_m"),
        F.coalesce(F.col("_c"), F.lit(0)).alias("_c"),
        F.coalesce(F.col("_d"), F.lit(0)).cast("bigint").alias("delay_minutes"),
    )
    w = Window.partitionBy("tail_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select(
        "tail_key",
        "month",
        liability_from_totals(F.col("_m"), F.col("_c"), rates).alias("mrl"),
        "delay_minutes",
        cost_from_minutes(F.col("delay_minutes"), rates).alias("delay_cost"),
        liability_from_totals(F.sum("_m").over(w), F.sum("_c").over(w), rates).alias(
            "running_mrl"
        ),
    )


def asset_month_utilisation(priced: DataFrame) -> DataFrame:
    """Per asset and month: flights, air hours and days flown; idle months are 0.

    Covers every month in which any flight is dated. Cancelled flights count
    as flights but add neither hours nor days. A date's flights are summed
    first, so days are counted without a distinct count over flights. Flights
    without an aircraft are summed too, since their months count: so the
    flights are read once.
    """
    flown = ~F.col("cancelled_flag").eqNullSafe(1)
    every = materialize(
        _dated(priced)
        .groupBy("tail_key", "_date")
        .agg(
            F.count("*").alias("_flights"),
            F.sum(F.when(flown, F.col("air_time"))).alias("_minutes"),
            F.max(flown.cast("int")).alias("_flown"),
        )
        .groupBy("tail_key", F.trunc("_date", "month").alias("month"))
        .agg(
            F.sum("_flights").alias("_flights"), F.sum("_minutes").alias("_minutes"), F.sum("_flown").alias("_days")
        )
    )
    monthly = every.where(is_asset_flight())
    months = every.agg(F.collect_set("month").alias("_months"))
    grid = with_scalars(monthly.select("tail_key").distinct(), months).select("tail_key", F.explode("_months").alias("month"))
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    return grid.join(monthly, ["tail_key", "month"], "left").select(
        "tail_key",
        "month",
        number("_flights").cast("bigint").alias("flights"),
        (number("_minutes") / 60.0).alias("air_hours"),
        number("_days").cast("bigint").alias("days_flown"),
    )


def reserve_exhaustion_forecast(
    priced: DataFrame,
    reserve: float = DEFAULT_RESERVE,
    horizon_days: int = FORECAST_HORIZON_DAYS,
    rates: Rates = DEFAULT_RATES,
) -> DataFrame:
    """Least-squares trend of daily MRL and the date it exhausts the reserve.

    The fit uses one point per date holding flights: t is days since the
    first date and y that day's MRL. From the actual cumulative MRL at the
    last date, each following day adds the fitted value (floored at 0).
    """
    daily = materialize(
        _dated(priced)
        .groupBy(F.col("_date").alias("d"))
        .agg(F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
        .select("d", liability_from_totals(F.col("_m"), F.col("_c"), rates).alias("y"))
    )
    first = daily.agg(F.min("d").alias("_first"))
    pts = with_scalars(daily, first).select(
        "d", "y", F.datediff("d", "_first").cast("double").alias("t")
    )
    fit = pts.agg(
        F.count("*").cast("double").alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("d").alias("last"),
        F.max("t").alias("t_last"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    params = fit.select(
        "last",
        "t_last",
        "sy",
        F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom)
        .otherwise(F.lit(0.0))
        .alias("slope"),
        "n",
        "st",
    ).select(
        "last",
        "t_last",
        "slope",
        ((F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")).alias("intercept"),
        F.col("sy").alias("cumulative_mrl"),
    )
    steps = params.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon_days)))).alias("k")
    )
    fitted = F.greatest(
        F.col("intercept") + F.col("slope") * (F.col("t_last") + F.col("k")), F.lit(0.0)
    )
    # At most ``horizon_days`` rows, derived from a one-row fit.
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    path = steps.select(
        "k", (F.col("cumulative_mrl") + F.sum(fitted).over(w)).alias("_run"), "last"
    )
    hit = path.where(F.col("_run") >= F.lit(float(reserve))).agg(F.min("k").alias("_k"))
    out = with_scalars(params, hit)
    return out.select(
        "slope",
        "intercept",
        "cumulative_mrl",
        F.when(F.col("cumulative_mrl") >= F.lit(float(reserve)), F.col("last"))
        .when(F.col("_k").isNotNull(), F.date_add(F.col("last"), F.col("_k").cast("int")))
        .alias("exhaustion_date"),
    )


def overhaul_schedule(
    priced: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    rates: Rates = DEFAULT_RATES,
    burn_days: int = BURN_WINDOW_DAYS,
) -> DataFrame:
    """Per asset, when its liability passed ``threshold`` or how many days are left until it does.

    ``crossed_on`` is the first date by whose end the asset's liability is
    above the threshold. ``burn_30`` is the liability of the last
    ``burn_days`` days up to the latest flight date of the whole fleet;
    ``days_left`` assumes that it goes on at that rate and is NULL where
    nothing is burnt. Flights are rolled up to days before any ordering.
    """
    daily = materialize(
        _dated(priced)
        .groupBy("tail_key", "_date")
        .agg(F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
    )
    latest = daily.agg(F.max("_date").alias("_last"))
    so_far = Window.partitionBy("tail_key").orderBy("_date")
    running = liability_from_totals(F.sum("_m").over(so_far), F.sum("_c").over(so_far), rates)
    recent = F.col("_date") > F.date_sub("_last", burn_days)
    summed = lambda c: F.coalesce(F.sum(F.when(recent, F.col(c))), F.lit(0))
    assets = (
        with_scalars(daily.where(is_asset_flight()).withColumn("_running", running), latest)
        .groupBy("tail_key")
        .agg(
            liability_from_totals(F.sum("_m"), F.sum("_c"), rates).alias("mrl"),
            F.min(F.when(F.col("_running") > threshold, F.col("_date"))).alias("crossed_on"),
            liability_from_totals(summed("_m"), summed("_c"), rates).alias("burn_30"),
        )
    )
    left = F.when(F.col("burn_30") > 0, burn_days * (F.lit(float(threshold)) - F.col("mrl")) / F.col("burn_30"))
    return assets.select(
        "tail_key", "mrl", "crossed_on", "burn_30",
        F.when(F.col("crossed_on").isNotNull(), F.lit(0.0)).otherwise(left).alias("days_left"),
    )


def liability_revisions(
    priced: DataFrame, landing_files: DataFrame, rates: Rates = DEFAULT_RATES
) -> DataFrame:
    """How each landed archive changed the liability known for each month.

    One row per month and archive with flights in it, numbered in the order
    in which the archives landed. Flights of unlisted files have a NULL
    archive and come last.
    """
    # Per file first: the listing then meets a few rows per file, not flights.
    per_file = (
        _dated(priced)
        .groupBy(F.trunc("_date", "month").alias("month"), "source_file")
        .agg(F.count("*").alias("_n"), F.sum("air_minutes").alias("_m"), F.sum("cycles").alias("_c"))
    )
    members = landing_files.select(F.col("member_path").alias("source_file"), "archive").distinct()
    landed = landing_files.groupBy("archive").agg(F.max("landed_at").alias("landed_at"))
    monthly = (
        per_file.join(members, "source_file", "left")
        .groupBy("month", "archive")
        .agg(*[F.sum(c).alias(c) for c in ("_n", "_m", "_c")])
        .join(landed, "archive", "left")
    )
    order = Window.partitionBy("month").orderBy(
        F.col("archive").isNull(), F.col("landed_at").asc_nulls_last(), "archive"
    )
    return monthly.select(
        "month",
        "archive",
        "landed_at",
        F.row_number().over(order).alias("revision"),
        F.col("_n").alias("flights"),
        liability_from_totals(F.col("_m"), F.col("_c"), rates).alias("added_mrl"),
        liability_from_totals(F.sum("_m").over(order), F.sum("_c").over(order), rates).alias("known_mrl"),
    )
