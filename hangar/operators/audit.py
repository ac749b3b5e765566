"""Registry reconciliation: who flew, who is registered, and who is a ghost.

Both sides are reduced to distinct registration keys before they meet, so
the joins here are between key sets (one row per aircraft), never between
flight rows. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions import DEFAULT_RATES, UNKNOWN_KEY, Rates, liability_from_totals, registry_key, strict_date
from hangar.functions.tails import strip_edge_space
from hangar.operators.assets import DEFAULT_THRESHOLD, asset_rollup, at_risk
from hangar.operators.flights import is_asset_flight, is_cancelled
from hangar.operators.scalars import with_scalars

# The model catalogue is a fixed reference list (a few hundred lines); it
# is broadcast only when its counted size stays under this bound.
MODEL_BROADCAST_ROWS = 100_000

AIRCRAFT_DIM_COLUMNS = ("n_number", "mfr", "model", "year_mfr", "type_acft", "no_seats")


def active_fleet(priced: DataFrame, drop_unknown: bool = False) -> DataFrame:
    """Distinct non-NULL flight keys, cancelled flights included.

    Flights without a tail appear as the key ``NUNKNOWN`` (and so as a ghost),
    as in the published reconciliation; ``drop_unknown=True`` leaves it out.
    """
    keys = priced.select("tail_key").where(F.col("tail_key").isNotNull())
    if drop_unknown:
        keys = keys.where(F.col("tail_key") != UNKNOWN_KEY)
    return keys.distinct()


def registered_fleet(master: DataFrame) -> DataFrame:
    """Distinct non-NULL registry keys of the registry master lines."""
    return (
        master.select(registry_key("n_number").alias("tail_key"))
        .where(F.col("tail_key").isNotNull())
        .distinct()
    )


def fleet_key_sets(active: DataFrame, registered: DataFrame) -> DataFrame:
    """Both key sets in one table, labelled ``active`` and ``registered``."""
    return active.select(F.lit("active").alias("fleet"), "tail_key").unionByName(
        registered.select(F.lit("registered").alias("fleet"), "tail_key")
    )


def ghost_aircraft(active: DataFrame, registered: DataFrame) -> DataFrame:
    """Active keys with no registry key, sorted ascending (code-point order)."""
    return (
        active.join(registered, "tail_key", "left_anti")
        .select(F.col("tail_key").alias("Ghost_Tail_Number"))
        .orderBy("Ghost_Tail_Number")
    )


def reconciliation_counts(active: DataFrame, registered: DataFrame) -> DataFrame:
    """Active, registered and ghost key counts from one full outer join."""
    a = active.select("tail_key", F.lit(True).alias("_a"))
    r = registered.select("tail_key", F.lit(True).alias("_r"))
    both = a.join(r, "tail_key", "full_outer")
    return both.agg(
        F.count_if(F.col("_a").isNotNull()).alias("Active_Fleet"),
        F.count_if(F.col("_r").isNotNull()).alias("Registered_Fleet"),
        F.count_if(F.col("_a").isNotNull() & F.col("_r").isNull()).alias("Ghost_Aircraft"),
    )


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when its counted size is within ``max_rows``, else leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def select_available(df: DataFrame, wanted) -> DataFrame:
    """The wanted columns that exist in ``df``, in the wanted order."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present])


def enrich_registry(master: DataFrame, models: DataFrame) -> DataFrame:
    """Each registry master line with its model details, by trimmed model code.

    Output columns: the master's columns, then the catalogue's (a catalogue
    column whose name the master already uses gets a ``_model`` suffix). A
    line without a match (or with a NULL code) stays once with NULL model
    columns; a code listed twice in the catalogue yields two rows. The
    catalogue is broadcast after checking its size; beyond the bound the
    join shuffles.
    """
    model_names = [c if c not in master.columns else f"{c}_model" for c in models.columns]
    m = models.toDF(*model_names)
    code = "code" if "code" in m.columns else "code_model"
    m = m.withColumn("_code", strip_edge_space(F.col(code)))
    m = checked_broadcast(m, MODEL_BROADCAST_ROWS)
    reg = master.withColumn("_mcode", strip_edge_space(F.col("mfr_mdl_code")))
    return reg.join(m, F.col("_mcode") == F.col("_code"), "left").select(
        *master.columns, *model_names
    )


def keyed_registry(enriched: DataFrame) -> DataFrame:
    """Every enriched registry line keyed by its registration key (the dimension's columns)."""
    keyed = enriched.withColumn("_key", registry_key("n_number")).where(F.col("_key").isNotNull())
    return select_available(
        keyed.drop("n_number").withColumnRenamed("_key", "n_number"), AIRCRAFT_DIM_COLUMNS
    )


def aircraft_dimension(enriched: DataFrame, active: DataFrame) -> DataFrame:
    """Enriched registry lines of flown aircraft, keyed by the registry key.

    ``n_number`` is replaced by its key; the other columns are kept as
    stored (those of :data:`AIRCRAFT_DIM_COLUMNS` that exist) and repeated
    registry lines stay repeated.
    """
    keyed = enriched.withColumn("_key", registry_key("n_number"))
    flown = keyed.join(
        active.select(F.col("tail_key").alias("_key")), "_key", "left_semi"
    )
    return select_available(
        flown.drop("n_number").withColumnRenamed("_key", "n_number"), AIRCRAFT_DIM_COLUMNS
    )


def active_registry(extract: DataFrame, priced: DataFrame) -> DataFrame:
    """Rows of a Parquet registry whose ``Tail_Number`` equals a flown tail as stored."""
    tails = priced.select(F.col("tail").alias("Tail_Number")).distinct()
    return extract.join(tails, "Tail_Number", "left_semi")


def reconciliation_funnel(raw: DataFrame, registered: DataFrame) -> DataFrame:
    """Raw tails unmatched as written, resolved by standardising, and confirmed."""
    tails = (
        raw.select("Tail_Number")
        .where(F.col("Tail_Number").isNotNull() & (strip_edge_space(F.col("Tail_Number")) != ""))
        .distinct()
    )
    reg = registered.select(F.col("tail_key").alias("_reg"))
    as_written = tails.join(reg, F.col("Tail_Number") == F.col("_reg"), "left")
    unmatched = as_written.where(F.col("_reg").isNull()).select("Tail_Number")
    resolved = unmatched.withColumn("_k", registry_key("Tail_Number")).join(
        reg, F.col("_k") == F.col("_reg"), "left"
    )
    counts_all = tails.agg(F.count("*").alias("raw_tails"))
    counts = resolved.agg(
        F.count("*").alias("raw_unmatched"),
        F.count_if(F.col("_reg").isNotNull()).alias("resolved"),
    )
    return with_scalars(counts_all, counts).select(
        "raw_tails",
        "raw_unmatched",
        "resolved",
        (F.col("raw_unmatched") - F.col("resolved")).alias("confirmed"),
    )


def ghost_exposure(priced: DataFrame, registered: DataFrame) -> DataFrame:
    """Flights, cycles, minutes, MRL and delay of each ghost asset."""
    rollup = asset_rollup(priced)
    ghosts = rollup.join(registered, "tail_key", "left_anti")
    return ghosts.select(
        "tail_key", "flights", "cycles", "air_minutes", "mrl", "delay_minutes"
    )


def ghost_flights_by_carrier(priced: DataFrame, registered: DataFrame) -> DataFrame:
    """Per carrier: ghost aircraft flown, ghost flights and their MRL.

    Flights are first rolled up per (carrier, key), which absorbs heavily
    flown aircraft before the registered ones are taken out.
    """
    per = priced.where(F.col("tail_key").isNotNull()).groupBy(
        "Reporting_Airline", "tail_key"
    ).agg(
        F.count("*").alias("_flights"),
        F.sum("air_minutes").cast("bigint").alias("_minutes"),
        F.sum("cycles").cast("bigint").alias("_cycles"),
    )
    agg = per.join(registered, "tail_key", "left_anti").groupBy("Reporting_Airline").agg(
        F.count("*").alias("ghost_aircraft"),
        F.sum("_flights").alias("ghost_flights"),
        F.sum("_minutes").alias("_minutes"),
        F.sum("_cycles").alias("_cycles"),
    )
    return agg.select(
        "Reporting_Airline",
        "ghost_aircraft",
        F.col("ghost_flights").cast("bigint").alias("ghost_flights"),
        liability_from_totals(F.col("_minutes"), F.col("_cycles")).alias("ghost_mrl"),
    )


def registry_key_normalization(master: DataFrame) -> DataFrame:
    """Each distinct raw registration, its key and its number of lines."""
    return (
        master.groupBy(F.col("n_number").alias("raw"))
        .agg(F.count("*").alias("lines"))
        .select("raw", registry_key("raw").alias("reg_key"), "lines")
    )


def _duplicates(df: DataFrame, key: Column, source: str) -> DataFrame:
    lines = df.select(key.alias("key"), *[F.col(c) for c in df.columns]).where(
        F.col("key").isNotNull()
    )
    per_line = lines.groupBy("key", *df.columns).agg(F.count("*").alias("_n"))
    return (
        per_line.groupBy("key")
        .agg(F.sum("_n").alias("lines"), F.count("*").alias("distinct_lines"))
        .where(F.col("lines") >= 2)
        .select(
            F.lit(source).alias("source"),
            "key",
            F.col("lines").cast("bigint").alias("lines"),
            "distinct_lines",
        )
    )


def registry_duplicate_audit(master: DataFrame, models: DataFrame) -> DataFrame:
    """Registry keys and model codes that occur on two or more lines."""
    return _duplicates(master, registry_key("n_number"), "registry").unionByName(
        _duplicates(models, strip_edge_space(F.col("code")), "model")
    )


def least_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the least by the other columns in code-point order, NULLs last."""
    others = [c for c in df.columns if c != key]
    ordered = F.struct(
        *[x for c in others for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c).alias(c))]
    )
    return df.groupBy(key).agg(F.min(ordered).alias("_least")).select(
        key, *[F.col(f"_least.{c}").alias(c) for c in others]
    )


def liability_by_model(
    assets: DataFrame, aircraft_dim: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Assets, MRL and at-risk assets per (manufacturer, model).

    Each asset takes the trimmed maker and model of its aircraft dimension
    row (the least row when several share its key).
    """
    dim = least_row_per_key(aircraft_dim, "n_number").select(
        F.col("n_number").alias("tail_key"),
        F.trim(F.col("mfr")).alias("mfr"),
        F.trim(F.col("model")).alias("model"),
    )
    joined = assets.select("tail_key", "mrl").join(dim, "tail_key", "left")
    return joined.groupBy("mfr", "model").agg(
        F.count("*").alias("assets"),
        F.sum("mrl").alias("mrl"),
        F.count_if(at_risk(F.col("mrl"), threshold)).alias("at_risk"),
    )


def registration_gaps(priced: DataFrame, master: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Per registered asset, its flights on dates that no listed certificate covers.

    A registry line covers the dates from its issue to its expiry, both
    included; a side without a real date is open. Cancelled flights don't
    count. Flights are rolled up to (aircraft, date) before they meet the
    registry lines of that aircraft.
    """
    day = lambda c: F.when(
        strip_edge_space(c).rlike("^[0-9]{8}$"), F.try_to_timestamp(strip_edge_space(c), F.lit("yyyyMMdd")).cast("date")
    )
    certificates = (
        master.select(registry_key("n_number").alias("tail_key"), day("cert_issue_date").alias("_from"), day("expiration_date").alias("_to"))
        .where(F.col("tail_key").isNotNull())
        .distinct()
    )
    flown = (~is_cancelled()).cast("int")
    # Assets whose flights were all cancelled stay, with nothing flown.
    daily = (
        priced.where(is_asset_flight())
        .groupBy("tail_key", strict_date("FlightDate").alias("_date"))
        .agg(F.sum(flown).alias("_n"), F.sum(flown * F.col("air_minutes")).alias("_m"), F.sum(flown * F.col("cycles")).alias("_c"))
    )
    covers = F.coalesce(F.col("_from") <= F.col("_date"), F.lit(True)) & F.coalesce(F.col("_date") <= F.col("_to"), F.lit(True))
    checked = (
        daily.join(certificates, "tail_key")
        .groupBy("tail_key", "_date", "_n", "_m", "_c")
        .agg((~F.bool_or(covers) & (F.col("_n") > 0)).alias("_bare"))
    )
    bare = lambda c: F.coalesce(F.sum(F.when(F.col("_bare"), F.col(c))), F.lit(0))
    bare_date = F.when(F.col("_bare"), F.col("_date"))
    return checked.groupBy("tail_key").agg(
        F.sum("_n").alias("flights"),
        bare("_n").alias("uncovered_flights"),
        liability_from_totals(bare("_m"), bare("_c"), rates).alias("uncovered_mrl"),
        F.min(bare_date).alias("first_uncovered"),
        F.max(bare_date).alias("last_uncovered"),
    )
