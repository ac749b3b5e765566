"""The priced view of raw flight records shared by every measure.

:func:`price_flights` adds typed and priced columns to raw flight records
without dropping or merging rows. Repeated lines stay repeated: each line is
a flight record as published. All work is column expressions, so Catalyst
prunes what a measure does not read and fuses the rest into the scan's
whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangar.functions import (
    DEFAULT_RATES,
    UNKNOWN_KEY,
    Rates,
    accrues,
    delay_cost,
    lenient_int,
    maintenance_liability,
    positive_minutes,
    flight_key,
    standardize_tail,
)

# Names of the parsed columns the priced view adds.
PARSED = {
    "AirTime": "air_time",
    "Cancelled": "cancelled_flag",
    "Diverted": "diverted_flag",
    "ArrDelay": "arr_delay",
    "DepDelay": "dep_delay",
    "Distance": "distance_miles",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}

CAUSE_COLUMNS = (
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
)


def price_flights(raw: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Raw flight records plus parsed integers, tail keys and prices.

    Added columns: the lenient integers of :data:`PARSED`; ``tail`` (the
    fact's tail) and ``tail_key`` (the registry-comparison key); ``accruing``
    (the flight accrues liability); ``air_minutes`` and ``cycles`` (air time
    and 1 for accruing flights, else 0); ``mrl`` and ``delay_cost`` (the
    per-flight prices); ``delay_minutes`` (positive arrival delay, else 0).
    """
    parsed = raw.select(
        "*",
        *[lenient_int(src).alias(dst) for src, dst in PARSED.items()],
        standardize_tail("Tail_Number").alias("tail"),
    )
    acc = accrues(F.col("cancelled_flag"), F.col("air_time"))
    return parsed.select(
        "*",
        flight_key("Tail_Number").alias("tail_key"),
        acc.alias("accruing"),
        F.when(acc, F.col("air_time")).otherwise(F.lit(0)).alias("air_minutes"),
        F.when(acc, F.lit(1)).otherwise(F.lit(0)).alias("cycles"),
        maintenance_liability(F.col("air_time"), F.col("cancelled_flag"), rates).alias("mrl"),
        positive_minutes(F.col("arr_delay")).alias("delay_minutes"),
        delay_cost(F.col("arr_delay"), rates).alias("delay_cost"),
    )


def is_asset_flight() -> Column:
    """Flights that belong to an identified aircraft (not the missing-tail key)."""
    return F.col("tail_key") != UNKNOWN_KEY


def is_cancelled() -> Column:
    return F.coalesce(F.col("cancelled_flag") == 1, F.lit(False))


def is_completed() -> Column:
    """Neither cancelled nor diverted (NULL flags count as 0), with an arrival delay."""
    return (
        ~is_cancelled()
        & ~F.coalesce(F.col("diverted_flag") == 1, F.lit(False))
        & F.col("arr_delay").isNotNull()
    )
