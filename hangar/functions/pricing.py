"""Per-flight pricing: maintenance reserve liability (MRL) and delay cost.

MRL charges an hourly rate for air time plus a fixed charge per cycle
(take-off and landing). A cancelled flight, or one without a readable air
time, accrues nothing. Delay cost charges a rate per minute of positive
arrival delay, whatever the cancelled flag says.

Sums of per-flight doubles depend on the order rows are added in, which can
flip a ranking or a threshold test between runs. Aggregates therefore sum the
integer air minutes and cycles of accruing flights and price the totals once
(:func:`liability_from_totals`), which gives the same value in any order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rates:
    """Pricing parameters; the defaults are the published rates."""

    hourly: float = 250.0  # per air hour
    per_cycle: float = 180.0  # per flight cycle
    per_delay_minute: float = 75.0  # per minute of positive arrival delay


DEFAULT_RATES = Rates()


def accrues(cancelled: Column, air_time: Column) -> Column:
    """True when the flight accrues liability.

    A NULL cancelled flag still accrues; a NULL air time does not.
    """
    return F.coalesce(cancelled != 1, F.lit(True)) & air_time.isNotNull()


def maintenance_liability(
    air_time: Column, cancelled: Column, rates: Rates = DEFAULT_RATES
) -> Column:
    """Per-flight MRL: 0 unless the flight accrues, else hours*rate + cycle charge.

    Air time 0 still costs the cycle charge; negative air time is not clamped.
    """
    return F.when(
        accrues(cancelled, air_time),
        air_time.cast("double") / 60.0 * rates.hourly + rates.per_cycle,
    ).otherwise(F.lit(0.0))


def positive_minutes(minutes: Column) -> Column:
    """Minutes when above 0, else 0 (NULL counts as 0)."""
    return F.when(minutes > 0, minutes).otherwise(F.lit(0))


def delay_cost(arr_delay: Column, rates: Rates = DEFAULT_RATES) -> Column:
    """Per-flight delay cost: rate times positive arrival minutes; never NULL."""
    return F.when(
        arr_delay > 0, arr_delay.cast("double") * rates.per_delay_minute
    ).otherwise(F.lit(0.0))


def liability_from_totals(
    air_minutes: Column, cycles: Column, rates: Rates = DEFAULT_RATES
) -> Column:
    """MRL of a group from its summed accruing minutes and cycles, priced once."""
    return (
        air_minutes.cast("double") * rates.hourly
        + cycles.cast("double") * (rates.per_cycle * 60.0)
    ) / 60.0


def cost_from_minutes(minutes: Column, rates: Rates = DEFAULT_RATES) -> Column:
    """Delay cost of a group from its summed positive arrival minutes."""
    return minutes.cast("double") * rates.per_delay_minute
