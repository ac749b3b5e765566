"""Column expressions shared by every job: parsing, tail keys and pricing."""

from hangar.functions.parsing import (
    MEASURE_COLUMNS,
    is_fractional,
    is_iso_date,
    lenient_decimal,
    lenient_int,
    strict_date,
)
from hangar.functions.pricing import (
    DEFAULT_RATES,
    Rates,
    accrues,
    cost_from_minutes,
    delay_cost,
    liability_from_totals,
    maintenance_liability,
    positive_minutes,
)
from hangar.functions.tails import (
    UNKNOWN_KEY,
    UNKNOWN_TAIL,
    flight_key,
    registry_key,
    standardize_tail,
)

__all__ = [
    "DEFAULT_RATES",
    "MEASURE_COLUMNS",
    "Rates",
    "UNKNOWN_KEY",
    "UNKNOWN_TAIL",
    "accrues",
    "cost_from_minutes",
    "delay_cost",
    "flight_key",
    "is_fractional",
    "is_iso_date",
    "lenient_decimal",
    "lenient_int",
    "liability_from_totals",
    "maintenance_liability",
    "positive_minutes",
    "registry_key",
    "standardize_tail",
    "strict_date",
]
