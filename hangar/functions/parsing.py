"""Lenient and strict parsing of the raw text fields of flight records.

Flight files ship every value as text. Numbers may be padded, fractional
(``12.50``), in exponent form (``1e2``), empty or junk (``N/A``). The cleaning
reads them leniently: a value that cannot be read becomes NULL, never 0.
Dates are read strictly: one malformed date stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven measure columns that the cleaning turns into integers, in the
# order the cleaning and the data-quality reports list them.
MEASURE_COLUMNS = (
    "AirTime",
    "Cancelled",
    "Distance",
    "DepDelay",
    "Diverted",
    "ArrDelay",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

# Wide enough for any 32-bit value with plenty of fractional digits.
_DECIMAL = "decimal(38,18)"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_decimal(c: Column | str) -> Column:
    """Text trimmed of spaces and read as a decimal; NULL when unreadable."""
    return F.trim(_col(c)).try_cast(_DECIMAL)


def lenient_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, rounding half away from zero.

    Empty text, junk, ``NaN`` and values outside the 32-bit range give NULL.
    Going through a decimal keeps ``'12.00'`` (which a direct integer cast
    rejects) and makes ``'12.50'`` round to 13 and ``'-12.50'`` to -13.
    """
    return F.round(lenient_decimal(c), 0).try_cast("int")


def is_fractional(c: Column | str) -> Column:
    """True when the text reads as a decimal that is not whole."""
    d = lenient_decimal(c)
    return d.isNotNull() & (d != F.floor(d))


def is_iso_date(c: Column | str) -> Column:
    """True for text of the form YYYY-MM-DD naming a real calendar day."""
    c = _col(c)
    return (
        c.isNotNull()
        & c.rlike(ISO_DATE_PATTERN)
        & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    )


def strict_date(c: Column | str, label: str = "FlightDate") -> Column:
    """Text to a date; any value that is not an ISO calendar day fails the job.

    The failure is raised by the executor evaluating the row, so the error
    message names the offending value.
    """
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    valid = c.rlike(ISO_DATE_PATTERN) & parsed.isNotNull()
    return F.when(valid, parsed).otherwise(
        F.raise_error(
            F.concat(F.lit(f"invalid {label}: "), F.coalesce(c, F.lit("NULL")))
        ).cast("date")
    )
