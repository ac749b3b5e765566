"""Aircraft registration (tail number) standardisation.

Two forms are used, on purpose different:

* :func:`standardize_tail` is what the flight fact stores. A missing tail
  becomes ``UNKNOWN``; otherwise spaces are trimmed and ``N`` is prepended
  unless the value already starts with a capital ``N``. Case is kept.
* :func:`registry_key` is what the registry reconciliation compares. Unicode
  whitespace is stripped at both ends, the value is upper-cased and ``N`` is
  prepended if absent. NULL stays NULL and a blank value gives ``N``.

Applying the key to a stored fact tail reproduces the audit's view of a
flight: a missing tail is compared as ``NUNKNOWN`` and ``n12`` as ``NN12``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_TAIL = "UNKNOWN"
# The audit's view of a flight without a tail: registry_key(UNKNOWN_TAIL).
UNKNOWN_KEY = "NUNKNOWN"

# Whitespace stripped from registrations: every character Python's
# ``str.isspace`` accepts (tabs, line breaks, the ASCII separators, no-break,
# ideographic and other Unicode spaces), derived by that rule.
EDGE_SPACE_CHARS = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Inserts "N" at the start of a value that does not already begin with it.
_MISSING_N = "^(?!N)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def standardize_tail(c: Column | str, fold_case: bool = False) -> Column:
    """The flight fact's tail: never NULL, spaces trimmed, case kept.

    Keeping case reproduces the published data, where ``n12`` becomes
    ``Nn12`` and later the false ghost ``NN12``; ``fold_case=True``
    upper-cases first, so ``n12`` becomes ``N12``.
    """
    c = _col(c)
    t = F.upper(F.trim(c)) if fold_case else F.trim(c)
    return F.when(c.isNull() | (t == ""), F.lit(UNKNOWN_TAIL)).otherwise(_with_n(t))


def _with_n(t: Column) -> Column:
    """``t`` with a capital N in front unless it already starts with one."""
    return F.concat(F.when(t.startswith("N"), F.lit("")).otherwise(F.lit("N")), t)


def strip_edge_space(c: Column | str) -> Column:
    """Remove Unicode whitespace at both ends (tabs and no-break spaces too)."""
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def registry_key(c: Column | str) -> Column:
    """The reconciliation key: stripped, upper-cased, ``N``-prefixed."""
    return F.regexp_replace(F.upper(strip_edge_space(c)), _MISSING_N, "N")


def flight_key(tail_number: Column | str) -> Column:
    """The key of a raw flight tail as the audit sees it: key(tail(x)).

    A fact tail always starts with a capital N (or is UNKNOWN), which the
    strip keeps and the upper-casing preserves, so key(tail(x)) reduces to
    upper(strip(tail(x))) for present tails and to NUNKNOWN otherwise.
    """
    c = _col(tail_number)
    t = F.trim(c)
    return F.when(c.isNull() | (t == ""), F.lit(UNKNOWN_KEY)).otherwise(
        F.upper(strip_edge_space(_with_n(t)))
    )
