"""Cross-measure laws that must hold on any input."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from hangar import jobs
from hangar.functions import lenient_int


def test_cumulative_liability_ends_at_total(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    last = jobs.cumulative_liability(spark, folder).orderBy("month").collect()[-1]
    total = jobs.silver_run_report(spark, folder).first().Total_MRL_Liability
    assert abs(last.cumulative_mrl - total) <= 1e-9 * abs(total)


def test_star_view_keeps_fact_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert jobs.star_view(spark, folder).count() == jobs.flights(spark, folder).count()


def test_active_keys_split_into_registered_and_ghost(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = jobs.reconciliation_counts(spark, folder).first()
    ghosts = jobs.ghost_aircraft_audit(spark, folder).count()
    registered_flown = jobs.fleet_summary(spark, folder).first().Registered_Aircraft
    assert counts.Ghost_Aircraft == ghosts
    assert counts.Active_Fleet == ghosts + registered_flown


def _reference_int(text):
    """Python statement of the lenient rule: trim spaces, decimal, half away from zero."""
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not value.is_finite() or abs(value) >= 2**32:
        return None
    rounded = int(value.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return rounded if -(2**31) <= rounded < 2**31 else None


_numbers = st.one_of(
    st.integers(-(2**32), 2**32).map(str),
    st.decimals(-10**6, 10**6, places=2, allow_nan=False).map(str),
    st.decimals(-1000, 1000, places=1, allow_nan=False).map(lambda d: f" {d} "),
    st.integers(-50, 50).map(lambda i: f"{i}.50"),
    st.integers(0, 99).map(lambda i: f"{i}e1"),
    st.sampled_from(["", " ", "N/A", "abc", "NaN", "1e400", "--1", "1.2.3"]),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_numbers, min_size=50, max_size=200))
def test_lenient_int_matches_decimal_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [_reference_int(v) for v in values]
