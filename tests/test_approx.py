"""Approximate measures checked against exact brute-force answers and their error bounds."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from compare import duckdb_result
from hangar import jobs
from hangar.operators.reference_sql import PRICED


def test_monthly_fleet_size_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_monthly_fleet_size(spark, folder).toPandas()
    exact = duckdb_result(folder, f"""WITH {PRICED}
        SELECT Reporting_Airline, date_trunc('month', FlightDate::DATE)::DATE AS month,
               count(DISTINCT tail_key) AS n
        FROM p WHERE tail_key <> 'NUNKNOWN' GROUP BY ALL""")
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    merged = exact.merge(got, on=["Reporting_Airline", "month"], how="outer")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.approx_aircraft - merged.n).abs() <= 0.05 * merged.n).all()


def test_delay_percentiles_rank_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = jobs.approx_delay_percentiles(spark, folder).toPandas()
    values = duckdb_result(folder, f"""WITH {PRICED}
        SELECT Reporting_Airline, arr FROM p WHERE completed""")
    for _, row in got.iterrows():
        carrier = row.Reporting_Airline
        v = values[values.Reporting_Airline == carrier].arr.to_numpy() if carrier is not None \
            else values[values.Reporting_Airline.isna()].arr.to_numpy()
        assert row.flights == len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = row[col]
            assert np.mean(v <= x) >= q - 0.01
            assert np.mean(v < x) <= q + 0.01


def _nearest_rank(sorted_values, q):
    n = len(sorted_values)
    lower = sorted_values[max(0, math.floor(q * (n - 1)))]
    upper = sorted_values[min(n - 1, math.ceil(q * (n - 1)))]
    return lower, upper


def test_approx_kill_zone_limits_between_neighbouring_quantiles(spark, data_dir):
    from hangar.operators.assets import approx_limits

    folder = os.path.join(data_dir, "sf0.01")
    assets_df = jobs.assets(spark, folder)
    limits = approx_limits(assets_df).first()
    # The rollup itself is checked against reference SQL elsewhere.
    assets = assets_df.toPandas()
    for measure, limit in (("mrl", limits.mrl_limit), ("delay_minutes", limits.delay_limit)):
        values = np.sort(assets[measure].to_numpy(dtype=float))
        low, _ = _nearest_rank(values, 0.985)
        _, high = _nearest_rank(values, 0.995)
        assert low <= limit <= high
    got = jobs.approx_kill_zone(spark, folder).toPandas()
    expected = assets[(assets.mrl > limits.mrl_limit) & (assets.delay_minutes > limits.delay_limit)]
    assert sorted(got.tail_key) == sorted(expected.tail_key)
