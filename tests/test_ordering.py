from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from hangar.operators.ordering import ROWS_PER_TASK, deal_out, exact_quantiles, kth_smallest, ordered_scan


def _random_rows(n, seed):
    rnd = random.Random(seed)
    return [(f"k{i:05d}", rnd.choice([None, rnd.randint(-5, 5), rnd.randint(0, 3)])) for i in range(n)]


def test_ordered_scan_matches_brute_force(spark):
    rows = _random_rows(500, 1)
    df = spark.createDataFrame(rows, "k string, v int")
    for parts in (1, 3, 8):
        got = ordered_scan(
            df.repartition(parts), [F.col("v").desc_nulls_last(), F.col("k").asc()], sums=["v"],
            partitions=parts,
        ).collect()
        ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        run, expected = 0, {}
        for i, (k, v) in enumerate(ordered, start=1):
            run += v or 0
            expected[k] = (i, run)
        assert {r.k: (r.position, r.running_v) for r in got} == expected


def test_exact_quantiles_match_numpy(spark):
    values = [float(x) for x in np.random.default_rng(3).integers(0, 50, 301)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, "x", {"q99": 0.99, "q50": 0.5, "q0": 0.0}).first()
    assert got.q99 == np.quantile(values, 0.99)
    assert got.q50 == np.quantile(values, 0.5)
    assert got.q0 == min(values)


def test_kth_smallest_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (1.0,), (2.0,), (None,)], "x double")
    assert kth_smallest(df, "x", F.lit(2)).first().value == 2.0
    empty = spark.createDataFrame([], "x double")
    row = exact_quantiles(empty, "x", {"q": 0.99}).first()
    assert row.q is None


def test_partitions_grow_with_the_rows_that_a_task_keeps(spark):
    df = spark.createDataFrame([(k,) for k in range(20)], "k int")
    few, many = deal_out(df, 20, "k"), deal_out(df, 500 * ROWS_PER_TASK, "k")
    assert many.rdd.getNumPartitions() == 500 > few.rdd.getNumPartitions()
    assert many.count() == 20
