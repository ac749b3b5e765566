from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hangar.functions import lenient_int, registry_key, standardize_tail, strict_date


def test_lenient_int_cases(spark):
    cases = {
        "12": 12, "12.00": 12, "12.49": 12, "12.50": 13, "-12.50": -13, " 7 ": 7,
        "1e2": 100, "": None, "abc": None, "NaN": None, "3000000000": None, "N/A": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["i"] for r in df.select("v", lenient_int("v").alias("i")).collect()}
    assert got == cases
    assert spark.createDataFrame([(None,)], "v string").select(lenient_int("v")).first()[0] is None


def test_tail_forms(spark):
    cases = [
        ("N101AA", "N101AA", "N101AA", "N101AA"),
        ("101AA", "N101AA", "N101AA", "N101AA"),
        (" N101AA ", "N101AA", "N101AA", "N101AA"),
        ("101aa", "N101aa", "N101AA", "N101AA"),
        ("n101aa", "Nn101aa", "N101AA", "NN101AA"),
        ("  ", "UNKNOWN", "N", "NUNKNOWN"),
        (None, "UNKNOWN", None, "NUNKNOWN"),
        ("\t101aa ", "N\t101aa ", "N101AA", "N\t101AA"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "t string")
    got = df.select(
        "t",
        standardize_tail("t").alias("fact"),
        registry_key("t").alias("key"),
        registry_key(standardize_tail("t")).alias("audit"),
    ).collect()
    by_raw = {r["t"]: (r["fact"], r["key"], r["audit"]) for r in got}
    for raw, fact, key, audit in cases:
        assert by_raw[raw] == (fact, key, audit), raw


def test_registry_key_is_idempotent(spark):
    df = spark.createDataFrame([(" n1a ",), ("N1A",), ("　x\t",), ("",)], "t string")
    once = df.select(registry_key("t").alias("k"))
    twice = once.select(registry_key("k").alias("k"))
    assert sorted(r.k for r in once.collect()) == sorted(r.k for r in twice.collect())


def test_strict_date_accepts_iso_and_fails_on_bad(spark):
    good = spark.createDataFrame([("2031-02-28",)], "d string")
    assert str(good.select(strict_date("d")).first()[0]) == "2031-02-28"
    for bad in ("2031-02-30", "2031/01/05", "2031-1-5", "2031"):
        df = spark.createDataFrame([("2031-01-01",), (bad,)], "d string")
        with pytest.raises(Exception, match=bad.replace("/", ".")):
            df.select(strict_date("d")).collect()


def test_strict_date_null_fails(spark):
    df = spark.createDataFrame([(None,)], "d string")
    with pytest.raises(Exception, match="invalid FlightDate"):
        df.select(F.count(strict_date("d"))).collect()
