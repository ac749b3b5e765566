"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("flight_records", "landing_files", "aircraft_master", "aircraft_models", "registry_extract")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for row in pdf.astype(object).itertuples(index=False, name=None):
        out[tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA else v) for v in row)] += 1
    return out


def _dates(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = [None if pd.isna(x) else x.to_pydatetime() for x in pdf[c]]
    return pdf


def compare(spark_df, expected: pd.DataFrame) -> str | None:
    """None when equal as multisets (floats to 9 significant digits), else a message."""
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    got_dates = {c for c in got.columns if got[c].map(lambda x: isinstance(x, dt.date) and not isinstance(x, dt.datetime)).any()}
    exp = _dates(expected)
    for c in got_dates:
        exp[c] = [None if x is None or (isinstance(x, float) and math.isnan(x)) else (x.date() if isinstance(x, dt.datetime) else x) for x in exp[c]]
    a, b = _rows(_dates(got)), _rows(exp)
    if a == b:
        return None
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return f"rows differ ({sum(a.values())} vs {sum(b.values())}); spark only {only_a}; reference only {only_b}"
