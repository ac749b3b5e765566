"""Physical-plan checks: no Python in measure plans, pruned scans, no flight-level single partition."""

from __future__ import annotations

import os
import re

import pytest

from hangar import jobs

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")

QUERIES = [
    "asset_rollup",
    "carrier_risk",
    "liability_by_state",
    "executive_overview",
    "ghost_flights_by_carrier",
    "late_report_audit",
    "asset_monthly_trend",
    "months_to_inflection",
    "cost_concentration",
    "flight_fact_table",
    "star_view",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_in_measure_plans(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    assert not PYTHON_NODES.search(_plan(df))


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = jobs.asset_rollup(spark, os.path.join(data_dir, "sf0.001"))
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", formatted)
    assert schemas
    for schema in schemas:
        names = {field.split(":")[0] for field in schema.split(",")}
        assert names <= {"Tail_Number", "ArrDelay", "Cancelled", "AirTime"}


def test_per_aircraft_aggregation_is_partial_then_final(spark, data_dir):
    plan = _plan(jobs.asset_rollup(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count("HashAggregate") >= 2
    assert "SinglePartition" not in plan
