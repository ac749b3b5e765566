"""Every measure with reference SQL, compared with DuckDB on two table sets."""

from __future__ import annotations

import os

import pytest

from compare import compare, duckdb_result
from hangar import jobs
from hangar.operators.reference_sql import REFERENCE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference(spark, data_dir, folder, name):
    path = os.path.join(data_dir, folder)
    expected = duckdb_result(path, REFERENCE_SQL[name])
    message = compare(getattr(jobs, name)(spark, path), expected)
    assert message is None, message
