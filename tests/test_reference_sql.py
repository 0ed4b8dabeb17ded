"""Every job with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches_reference
from wavekit.plans import jobs
from wavekit.reference_sql import available

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference(spark, name, sub):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    df = getattr(jobs, name)(spark, tables)
    assert_matches_reference(df, tables, name)
