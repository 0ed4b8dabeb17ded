"""Jobs over published tables: the combined summary, the rebuild and withdrawals."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.oracle import assert_matches_reference
from wavekit.plans import jobs, stored, tables
from wavekit.plans.publish import table_location


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_cohort_summary(spark, sub):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], sub)
    assert_matches_reference(stored.cohort_language_summary(spark, folder), folder, "cohort_language_summary")


def test_failed_rebuild_keeps_the_old_tables(spark, sf001):
    jobs.usage_report(spark, sf001)
    before = rows(spark.table(jobs.USAGE_TABLE))
    spark.range(3).write.mode("overwrite").option("path", table_location(spark, jobs.HARMONIZED_TABLE)).saveAsTable(jobs.HARMONIZED_TABLE)
    with pytest.raises(Exception):
        stored.rebuild_reports(spark)
    assert rows(spark.table(jobs.USAGE_TABLE)) == before
