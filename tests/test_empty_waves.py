"""Jobs over tables in which one wave has no rows, and over a new session."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from wavekit.operators import profile
from wavekit.plans import tables
from wavekit.sources.waves import read_waves


@pytest.fixture(scope="module")
def one_empty(spark, sf001, tmp_path_factory):
    """The tables with all rows of wave 2022 left out; each table is a folder."""
    folder = str(tmp_path_factory.mktemp("one-empty"))
    for wave, df in read_waves(spark, sf001).items():
        (df.limit(0) if wave == "2022" else df).write.parquet(f"{folder}/wave_{wave}.parquet")
    return folder


def test_profiles_keep_an_empty_wave(spark, one_empty):
    waves = read_waves(spark, one_empty)
    rows = {r["wave"]: r["rows"] for r in profile.profile_waves(waves).collect()}
    assert len(rows) == 5 and rows["2022"] == 0
    missing = profile.missing_answers_profile(waves).where("SurveyYear = '2022'").collect()
    assert missing and all(r["rows"] == 0 and r["missing_share"] is None for r in missing)


def test_profile_columns_counts_values(spark, sf001):
    df = read_waves(spark, sf001)["2021"]
    got = {r["column_name"]: r for r in profile.profile_columns({"2021": df}).collect()}
    assert [got[c]["position"] for c in df.columns] == list(range(1, len(df.columns) + 1))
    assert got["Age"]["na_count"] == df.where("Age = 'NA'").count()
    assert got["Age"]["null_count"] == df.where("Age IS NULL").count()


def test_a_reloaded_empty_wave_loses_its_rows(spark, sf001, one_empty):
    before = {r[0]: r[1] for r in tables.publish_partitioned_harmonized(spark, sf001).collect()}
    after = {r[0]: r[1] for r in tables.publish_partitioned_harmonized(spark, one_empty).collect()}
    assert after == {w: n for w, n in before.items() if w != "2022"}


REPUBLISH = """
import sys
from wavekit.plans import jobs
from wavekit.session import build_session
for _ in range(2):
    spark = build_session("local[2]", spark__sql__shuffle__partitions="4", spark__sql__warehouse__dir=sys.argv[2])
    usage = [r["unique_language_users"] for r in jobs.usage_report(spark, sys.argv[1]).collect()]
    assert usage and usage == sorted(usage)
    assert jobs.first_choice_report(spark, sys.argv[1]).count() > 0
    spark.stop()
"""


def test_reports_publish_again_in_a_new_session(sf001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", REPUBLISH, sf001, str(tmp_path / "w")], check=True, timeout=300, cwd=root)
