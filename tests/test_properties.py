"""Properties of the list and cleaning expressions over generated text.

All strings here are generated for the test.
"""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wavekit.functions import first_item, item_count, nullify, split_items

ALPHABET = st.sampled_from(list("ab;; ,C+#é́"))
TEXT = st.one_of(st.none(), st.just("NA"), st.text(ALPHABET, max_size=12))


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=20, max_size=60))
def test_list_functions_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(split_items("v"), first_item("v"), item_count("v"), nullify("v")).collect()
    for v, (items, first, count, nulled) in zip(values, rows):
        if v is None:
            assert items is None and first is None and count is None and nulled is None
            continue
        assert items == v.split(";")
        assert first == v.split(";")[0]
        assert count == len(v.split(";"))
        assert nulled == (None if v == "NA" else v)


@pytest.mark.parametrize("name", [
    "language_share_by_wave", "language_share_trend", "language_rank_by_wave", "language_pivot_by_wave", "country_respondents",
    "age_distribution", "edlevel_by_age", "approx_top_languages", "compensation_by_experience",
])
def test_each_wave_is_read_once(spark, sf001, name):
    from wavekit.plans import jobs

    spark.catalog.clearCache()
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 5
