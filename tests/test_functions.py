"""Boundary cases of the parsing and binning expressions."""

from __future__ import annotations

import pytest

from wavekit.functions import age_band, experience_band, first_item, id_text_reason, item_count, nullify, split_items
from wavekit.spec import DEFAULT_SPEC

EXPERIENCE_CASES = [
    (None, None),
    ("NA", None),
    ("", None),
    ("Less than 1 years", "Less than 1 year"),
    ("Less than 1 year", None),
    ("More than 50 years", "More than 50 years"),
    ("0", "Less than 1 year"),
    (".5", "Less than 1 year"),
    ("1", "Less than 1 year"),
    ("1.5", "1-10 years"),
    ("10", "1-10 years"),
    ("10.5", "More than 50 years"),
    ("11", "11-20 years"),
    ("30", "21-30 years"),
    ("31", "31-40 years"),
    ("50", "41-50 years"),
    ("51", "More than 50 years"),
    ("-1", None),
    ("1e1", None),
    ("1.2.3", None),
    (" 7", None),
    ("7\n", None),
]

AGE_CASES = [
    ("2020", "NA", None),
    ("2020", "25-34 years old", None),
    ("2020", ".5", None),
    ("2020", "17.9", "Under 18 years old"),
    ("2020", "18", "18-24 years old"),
    ("2020", "24.5", "18-24 years old"),
    ("2020", "24.7", "24.7"),
    ("2020", "34.5", "25-34 years old"),
    ("2020", "44", "35-44 years old"),
    ("2020", "44.5", "44.5"),
    ("2020", "45", "45-54 years old"),
    ("2020", "64", "55-64 years old"),
    ("2020", "65", "65 years or older"),
    ("2020", "250", "65 years or older"),
    ("2020", None, None),
    ("2021", "30", "30"),
    ("2021", "NA", "NA"),
    ("2021", None, None),
]


def test_experience_bands(spark):
    df = spark.createDataFrame([(v,) for v, _ in EXPERIENCE_CASES], "v string")
    got = [r[0] for r in df.select(experience_band("v", DEFAULT_SPEC)).collect()]
    assert got == [e for _, e in EXPERIENCE_CASES]


def test_age_bands(spark):
    df = spark.createDataFrame([(w, a) for w, a, _ in AGE_CASES], "w string, a string")
    got = [r[0] for r in df.select(age_band("a", "w", DEFAULT_SPEC)).collect()]
    assert got == [e for _, _, e in AGE_CASES]


def test_nullify_is_idempotent_and_keeps_null(spark):
    df = spark.createDataFrame([("NA",), (None,), ("na",), ("x",)], "v string")
    once = df.select(nullify("v").alias("v"))
    twice = once.select(nullify("v").alias("v"))
    assert [r[0] for r in once.collect()] == [None, None, "na", "x"]
    assert once.collect() == twice.collect()


def test_list_items_keep_empties_and_repeats(spark):
    df = spark.createDataFrame([("a;b",), ("a;;a;",), (";x",), ("",), (None,), ("C++;C#",)], "v string")
    rows = df.select(split_items("v"), first_item("v"), item_count("v")).collect()
    assert [r[0] for r in rows] == [["a", "b"], ["a", "", "a", ""], ["", "x"], [""], None, ["C++", "C#"]]
    assert [r[1] for r in rows] == ["a", "a", "", "", None, "C++"]
    assert [r[2] for r in rows] == [2, 4, 2, 1, None, 2]


@pytest.mark.parametrize(
    "text,reason",
    [
        (None, "missing"),
        ("abc", "not_integer"),
        (" 12", "not_integer"),
        ("+5", "not_integer"),
        ("1.0", "not_integer"),
        ("2147483648", "out_of_range"),
        ("-2147483649", "out_of_range"),
        ("99999999999999999999999", "out_of_range"),
        ("2147483647", None),
        ("-2147483648", None),
        ("007", None),
    ],
)
def test_id_reasons(spark, text, reason):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(id_text_reason("v")).first()[0] == reason
