"""The ten-row hand-derived case for both reports (rows made up for the test)."""

from __future__ import annotations
from wavekit.operators.conform import clean

COLUMNS = (
    "ResponseId int, Age string, Employment string, EdLevel string, Country string, YearsCode string, "
    "YearsCodePro string, DevType string, LanguageHaveWorkedWith string, DatabaseHaveWorkedWith string, "
    "WebframeHaveWorkedWith string, SurveyYear string"
)

# (year, id, country, age, devtype, languages, databases, frameworks); others NA
ROWS = [
    ("2020", 1, "X", "30", "D1;D2", "Go;SQL", "Pg;Redis", "Flask;React"),
    ("2020", 2, "X", "25", "D1", "Go", "Pg", "Flask"),
    ("2020", 3, "X", "34.5", "NA", "Go", "Pg", "Flask"),
    ("2020", 4, "X", "28", "D2", "Go", "Redis", "React"),
    ("2020", 5, "X", "33", "D1", "SQL;Go", "Pg", "React"),
    ("2020", 6, "X", "NA", "D1", "Go", "Pg", "Flask"),
    ("2020", 7, "X", "44.5", "D1", "Go", "Pg", "Flask"),
    ("2020", 8, "X", "30", "D1", "Go", "Pg", "NA"),
    ("2021", 1, "NA", "NA", "D1", "Go", "Pg", "Flask"),
    ("2021", 2, None, "18-24 years old", "D1", "Go;Go", "Pg", "Flask"),
]

B = "25-34 years old"


def golden(spark):
    data = [
        (i, age, "NA", "NA", country, "NA", "NA", dev, lang, db, web, year)
        for year, i, country, age, dev, lang, db, web in ROWS
    ]
    return clean(spark.createDataFrame(data, COLUMNS))


def test_published_reports_keep_their_order(spark, sf001):
    from wavekit.plans import jobs

    usage = jobs.usage_report(spark, sf001).collect()
    counts = [r["unique_language_users"] for r in usage]
    assert counts == sorted(counts)
    assert spark.table("explode_language_data").count() == len(usage)
    first = jobs.first_choice_report(spark, sf001).collect()
    keys = [tuple("" if v is None else (v if isinstance(v, str) else f"{v:012d}") for v in r) for r in first]
    nulls_first = [tuple((v is not None, v) for v in r) for r in first]
    assert nulls_first == sorted(nulls_first) and len(keys) == spark.table("Primary_language_data").count()
