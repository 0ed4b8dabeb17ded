"""Landed response files read back: counts, tables and inferred types."""

from __future__ import annotations

from tests.test_archives import CODEBOOK, archives_df, zipped
from wavekit.operators import records as rec
from wavekit.plans import etl, landed


def test_landed_waves_hold_every_record(spark, sf001):
    expected = {r["wave"]: r["count"] for r in etl.response_records(spark, sf001).groupBy("wave").count().collect()}
    for _ in range(2):  # a rerun replaces the tables
        got = {r["wave"]: r for r in landed.load_landed_waves(spark, sf001).collect()}
        assert {w: r["rows"] for w, r in got.items()} == expected
    for wave, r in got.items():
        table = spark.table(f"landed_wave_{wave}")
        assert table.count() == r["rows"] and len(table.columns) == r["columns"]
    ids = etl.response_records(spark, sf001).where("wave = '2021'").select(rec.stored_field("Country").alias("c"))
    assert sorted(map(str, ids.collect())) == sorted(map(str, spark.table("landed_wave_2021").selectExpr("Country AS c").collect()))


def test_column_types(spark, sf001):
    got = {(r["wave"], r["stage"], r["column_name"]): (r["type"], r["nullable"]) for r in landed.landed_column_types(spark, sf001).collect()}
    assert got["2022", "raw", "SubmittedAt"] == ("timestamp", True) and got["2022", "raw", "Country"] == ("string", True)
    assert got["2020", "conformed", "ResponseId"] == ("int", False) and got["2020", "conformed", "SurveyYear"] == ("string", False)
    assert ("2020", "raw", "Respondent") in got and sum(k[:2] == ("2024", "conformed") for k in got) == 12


def test_the_narrowest_fitting_type_wins(spark):
    """Made-up values, one column per type."""
    rows = [{"i": "-5", "b": "3000000000", "d": " 1.5", "t": "2021-05-03 10:00:00", "o": "TRUE", "s": "NA", "n": None},
            {"i": "+7", "b": "1", "d": "2", "t": None, "o": "false", "s": "1", "n": None}]
    records = spark.createDataFrame([("p", "2021", r) for r in rows], "path string, wave string, fields map<string,string>")
    files = spark.createDataFrame([("2021", list(rows[0]), "p")], "wave string, columns array<string>, file string")
    got = {r["column_name"]: r["type"] for r in landed.raw_types(files, records).collect()}
    assert got == {"i": "int", "b": "bigint", "d": "double", "t": "timestamp", "o": "boolean", "s": "string", "n": "string"}


def test_any_archive_name_and_header_case(spark, tmp_path):
    """Made-up archives: a name with brackets, and two headers that differ in case only."""
    member = lambda text: zipped({"survey_results_public.csv": text, "survey_results_schema.csv": CODEBOOK})
    items = [("2021", "export[1] *{a}.zip", member(b"ResponseId,Country,country\n1,A,b\n")), ("2021", "b.zip", member(b"ResponseId,Country\n2,C\n"))]
    archives_df(spark, items).coalesce(1).write.parquet(f"{tmp_path}/archives.parquet")
    assert [tuple(r) for r in landed.load_landed_waves(spark, str(tmp_path)).collect()] == [("2021", 2, 2, 3)]
    rows = spark.table("landed_wave_2021").select("ResponseId", "Country", "country_2").collect()
    assert sorted(map(tuple, rows)) == [(1, "A", "b"), (2, "C", None)]
