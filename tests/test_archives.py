"""Archive extraction, CSV parsing, quarantine and the full pipeline.

Every archive and CSV here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from wavekit.operators.conform import ContractViolation
from wavekit.plans import etl

HEADERS = {
    "2020": "Respondent,Age,Employment,EdLevel,Country,YearsCode,YearsCodePro,DevType,"
    "LanguageWorkedWith,DatabaseWorkedWith,WebframeWorkedWith,SubmittedAt",
    "later": "ResponseId,Age,Employment,EdLevel,Country,YearsCode,YearsCodePro,DevType,"
    "LanguageHaveWorkedWith,DatabaseHaveWorkedWith,WebframeHaveWorkedWith,SubmittedAt",
}
CODEBOOK = b"qid,qname,question,type,selector\nQ1,Age,How old are you?,MC,SAVR\n"


def zipped(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def response_csv(wave: str, rows: list[str]) -> bytes:
    header = HEADERS["2020"] if wave == "2020" else HEADERS["later"]
    return ("\n".join([header, *rows]) + "\n").encode("utf-8")


def row(i, lang="Go;SQL", country="X", age="30"):
    return f'{i},{age},Employed,"BSc, etc.",{country},5,3,"Engineer, back-end",{lang},Pg,Flask,2020-05-03 10:00:00'


def archives_df(spark, items):
    data = [
        (f"file:/landing/test/wave={w}/{name}", dt.datetime(2024, 1, 1), len(content), bytearray(content))
        for w, name, content in items
    ]
    return spark.createDataFrame(data, "path string, modificationTime timestamp, length bigint, content binary")


def good_archives():
    items = []
    for w in ("2020", "2021", "2022", "2023", "2024"):
        items.append((w, f"a-{w}.zip", zipped({
            "survey_results_public.csv": response_csv(w, [row(1), row(2, lang="Rust")]),
            "survey_results_schema.csv": CODEBOOK,
        })))
    return items


def corrupted(data: bytes) -> bytes:
    """A ZIP whose first member's compressed bytes are damaged on purpose."""
    start = 30 + len("survey_results_public.csv")
    return data[:start] + b"\xff" * 12 + data[start + 12:]


def test_codebooks_and_drift_of_archives(spark, tmp_path):
    """Two archives of a wave, one with a further column and another codebook."""
    more = response_csv("2021", [row(5)]).replace(b"SubmittedAt\n", b"SubmittedAt,Extra\n").replace(b"10:00:00\n", b"10:00:00,x\n")
    book = b'qid,qname,question,type,selector\nQ1,Age,"How old, in years?",MC,SAVR\nQ2,Extra,"Say ""why""",TE,TE\n'
    items = [good_archives()[1], ("2021", "more.zip", zipped({"survey_results_public.csv": more, "survey_results_schema.csv": book}))]
    archives_df(spark, items).coalesce(1).write.parquet(f"{tmp_path}/archives.parquet")
    books = sorted(tuple(r)[1:] for r in etl.parse_archived_codebooks(spark, str(tmp_path)).collect())
    assert books == [
        ("2021", "Q1", "Age", "How old are you?", "MC", "SAVR"), ("2021", "Q1", "Age", "How old, in years?", "MC", "SAVR"),
        ("2021", "Q2", "Extra", 'Say "why"', "TE", "TE")]
    drift = {r["column_name"]: tuple(r)[2:] for r in etl.archive_schema_drift(spark, str(tmp_path)).collect()}
    assert drift == {**{c: (2, 2) for c in HEADERS["later"].split(",")}, "Extra": (1, 2)}
    raw = {r["fields"]["ResponseId"]: r["fields"] for r in etl.land_raw_waves(spark, str(tmp_path)).collect()}
    assert set(raw) == {"1", "2", "5"} and raw["5"]["Extra"] == "x" and "Extra" not in raw["1"]


def test_pipeline_rerun_replaces_tables(spark, tmp_path):
    df = archives_df(spark, good_archives())
    etl.run_pipeline(df, str(tmp_path / "land"))
    first = spark.table("Primary_language_data").count()
    etl.run_pipeline(df, str(tmp_path / "land"))
    assert spark.table("Primary_language_data").count() == first


def test_missing_wave_stops_the_run(spark, tmp_path):
    items = [i for i in good_archives() if i[0] != "2024"]
    with pytest.raises(ContractViolation, match="wave 2024"):
        etl.run_pipeline(archives_df(spark, items), str(tmp_path / "land"))


def test_given_archives_fail_on_invalid_ids(spark, sf001):
    with pytest.raises(ContractViolation, match="column (ResponseId|Respondent)"):
        etl.run_survey_etl(spark, sf001, on_invalid="fail")
    counts = etl.run_survey_etl(spark, sf001).groupBy().sum("rows", "quarantined").first()
    assert counts[1] > 0 and sum(counts) == etl.response_records(spark, sf001).count()


def test_archive_jobs_on_given_tables(spark, sf001):
    statuses = etl.extract_archives(spark, sf001).collect()
    n_archives = spark.read.parquet(os.path.join(sf001, "archives.parquet")).count()
    assert len(statuses) == 2 * n_archives
    assert {r["status"] for r in statuses} == {"SUCCESS", "FAILED"}
    loaded = etl.load_archived_waves(spark, sf001)
    quarantined = spark.table(etl.QUARANTINE_TABLE)
    records = etl.response_records(spark, sf001).count()
    assert loaded.count() + quarantined.count() == records
    raw = etl.land_raw_waves(spark, sf001)
    assert raw.count() == records
    drift = etl.archive_schema_drift(spark, sf001).collect()
    assert all(r["files_with"] <= r["files"] for r in drift)


def test_landed_csv_reads_with_spark_reader(spark, tmp_path):
    from wavekit.sources.csv import query, read_wave_csv

    path = tmp_path / "survey_2021.csv"
    path.write_bytes(
        (HEADERS["later"] + "\n" + '1,"a ""b""",,"x\ny",X,1,1,D,L,P,W,2021-05-03 10:00:00\n').encode()
    )
    df = read_wave_csv(spark, str(path))
    r = df.first()
    assert r["Age"] == 'a "b"' and r["Employment"] is None and r["EdLevel"] == "x\ny"
    assert set(df.dtypes) == {(c, "string") for c in df.columns}
    inferred = read_wave_csv(spark, str(path), infer=True)
    assert dict(inferred.dtypes)["ResponseId"] == "int"
    assert query(spark, "SELECT COUNT(*) AS n FROM w", w=df).first()["n"] == 1
