"""Stages of the corpus pipeline on rows that repeat ids or lack them."""

from __future__ import annotations

import random

import corpus_pipeline
from wavekit.llm import exact_dedup

SCHEMA = "doc_id long, text string, source string"


def test_rows_given_twice_stay_once(spark):
    rows = [(1, "one text", "a"), (1, "one text", "a"), (2, "one  text", "a"), (2, "another", "a"), (3, None, "b"), (3, None, "b")]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "")
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[3], rows[4]]


def test_documents_without_an_id_stay(spark, tmp_path):
    rows = [(1, "one text", "a"), (2, "two", "a"), (None, "one text", "a"), (None, "lone text", "b"), (None, "lone text", "b"), (None, "third", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    marked = exact_dedup.mark_repeats(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(str, map(tuple, marked))) == sorted(map(str, [
        (1, 1, 2, True), (None, 1, 2, False), (2, 2, 1, True), (None, None, 2, True), (None, None, 2, True), (None, None, 1, True)]))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        if name != "pack":
            assert {r["text"] for r in docs.collect()} == {"one text", "two", "lone text", "third"}, name
    assert {r["doc_id"] for r in docs.collect()} == {1, 2, None}


def test_all_stages(spark, tmp_path):
    """Made-up documents: good ones are packed once or twice; junk and copies aren't, with or without an id."""
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abdeiklmnorstu", k=rnd.randint(2, 8))) for _ in range(120)]
    text = lambda: " ".join(rnd.choices(words, k=150))
    junk = lambda: " ".join("".join(rnd.choices("qxzjw0123456789", k=9)) for _ in range(150))
    texts = [text() for _ in range(60)]
    near = texts[0].rsplit(" ", 2)[0] + " other end"
    rows = [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)] + [(100, texts[1], "en", "a"), (101, near, "en", "b")]
    rows += [(200 + i, junk(), "en", "a") for i in range(4)] + [(None, junk(), "en", "b"), (None, text(), "en", "b")]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(50)] + [(200, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert packed == {None, *range(60)}
    kept = corpus_pipeline.keep_good_documents(spark, spark.createDataFrame(rows, schema), str(tmp_path))
    assert sorted(r["text"] for r in kept.where("doc_id is null").collect()) == [rows[-1][1]]


def test_all_stages_without_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
