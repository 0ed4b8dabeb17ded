"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before has kept, and stores its result as
Parquet in the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm import exact_dedup, mixing, ngram_join, packing, quality_model
from wavekit.session import checkpoint_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is unlike trusted text of their language."""
    return quality_model.keep_good(docs, quality_model.trusted_documents(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of rows with equal texts, keep one, with the smallest id; rows that repeat an id too are copies as well."""
    same = ["copy_of_id", "copy_of_text"]
    key = F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")).alias(same[0])
    others = exact_dedup.mark_repeats(docs).where("not kept").select(key, F.col("text_sha256").alias(same[1]))
    keyed = docs.select("*", key, exact_dedup.text_digest(F.col("text")).alias(same[1]))
    return keyed.join(others, same, "left_anti").dropDuplicates(same).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    others = ngram_join.similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents until each source has its share; repeated ones occur twice."""
    draws = mixing.mix_sources(docs, mixing.quality_weights(spark, tables_dir)).where("draws > 0").select("doc_id", "draws")
    draws = draws.groupBy(F.col("doc_id").alias("drawn_id")).agg(F.max("draws").alias("draws"))
    drawn = docs.join(draws, docs["doc_id"].cast("long").eqNullSafe(draws["drawn_id"]))
    return drawn.withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("draws").cast("int")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the drawn documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed sequences."""
    folder = checkpoint_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
