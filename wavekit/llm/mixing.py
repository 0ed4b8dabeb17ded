"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is first taken whole, as often as it
fits; the rest is drawn by exponential keys, ``-ln(u) / quality``, smallest
first, until the running total of words reaches the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.llm.words import WORD
from wavekit.session import checkpoint_dir

#: Weights that sources take in turn, ordered by name.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most a source may repeat.
SHARE, MOST = 1.5, 2
#: Ranges of the keys; running totals are kept per range first.
RANGES = 1024


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size) -> the same with ``target``, in words.

    Sources share ``share`` times all words by weight.  A target ends at
    ``most`` times its source's size, and the others share what it leaves by
    weight.  So a target is ``min(most * size, level * weight)`` with one level
    for all: the sources that end are those with the least room per weight.
    One row per source is gathered here, never documents.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    room = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    room = room.withColumn("ratio", F.col("most") / F.col("weight"))
    order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - (F.sum("most").over(order) - F.col("most"))) / (
        F.sum("weight").over(everything) - F.sum("weight").over(order) + F.col("weight")
    )
    levels = room.withColumn("level", level).withColumn("free", F.when(F.col("level") <= F.col("ratio"), F.col("level")))
    return levels.withColumn("level", F.first("free", ignorenulls=True).over(order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))).select(
        "source", "source_size",
        F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, seed: int = 17, **targets) -> DataFrame:
    """How many words of each document a mix takes.

    ``docs`` needs doc_id, text and source.  ``quality`` (doc_id, weight) makes
    documents more or less likely to be drawn; absent, null or non-positive
    weights count as 1, and the largest counts of repeated ids.  Returns, per
    row of ``docs``: doc_id, size (words), source_size, target, taken (words,
    repeats counted), draws (how often the document is in the mix).  Null and
    empty texts have no words.  Null is a source of its own, ordered last.
    Reruns draw the same documents; rows with equal doc_id are drawn alike.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    weight = F.lit(1.0)
    if quality is not None:
        best = quality.where("weight > 0").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("weight").alias("weight"))
        rows, weight = rows.join(best, "doc_id", "left"), F.coalesce("weight", F.lit(1.0))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    # 1 - exp(-key) keeps the keys' order and lies between 0 and 1
    rows = rows.select("doc_id", "source", "size", (1 - F.exp(F.ln(uniform) / weight)).alias("key")).withColumn(
        "range", F.least(F.lit(RANGES - 1), F.floor(F.col("key") * RANGES))).checkpoint()

    by_range = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    plan = source_targets(by_range.groupBy("source").agg(F.sum("words").alias("source_size")), **targets).select(
        "*", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).alias("epochs")
    ).withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
    ranges = by_range.withColumn("before", before)
    ranges = ranges.join(plan, same(ranges, plan)).select(
        ranges["source"], "range", "before", "words", "source_size", "target", "epochs", "left"
    ).checkpoint()
    # only the range in which a source's total reaches its target needs totals per document
    rows = rows.join(ranges, same(rows, ranges) & (rows["range"] == ranges["range"])).select(
        "doc_id", rows["source"], "size", "key", "source_size", "target", "epochs", "left", "before",
        (F.col("before") + F.col("words") <= F.col("left")).alias("whole"), (F.col("before") < F.col("left")).alias("some"),
    )
    edge = rows.where("some and not whole")
    # rows with equal ids count together
    total = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id"))
    edge = edge.withColumn("drawn", F.col("before") + total <= F.col("left"))
    rows = rows.where("not some or whole").withColumn("drawn", F.col("whole")).unionByName(edge).checkpoint()
    # one more document closes what is left of the target best
    got = rows.groupBy("source").agg((F.first("left") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap"))
    rest = rows.where("not drawn and size > 0")
    off = F.abs(F.col("gap") - F.col("size"))
    last = rest.join(got, same(rest, got)).where(off < F.col("gap")).groupBy(rest["source"]).agg(
        F.min(F.struct(off.alias("off"), "key", "doc_id")).alias("best")
    ).select(F.col("best.doc_id").alias("doc_id"), F.lit(True).alias("last"))
    draws = F.col("epochs") + (F.col("drawn") | F.coalesce("last", F.lit(False))).cast("long")
    return rows.join(last, "doc_id", "left").withColumn("draws", draws).select(
        "doc_id", "size", "source_size", "target", (F.col("draws") * F.col("size")).alias("taken"), "draws"
    )


def quality_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampling weights from the quality labels: good documents 2, poor ones a half."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return labels.where("quality is not null").select("doc_id", F.when(F.col("quality") == 1, 2.0).otherwise(0.5).alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, good documents first."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"), quality_weights(spark, tables_dir))
