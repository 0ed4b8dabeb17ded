"""Finding columns that go on under another name in the next wave."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions.lists import listed_items
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def column_rename_candidates(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Each column that vanished after a wave with each one that is new, and how far their contents overlap.

    An item's share is its part of all items in its column.  ``overlap`` sums the
    smaller of the two shares over the items that both columns hold, from 0 for
    nothing in common to 1 for equal contents.  Only columns that can be part of a
    pair are read.  Sums are of whole numbers, so that equal contents tie exactly.
    """
    spark = next(iter(waves.values())).sparkSession
    pairs, parts = [], []
    for (before, old), (wave, new) in pairwise(waves.items()):
        gone = [c for c in old.columns if c not in new.columns]
        came = [c for c in new.columns if c not in old.columns]
        pairs += [(wave, a, b) for a in gone for b in came]
        for df, names, is_new in ((old, gone, False), (new, came, True)):
            if gone and came:
                held = [F.struct(F.lit(c).alias("name"), F.array_distinct(
                    listed_items(F.col(f"`{c}`").cast("string"), spec.list_separator, spec.na_tokens)).alias("items")) for c in names]
                parts.append(df.select(F.inline(F.array(*held))).select(
                    F.lit(wave).alias("wave"), F.lit(is_new).alias("is_new"), "name", F.explode("items").alias("item")))
    pairs = spark.createDataFrame(pairs, "wave string, old_column string, new_column string")
    if not parts:
        return pairs.select("*", F.lit(0.0).alias("overlap"), F.lit(False).alias("best"))
    counted = reduce(DataFrame.unionAll, parts).groupBy("wave", "is_new", "name", "item").agg(F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("wave", "is_new", "name").agg(F.sum("n").alias("total"))
    counted = counted.join(totals, ["wave", "is_new", "name"])
    side = lambda is_new, name, tag: counted.where(F.col("is_new") == is_new).select(
        "wave", "item", F.col("name").alias(name), F.col("n").alias(f"n_{tag}"), F.col("total").alias(f"total_{tag}"))
    product = lambda a, b: F.col(a).cast("decimal(18,0)") * F.col(b).cast("decimal(18,0)")
    smaller = F.least(product("n_old", "total_new"), product("n_new", "total_old"))
    shared = side(False, "old_column", "old").join(side(True, "new_column", "new"), ["wave", "item"]).groupBy(
        "wave", "old_column", "new_column").agg((F.sum(smaller).cast("double") / F.first(product("total_old", "total_new")).cast("double")).alias("overlap"))
    out = pairs.join(shared, ["wave", "old_column", "new_column"], "left").withColumn("overlap", F.coalesce("overlap", F.lit(0.0)))
    most = F.max("overlap").over(Window.partitionBy("wave", "old_column"))
    return out.withColumn("best", (F.col("overlap") > 0) & (F.col("overlap") == most))
