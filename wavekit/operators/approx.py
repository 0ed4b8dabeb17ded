"""Cheap estimates for dashboards, and reproducible sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions.lists import split_items
from wavekit.operators.usage import items_and_whole, tagged_items
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def approx_language_users(h: DataFrame, lg_k: int = 14, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Sketch estimate of distinct respondents per wave, country and language.

    Exploded rows feed a DataSketches HLL sketch per group (no distinct
    pass).  Sketches merge map-side and ignore repeated ids; small groups
    stay in the sketch's list mode, which is exact up to rare 26-bit hash
    coincidences, and large groups switch to 2^lg_k registers (relative
    standard error about 1.04 / 2^(lg_k/2), 0.8 % at the default), so the
    per-group buffer stays bounded however large the group grows.
    """
    wv = spec.wave_column
    items = tagged_items(h, {"l": spec.language_column}, spec, [wv, "Country", spec.id_column])
    sketches = items.groupBy(wv, "Country", F.col("item").alias("language")).agg(
        F.hll_sketch_agg(spec.id_column, lg_k).alias("__sketch")
    )
    return sketches.select(
        wv, "Country", "language", F.hll_sketch_estimate("__sketch").cast("double").alias("estimated_respondents")
    )


def approx_top_languages(h: DataFrame, min_share: float = 0.05, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Language items listed by at least ``min_share`` of a wave's rows.

    Counts come from one map-side combined aggregate whose output is bounded
    by the item vocabulary, so they are exact at the price of an estimate;
    an exact count trivially meets any error bound an estimate would.
    """
    wv = spec.wave_column
    held = F.array_distinct(split_items(spec.language_column, spec.list_separator))
    counted = h.select(wv, F.explode(items_and_whole(held)).alias("language")).groupBy(wv, "language").agg(F.count(F.lit(1)).alias("f"))
    rows = F.max(F.when(F.col("language").isNull(), F.col("f"))).over(Window.partitionBy(wv))
    return (
        counted.withColumn("n", rows)
        .where(F.col("language").isNotNull() & (F.col("f") >= F.lit(min_share) * F.col("n")))
        .select(wv, "language", F.col("f").cast("double").alias("estimated_rows"))
    )


def stratified_sample(units: DataFrame, fraction: float = 0.1, seed: int = 7, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Bernoulli sample of respondents with the same fraction in every stratum.

    Each unit is kept when a seeded 64-bit hash of its key falls below the
    fraction: independent of its answers, identical across runs and cluster
    layouts, and needing no shuffle, so every stratum gets the fraction in
    expectation.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(spec.wave_column), F.col(spec.id_column))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return units.where(u < F.lit(float(fraction)))
