"""Making waves comparable that were answered by different mixes of people.

Respondents fall into cells by country and age.  Cells are few, as countries and
age bands are, so all repeated steps run on cells, and respondents are read
once to count them and once to get their cell's result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions.lists import split_items
from wavekit.operators.profile import country_key
from wavekit.operators.reports import null_safe_join
from wavekit.operators.submissions import latest_responses
from wavekit.session import checkpoint_dir, ship_package
from wavekit.spec import AGE_BAND_LABELS, DEFAULT_SPEC, SurveySpec

ROUNDS = 20
OTHER_AGE = "other"


def respondent_cells(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC, extra=()) -> DataFrame:
    """(SurveyYear, ResponseId, Country, age, *extra) of each respondent's latest answers.

    ``age`` is one of the seven bands, or 'other' for anything else.
    """
    spark = next(iter(waves.values())).sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    age = F.when(F.col(spec.age_column).isin(*AGE_BAND_LABELS), F.col(spec.age_column)).otherwise(OTHER_AGE)
    return latest_responses(waves, spec).select(
        spec.wave_column, spec.id_column, "Country", age.alias("age"), *extra).checkpoint()


def _shares(cells: DataFrame, column: str) -> F.Column:
    """A category's part of all respondents, all waves together."""
    return F.sum("n").over(Window.partitionBy(column)) / F.sum("n").over(Window.partitionBy())


def rake(cells: pd.DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of one wave's cells (age, country_key, n, age_target, country_target), 1 on average.

    Each round scales the cells so that the ages, then the countries, have their
    target shares of the total weight.
    """
    n = cells["n"].to_numpy(float)
    weight = np.ones(len(n))
    sides = [(pd.factorize(cells[c], use_na_sentinel=False)[0], cells[t].to_numpy()) for c, t in (
        ("age", "age_target"), ("country_key", "country_target"))]
    for _ in range(rounds):
        for category, target in sides:
            total = np.bincount(category, weight * n)
            weight = weight * target * total.sum() / total[category]
    return weight * n.sum() / (weight * n).sum()


def survey_weights(waves: dict[str, DataFrame], rounds: int = ROUNDS, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """A weight for each respondent, so that all waves have the same mix of countries and ages."""
    wv = spec.wave_column
    people = respondent_cells(waves, spec)
    spelled = people.groupBy(wv, "Country", "age").agg(F.count(F.lit(1)).alias("n")).withColumn("country_key", country_key("Country"))
    cells = spelled.select("*", _shares(spelled, "age").alias("age_target"), _shares(spelled, "country_key").alias("country_target"))

    def weigh(wave: pd.DataFrame) -> pd.DataFrame:
        return wave[[wv, "Country", "age"]].assign(weight=rake(wave, rounds))

    weights = cells.groupBy(wv).applyInPandas(weigh, f"{wv} string, Country string, age string, weight double")
    return null_safe_join(people, weights, [wv, "Country", "age"]).select(wv, spec.id_column, "weight")


def language_change_drivers(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Each language's yearly change in share, split by cause.

    ``mix_change`` is what comes from another mix of countries and ages,
    ``use_change`` what comes from changed use within them.  Both are measured
    against the mean of the two years.  Cells that only one year has count as mix.
    """
    wv = spec.wave_column
    people = respondent_cells(waves, spec, [spec.language_column]).where(F.col(spec.language_column).isNotNull())
    spelled = people.select("Country").distinct().withColumn("country_key", country_key("Country"))
    people = null_safe_join(people, spelled, ["Country"])
    cell = F.struct(F.coalesce(F.concat(F.lit("="), F.col("country_key")), F.lit("")).alias("country"), "age").alias("cell")
    people = people.select(F.col(wv).cast("int").alias("year"), cell, F.array_distinct(split_items(spec.language_column, spec.list_separator)).alias("held"))
    sizes = people.groupBy("year", "cell").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("w", F.col("n") / F.sum("n").over(Window.partitionBy("year"))).checkpoint()
    users = people.select("year", "cell", F.explode("held").alias("language")).groupBy("year", "cell", "language").agg(
        F.count(F.lit(1)).alias("users")).checkpoint()

    # each year's cells stand for themselves and for the year after, to be compared with
    def both(table, *values):
        now = [F.col(v).alias(v) for v in values] + [F.lit(None).cast("double").alias(f"{v}0") for v in values]
        then = [F.lit(None).cast("double").alias(v) for v in values] + [F.col(v).alias(f"{v}0") for v in values]
        keys = [c for c in table.columns if c not in ("year", *values)]
        return table.select("year", *keys, *now).unionAll(table.select((F.col("year") + 1).alias("year"), *keys, *then))

    years = sizes.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year")
    cells = both(sizes.select("year", "cell", "w"), "w").groupBy("year", "cell").agg(F.max("w").alias("w"), F.max("w0").alias("w0"))
    shares = users.join(sizes, ["year", "cell"]).select("year", "cell", "language", (F.col("users") / F.col("n")).alias("r"))
    used = both(shares, "r").groupBy("year", "cell", "language").agg(F.max("r").alias("r"), F.max("r0").alias("r0"))
    w, w0 = F.col("w"), F.col("w0")
    r, r0 = F.coalesce("r", F.lit(0.0)), F.coalesce("r0", F.lit(0.0))
    mix = F.when(w0.isNull(), w * r).when(w.isNull(), -w0 * r0).otherwise((w - w0) * (r + r0) / 2)
    use = F.when(w.isNotNull() & w0.isNotNull(), (r - r0) * (w + w0) / 2).otherwise(0.0)
    total = lambda c, name: F.sum(c).alias(name)
    parts = used.join(cells, ["year", "cell"]).join(compared, "year").groupBy("year", "language").agg(
        total(F.coalesce(w * r, F.lit(0.0)), "share"), total(F.coalesce(w0 * r0, F.lit(0.0)), "prev_share"),
        F.round(F.sum(mix), 9).alias("mix_change"), F.round(F.sum(use), 9).alias("use_change"))
    return parts.select(F.col("year").cast("string").alias(wv), "language", "share", "prev_share", "mix_change", "use_change")
