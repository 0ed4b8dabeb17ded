"""Words that set apart the comments of one group of respondents."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.operators.submissions import latest_raw
from wavekit.session import checkpoint_dir
from wavekit.spec import DEFAULT_SPEC, SurveySpec

#: Letters, combining marks and digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


@F.pandas_udf(T.StringType())
def folded(texts: pd.Series) -> pd.Series:
    """NFC form in lower case, by Unicode default rules."""
    return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text).lower())


def comment_keywords(waves: dict[str, DataFrame], k: int = 20, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The ``k`` words that are most typical of each group's comments in its wave.

    Groups are respondents with the same SurveyEase.  A word's score compares the
    part of the group that uses it with the part of the others, in standard errors
    (a two-proportion z score).
    """
    wv, group = spec.wave_column, ["SurveyEase"]
    checkpoint_dir(next(iter(waves.values())).sparkSession)
    answered = lambda c: F.col(c).isNotNull() & ~F.col(c).isin(*spec.na_tokens)
    units = latest_raw(waves, (*group, "Comments"), spec).where(answered("SurveyEase") & answered("Comments"))
    words = F.array_distinct(F.regexp_extract_all(folded("Comments"), F.lit(WORD), F.lit(0)))
    units = units.select(wv, *group, words.alias("words")).checkpoint()
    sizes = units.groupBy(wv, *group).agg(F.count(F.lit(1)).alias("n1"))
    sizes = sizes.withColumn("n2", F.sum("n1").over(Window.partitionBy(wv)) - F.col("n1"))
    used = units.select(wv, *group, F.explode("words").alias("word")).groupBy(wv, *group, "word").agg(F.count(F.lit(1)).alias("users"))
    every = used.groupBy(wv, "word").agg(F.sum("users").alias("all_users"))
    a, both, n1, n2 = map(F.col, ("users", "all_users", "n1", "n2"))
    p = both / (n1 + n2)
    score = F.round((a / n1 - (both - a) / n2) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)), 9)
    scored = used.join(every, [wv, "word"]).join(sizes, [wv, *group]).where((n2 > 0) & (both < n1 + n2)).withColumn("score", score)
    order = Window.partitionBy(wv, *group).orderBy(F.desc("score"), "word")
    return scored.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        wv, *group, "rank", "word", "users", "score")
