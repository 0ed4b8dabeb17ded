"""Cross-tabulations of single-choice answers, one answer per respondent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions.parsing import experience_band
from wavekit.operators.submissions import latest_raw
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def answer_mix(
    waves: dict[str, DataFrame],
    by: str,
    answer: str,
    band_first: bool = False,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Respondents per (wave, by, answer) from latest submissions, with shares.

    Values are taken as stored (NULL and 'NA' are values of their own); with
    ``band_first`` the ``by`` column is an experience answer, reported as
    its band under the name ``band``.  The share divides by the respondents
    of the same (wave, by); its window runs over aggregated rows only.
    """
    wv = spec.wave_column
    latest = latest_raw(waves, (by, answer), spec)
    by_col = experience_band(by, spec).alias("band") if band_first else F.col(by)
    by_name = "band" if band_first else by
    counts = latest.groupBy(wv, by_col, answer).agg(F.count(F.lit(1)).alias("respondents"))
    total = F.sum("respondents").over(Window.partitionBy(wv, by_name))
    return counts.select(wv, by_name, answer, "respondents", (F.col("respondents") / total).alias("share"))
