"""Every version of a respondent's answers, with the period in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.operators.conform import harmonize_with_time
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def response_history(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per respondent and submission time: the harmonized answers and what changed.

    ``version`` counts from 1; ``valid_to`` is the next submission's time, NULL
    for the latest.  ``changed_columns`` names, in code-point order, the answers
    whose cleaned value differs from the version before.  Rows are dealt out by
    respondent once, which serves both dropping copies and all windows.
    """
    wv, rid, t = spec.wave_column, spec.id_column, spec.time_column
    keys = [wv, rid]
    rows = harmonize_with_time(waves, spec).repartition(*keys).dropDuplicates([*keys, t])
    own = Window.partitionBy(*keys).orderBy(t)
    answers = sorted(c for c in spec.contract_columns if c not in keys)
    versions = rows.select(
        *spec.contract_columns, F.row_number().over(own).alias("version"), F.col(t).alias("valid_from"),
        F.lead(t).over(own).alias("valid_to"), F.lag(F.struct(*answers)).over(own).alias("before"))
    changed = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in answers]
    return versions.select(
        *spec.contract_columns, "version", "valid_from", "valid_to", F.array_compact(F.array(*changed)).alias("changed_columns"))


def answers_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were valid at a point in time: the survey as it stood then."""
    at = F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
