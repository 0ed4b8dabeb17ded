"""How far personal answers tell respondents apart, and a release in which they don't."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.operators.reports import null_safe_join
from wavekit.operators.submissions import latest_responses
from wavekit.session import checkpoint_dir
from wavekit.spec import DEFAULT_SPEC, SurveySpec

PERSONAL_ANSWERS = ("Country", "Age", "EdLevel", "Employment", "DevType")


def reidentification_risk(
    waves: dict[str, DataFrame], personal=PERSONAL_ANSWERS, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """For each wave and set of personal answers: how many groups these form, and how many hold one respondent.

    Respondents are first counted by all answers together.  Grouping sets then add
    up these counts for every subset in one pass.
    """
    wv, personal = spec.wave_column, list(personal)
    counted = latest_responses(waves, spec).groupBy(wv, *personal).agg(F.count(F.lit(1)).alias("n"))
    subsets = [[wv, *names] for k in range(1, len(personal) + 1) for names in combinations(personal, k)]
    shown = F.array_compact(F.array(*[F.when(F.grouping(c) == 0, F.lit(c)) for c in personal]))
    groups = counted.groupingSets(subsets, wv, *personal).agg(F.sum("n").alias("n"), F.array_join(shown, ",").alias("answers"))
    return groups.groupBy(wv, "answers").agg(
        F.sum("n").alias("respondents"), F.count(F.lit(1)).alias("groups"), F.count_if(F.col("n") == 1).alias("singled_out"),
        F.max("n").alias("largest_group"))


def shown_answers(groups: DataFrame, personal, k: int, wave_column: str) -> DataFrame:
    """Add to groups of equal personal answers (of ``n`` respondents) how many of the answers can be shown.

    A group of ``k`` or more shows all.  What is left over is put together by one
    answer less, and so on down to none; ``shown`` is NULL where fewer than ``k``
    are left then.  Each step adds up the sums of the one before.
    """
    out = groups.withColumn("shown", F.when(F.col("n") >= k, F.lit(len(personal))))
    rest = groups.where(F.col("n") < k)
    for size in range(len(personal) - 1, -1, -1):
        keys = [wave_column, *personal[:size]]
        together = rest.groupBy(*keys).agg(F.sum("n").alias("n"))
        enough = together.where(F.col("n") >= k).select(*keys, F.lit(size).alias("now"))
        out = null_safe_join(out, enough, keys, "left").withColumn("shown", F.coalesce("shown", "now")).drop("now")
        rest = together.where(F.col("n") < k)
    return out


def public_release(
    waves: dict[str, DataFrame], k: int = 5, personal=PERSONAL_ANSWERS, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Each respondent's latest answers, without id and time, with personal answers withheld where they single out.

    The last of the personal answers goes first, until at least ``k`` respondents
    of the wave look the same; those who never reach that number are left out.
    How much can be shown is worked out on groups of equal answers, not on people.
    """
    wv, personal = spec.wave_column, list(personal)
    checkpoint_dir(next(iter(waves.values())).sparkSession)
    units = latest_responses(waves, spec).drop(spec.id_column, spec.time_column).checkpoint()
    groups = units.groupBy(wv, *personal).agg(F.count(F.lit(1)).alias("n"))
    shown = shown_answers(groups, personal, k, wv).where("shown is not null").drop("n")
    placed = null_safe_join(units, shown, [wv, *personal])
    seen = [F.when(F.col("shown") > i, F.col(c)).alias(c) for i, c in enumerate(personal)]
    others = [c for c in spec.contract_columns if c not in (wv, spec.id_column, *personal)]
    return placed.select(wv, *seen, "shown", *others)
