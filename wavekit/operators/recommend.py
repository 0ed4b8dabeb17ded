"""What people with similar languages use, and where users of a language want to go."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.functions.lists import listed_items, split_items
from wavekit.operators.conform import harmonize
from wavekit.operators.submissions import latest_responses
from wavekit.operators.usage import language_similarity, raw_lists
from wavekit.session import checkpoint_dir
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def language_recommendations(waves: dict[str, DataFrame], k: int = 5, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The ``k`` languages nearest to what each respondent uses, of those they don't use.

    A language's score is the sum of its similarity with each language used.  The
    table of similarities, which grows with the questionnaire only, goes to the
    respondents, so their rows never multiply.
    """
    wv, rid = spec.wave_column, spec.id_column
    pairs = language_similarity(harmonize(waves, spec), spec)
    near = pairs.select(wv, F.explode(F.array(
        F.struct(F.col("language_a").alias("used"), F.col("language_b").alias("language"), "jaccard"),
        F.struct(F.col("language_b").alias("used"), F.col("language_a").alias("language"), "jaccard"))).alias("p")).select(wv, "p.*")
    # per wave its languages, and for each one used the similarities with all of them, in the same order
    listed = near.groupBy(wv, "used").agg(F.map_from_entries(F.collect_list(F.struct("language", "jaccard"))).alias("near"))
    listed = listed.groupBy(wv).agg(F.array_sort(F.collect_list("used")).alias("languages"), F.collect_list(F.struct("used", "near")).alias("rows"))
    similar = listed.select(wv, "languages", F.map_from_entries(F.transform("rows", lambda r: F.struct(
        r["used"], F.transform("languages", lambda x: F.coalesce(F.try_element_at(r["near"], x), F.lit(0.0)))))).alias("near"))

    held = F.array_sort(F.array_distinct(split_items(spec.language_column, spec.list_separator)))
    units = latest_responses(waves, spec).where(F.col(spec.language_column).isNotNull()).select(wv, rid, held.alias("held"))
    total = F.aggregate("held", F.transform("languages", lambda _: F.lit(0.0)), lambda sums, used: F.coalesce(
        F.zip_with(sums, F.try_element_at("near", used), lambda a, b: a + b), sums))
    scores = F.zip_with("languages", total, lambda x, s: F.struct((-s).alias("order"), x.alias("language")))
    others = F.filter(scores, lambda s: (s["order"] < 0) & ~F.array_contains("held", s["language"]))
    ranked = units.join(F.broadcast(similar), wv).select(wv, rid, F.sort_array(others).alias("others"))
    # rounding is slow and can change places only among scores this close to the last one that counts
    last = F.coalesce(F.try_element_at("others", F.lit(k))["order"], F.lit(0.0)) + 2e-9
    near_best = ranked.select(wv, rid, "others", last.alias("last")).select(wv, rid, F.filter("others", lambda s: s["order"] <= F.col("last")).alias("others"))
    rounded = F.transform("others", lambda s: F.struct((-F.round(-s["order"], 9)).alias("order"), s["language"].alias("language")))
    best = near_best.select(wv, rid, F.posexplode(F.slice(F.sort_array(F.filter(rounded, lambda s: s["order"] < 0)), 1, k)).alias("place", "best"))
    return best.select(wv, rid, (F.col("place") + 1).alias("rank"), "best.language", (-F.col("best.order")).alias("score"))


def long_run_shares(moves: pd.DataFrame, languages: list[str], d: float) -> np.ndarray:
    """Where people end up who move on in proportion to ``n`` (used, wanted, n) with a chance of ``d``, else anywhere."""
    at = {name: i for i, name in enumerate(languages)}
    a, b, n = moves["used"].map(at).to_numpy(), moves["wanted"].map(at).to_numpy(), moves["n"].to_numpy(float)
    size = len(languages)
    out = np.bincount(a, n, size)
    part = n / out[a]
    share = np.full(size, 1 / size)
    while True:
        stuck = share[out == 0].sum()
        now = d * (np.bincount(b, share[a] * part, size) + stuck / size) + (1 - d) / size
        if np.abs(now - share).sum() < 1e-15 or d == 0:
            return now / now.sum()
        share = now


def language_destinations(waves: dict[str, DataFrame], d: float = 0.85, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """For each language its users, the other one that most of them want, and its share in the long run.

    Pairs are counted inside each respondent's answers.  What remains for one task
    per wave is a table of language pairs, which grows with the questionnaire only.
    """
    if not 0 <= d < 1:
        raise ValueError(f"d must be at least 0 and below 1, not {d}")
    wv, rid = spec.wave_column, spec.id_column
    checkpoint_dir(next(iter(waves.values())).sparkSession)
    has, wants = "LanguageHaveWorkedWith", "LanguageWantToWorkWith"
    items = raw_lists(waves, (has, wants), spec).select(
        wv, rid, "question", F.explode(listed_items("value", spec.list_separator, spec.na_tokens)).alias("language"))
    side = lambda question: F.collect_set(F.when(F.col("question") == question, F.col("language")))
    people = items.groupBy(wv, rid).agg(side(has).alias("used"), side(wants).alias("wanted"))
    # a language alone stands for being used or wanted at all
    pairs = people.select(wv, F.explode(F.concat(F.array(F.lit(None).cast("string")), "used")).alias("used"), "wanted").select(
        wv, "used", F.explode(F.concat(F.array(F.lit(None).cast("string")), "wanted")).alias("wanted"))
    counted = pairs.groupBy(wv, "used", "wanted").agg(F.count(F.lit(1)).alias("n")).where("used is not null or wanted is not null").checkpoint()

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        languages = sorted(set(rows["used"].dropna()) | set(rows["wanted"].dropna()))
        moves = rows[rows["used"].notna() & rows["wanted"].notna()]
        return pd.DataFrame({wv: rows[wv].iloc[0], "language": languages, "pull": long_run_shares(moves, languages, d)})

    pull = counted.groupBy(wv).applyInPandas(settle, f"{wv} string, language string, pull double")
    users = counted.where("wanted is null").select(wv, F.col("used").alias("language"), F.col("n").alias("used"))
    following = counted.where("used != wanted").groupBy(wv, F.col("used").alias("language")).agg(
        F.min_by("wanted", F.struct(-F.col("n"), "wanted")).alias("next_language"))
    return pull.join(users, [wv, "language"], "left").join(following, [wv, "language"], "left").select(
        wv, "language", F.coalesce("used", F.lit(0).cast("long")).alias("used"), "next_language", "pull")
