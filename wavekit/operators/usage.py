"""Analytics over multi-select answers: item counts, shares, ranks, co-use.

A respondent is (SurveyYear, ResponseId) and "holds" an item when any of its
rows lists it.  Respondent-level item sets are built with ``collect_set``
after exploding rows into (respondent, item) pairs: the aggregate combines
map-side and its buffer is bounded by the item vocabulary, so even an id that
repeats in a huge number of rows cannot blow up one task.  Co-use products
are formed per respondent from those bounded sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions.lists import first_item, item_count, listed_items, split_items
from wavekit.operators.multivalue import require_present
from wavekit.sources.waves import renamed
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def tagged_items(h: DataFrame, columns: dict, spec: SurveySpec = DEFAULT_SPEC, keys=None) -> DataFrame:
    """(keys..., tag, item) for every item of every tagged list, one scan.

    ``columns`` maps a tag to a list column; NULL lists give no items.
    """
    keys = list(keys or [spec.wave_column, spec.id_column])

    def tagger(tag):
        # one-argument lambda: a two-argument one would receive the index
        return lambda x: F.struct(F.lit(tag).alias("tag"), x.alias("item"))

    arrays = [
        F.transform(
            F.coalesce(split_items(c, spec.list_separator), F.array().cast("array<string>")),
            tagger(tag),
        )
        for tag, c in columns.items()
    ]
    merged = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return h.select(*keys, F.inline(merged))


def holdings(h: DataFrame, column: str, spec: SurveySpec = DEFAULT_SPEC, keys=None) -> DataFrame:
    """Distinct (keys..., item) of one list column."""
    keys = list(keys or [spec.wave_column, spec.id_column])
    return tagged_items(h, {"x": column}, spec, keys).select(*keys, "item").distinct()


def respondent_sets(h: DataFrame, columns: dict, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per respondent: the set of items held in each tagged list."""
    keys = [spec.wave_column, spec.id_column]
    items = tagged_items(h, columns, spec, keys)
    return items.groupBy(*keys).agg(
        *[F.collect_set(F.when(F.col("tag") == t, F.col("item"))).alias(t) for t in columns]
    )


# ---------------------------------------------------------------- first items

def first_choice_counts(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct respondents per wave, question and first listed item."""
    wv, rid = spec.wave_column, spec.id_column
    pairs = F.array(
        *[
            F.struct(F.lit(q).alias("question"), first_item(q, spec.list_separator).alias("first_item"))
            for q in spec.multiselect_columns
        ]
    )
    return (
        h.select(wv, rid, F.inline(pairs))
        .where(F.col("first_item").isNotNull())
        .groupBy(wv, "question", "first_item")
        .agg(F.count_distinct(rid).alias("respondents"))
    )


def usage_fanout(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows entering and leaving the four-way item expansion, per wave."""
    eligible = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in spec.multiselect_columns])
    product = reduce(lambda a, b: a * b, [item_count(c, spec.list_separator) for c in spec.multiselect_columns])
    return h.groupBy(spec.wave_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(eligible).alias("eligible_rows"),
        F.coalesce(F.sum(F.when(eligible, product)), F.lit(0)).cast("bigint").alias("expanded_rows"),
        F.max(F.when(eligible, product)).cast("bigint").alias("max_product"),
    )


def usage_report_by_devtype(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct respondents per cohort, role item, language item and database item."""
    sep = spec.list_separator
    dev, lang, db = spec.devtype_column, spec.language_column, spec.database_column
    kept = require_present(h, spec.multiselect_columns).select(*spec.cohort, spec.id_column, dev, lang, db)
    for c in (dev, lang, db):
        kept = kept.withColumn(c, F.explode(split_items(c, sep)))
    return kept.groupBy(*spec.cohort, dev, lang, db).agg(F.count_distinct(spec.id_column).alias("respondents"))


# ------------------------------------------------------------- respondents

def respondents_per_wave(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    rid = spec.id_column
    return h.groupBy(spec.wave_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(rid).alias("respondents"),
        F.count_distinct(F.when(F.col(spec.language_column).isNotNull(), F.col(rid))).alias("answered_language"),
    )


def respondents_with_total(h: DataFrame, group, keys, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct respondents per (group, keys), with those of the whole group as ``total``, in one pass.

    Both are counted by grouping sets.  The window that brings them together runs
    over counts, not over rows.
    """
    group, keys = list(group), list(keys)
    counted = h.groupingSets([[*group, *keys], group], *group, *keys).agg(
        F.count_distinct(spec.id_column).alias("respondents"), (F.grouping_id() > 0).alias("__whole"))
    total = F.max(F.when(F.col("__whole"), F.col("respondents"))).over(Window.partitionBy(*group))
    return counted.withColumn("total", total).where(~F.col("__whole")).drop("__whole")


def country_respondents(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Respondents per wave and raw country, share of the wave, dense rank.

    The rank window partitions the per-country aggregate (one row per
    country) by wave, never raw rows.
    """
    wv = spec.wave_column
    rank = F.dense_rank().over(Window.partitionBy(wv).orderBy(F.col("respondents").desc()))
    return respondents_with_total(h, [wv], ["Country"], spec).select(
        wv, "Country", "respondents", (F.col("respondents") / F.col("total")).alias("share"), rank.cast("int").alias("rank"))


def age_distribution(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    wv = spec.wave_column
    return respondents_with_total(h, [wv], ["Age"], spec).select(
        wv, "Age", "respondents", (F.col("respondents") / F.col("total")).alias("share"))


def experience_distribution(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    return h.groupBy(spec.wave_column, "YearsCode", "YearsCodePro").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.id_column).alias("respondents")
    )


def edlevel_by_age(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Respondents per (wave, age, education) and their share of the age group."""
    wv = spec.wave_column
    return respondents_with_total(h, [wv, "Age"], ["EdLevel"], spec).select(
        wv, "Age", "EdLevel", "respondents", (F.col("respondents") / F.col("total")).alias("share"))


def cohort_rollup(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct respondents per cohort with country, wave and overall subtotals.

    A respondent is (wave, id), so the distinct count runs over a packed
    (wave, id) key; ``level`` comes from the grouping id.
    """
    wv, rid = spec.wave_column, spec.id_column
    key = F.struct(F.col(wv), F.col(rid))
    gid_to_level = F.when(F.col("__g") == 0, 0).when(F.col("__g") == 1, 1).when(F.col("__g") == 3, 2).otherwise(3)
    return (
        h.rollup(wv, "Country", "Age")
        .agg(F.count_distinct(key).alias("respondents"), F.grouping_id().alias("__g"))
        .select(gid_to_level.cast("int").alias("level"), wv, "Country", "Age", "respondents")
    )


def employment_mix(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Respondents per wave, country and employment status item."""
    keys = [spec.wave_column, "Country", spec.id_column]
    held = holdings(h, "Employment", spec, keys)
    return held.groupBy(spec.wave_column, "Country", F.col("item").alias("employment")).agg(
        F.count(F.lit(1)).alias("respondents")
    )


# ------------------------------------------------------------ language shares

def items_and_whole(items: F.Column) -> F.Column:
    """The items with a NULL in front, which stands for the row itself when items are counted."""
    return F.concat(F.array(F.lit(None).cast("string")), F.coalesce(items, F.array().cast("array<string>")))


def language_share_by_wave(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Share of answering respondents holding each language item, per wave, in one pass."""
    wv = spec.wave_column
    answers = h.where(F.col(spec.language_column).isNotNull())
    held = answers.select(
        wv, spec.id_column, F.explode(items_and_whole(split_items(spec.language_column, spec.list_separator))).alias("language")).distinct()
    per = held.groupBy(wv, "language").agg(F.count(F.lit(1)).alias("respondents"))
    answered = F.max(F.when(F.col("language").isNull(), F.col("respondents"))).over(Window.partitionBy(wv))
    return per.withColumn("answered", answered).where("language is not null").select(
        wv, "language", "respondents", "answered", (F.col("respondents") / F.col("answered")).alias("share"))


def _year_before(column: str, wave_column: str) -> F.Column:
    """A language's value in the preceding year's wave, NULL without one."""
    year = F.col(wave_column).cast("int")
    return F.first(column).over(Window.partitionBy("language").orderBy(year).rangeBetween(-1, -1))


def language_share_trend(shares: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Share, previous year's share and the change, per wave and language."""
    wv = spec.wave_column
    return shares.select(wv, "language", "share", _year_before("share", wv).alias("prev_share")).withColumn(
        "change", F.col("share") - F.col("prev_share")
    )


def language_rank_by_wave(shares: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Rank (ties share a rank, the next skips) and its move from the year before."""
    wv = spec.wave_column
    rank = F.rank().over(Window.partitionBy(wv).orderBy(F.col("respondents").desc()))
    ranked = shares.select(wv, "language", "respondents", rank.cast("int").alias("rank"))
    return ranked.withColumn("prev_rank", _year_before("rank", wv)).withColumn(
        "rank_change", (F.col("prev_rank") - F.col("rank")).cast("int")
    )


def language_pivot_by_wave(shares: DataFrame, waves=DEFAULT_SPEC.waves, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per language with its share in each wave side by side."""
    pivoted = shares.groupBy("language").pivot(spec.wave_column, list(waves)).agg(F.first("share"))
    return pivoted.select("language", *[F.col(w).alias(f"share_{w}") for w in waves])


def top_languages_by_country(h: DataFrame, k: int = 5, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The k most used language items per wave and country (a top-k report)."""
    wv = spec.wave_column
    held = holdings(h, spec.language_column, spec, [wv, "Country", spec.id_column])
    per = held.groupBy(wv, "Country", F.col("item").alias("language")).agg(F.count(F.lit(1)).alias("respondents"))
    order = Window.partitionBy(wv, "Country").orderBy(F.col("respondents").desc(), F.col("language").asc())
    return (
        per.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(wv, "Country", "rank", "language", "respondents")
    )


# ------------------------------------------------------------------ co-use

def language_database_pairs(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Respondents per wave holding both a language item and a database item."""
    wv = spec.wave_column
    sets = respondent_sets(h, {"langs": spec.language_column, "dbs": spec.database_column}, spec)
    return (
        sets.select(wv, F.explode("langs").alias("language"), "dbs")
        .select(wv, "language", F.explode("dbs").alias("database"))
        .groupBy(wv, "language", "database")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )


def technology_lift(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Support, confidence and lift of each language-database pairing per wave."""
    wv = spec.wave_column
    sets = respondent_sets(h, {"langs": spec.language_column, "dbs": spec.database_column}, spec).where(
        (F.size("langs") > 0) & (F.size("dbs") > 0)
    )
    n = sets.groupBy(wv).agg(F.count(F.lit(1)).alias("N"))
    n_l = sets.select(wv, F.explode("langs").alias("language")).groupBy(wv, "language").agg(F.count(F.lit(1)).alias("n_l"))
    n_d = sets.select(wv, F.explode("dbs").alias("database")).groupBy(wv, "database").agg(F.count(F.lit(1)).alias("n_d"))
    n_ld = (
        sets.select(wv, F.explode("langs").alias("language"), "dbs")
        .select(wv, "language", F.explode("dbs").alias("database"))
        .groupBy(wv, "language", "database")
        .agg(F.count(F.lit(1)).alias("n_ld"))
    )
    out = n_ld.join(n, wv).join(n_l, [wv, "language"]).join(n_d, [wv, "database"])
    return out.select(
        wv, "language", "database", "n_ld",
        (F.col("n_ld") / F.col("N")).alias("support"),
        (F.col("n_ld") / F.col("n_l")).alias("confidence"),
        (F.col("n_ld") * F.col("N") / (F.col("n_l") * F.col("n_d"))).alias("lift"),
    )


def language_similarity(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Jaccard similarity of language items by their holders, per wave.

    Pairs are formed inside each respondent's (vocabulary-bounded) item set,
    so only pairs with a common holder ever exist.
    """
    wv = spec.wave_column
    sets = respondent_sets(h, {"langs": spec.language_column}, spec)
    n = sets.select(wv, F.explode("langs").alias("language")).groupBy(wv, "language").agg(F.count(F.lit(1)).alias("n"))
    both = (
        sets.select(wv, F.explode("langs").alias("language_a"), "langs")
        .select(wv, "language_a", F.explode("langs").alias("language_b"))
        .where(F.col("language_a") < F.col("language_b"))
        .groupBy(wv, "language_a", "language_b")
        .agg(F.count(F.lit(1)).alias("both"))
    )
    na = n.select(wv, F.col("language").alias("language_a"), F.col("n").alias("n_a"))
    nb = n.select(wv, F.col("language").alias("language_b"), F.col("n").alias("n_b"))
    out = both.join(na, [wv, "language_a"]).join(nb, [wv, "language_b"])
    either = F.col("n_a") + F.col("n_b") - F.col("both")
    return out.select(
        wv, "language_a", "language_b", "both", either.alias("either"), (F.col("both") / either).alias("jaccard")
    )


def devtype_language_matrix(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Respondents per wave holding both a role item and a language item."""
    wv = spec.wave_column
    sets = respondent_sets(h, {"devs": spec.devtype_column, "langs": spec.language_column}, spec)
    return (
        sets.select(wv, F.explode("devs").alias("devtype"), "langs")
        .select(wv, "devtype", F.explode("langs").alias("language"))
        .groupBy(wv, "devtype", "language")
        .agg(F.count(F.lit(1)).alias("respondents"))
    )


# ------------------------------------------------------------ raw multi-select

# Multi-select questions by their later-wave names (2020 names via the renames).
MULTISELECT_QUESTIONS = (
    "Employment",
    "DevType",
    "LanguageHaveWorkedWith",
    "LanguageWantToWorkWith",
    "DatabaseHaveWorkedWith",
    "WebframeHaveWorkedWith",
)


def raw_lists(waves: dict[str, DataFrame], questions=MULTISELECT_QUESTIONS, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """(SurveyYear, ResponseId, question, value) for every raw row and question."""
    parts = []
    for w, df in waves.items():
        df = renamed(df, w, spec)
        pairs = F.array(
            *[
                F.struct(
                    F.lit(q).alias("question"),
                    (F.col(q) if q in df.columns else F.lit(None).cast("string")).alias("value"),
                )
                for q in questions
            ]
        )
        parts.append(
            df.select(
                F.lit(w).alias(spec.wave_column),
                F.col(spec.id_column).cast("bigint").alias(spec.id_column),
                F.inline(pairs),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def multiselect_item_counts(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows listing each item (once per row) and distinct respondents, per question."""
    wv, rid = spec.wave_column, spec.id_column
    lists = raw_lists(waves, spec=spec)
    items = lists.select(
        wv, rid, "question",
        F.explode(F.array_distinct(listed_items("value", spec.list_separator, spec.na_tokens))).alias("item"),
    )
    return items.groupBy(wv, "question", "item").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(rid).alias("respondents")
    )


def items_per_respondent(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """How many rows list n items, per wave and question."""
    wv = spec.wave_column
    lists = raw_lists(waves, spec=spec).where(
        F.col("value").isNotNull() & ~F.col("value").isin(*spec.na_tokens)
    )
    return lists.groupBy(wv, "question", item_count("value", spec.list_separator).cast("int").alias("n_items")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def want_vs_have_languages(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Respondents using, wanting, or both, per language item, and the admired share."""
    wv, rid = spec.wave_column, spec.id_column
    lists = raw_lists(waves, ("LanguageHaveWorkedWith", "LanguageWantToWorkWith"), spec)
    items = lists.select(
        wv, rid, "question",
        F.explode(listed_items("value", spec.list_separator, spec.na_tokens)).alias("language"),
    )
    per = items.groupBy(wv, rid, "language").agg(
        F.max((F.col("question") == "LanguageHaveWorkedWith").cast("int")).alias("u"),
        F.max((F.col("question") == "LanguageWantToWorkWith").cast("int")).alias("w"),
    )
    out = per.groupBy(wv, "language").agg(
        F.sum("u").cast("bigint").alias("used"),
        F.sum("w").cast("bigint").alias("wanted"),
        F.sum(F.col("u") * F.col("w")).cast("bigint").alias("used_and_wanted"),
    )
    return out.withColumn(
        "admired", F.when(F.col("used") > 0, F.col("used_and_wanted") / F.col("used"))
    )


def language_want_trend(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Share of respondents wanting each language item, with the change from the year before.

    Raw wanted lists (the 2020 column renamed); NULL and whole-value NA give
    no items.  A respondent (wave, id) wants an item if any of its rows lists
    it; the share divides by the wave's respondents with any wanted item.
    """
    wv, rid = spec.wave_column, spec.id_column
    lists = raw_lists(waves, ("LanguageWantToWorkWith",), spec)
    items = lists.select(
        wv, rid, F.explode(listed_items("value", spec.list_separator, spec.na_tokens)).alias("language")
    ).distinct()
    per = items.groupBy(wv, "language").agg(F.count(F.lit(1)).alias("respondents"))
    answered = items.groupBy(wv).agg(F.count_distinct(rid).alias("answered"))
    shares = per.join(answered, wv).select(
        wv, "language", "respondents", (F.col("respondents") / F.col("answered")).alias("share")
    )
    return shares.withColumn("prev_share", _year_before("share", wv)).withColumn(
        "change", F.col("share") - F.col("prev_share")
    )
