"""Pay statistics per group, from each respondent's latest submission.

Exact quantiles never gather a group's values into one buffer.  Pays are
first counted per (group, pay) — a map-side combined aggregate whose output
is the set of distinct pay values — then a running count over that set gives
each value's rank interval, and quantile positions are picked by a plain
aggregate.  Window partitions hold distinct values, not rows, and spill to
disk when large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.functions.lists import listed_items
from wavekit.functions.parsing import experience_band
from wavekit.operators.profile import country_key
from wavekit.operators.submissions import latest_raw
from wavekit.session import checkpoint_dir, ship_package
from wavekit.spec import DEFAULT_SPEC, SurveySpec

# Pay is CompYearly when it is one or more ASCII digits only.
PAY_TEXT = r"^[0-9]+\z"


def pay_value(c) -> F.Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(PAY_TEXT), c.try_cast("bigint"))


def latest_pay(waves: dict[str, DataFrame], columns=(), spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """(SurveyYear, ResponseId, pay, *columns) for respondents whose latest row has pay."""
    latest = latest_raw(waves, ("CompYearly", *columns), spec)
    return latest.select(
        spec.wave_column, spec.id_column, pay_value("CompYearly").alias("pay"), *columns
    ).where(F.col("pay").isNotNull())


def exact_quantiles(df: DataFrame, keys, value: str, qs: dict, mean: str | None = None) -> DataFrame:
    """Linear-interpolation quantiles (position 1 + q(n-1)) per group.

    ``qs`` maps an output name to q.  Returns keys, n and one column per q, and
    the average under the name ``mean``, if given.
    """
    keys = list(keys)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.select(
        *keys, value, "__c",
        F.sum("__c").over(running).alias("__cum"),
        F.sum("__c").over(group).alias("__n"),
    )
    aggs = [F.first("__n").alias("n")]
    for name, q in qs.items():
        pos = F.lit(1.0) + F.lit(float(q)) * (F.col("__n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("__cum") >= lo, F.col(value))).alias(f"__lo_{name}"),
            F.min(F.when(F.col("__cum") >= hi, F.col(value))).alias(f"__hi_{name}"),
            F.first(pos - lo).alias(f"__f_{name}"),
        ]
    if mean:
        aggs.append((F.sum(F.col(value).cast("double") * F.col("__c")) / F.sum("__c")).alias(mean))
    picked = cum.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys, "n",
        *[
            (F.col(f"__lo_{name}") + F.col(f"__f_{name}") * (F.col(f"__hi_{name}") - F.col(f"__lo_{name}")))
            .cast("double").alias(name)
            for name in qs
        ],
        *([mean] if mean else []),
    )


def compensation_by_experience(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Median and mean pay per wave and professional-experience band."""
    wv = spec.wave_column
    pays = latest_pay(waves, ("YearsCodePro",), spec).withColumn("band", experience_band("YearsCodePro", spec))
    return exact_quantiles(pays, [wv, "band"], "pay", {"median_pay": 0.5}, mean="mean_pay")


def compensation_by_country(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Exact pay quartiles per wave and raw country."""
    pays = latest_pay(waves, ("Country",), spec)
    return exact_quantiles(pays, [spec.wave_column, "Country"], "pay", {"p25": 0.25, "p50": 0.5, "p75": 0.75})


def approx_compensation_quantiles(
    waves: dict[str, DataFrame], accuracy: int = 10_000, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Median and 90th percentile per wave and country from a quantile sketch.

    ``percentile_approx`` keeps a mergeable summary per group with rank error
    at most 1/accuracy of n (0.01 % by default) and returns observed values.
    """
    pays = latest_pay(waves, ("Country",), spec)
    q = F.percentile_approx("pay", [0.5, 0.9], accuracy)
    return pays.groupBy(spec.wave_column, "Country").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        spec.wave_column, "Country", "n",
        F.col("__q")[0].cast("bigint").alias("p50"), F.col("__q")[1].cast("bigint").alias("p90"),
    )


def language_pay_premium(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Median pay of each language's users, relative to the median of their peers.

    Peers share wave, country (whatever its spelling) and professional experience.
    People without peers, or without pay above 0, are left out.
    """
    from wavekit.operators.reports import null_safe_join

    wv, lang = spec.wave_column, spec.language_column
    spark = next(iter(waves.values())).sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    pays = latest_pay(waves, ("YearsCodePro", "Country", lang), spec).where("pay > 0").select(
        wv, "pay", experience_band("YearsCodePro", spec).alias("band"), "Country",
        F.array_distinct(listed_items(lang, spec.list_separator, spec.na_tokens)).alias("held")).checkpoint()
    keys = pays.select("Country").distinct().withColumn("country_key", country_key("Country"))
    pays = null_safe_join(pays, keys, ["Country"]).drop("Country")
    peers = [wv, "band", "country_key"]
    usual = exact_quantiles(pays, peers, "pay", {"usual": 0.5}).where("n > 1").drop("n")
    relative = null_safe_join(pays, usual, peers).select(wv, F.explode("held").alias("language"), (F.col("pay") / F.col("usual")).alias("relative"))
    return exact_quantiles(relative, [wv, "language"], "relative", {"relative_pay": 0.5})
