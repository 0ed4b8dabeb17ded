"""Profiling raw waves: schema drift, row/column profiles, value domains.

Schema-level facts (column names, positions, types) come from each table's
stored schema, which Spark reads from Parquet footers without a data scan;
counts come from one aggregate pass per wave with no shuffle beyond the
final single-row merge.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavekit.functions.parsing import age_band, experience_band
from wavekit.sources.waves import renamed
from wavekit.session import ship_package
from wavekit.spec import DEFAULT_SPEC, SurveySpec

# Characters of "blank" text: Unicode white space (Java regex with Unicode classes).
BLANK_TEXT = r"(?U)^\s*\z"


def column_catalog(spark: SparkSession, waves: dict[str, DataFrame]) -> DataFrame:
    """(wave, column_name, position, data_type) from the stored schemas."""
    rows = [
        (wave, f.name, i + 1, f.dataType.simpleString())
        for wave, df in waves.items()
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "wave string, column_name string, position int, data_type string"
    return spark.createDataFrame(rows, schema)


def schema_drift(spark: SparkSession, waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Name-by-wave presence matrix of stored column names ('Y' or 'N/A')."""
    cat = column_catalog(spark, waves)
    wave_list = list(waves)
    pivoted = (
        cat.groupBy("column_name")
        .pivot("wave", wave_list)
        .agg(F.first(F.lit("Y")))
        .fillna("N/A", subset=wave_list)
    )
    return pivoted.select(
        "column_name", *[F.col(w).alias(f"y{w}") for w in wave_list]
    ).orderBy("column_name")


def profile_waves(waves: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of each raw wave."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(w).alias("wave"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
        )
        for w, df in waves.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def profile_columns(waves: dict[str, DataFrame], na_token: str = "NA") -> DataFrame:
    """Position, stored type, NULL count and NA-token count of every column.

    One aggregate per wave computes every column's counts in a single pass;
    the result is unpivoted to one row per column.
    """
    parts = []
    for w, df in waves.items():
        aggs = []
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
            if isinstance(f.dataType, T.StringType):
                aggs.append(F.count_if(c == F.lit(na_token)).alias(f"a{i}"))
        counts = df.agg(*aggs)
        structs = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("null_count"),
                (F.col(f"a{i}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")).alias("na_count"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
        parts.append(
            counts.select(F.lit(w).alias("wave"), F.inline(F.array(*structs)))
        )
    return reduce(DataFrame.unionByName, parts)


def raw_column(waves: dict[str, DataFrame], name: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """(SurveyYear, value) of one answer of every row, by its later-wave name."""
    parts = []
    for w, df in waves.items():
        df = renamed(df, w, spec)
        val = F.col(name) if name in df.columns else F.lit(None).cast("string")
        parts.append(df.select(F.lit(w).alias(spec.wave_column), val.alias(name)))
    return reduce(DataFrame.unionByName, parts)


def value_domain(waves: dict[str, DataFrame], column: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct raw values of a column per wave, NULL included."""
    return raw_column(waves, column, spec).distinct()


def experience_band_mapping(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every raw years answer per wave and question, its band and row count.

    Rows are counted first (map-side combined), then the band is computed
    once per distinct raw value.
    """
    parts = []
    for q in spec.experience_columns:
        parts.append(
            raw_column(waves, q, spec).select(
                spec.wave_column, F.lit(q).alias("question"), F.col(q).alias("raw_value")
            )
        )
    counted = reduce(DataFrame.unionByName, parts).groupBy(
        spec.wave_column, "question", "raw_value"
    ).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(
        spec.wave_column, "question", "raw_value",
        experience_band("raw_value", spec).alias("band"), "rows",
    )


def age_band_mapping(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every raw age answer per wave, its cleaned value and row count."""
    counted = (
        raw_column(waves, spec.age_column, spec)
        .groupBy(spec.wave_column, F.col(spec.age_column).alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return counted.select(
        spec.wave_column, "raw_value",
        age_band("raw_value", spec.wave_column, spec).alias("cleaned"), "rows",
    )


MISSING_QUESTIONS = (
    "Age", "Employment", "EdLevel", "Country", "YearsCode", "YearsCodePro", "DevType",
    "LanguageHaveWorkedWith", "DatabaseHaveWorkedWith", "WebframeHaveWorkedWith",
)


def missing_answers_profile(
    waves: dict[str, DataFrame], questions=MISSING_QUESTIONS, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """NULL, NA-token and blank counts of each answer per wave, in one pass per wave."""
    token = spec.na_tokens[0]
    parts = []
    for w, df in waves.items():
        df = renamed(df, w, spec)
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, q in enumerate(questions):
            c = F.col(q) if q in df.columns else F.lit(None).cast("string")
            aggs += [
                F.count_if(c.isNull()).alias(f"n{i}"),
                F.count_if(c == F.lit(token)).alias(f"a{i}"),
                F.count_if(c.isNotNull() & c.rlike(BLANK_TEXT)).alias(f"b{i}"),
            ]
        structs = [
            F.struct(
                F.lit(q).alias("question"),
                F.col(f"n{i}").alias("null_count"),
                F.col(f"a{i}").alias("na_count"),
                F.col(f"b{i}").alias("blank_count"),
            )
            for i, q in enumerate(questions)
        ]
        parts.append(
            df.agg(*aggs).select(F.lit(w).alias(spec.wave_column), "rows", F.inline(F.array(*structs)))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        spec.wave_column, "question", "rows", "null_count", "na_count", "blank_count",
        F.try_divide(F.col("null_count") + F.col("na_count"), F.col("rows")).alias("missing_share"),
    )


@F.pandas_udf(T.StringType())
def country_key(values: pd.Series) -> pd.Series:
    """NFC form, outer white space removed, Unicode default lower case."""
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower()
    )


def country_variants(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Raw country spellings that share a normalised key with another spelling.

    Rows are counted per raw value first (a map-side combined aggregate whose
    output is the country vocabulary), so the Python normalisation runs once
    per distinct spelling, never per row.
    """
    ship_package(next(iter(waves.values())).sparkSession)
    counted = (
        raw_column(waves, "Country", spec)
        .where(F.col("Country").isNotNull())
        .groupBy(F.col("Country").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("country_key", country_key("raw_value"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("country_key"))
    return (
        counted.withColumn("n", spellings)
        .where(F.col("n") > 1)
        .select("country_key", "raw_value", "rows")
    )


def codebook_coverage(spark: SparkSession, codebook: DataFrame, waves: dict[str, DataFrame]) -> DataFrame:
    """Codebook question names against stored column names, per wave."""
    in_book = codebook.select("wave", F.col("qname").alias("name")).distinct().withColumn("in_codebook", F.lit(True))
    in_table = (
        column_catalog(spark, waves)
        .select("wave", F.col("column_name").alias("name"))
        .withColumn("in_table", F.lit(True))
    )
    return in_book.join(in_table, ["wave", "name"], "full_outer").select(
        "wave", "name",
        F.coalesce("in_codebook", F.lit(False)).alias("in_codebook"),
        F.coalesce("in_table", F.lit(False)).alias("in_table"),
    )


def codebook_changes(codebook: DataFrame, waves=DEFAULT_SPEC.waves) -> DataFrame:
    """Questions added, removed or reworded between consecutive waves.

    Questions are matched by qname; each (wave, qname) carries the sorted set
    of its question texts, so a repeated qname cannot double rows.
    """
    pairs = list(zip(waves[:-1], waves[1:]))
    per_wave = codebook.groupBy("wave", "qname").agg(
        F.array_sort(F.collect_set("question")).alias("texts")
    )
    spark = codebook.sparkSession
    pair_df = spark.createDataFrame(pairs, "from_wave string, to_wave string")
    before = per_wave.join(pair_df, per_wave["wave"] == pair_df["from_wave"]).select(
        "from_wave", "to_wave", "qname", F.col("texts").alias("before")
    )
    after = per_wave.join(pair_df, per_wave["wave"] == pair_df["to_wave"]).select(
        "from_wave", "to_wave", "qname", F.col("texts").alias("after")
    )
    joined = before.join(after, ["from_wave", "to_wave", "qname"], "full_outer")
    change = (
        F.when(F.col("before").isNull(), F.lit("added"))
        .when(F.col("after").isNull(), F.lit("removed"))
        .when(F.col("before") != F.col("after"), F.lit("reworded"))
    )
    return joined.select("from_wave", "to_wave", "qname", change.alias("change")).where(
        F.col("change").isNotNull()
    )


def country_key_respondents(h: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct respondents per wave and normalised country key.

    Spelling variants (case, outer white space, Unicode composition) are
    counted together.  The key is computed once per distinct spelling (the
    country vocabulary) and joined back; adaptive execution broadcasts that
    small mapping when its measured size allows.  NULL Country is its own
    group.
    """
    ship_package(h.sparkSession)
    wv, rid = spec.wave_column, spec.id_column
    keys = h.select("Country").distinct().withColumn("country_key", country_key("Country"))
    from wavekit.operators.reports import null_safe_join

    keyed = null_safe_join(h.select(wv, rid, "Country"), keys, ["Country"], "left")
    return keyed.groupBy(wv, "country_key").agg(F.count_distinct(rid).alias("respondents"))


def codebook_selector_check(codebook: DataFrame, waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Codebook selectors against the lists actually stored, per wave and question.

    For every text column of a wave that the codebook describes: rows with
    an answer (not NULL, not the NA token), rows whose answer holds the list
    separator, and whether that agrees with the selector (only multiple
    choice questions, 'MAVR', may hold lists).  One aggregate pass per wave
    counts all columns at once.
    """
    token, sep = spec.na_tokens[0], spec.list_separator
    parts = []
    for w, df in waves.items():
        text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = []
        for i, name in enumerate(text):
            c = F.col(f"`{name}`")
            answered = c.isNotNull() & (c != F.lit(token))
            aggs += [
                F.count_if(answered).alias(f"a{i}"),
                F.count_if(answered & F.contains(c, F.lit(sep))).alias(f"m{i}"),
            ]
        structs = [
            F.struct(
                F.lit(name).alias("qname"),
                F.col(f"a{i}").alias("answered_rows"),
                F.col(f"m{i}").alias("list_rows"),
            )
            for i, name in enumerate(text)
        ]
        parts.append(df.agg(*aggs).select(F.lit(w).alias("wave"), F.inline(F.array(*structs))))
    stats = reduce(DataFrame.unionByName, parts)
    selectors = codebook.select("wave", "qname", "selector").distinct()
    return stats.join(selectors, ["wave", "qname"]).select(
        "wave", "qname", "selector", "answered_rows", "list_rows",
        ((F.col("selector") == F.lit("MAVR")) | (F.col("list_rows") == 0)).alias("consistent"),
    )
