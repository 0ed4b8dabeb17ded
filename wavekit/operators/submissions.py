"""Submission-level views of the raw waves: repeats, resubmissions, timing.

The stored tables promise that rows equal in (id, SubmittedAt) are copies,
so a distinct submission is identified by (wave, id, SubmittedAt) alone.
Distinct-row logic therefore shuffles three narrow columns instead of whole
rows with their free-text comments.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavekit.operators.conform import clean, conform_wave, find_id_violation, ContractViolation
from wavekit.sources.waves import renamed
from wavekit.spec import DEFAULT_SPEC, SurveySpec

MICROS_PER_DAY = 86_400_000_000


def submissions(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC, extra=()) -> DataFrame:
    """(SurveyYear, ResponseId bigint, SubmittedAt, *extra) of every raw row."""
    parts = []
    for w, df in waves.items():
        df = renamed(df, w, spec)
        parts.append(
            df.select(
                F.lit(w).alias(spec.wave_column),
                F.col(spec.id_column).cast("bigint").alias(spec.id_column),
                F.col(spec.time_column),
                *[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in extra],
            )
        )
    return reduce(DataFrame.unionByName, parts)


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def duplicate_responses(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Ids occurring in two or more rows of a wave, with their distinct versions."""
    wv, rid, t = spec.wave_column, spec.id_column, spec.time_column
    return (
        submissions(waves, spec)
        .groupBy(wv, rid)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(t).alias("versions"),
            F.min(t).alias("first_submitted"),
            F.max(t).alias("last_submitted"),
        )
        .where(F.col("rows") >= 2)
    )


def wave_quality_summary(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, respondents, exact repeats and resubmitting respondents per wave.

    Per (wave, id) one aggregate counts rows and distinct submission times;
    a second, tiny aggregate rolls those up per wave.
    """
    wv, rid, t = spec.wave_column, spec.id_column, spec.time_column
    per_id = submissions(waves, spec).groupBy(wv, rid).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(t).alias("versions")
    )
    return per_id.groupBy(wv).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("respondents"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.count_if(F.col("versions") >= 2).alias("resubmitted"),
    )


def latest_rows(df: DataFrame, keys, time_column: str) -> DataFrame:
    """The row with the greatest time per key (ties are copies by promise).

    ``max_by`` over a struct aggregates partially before the shuffle, so
    repeated and superseded rows are dropped map-side.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(time_column)).alias("__latest"))
        .select(*keys, "__latest.*")
        .select(*df.columns)
    )


def latest_responses(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC, validate: bool = True) -> DataFrame:
    """Each respondent's latest submission per wave, harmonized, with its time."""
    if validate:
        bad = find_id_violation(waves, spec)
        if bad:
            raise ContractViolation(f"wave {bad[0]}: column {bad[1]} holds a NULL or non-32-bit ResponseId")
    conformed = reduce(
        DataFrame.unionByName,
        [conform_wave(df, w, spec, extra=(spec.time_column,)) for w, df in waves.items()],
    )
    latest = latest_rows(conformed, [spec.wave_column, spec.id_column], spec.time_column)
    return clean(latest, spec)


def latest_raw(waves: dict[str, DataFrame], columns, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Latest raw row per (wave, id), keeping the named raw answers (renamed)."""
    rows = submissions(waves, spec, extra=tuple(columns))
    return latest_rows(rows, [spec.wave_column, spec.id_column], spec.time_column)


def default_close(wave: str) -> dt.datetime:
    """Field period close: 10 June 00:00:00 UTC of the wave's year."""
    return dt.datetime(int(wave), 6, 10, tzinfo=dt.timezone.utc)


def late_submissions(
    waves: dict[str, DataFrame], close_times: dict | None = None, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Rows, late rows, late respondents and maximum whole days late, per wave."""
    wv, rid, t = spec.wave_column, spec.id_column, spec.time_column
    close_times = close_times or {}
    parts = []
    for w, df in waves.items():
        close = close_times.get(w) or default_close(w)
        close_us = int((close - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
        df = renamed(df, w, spec)
        parts.append(
            df.select(
                F.lit(w).alias(wv),
                F.col(rid).cast("bigint").alias(rid),
                (F.unix_micros(t) - F.lit(close_us)).alias("after_us"),
            )
        )
    rows = reduce(DataFrame.unionByName, parts)
    late = F.col("after_us") >= 0
    return rows.groupBy(wv).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_distinct(F.when(late, F.col(rid))).alias("late_respondents"),
        F.floor(F.max(F.when(late, F.col("after_us"))) / F.lit(MICROS_PER_DAY)).cast("int").alias("max_days_late"),
    )


def daily_submissions(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows and distinct respondents per wave and UTC day, with running rows.

    The running total is a window over the already-aggregated days of a wave
    (about a hundred rows), never over raw rows.
    """
    wv, rid, t = spec.wave_column, spec.id_column, spec.time_column
    daily = (
        submissions(waves, spec)
        .groupBy(wv, utc_day(F.col(t)).alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(rid).alias("respondents"))
    )
    running = Window.partitionBy(wv).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_rows", F.sum("rows").over(running))
