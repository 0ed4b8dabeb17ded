"""Conforming drifting waves to the 12-column contract, and cleaning answers.

``harmonize`` is the heart of the pipeline: per wave it renames the old column
names, checks every contract column is there (by name, never by position),
tags the wave and guards the id; then it unions the waves and cleans all
answers in a single projection.  The plan is one ``Union`` of column-pruned
Parquet scans under one ``Project`` of built-in expressions, so it pipelines
inside whole-stage code generation and never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.functions.ids import checked_int32, int32_violation
from wavekit.functions.parsing import age_band_of, bin_ranges, nullify, parse_decimal, parse_experience
from wavekit.sources.waves import renamed
from wavekit.spec import DEFAULT_SPEC, SurveySpec


class ContractViolation(ValueError):
    """Input that breaks the contract; raised before anything is written."""


def missing_columns(df: DataFrame, names) -> list[str]:
    return [n for n in names if n not in df.columns]


def conform_wave(
    df: DataFrame, wave: str, spec: SurveySpec = DEFAULT_SPEC, extra=()
) -> DataFrame:
    """One raw wave renamed, tagged and projected to the contract, uncleaned.

    The id is cast to int behind a guard that fails the job on a NULL or
    out-of-range id, so no sink can commit such a row.  ``extra`` names raw
    columns kept after the contract ones.
    """
    df = renamed(df, wave, spec)
    need = [c for c in spec.contract_columns if c != spec.wave_column]
    missing = missing_columns(df, need)
    if missing:
        stored = spec.stored_name(wave, missing[0])
        raise ContractViolation(f"wave {wave}: contract column {stored} is missing")
    id_name = spec.stored_name(wave, spec.id_column)
    cols = []
    for fld in spec.contract:
        if fld.name == spec.wave_column:
            cols.append(F.lit(wave).alias(fld.name))
        elif fld.name == spec.id_column:
            cols.append(checked_int32(fld.name, f"wave {wave} column {id_name}").alias(fld.name))
        else:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
    return df.select(*cols, *[F.col(c) for c in extra])


def find_id_violation(waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC):
    """(wave, column) of the first NULL or non-32-bit id, or None.

    The predicate is pushed into each Parquet scan, where row groups whose
    id min/max lie inside the 32-bit range are skipped without being read,
    so the check costs almost no I/O on valid data.
    """
    parts = []
    for wave, df in waves.items():
        df = renamed(df, wave, spec)
        if spec.id_column not in df.columns:
            return wave, spec.stored_name(wave, spec.id_column)
        parts.append(
            df.where(int32_violation(spec.id_column)).select(F.lit(wave).alias("wave")).limit(1)
        )
    hit = reduce(DataFrame.unionByName, parts).limit(1).collect()
    if hit:
        wave = hit[0]["wave"]
        return wave, spec.stored_name(wave, spec.id_column)
    return None


def union_waves(dfs) -> DataFrame:
    """Bag union (repeats kept) of conformed waves, matched by name."""
    return reduce(DataFrame.unionByName, list(dfs))


def clean(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Bin experience and age and null out NA tokens.

    Each answer is parsed once, in its own projection: the band expression
    tests the parsed number in every branch, and keeping the parse behind an
    alias stops Catalyst from inlining the regex and cast into each branch.
    """
    parsed = {f"__num_{c}": parse_experience(c, spec.experience_phrases, spec.na_tokens) for c in spec.experience_columns}
    parsed[f"__num_{spec.age_column}"] = parse_decimal(spec.age_column)
    staged = df.select(*[F.col(c) for c in df.columns], *[e.alias(n) for n, e in parsed.items()])
    exprs = {}
    for c in spec.experience_columns:
        exprs[c] = bin_ranges(F.col(f"__num_{c}"), spec.experience_bins, spec.experience_default)
    exprs[spec.age_column] = age_band_of(
        F.col(f"__num_{spec.age_column}"), spec.age_column, spec.wave_column, spec
    )
    for c in spec.nullify_columns:
        exprs[c] = nullify(c, spec.na_tokens)
    return staged.select(*[exprs.get(c, F.col(c)).alias(c) for c in df.columns])


def harmonize(
    waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC, validate: bool = True, extra=()
) -> DataFrame:
    """The harmonized 12-column table: one row per input row, repeats kept.

    With ``validate`` the ids are checked eagerly (a cheap, pushed-down scan)
    and a violation raises :class:`ContractViolation` naming wave and column
    before any caller can write.  The inline guard still protects lazy use.
    """
    conformed = [conform_wave(df, wave, spec, extra) for wave, df in waves.items()]
    if validate:
        bad = find_id_violation(waves, spec)
        if bad:
            raise ContractViolation(
                f"wave {bad[0]}: column {bad[1]} holds a NULL or non-32-bit ResponseId"
            )
    return clean(union_waves(conformed), spec)


def harmonize_with_time(
    waves: dict[str, DataFrame], spec: SurveySpec = DEFAULT_SPEC, validate: bool = True
) -> DataFrame:
    """``harmonize`` plus the raw submission time, for latest-response logic."""
    return harmonize(waves, spec, validate, extra=(spec.time_column,))
