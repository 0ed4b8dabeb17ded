"""Reading the stored survey tables: one table per wave plus the codebook.

Each wave is read separately and matched by column name, because column sets
and order drift between waves.  Nothing here triggers a Spark job; scans are
lazy, so Catalyst prunes columns and pushes filters into each Parquet scan.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from wavekit.spec import DEFAULT_SPEC, SurveySpec


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_wave(spark: SparkSession, tables_dir: str, wave: str) -> DataFrame:
    """The raw rows of one wave, exactly as stored."""
    return spark.read.parquet(table_path(tables_dir, f"wave_{wave}"))


def read_waves(
    spark: SparkSession, tables_dir: str, spec: SurveySpec = DEFAULT_SPEC, waves=None
) -> dict[str, DataFrame]:
    """wave -> raw DataFrame, for the requested waves (default: all)."""
    return {w: read_wave(spark, tables_dir, w) for w in (waves or spec.waves)}


def read_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "codebook"))


def read_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "archives"))


def renamed(df: DataFrame, wave: str, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Apply the wave's renames to later-wave names; absent names are ignored."""
    mapping = {old: new for old, new in spec.renames_for(wave).items() if old in df.columns}
    return df.withColumnsRenamed(mapping) if mapping else df
