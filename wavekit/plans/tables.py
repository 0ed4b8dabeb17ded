"""Maintained tables: the wave-partitioned harmonized table and a keyed upsert.

Both use Parquet tables with dynamic partition overwrite, so a write
replaces exactly the partitions it produces and leaves the others'
files untouched.

The upsert target is partitioned by (SurveyYear, id bucket).  A batch only
rewrites the buckets its keys hash to: those partitions are read (pruned by
partition filters), combined with the batch, reduced to the latest
submission per key, stored in a folder beside them and written back from
there.  A swap of partitions that was interrupted is repeated from that folder
by the next batch, so no row is lost.  The bucket count is fixed per table and
stored beside its data.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators.conform import harmonize, harmonize_with_time
from wavekit.operators.submissions import latest_rows
from wavekit.plans.publish import (
    delete_path,
    ensure_partitioned_table,
    path_bytes,
    publish_partitions,
    read_marker,
    read_markers,
    table_location,
    write_marker,
)
from wavekit.sources.waves import read_waves, table_path
from wavekit.spec import DEFAULT_SPEC, SurveySpec

PARTITIONED_TABLE = "harmonized_by_wave"
UPSERT_TABLE = "latest_responses_table"
BUCKET = "__bucket"
BUCKETS_MARKER = "_id_buckets_"
MERGED, PENDING, APPLIED = "_merged/", "_pending_", "_applied_"
DEFAULT_BUCKETS = 64


def publish_partitioned_harmonized(
    spark: SparkSession, tables_dir: str, waves=None, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Write the harmonized rows of ``waves`` (default all), replacing only their partitions.

    Returns one row per SurveyYear in the table with its row count.
    """
    h = harmonize(read_waves(spark, tables_dir, spec, waves), spec)
    table = publish_partitions(h, PARTITIONED_TABLE, spec.wave_column, expected=tuple(waves or spec.waves))
    return table.groupBy(spec.wave_column).agg(F.count(F.lit(1)).alias("rows"))


def _bucket(spec: SurveySpec, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(spec.id_column)), F.lit(buckets)).cast("int")


def table_buckets(spark: SparkSession, table: str, requested: int | None = None) -> int:
    """The id-bucket count of the upsert table ``table``.

    The count is fixed when the table is first written and stored beside its
    data, so every later batch (in any session) hashes ids the same way.
    Asking for a different count for an existing table is an error.
    """
    location = table_location(spark, table)
    stored = read_marker(spark, location, BUCKETS_MARKER)
    if stored is not None:
        if requested is not None and requested != int(stored):
            raise ValueError(f"table {table} is bucketed by {stored}, not {requested}")
        return int(stored)
    buckets = requested or DEFAULT_BUCKETS
    write_marker(spark, location, BUCKETS_MARKER, buckets)
    return buckets


def buckets_for_bytes(total_bytes: int, target_bytes: int = 512 * 1024 * 1024) -> int:
    """An id-bucket count that keeps a wave's bucket near ``target_bytes`` of input."""
    return max(1, -(-total_bytes // target_bytes))


def finish_interrupted_swap(spark: SparkSession, table: str, spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Write partitions again whose replacement by an earlier batch didn't end.

    A batch's merged rows are complete once its pending marker exists.  Until
    this has run, a partition of the interrupted batch may be missing.
    """
    location = table_location(spark, table)
    for batch in read_markers(spark, location, PENDING) - read_markers(spark, location, APPLIED):
        publish_partitions(
            spark.read.parquet(f"{location}/{MERGED}{batch}"), table, spec.wave_column, extra_partitions=(BUCKET,)
        )
        write_marker(spark, location, APPLIED, batch)


def upsert_latest(
    batch: DataFrame,
    table: str = UPSERT_TABLE,
    buckets: int | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Merge harmonized rows (with SubmittedAt) into the keyed latest table.

    An absent (SurveyYear, ResponseId) is inserted; an existing one is
    replaced only by a later SubmittedAt; an equal or earlier one changes
    nothing, so replaying a batch leaves the table as it was.

    Only the (SurveyYear, bucket) partitions the batch's keys hash to are
    read and rewritten.  Their list is bounded by waves times buckets, so it
    is collected and turned into a partition filter that prunes the scan.
    The merged rows are rebalanced by partition before writing, so each
    partition gets about one file, and a partition grown past the advisory
    size is split rather than written by one task.
    """
    spark = batch.sparkSession
    keys = [spec.wave_column, spec.id_column]
    columns = batch.columns
    buckets = table_buckets(spark, table, buckets)
    incoming = batch.select(*columns).withColumn(BUCKET, _bucket(spec, buckets))
    ensure_partitioned_table(spark, table, incoming.schema, [spec.wave_column, BUCKET])
    finish_interrupted_swap(spark, table, spec)
    touched = defaultdict(list)
    for row in incoming.select(spec.wave_column, BUCKET).distinct().collect():
        touched[row[0]].append(row[1])
    if not touched:
        return spark.table(table).select(*columns)
    in_touched = reduce(
        lambda a, b: a | b,
        [(F.col(spec.wave_column) == w) & F.col(BUCKET).isin(bs) for w, bs in touched.items()],
    )
    existing = spark.table(table).where(in_touched).select(*columns, BUCKET)
    combined = existing.unionByName(incoming)
    merged = latest_rows(combined, [*keys, BUCKET], spec.time_column).hint("rebalance", spec.wave_column, BUCKET)
    location, this = table_location(spark, table), uuid.uuid4().hex
    stored = f"{location}/{MERGED}{this}"
    merged.write.parquet(stored)
    pending = write_marker(spark, location, PENDING, this)
    publish_partitions(spark.read.parquet(stored), table, spec.wave_column, extra_partitions=(BUCKET,))
    delete_path(spark, pending)
    delete_path(spark, stored)
    return spark.table(table).select(*columns)


def source_table_name(base: str, tables_dir: str) -> str:
    """A table name tied to its source folder, so two sources never mix."""
    return f"{base}_{hashlib.sha1(tables_dir.rstrip('/').encode('utf-8')).hexdigest()[:10]}"


def merge_wave_updates(
    spark: SparkSession, tables_dir: str, table: str | None = None, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Upsert each wave export as one batch, in wave order; return the table.

    A new table gets a bucket count sized from the exports' bytes.  Rerunning
    replays every batch, which leaves the table unchanged.
    """
    table = table or source_table_name(UPSERT_TABLE, tables_dir)
    waves = read_waves(spark, tables_dir, spec)
    if read_marker(spark, table_location(spark, table), BUCKETS_MARKER) is None:
        total = sum(path_bytes(spark, table_path(tables_dir, f"wave_{w}")) for w in waves)
        table_buckets(spark, table, buckets_for_bytes(total))
    result = None
    for wave, df in waves.items():
        result = upsert_latest(harmonize_with_time({wave: df}, spec), table, spec=spec)
    return result
