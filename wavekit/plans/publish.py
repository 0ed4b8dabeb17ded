"""Publishing DataFrames as catalog tables.

Tables are written as Parquet at an explicit location under the warehouse, so
a rerun in the same or in a new session (with a fresh in-memory catalog)
replaces the rows and schema instead of appending or failing on a leftover
folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wavekit.session import warehouse_dir


def table_location(spark: SparkSession, table: str) -> str:
    return posixpath.join(warehouse_dir(spark).rstrip("/"), table.lower())


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the session uses."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def path_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (file system metadata only)."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def read_markers(spark: SparkSession, folder: str, prefix: str) -> set[str]:
    """The values of all ``<prefix><value>`` marker files in ``folder``.

    Markers start with ``_``, so table scans and partition discovery skip them.
    """
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return set()
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return {n[len(prefix):] for n in names if n.startswith(prefix)}


def read_marker(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """The value of the one marker file with ``prefix`` in ``folder``, if any."""
    return next(iter(read_markers(spark, folder, prefix)), None)


def write_marker(spark: SparkSession, folder: str, prefix: str, value) -> str:
    """Leave a ``<prefix><value>`` marker file in ``folder``; returns its path."""
    path = posixpath.join(folder, f"{prefix}{value}")
    p, fs = _fs(spark, path)
    fs.create(p, True).close()
    return path


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder; only for what the calling job itself has written."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def publish(
    df: DataFrame,
    table: str,
    path: str | None = None,
    drop_first: bool = False,
    partition_by=None,
) -> DataFrame:
    """Replace ``table`` with ``df``; returns the published table.

    ``drop_first`` drops the catalog entry before writing.  Row order is not a
    property of a table: callers that promise an order sort the result.
    """
    spark = df.sparkSession
    path = path or table_location(spark, table)
    if drop_first:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)


def ensure_partitioned_table(
    spark: SparkSession, table: str, schema, partition_columns=(), path: str | None = None
) -> str:
    """Register a Parquet table at its location if the catalog lacks it.

    Data already on storage (from an earlier session) is picked up, and
    partitions are recovered, so a new session continues the same table.
    """
    path = path or table_location(spark, table)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        parts = ", ".join(f"`{c}`" for c in partition_columns)
        partitioned = f" PARTITIONED BY ({parts})" if partition_columns else ""
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet{partitioned} LOCATION '{path}'")
        if partition_columns and path_exists(spark, path):
            spark.sql(f"MSCK REPAIR TABLE {table}")
    return path


def publish_partitions(
    df: DataFrame, table: str, partition_column: str, path: str | None = None, extra_partitions=(), expected=()
) -> DataFrame:
    """Replace only the partitions of ``table`` present in ``df`` or named in ``expected``.

    An expected partition without rows in ``df`` is emptied.

    Uses dynamic partition overwrite: partitions of other values keep their
    files untouched, and writing the same rows twice leaves the same contents.
    The table is created (or recovered from its location) on first use.
    """
    spark = df.sparkSession
    ensure_partitioned_table(spark, table, df.schema, [partition_column, *extra_partitions], path)
    ordered = df.select(*spark.table(table).columns)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    written = Observation()
    try:
        # the write itself tells which partitions got rows
        observed = ordered.observe(written, F.collect_set(partition_column).alias("values")) if expected else ordered
        observed.write.mode("overwrite").insertInto(table)
        if expected:
            found = {r[0] for r in spark.table(table).select(partition_column).distinct().collect()}
            now = set(written.get["values"])
            rest = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in ordered.schema if f.name != partition_column
            )
            for value in sorted((set(expected) & found) - now):
                spark.sql(
                    f"INSERT OVERWRITE TABLE {table} PARTITION (`{partition_column}` = '{value}') "
                    f"SELECT {rest} FROM range(0)"
                )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.table(table)

