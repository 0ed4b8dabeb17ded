"""Intermediate tables of a job, which take disk only while they are needed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wavekit.session import checkpoint_dir

#: Spark's setting for removing a statement's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """Tables in a new folder below the session's checkpoint folder.

    Like a checkpoint, a kept table cuts lineage and outlives lost executors.  It
    is compressed, leaves no shuffle files behind, and can be dropped.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, checkpoint_dir(spark, f"steps-{uuid.uuid4().hex}")

    def keep(self, name: str, rows: DataFrame, *by: str) -> DataFrame:
        """Write ``rows`` as the table ``name``, in folders by the last columns ``by``, and return it as read from there."""
        path, before = f"{self.folder}/{name}", self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            # a plan takes its settings when it is made, so it is made anew here
            rows.select("*").write.partitionBy(*by).parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables of this job that nothing will read again."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
