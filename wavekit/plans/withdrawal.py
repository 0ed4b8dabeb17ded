"""Removing respondents who withdrew their consent from all stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators import reports
from wavekit.operators.reports import null_safe_join
from wavekit.plans import jobs
from wavekit.plans.publish import publish, publish_partitions
from wavekit.plans.tables import BUCKET, PARTITIONED_TABLE
from wavekit.session import checkpoint_dir
from wavekit.spec import DEFAULT_SPEC, SurveySpec


def _empty_partition(spark: SparkSession, table: str, values: dict) -> None:
    """Leave a partition without rows and without its old files."""
    fixed = ", ".join(f"`{c}` = '{v}'" for c, v in values.items())
    rest = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in spark.table(table).schema if f.name not in values)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({fixed}) SELECT {rest} FROM range(0)")


def remove_rows(table: str, withdrawn: DataFrame, partition_columns: list[str], spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Rewrite those partitions of a stored table that hold rows of ``withdrawn`` (SurveyYear, ResponseId).

    The rows that stay are stored aside before the partitions are replaced.
    """
    spark = withdrawn.sparkSession
    keys = [spec.wave_column, spec.id_column]
    stored = spark.table(table)
    # at most all partitions of the table
    touched = [r.asDict() for r in stored.join(withdrawn, keys, "left_semi").select(*partition_columns).distinct().collect()]
    if not touched:
        return
    partition = lambda values: reduce(lambda a, b: a & b, [F.col(c) == v for c, v in values.items()])
    staying = stored.where(reduce(lambda a, b: a | b, map(partition, touched))).join(withdrawn, keys, "left_anti").checkpoint()
    left = {tuple(r) for r in staying.select(*partition_columns).distinct().collect()}
    publish_partitions(staying, table, partition_columns[0], extra_partitions=partition_columns[1:])
    for values in touched:
        if tuple(values[c] for c in partition_columns) not in left:
            _empty_partition(spark, table, values)


def withdraw(
    withdrawn: DataFrame, latest_table: str, harmonized_table: str = PARTITIONED_TABLE, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Make the stored tables read as if ``withdrawn`` (SurveyYear, ResponseId) had never taken part.

    Partitions without such respondents aren't written again.  The usage report
    loses what they had counted for; first choices are worked out anew for the
    cohorts that they belonged to.  Listed respondents who don't occur change
    nothing, nor does a second run.  Returns each table's rows per wave, before
    and after.
    """
    spark = withdrawn.sparkSession
    checkpoint_dir(spark)
    wv, cohort = spec.wave_column, list(spec.cohort)
    keys = [wv, spec.id_column]
    withdrawn = withdrawn.select(*keys).where(F.col(spec.id_column).isNotNull()).distinct().checkpoint()
    tables = {"harmonized": harmonized_table, "latest": latest_table, jobs.USAGE_TABLE: jobs.USAGE_TABLE, jobs.FIRST_CHOICE_TABLE: jobs.FIRST_CHOICE_TABLE}

    def counted(name: str) -> DataFrame:
        return reduce(DataFrame.unionAll, [
            spark.table(table).groupBy(wv).agg(F.count(F.lit(1)).alias(name)).select(F.lit(label).alias("table_name"), wv, name)
            for label, table in tables.items()]).checkpoint()

    before = counted("rows_before")
    left = spark.table(harmonized_table).join(withdrawn, keys, "left_semi").checkpoint()
    cohorts = left.select(*cohort).distinct().checkpoint()
    remove_rows(harmonized_table, withdrawn, [wv], spec)
    remove_rows(latest_table, withdrawn, [wv, BUCKET], spec)
    if not cohorts.isEmpty():
        publish(reports.usage_without(spark.table(jobs.USAGE_TABLE), left, spec).checkpoint(), jobs.USAGE_TABLE)
        concerned = null_safe_join(spark.table(harmonized_table), cohorts, cohort, "left_semi")
        stacks = reports.renew_cohorts(spark.table(jobs.FIRST_CHOICE_TABLE), reports.first_choice_stacks(concerned, spec), cohorts)
        publish(stacks.checkpoint(), jobs.FIRST_CHOICE_TABLE)
    return before.join(counted("rows_after"), ["table_name", wv], "left").select(
        "table_name", wv, "rows_before", F.coalesce("rows_after", F.lit(0).cast("long")).alias("rows_after"))
