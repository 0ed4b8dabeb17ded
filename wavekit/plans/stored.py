"""Jobs that start from published tables, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.operators import reports
from wavekit.plans import jobs
from wavekit.plans.publish import publish
from wavekit.session import checkpoint_dir
from wavekit.sources.csv import query

COHORT_SUMMARY = """
SELECT coalesce(u.SurveyYear, p.SurveyYear) AS SurveyYear, coalesce(u.Country, p.Country) AS Country, coalesce(u.Age, p.Age) AS Age,
       coalesce(u.LanguageHaveWorkedWith, p.LanguageHaveWorkedWith) AS LanguageHaveWorkedWith,
       coalesce(databases, 0L) AS databases, top.DatabaseHaveWorkedWith AS top_database,
       top.unique_database_users AS top_database_users, coalesce(first_choice_stacks, 0L) AS first_choice_stacks
FROM (
  SELECT SurveyYear, Country, Age, LanguageHaveWorkedWith, count(*) AS databases,
         min_by(struct(DatabaseHaveWorkedWith, unique_database_users), struct(-unique_database_users, DatabaseHaveWorkedWith)) AS top
  FROM {usage} GROUP BY ALL
) u FULL OUTER JOIN (
  SELECT SurveyYear, Country, Age, LanguageHaveWorkedWith, max(LANG_COUNT) AS first_choice_stacks
  FROM {first_choice} GROUP BY ALL
) p ON u.SurveyYear <=> p.SurveyYear AND u.Country <=> p.Country AND u.Age <=> p.Age
   AND u.LanguageHaveWorkedWith <=> p.LanguageHaveWorkedWith
"""


def summarize_reports(spark: SparkSession) -> DataFrame:
    """One line per cohort and language found in either published report table.

    The most used database and its users come from the usage report, the number
    of first-choice stacks from the other.  Neither table contains the other.
    """
    return query(spark, COHORT_SUMMARY.format(usage=jobs.USAGE_TABLE, first_choice=jobs.FIRST_CHOICE_TABLE))


def cohort_language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both reports, then combine the two stored tables."""
    jobs.usage_report(spark, tables_dir)
    jobs.first_choice_report(spark, tables_dir)
    return summarize_reports(spark)


def rebuild_reports(spark: SparkSession) -> DataFrame:
    """Drop both report tables and store them anew from the stored harmonized table.

    Both reports are complete, in the checkpoint folder, before the first table is
    dropped: a failure until then leaves the old tables as they were.  Returns the
    number of rows and the columns of each.
    """
    checkpoint_dir(spark)
    h = spark.table(jobs.HARMONIZED_TABLE)
    done = {
        jobs.USAGE_TABLE: reports.usage_counts(h).checkpoint(),
        jobs.FIRST_CHOICE_TABLE: reports.first_choice_stacks(h).checkpoint(),
    }
    stored = {name: publish(rows, name, drop_first=True) for name, rows in done.items()}
    lines = [
        table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.array(*map(F.lit, table.columns)).alias("column_names"))
        for name, table in stored.items()
    ]
    return lines[0].unionAll(lines[1])


def rebuild_report_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the harmonized table, then rebuild both report tables from it."""
    jobs.harmonize_waves(spark, tables_dir)
    return rebuild_reports(spark)
