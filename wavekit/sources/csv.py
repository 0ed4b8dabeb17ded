"""Reading landed CSV files with Spark's own CSV reader.

Use one read per header layout (for example one per wave): a single read
over files with different headers would apply the first header to all of
them by position.  ``multiLine`` keeps quoted line breaks inside a record,
at the cost of reading each file in one task; turn it off for large files
known to hold one record per line so Spark can split them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_wave_csv(
    spark: SparkSession, path, infer: bool = False, multiline: bool = True
) -> DataFrame:
    """Landed response CSV(s) with a header row; all columns text unless ``infer``.

    Fields follow RFC 4180: quotes are escaped by doubling them, and an
    empty field (quoted or not) is NULL.
    """
    return spark.read.csv(
        path,
        header=True,
        inferSchema=infer,
        multiLine=multiline,
        escape='"',
        quote='"',
        nullValue="",
        emptyValue=None,
        enforceSchema=False,
    )


def query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
