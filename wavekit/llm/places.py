"""Numbering the rows of groups of any size, side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_key(column: str) -> Column:
    """A value as text that is never null; null comes before all values, and apart from the empty text."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def number(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add each row's ``place`` in its group, from 0 in the given order, and the group's ``size``.

    Rows are sorted across all tasks, so a large group is spread over many.
    Nulls come first; ``group`` must not hold any.
    """
    keys = [group, *order]
    part = F.shiftright("at", 33).alias("part")  # the task that made the number
    laid = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    whole = Window.partitionBy(group)
    runs = laid.groupBy(group, part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        group, "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = laid.select("*", part).join(runs, [group, "part"])
    return placed.select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size")
