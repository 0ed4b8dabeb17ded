"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.session import checkpoint_dir


def connected(links: DataFrame) -> DataFrame:
    """Map every linked id to the smallest id of its component.

    ``links``: columns ``a`` and ``b``, undirected, repeats and self links
    allowed.  Returns (id, component), without a row for ids that are their
    component's smallest.  Neighbours are moved to ever smaller ids until each
    one hangs on its component's smallest, which takes about log(n) rounds.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")
    ).distinct().checkpoint()
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        both = edges.unionAll(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        lowest = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("low"))
        edges = both.join(lowest, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        edges = edges.where("id != to").distinct()
        lowest = edges.groupBy("id").agg(F.min("to").alias("low"))
        joined = edges.join(lowest, "id")
        edges = joined.select(F.explode(F.array(
            F.struct("id", F.col("low").alias("to")), F.struct(F.col("to").alias("id"), F.col("low").alias("to"))
        )).alias("e")).select("e.*").where("id != to").distinct().checkpoint()
    return edges.withColumnRenamed("to", "component")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("id", "to")), F.sum(F.crc32(F.concat_ws(",", "id", "to").cast("binary")))
    ).first())
