"""Removing documents whose text has been seen before.

Distinct digests of the documents already taken in (the history) go into
minimal perfect hash tables, one per shard of the digests.  A slot holds the
full digest and where its winner is.  Digests of arriving documents are looked
up there; those that the table doesn't hold form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm import perfect_hash
from wavekit.llm.words import SPACE
from wavekit.session import checkpoint_dir, ship_package

#: Distinct digests that one shard holds on average.
SHARD_DIGESTS = 20_000
#: Stands for a missing id, behind all others.
NO_ID = 2**63 - 1

_FOUND = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _digests(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), perfect_hash.DIGEST)


def _build(table: pa.Table) -> pa.Table:
    digests = _digests(table.column("digest"))
    seeds, slot = perfect_hash.build(digests)
    at = np.argsort(slot)
    return pa.table({
        "shard": table.column("shard").slice(0, 1),
        "seeds": pa.array([seeds.tobytes()], pa.binary()),
        "slots": pa.array([digests[at].tobytes()], pa.binary()),
        "winners": pa.array([table.column("doc_id").to_numpy()[at].tobytes()], pa.binary()),
        "sizes": pa.array([table.column("n").to_numpy()[at].tobytes()], pa.binary()),
    })


def _look_up(index: pa.Table, arrived: pa.Table) -> pa.Table:
    """One shard: its hash table, if it has one, and its arrived digests."""
    read = lambda name, kind: np.frombuffer(index.column(name)[0].as_py() if index.num_rows else b"", kind)
    slots, winners, sizes = read("slots", perfect_hash.DIGEST), read("winners", np.int64), read("sizes", np.int64).copy()
    digests, ids, counts = np.zeros(0, perfect_hash.DIGEST), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if arrived.num_rows:
        digests = _digests(arrived.column("digest"))
        ids, counts = arrived.column("doc_id").to_numpy(), arrived.column("n").to_numpy()
    at = perfect_hash.look_up(digests, read("seeds", np.int64), slots)
    held = at >= 0
    sizes[at[held]] += counts[held]
    winners = winners.copy()
    winners[at[held]] = np.minimum(winners[at[held]], ids[held])
    raw = slots.tobytes() + digests[~held].tobytes()
    return pa.table([
        pa.array([raw[i : i + 32] for i in range(0, len(raw), 32)], pa.binary()),
        np.concatenate((winners, ids[~held])), np.concatenate((sizes, counts[~held])),
    ], schema=_FOUND)


def text_digest(text) -> F.Column:
    """SHA-256, in hex, of a text with each run of white space as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ").cast("binary"), 256)


def winners(history: DataFrame, arrived: DataFrame) -> DataFrame:
    """One row per distinct digest of both tables: digest, keep_id, group_size.

    Both take (doc_id long, digest binary).  ``keep_id`` is the smallest doc_id.
    """
    spark = history.sparkSession
    ship_package(spark)
    group = lambda df: df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    old, new = group(history).checkpoint(), group(arrived).checkpoint()
    shards = max(1, -(-max(old.count(), new.count()) // SHARD_DIGESTS))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard")
    index = old.select("*", shard).groupBy("shard").applyInArrow(
        _build, "shard long, seeds binary, slots binary, winners binary, sizes binary"
    )
    return index.groupBy("shard").cogroup(new.select("*", shard).groupBy("shard")).applyInArrow(
        _look_up, "digest binary, keep_id long, group_size long"
    )


def mark_repeats(docs: DataFrame, first_arrival: int | None = None) -> DataFrame:
    """Tell for each document which one of equal texts stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents below ``first_arrival`` are the history, the others arrive; by
    default the middle of the id range divides them.  The result is the same
    for any division: doc_id, keep_id (smallest doc_id with an equal text),
    group_size, kept, text_sha256.  Null equals empty.  Rows
    that repeat a doc_id and its text count as one document each, and share
    its verdict.  Documents without an id arrive, and come after all ids: they
    are kept, with a null keep_id, if no document with an id has their text.
    """
    checkpoint_dir(docs.sparkSession)
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(text_digest(F.col("text"))).alias("digest")).checkpoint()
    if first_arrival is None:
        low, high = ids.agg(F.min("doc_id"), F.max("doc_id")).first()
        first_arrival = ((low or 0) + (high or 0)) // 2
    ordered = F.coalesce("doc_id", F.lit(NO_ID))
    arrives = F.col("doc_id").isNull() | (F.col("doc_id") >= first_arrival)
    found = winners(ids.where(~arrives), ids.where(arrives).select(ordered.alias("doc_id"), "digest"))
    return ids.join(found, "digest").select(
        "doc_id", F.nullif("keep_id", F.lit(NO_ID)).alias("keep_id"), "group_size", (ordered == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return mark_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
