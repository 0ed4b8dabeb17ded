"""Joining documents whose word n-gram sets are similar (Jaccard).

Documents with equal sets are first reduced to one.  Sets then meet in groups
that agree on a few minimum hashes, and a signature tree joins each group
exactly.  A pair exactly at the lowest similarity, 0.75, meets with a chance
above 1 - 1e-9; more similar pairs are surer still.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.components import connected
from wavekit.llm.signature_tree import SignatureTree
from wavekit.llm.words import mix, shingle_sets, slices
from wavekit.session import checkpoint_dir, ship_package

#: Minimum hashes that must agree for two sets to meet.
HASHES_PER_KEY = 3
#: Keys of each pass.  Later passes leave out groups that earlier ones connected.
KEYS_BY_PASS = (8, 30)
#: Sets that one signature tree takes; larger groups are joined tile by tile.
TREE_SETS = 2048

_TURNS = np.random.default_rng(11).integers(0, 2**63, sum(KEYS_BY_PASS) * HASHES_PER_KEY, np.uint64) * np.uint64(2)
_TURNS += np.uint64(1)


def _describe(width: int):
    """(doc_id, text) -> (doc_id, n_shingles, set_id, keys)."""

    def run(batches):
        for part in slices(batches):
            sizes, ids, keys = [], [], []
            for tokens in shingle_sets(part.column("text"), width):
                sizes.append(len(tokens))
                if not len(tokens):
                    ids.append(None)
                    keys.append(None)
                    continue
                other = mix(tokens + np.uint64(len(tokens)))
                ids.append(np.array([tokens.sum(dtype=np.uint64), other.sum(dtype=np.uint64)]).tobytes())
                least = np.full(len(_TURNS), 2**64 - 1, np.uint64)
                for at in range(0, len(tokens), 4096):
                    least = np.minimum(least, (tokens[at : at + 4096, None] * _TURNS).min(axis=0))
                least = mix(least).reshape(-1, HASHES_PER_KEY)
                key = least[:, 0]
                for k in range(1, HASHES_PER_KEY):
                    key = mix(key * np.uint64(3) + least[:, k])
                keys.append(key.view(np.int64))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                pa.array(keys, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_id", "keys"])

    return run


def _token_sets(width: int):
    def run(batches):
        for part in slices(batches):
            tokens = [x.tobytes() for x in shingle_sets(part.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(tokens, pa.binary())], ["id", "tokens"]
            )

    return run


def _join_groups(percent: int):
    """Rows sorted by (meet, tile) -> links within each such group."""

    def run(batches):
        key, ids, known, sets = None, [], [], []

        def links():
            found = SignatureTree(sets).links(percent, np.array(known)) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[x] for x, _ in found], pa.int64()), pa.array([ids[y] for _, y in found], pa.int64())],
                ["a", "b"],
            )

        for batch in batches:
            for meet, tile, id_, label, tokens in zip(*(batch.column(c).to_pylist() for c in ("meet", "tile", "id", "component", "tokens"))):
                if (meet, tile) != key:
                    if len(sets) > 1:
                        yield links()
                    key, ids, known, sets = (meet, tile), [], [], []
                ids.append(id_)
                known.append(label)
                sets.append(np.frombuffer(tokens, np.uint64))
        yield links()

    return run


def _groups(sets: DataFrame, keys) -> DataFrame:
    """(id, component, meet, tile) of sets that share a key and aren't connected yet.

    Groups with equal members count once.  A group too large for one tree is
    dealt into blocks, and each pair of blocks makes a tile.
    """
    held = sets.select("id", "component", F.explode(keys).alias("meet"))
    shared = (
        held.groupBy("meet")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who"),
             F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high")
        .groupBy("n", "who").agg(F.min("meet").alias("meet"))
        .select("meet", F.ceil(F.col("n") / TREE_SETS * 2).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    whole = F.col("blocks") <= 2
    tiles = F.when(whole, F.array(F.lit(0))).otherwise(
        F.transform(others, lambda o: F.least(own, o) * F.col("blocks") + F.greatest(own, o))
    )
    return held.join(shared, "meet").select("id", "component", "meet", F.explode(tiles).alias("tile"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents by links between similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents link when ``100 * |A and B| >= percent * |A or B|`` over their
    distinct shingles of ``width`` words.  Returns, per row of ``docs``:
    doc_id, n_shingles, and component_id, the smallest doc_id that links lead
    to.  Texts without words, empty or null, have no shingles and link with
    nothing.  Repeated rows are repeated in the result.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = texts.mapInArrow(
        _describe(width), "doc_id long, n_shingles long, set_id binary, keys array<long>"
    ).checkpoint()
    first = described.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("id"))
    sets = described.join(first, "set_id").where("doc_id = id").select("id", "keys").dropDuplicates(["id"])

    links, done = None, 0
    for count in KEYS_BY_PASS:
        known = sets.withColumn("component", F.col("id")) if links is None else (
            sets.join(connected(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
        )
        members = _groups(known, F.slice("keys", done + 1, count)).checkpoint()
        tokens = texts.join(
            members.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"
        ).mapInArrow(_token_sets(width), "id long, tokens binary").dropDuplicates(["id"])
        found = (
            members.join(tokens, "id").repartition("meet", "tile").sortWithinPartitions("meet", "tile", "id")
            .mapInArrow(_join_groups(percent), "a long, b long").distinct().checkpoint()
        )
        links = found if links is None else links.unionAll(found)
        done += count

    return (
        described.join(first, "set_id", "left")
        .withColumn("id", F.coalesce("id", "doc_id"))
        .join(connected(links), "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 5-word shingles, similarity 0.75 or more."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
