"""Exact top-k search by inner product over an impact-ordered index.

Each block of vectors is kept as postings (vector, dimension, value), ordered
by falling quantised size of the value.  A search adds up one segment of equal
impact after the other, for a block of queries at once.  It stops when few
vectors can still reach a query's best k, by a bound on what is left of them,
and scores those exactly.  Some blocks are searched in a row, and what earlier
ones hold ends the search of later ones sooner.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.session import checkpoint_dir, ship_package

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
#: Most blocks of vectors, and of queries, that meet in one group.
GROUP_BLOCKS = 16
GROUP_QUERIES = 64
#: Up to so many blocks of vectors are searched apart, side by side.
SPREAD = 32
#: Most tasks that a search is dealt to.
MOST_TASKS = 2000
#: Scoring ends when this share of the vectors could still be among the best.
RESCORE_SHARE = 0.02

_INDEX = "block long, ids binary, width int, slots binary, dims binary, values binary, segments binary, left binary"
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of one width; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _build(table: pa.Table) -> pa.Table:
    x = _matrix(table.column("v"))
    slots, dims = np.nonzero(x)
    values = x[slots, dims]
    impact = np.frexp(np.abs(values).astype(float))[1]
    order = np.lexsort((slots, dims, -impact))
    slots, dims, values, impact = slots[order], dims[order], values[order], impact[order]
    segments = np.append(np.flatnonzero(np.diff(impact, prepend=-1)), len(impact))
    # the length of each vector's values after each segment
    left = np.zeros((len(segments), len(x)))
    for k in range(len(segments) - 2, -1, -1):
        at = slice(segments[k], segments[k + 1])
        left[k] = left[k + 1] + np.bincount(slots[at], values[at].astype(float) ** 2, len(x))
    raw = lambda a, kind: pa.array([np.ascontiguousarray(a, kind).tobytes()], pa.binary())
    return pa.table({
        "block": table.column("block").slice(0, 1), "ids": raw(table.column("vec_id").to_numpy(), np.int64),
        "width": pa.array([x.shape[1]], pa.int32()), "slots": raw(slots, np.int32), "dims": raw(dims, np.int32),
        "values": raw(values, np.int64), "segments": raw(segments, np.int64), "left": raw(np.sqrt(left), np.float64),
    })


def _queries(table: pa.Table) -> pa.Table:
    q = _matrix(table.column("v"))
    raw = lambda a: pa.array([np.ascontiguousarray(a, np.int64).tobytes()], pa.binary())
    return pa.table({
        "part": table.column("part").slice(0, 1), "q_ids": raw(table.column("vec_id").to_numpy()),
        "q_width": pa.array([q.shape[1]], pa.int32()), "q": raw(q),
    })


def search_block(ids, width, slots, dims, values, segments, left, q_ids, q, k: int, least=-np.inf):
    """The best ``k`` of one index block for each query: (query ids, vector ids, scores).

    Vectors that score below ``least``, a number or one for each query, may be left out.
    """
    if q.shape[1] < width:
        q = np.pad(q, ((0, 0), (0, width - q.shape[1])))
    q = q[:, :width]
    weights, lengths = q.T.astype(float), np.sqrt((q.astype(float) ** 2).sum(axis=1))
    scores = np.zeros((len(ids), len(q)))
    own = ids[:, None] == q_ids
    scores[own] = -np.inf
    possible, ranked = ~own, len(ids) > k and not np.all(np.isfinite(least))
    for n, (a, b) in enumerate(zip(segments[:-1].tolist(), segments[1:].tolist())):
        plane = np.zeros((len(ids), width))
        plane[slots[a:b], dims[a:b]] = values[a:b]
        scores += plane @ weights
        # what a vector still gets is at most its length times the query's; 1 covers rounding
        bound = left[n + 1][:, None] * lengths + 1
        sure = np.maximum(least, np.partition(scores - bound, len(ids) - k, axis=0)[len(ids) - k]) if ranked else least
        possible = (scores + bound >= sure) & ~own
        if np.count_nonzero(possible) <= max(k, RESCORE_SHARE * len(ids)) * len(q):
            break
    exact = np.zeros((len(ids), width), np.int64)
    exact[slots, dims] = values
    out = []
    for j in range(len(q)):
        at = np.flatnonzero(possible[:, j])
        score = exact[at] @ q[j]
        best = np.lexsort((ids[at], -score))[:k]
        out.append((np.full(len(best), q_ids[j]), ids[at][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _best(found, q_ids, k: int):
    """Each query's best ``k`` of what was found, and the score that others must reach."""
    asked, ids, score = found
    order = np.lexsort((ids, -score, asked))
    order = order[np.arange(len(order)) - np.searchsorted(asked[order], asked[order]) < k]
    asked, ids, score = asked[order], ids[order], score[order]
    start, end = (np.searchsorted(asked, q_ids, side) for side in ("left", "right"))
    least = np.full(len(q_ids), -np.inf)
    full = end - start == k
    least[full] = score[end[full] - 1]
    return (asked, ids, score), least


def _search(k: int):
    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        read = lambda table, name, row, kind=np.int64: np.frombuffer(table.column(name)[row].as_buffer(), kind)
        out = [(np.zeros(0, np.int64),) * 3]
        for i in range(len(queries) if len(index) else 0):
            q_ids = read(queries, "q_ids", i)
            q = read(queries, "q", i).reshape(len(q_ids), queries.column("q_width")[i].as_py())
            best, least = out[0], -np.inf
            for j in range(len(index)):
                ids = read(index, "ids", j)
                found = search_block(
                    ids, index.column("width")[j].as_py(), read(index, "slots", j, np.int32), read(index, "dims", j, np.int32),
                    read(index, "values", j), read(index, "segments", j), read(index, "left", j, np.float64).reshape(-1, len(ids)),
                    q_ids, q, k, least,
                )
                best, least = _best([np.concatenate(x) for x in zip(best, found)], q_ids, k)
            out.append(best)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(x) for x in zip(*out)))))

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest inner products, over all vectors but its own.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Rows
    for which ``is_query`` holds are the queries.  Components become
    ``floor(scale * x)``.  Returns query_id, rank (from 1), vec_id, score; ties
    go to the smaller vec_id, and a query with fewer candidates has fewer rows.
    Vectors that are null or hold a null, NaN or infinite component take no
    part; shorter vectors count as ending in zeros.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), scaled.alias("v"), is_query.alias("asks"))
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, asked = (max(1, -(-n // most)) for n, most in zip(counts, (BLOCK_VECTORS, BLOCK_QUERIES)))
    tiles, asks = max(min(blocks, SPREAD), -(-blocks // GROUP_BLOCKS)), -(-asked // GROUP_QUERIES)
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n).cast("long"))
    index = rows.select("vec_id", "v", deal(blocks).alias("block")).groupBy("block").applyInArrow(_build, _INDEX)
    queries = rows.where("asks").dropDuplicates(["vec_id"]).select("vec_id", "v", deal(asked).alias("part"))
    queries = queries.groupBy("part").applyInArrow(_queries, "part long, q_ids binary, q_width int, q binary")
    # every group of queries meets every group of index blocks; groups have a fixed size, so few copies of either travel
    to_all = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    pairs = min(tiles * asks, MOST_TASKS)
    index = index.select("*", (F.col("block") % tiles).alias("tile"), to_all(asks).alias("ask")).repartition(pairs, "tile", "ask")
    queries = queries.select("*", (F.col("part") % asks).alias("ask"), to_all(tiles).alias("tile")).repartition(pairs, "tile", "ask")
    found = index.groupBy("tile", "ask").cogroup(queries.groupBy("tile", "ask")).applyInArrow(_search(k), _FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every embedding whose id is divisible by 50."""
    return top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
