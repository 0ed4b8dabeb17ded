"""Nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions by random normal weights.  The squared
distance of two projections, divided by that of the vectors, then follows a
chi-square distribution, whatever the vectors.  A search measures vectors
exactly in the order in which a kd-tree finds their projections.  It stops when
a vector as near as the k-th best so far would have shown up by now with the
wanted probability.

Largest inner products become nearest neighbours by one more component that gives
all vectors the same length; a query has 0 there.

The upper part of the kd-tree divides the space into regions, which are cut into
blocks.  A query first searches one block of its own region.  What it finds there
tells which other regions it needs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.session import checkpoint_dir, ship_package

#: Dimensions of the projections.
PROJECTED = 8
#: The wanted chance to find a neighbour.
FOUND = 0.97
#: Vectors of a block and of a leaf; queries that are searched together.
BLOCK_VECTORS, LEAF_VECTORS, BLOCK_QUERIES = 16_384, 256, 512
#: The regions are cut by this many vectors at most, whatever there are; there are at most 2 to this depth.
SAMPLE, DEPTH = 20_000, 10

_BOUNDS = [f"{side}{d}" for side in ("low", "high") for d in range(PROJECTED)]
_INDEX = "region int, part long, ids binary, vectors binary, places binary, starts binary, " + ", ".join(f"{b} double" for b in _BOUNDS)
_QUERIES = "region int, ids binary, vectors binary, reaches binary"


def chi_square_limit(probability: float, dimensions: int = PROJECTED) -> float:
    """The value that a chi-square variable of an even number of dimensions stays below with a probability."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        half = (low + high) / 4
        chance = 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(dimensions // 2))
        low, high = (2 * half, high) if chance < probability else (low, 2 * half)
    return high


class Space:
    """Vectors of one width as points of one length, and their projections."""

    def __init__(self, width: int, longest: float) -> None:
        self.width, self.longest = width, longest
        self._weights = np.random.default_rng(11).standard_normal((width + 1, PROJECTED))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        spare = np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))
        return vectors @ self._weights[:-1] + spare[:, None] * self._weights[-1]

    def project_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self._weights[:-1]

    def read(self, column) -> np.ndarray:
        """A list column as rows of one width; shorter vectors end in zeros."""
        column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        sizes = np.diff(column.offsets.to_numpy())
        out = np.zeros((len(sizes), self.width))
        out[np.arange(self.width) < sizes[:, None]] = column.flatten().to_numpy()
        return out


def cut_regions(points: np.ndarray, depth: int) -> list[tuple[int, float]]:
    """The upper kd-tree, level by level: at each node the widest dimension and its median."""
    planes, parts = [], [points]
    for _ in range(depth):
        for part in parts:
            widest = int(np.argmax(np.ptp(part, axis=0))) if len(part) else 0
            planes.append((widest, float(np.median(part[:, widest])) if len(part) else 0.0))
        cuts = planes[-len(parts) :]
        parts = [half for part, (d, at) in zip(parts, cuts) for half in (part[part[:, d] <= at], part[part[:, d] > at])]
    return planes


def region_of(points: np.ndarray, planes: list[tuple[int, float]]) -> np.ndarray:
    node, rows = np.zeros(len(points), np.int64), np.arange(len(points))
    if planes:
        widest, at = np.array([d for d, _ in planes]), np.array([x for _, x in planes])
        for _ in range((len(planes) + 1).bit_length() - 1):
            node = 2 * node + 1 + (points[rows, widest[node]] > at[node])
    return (node - len(planes)).astype(np.int32)


def kd_leaves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Halve the points at the median of their widest dimension until leaves are small: (order, where leaves start)."""
    order, starts, parts = np.arange(len(points)), [], [(0, len(points))]
    while parts:
        a, b = parts.pop()
        if b - a <= LEAF_VECTORS:
            starts.append(a)
            continue
        own, middle = points[order[a:b]], (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], middle)]
        parts += [(a + middle, b), (a, a + middle)]
    return order, np.array(starts)


def _raw(values: np.ndarray) -> pa.Array:
    return pa.array([np.ascontiguousarray(values).tobytes()], pa.large_binary()).cast(pa.binary())


def _build(space: Space, k: int):
    """A block's vectors -> its kd-tree.  Of equal vectors more than ``k`` others never count, so the first stay."""

    def run(table: pa.Table) -> pa.Table:
        ids, x = table.column("vec_id").to_numpy(), space.read(table.column("v"))
        by_id = np.argsort(ids, kind="stable")
        ids, x = ids[by_id], x[by_id]
        same = np.unique(x, axis=0, return_inverse=True)[1].ravel()
        grouped = np.argsort(same, kind="stable")
        first = np.searchsorted(same[grouped], same[grouped])
        stay = np.sort(grouped[np.arange(len(same)) - first <= k])
        ids, x = ids[stay], x[stay]
        places = space.project(x)
        order, starts = kd_leaves(places)
        bounds = np.concatenate((places.min(axis=0), places.max(axis=0)))
        return pa.table({
            "region": table.column("region").slice(0, 1), "part": table.column("part").slice(0, 1), "ids": _raw(ids[order]),
            "vectors": _raw(x[order]), "places": _raw(places[order]), "starts": _raw(starts), **{b: [v] for b, v in zip(_BOUNDS, bounds)}})

    return run


def _pack(space: Space):
    def run(table: pa.Table) -> pa.Table:
        return pa.table({
            "region": table.column("region").slice(0, 1), "ids": _raw(table.column("vec_id").to_numpy()),
            "vectors": _raw(space.read(table.column("v"))), "reaches": _raw(table.column("reach").to_numpy())})

    return run


class Block:
    """A block of the index, as its row says."""

    def __init__(self, row: dict, space: Space, limit: float) -> None:
        self.space, self.limit = space, limit
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), -1)
        self.places = np.frombuffer(row["places"]).reshape(-1, PROJECTED)
        starts = np.frombuffer(row["starts"], np.int64)
        self.low, self.high = np.minimum.reduceat(self.places, starts), np.maximum.reduceat(self.places, starts)
        self.leaves = list(zip(starts.tolist(), [*starts[1:].tolist(), len(self.ids)]))

    def search(self, own: np.ndarray, queries: np.ndarray, reaches: np.ndarray, k: int):
        """For each query its best ``k`` here (ids and scores), and the squared distance within which all of these lie.

        Leaves are opened by their distance from the projected queries, each for
        those queries that still need it.
        """
        at = self.space.project_queries(queries)
        away = sum(np.maximum(0, np.maximum(low - x[:, None], x[:, None] - high)) ** 2 for low, high, x in zip(self.low.T, self.high.T, at.T))
        length = (queries**2).sum(axis=1) + self.space.longest
        # some more than k are kept, as these sums are rounded differently from place to place
        kept = 2 * k + 1
        best, rows, reaches = np.full((len(own), kept), -np.inf), np.zeros((len(own), kept), np.int64), reaches.copy()
        for leaf in np.argsort(away.min(axis=0), kind="stable").tolist():
            open_to = np.flatnonzero(away[:, leaf] <= self.limit * reaches)
            a, b = self.leaves[leaf]
            scores = queries[open_to] @ self.vectors[a:b].T
            scores[own[open_to, None] == self.ids[a:b]] = -np.inf
            better = (scores > best[open_to].min(axis=1, keepdims=True)).any(axis=1)
            open_to, scores = open_to[better], np.concatenate((best[open_to[better]], scores[better]), axis=1)
            top = np.argpartition(-scores, kept - 1, axis=1)[:, :kept]
            best[open_to] = found = np.take_along_axis(scores, top, axis=1)
            rows[open_to] = np.where(top < kept, np.take_along_axis(rows[open_to], np.minimum(top, kept - 1), axis=1), top - kept + a)
            # the distance of the k-th, and a little more for rounding
            last = np.partition(found, kept - k, axis=1)[:, kept - k]
            reaches[open_to] = np.minimum(reaches[open_to], np.maximum(0, length[open_to] - 2 * last) + 1e-9 * length[open_to])
        out = []
        for query, row, score in zip(queries, rows, best):
            row = row[score > -np.inf]
            # summed row by row, so that equal vectors have equal scores
            ids, exact = self.ids[row], (self.vectors[row] * query).sum(axis=1)
            order = np.lexsort((ids, -exact))[:k]
            out.append((ids[order], exact[order]))
        return out, reaches


def _searches(batches, space: Space, limit: float, k: int):
    """Index blocks with packed queries -> (query ids, their vectors, what was found for each, their reaches)."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = np.frombuffer(row["q_ids"], np.int64)
            queries = np.frombuffer(row["q_vectors"]).reshape(len(ids), -1)
            yield ids, queries, *Block(row, space, limit).search(ids, queries, np.frombuffer(row["q_reaches"]), k)


def _route(space: Space, limit: float, k: int, regions: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Searched home blocks -> each query with its reach and the regions that it needs."""

    def run(batches):
        for ids, queries, _, reaches in _searches(batches, space, limit, k):
            needed = []
            for at, reach in zip(space.project_queries(queries), reaches):
                away = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
                needed.append(regions[away <= limit * reach])
            yield pa.RecordBatch.from_arrays([
                pa.array(ids), pa.array(list(queries), pa.list_(pa.float64())), pa.array(reaches), pa.array(needed, pa.list_(pa.int32())),
            ], ["vec_id", "v", "reach", "regions"])

    return run


def _hits(space: Space, limit: float, k: int):
    def run(batches):
        for ids, _, found, _ in _searches(batches, space, limit, k):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(ids, [len(hits) for hits, _ in found])), pa.array(np.concatenate([hits for hits, _ in found])),
                pa.array(np.concatenate([scores for _, scores in found])),
            ], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, found: float = FOUND) -> DataFrame:
    """For each query the ``k`` largest inner products that the search finds, over all vectors but its own.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Rows for
    which ``is_query`` holds are the queries.  Each of the true best is found with
    a chance of at least ``found``.  Returns query_id, rank (from 1), vec_id and
    score, the inner product of the vectors themselves; ties go to the smaller
    vec_id, and a query has fewer rows only where there are fewer vectors.

    Vectors that are null, zero, or hold a null, NaN or infinite component take no
    part; shorter vectors count as ending in zeros.  Rows without a vec_id take no
    part.  Of queries with equal ids one is searched, and none of them is found.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    count, asked, width, longest = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("v")), F.max(square)).first()
    space, limit = Space(width or 0, longest or 0.0), chi_square_limit(found)

    picked = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-count // SAMPLE)))) == 0
    sample = space.project(space.read(rows.where(picked).select("v").limit(2 * SAMPLE).toArrow().column("v")))
    planes = cut_regions(sample, min(DEPTH, max(0, math.ceil(math.log2(max(1, count) / BLOCK_VECTORS)))))

    def place(batches):
        for batch in batches:
            regions = region_of(space.project(space.read(batch.column("v"))), planes)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(regions)], ["vec_id", "v", "asks", "region"])

    dealt = rows.mapInArrow(place, "vec_id long, v array<double>, asks boolean, region int").checkpoint()
    # a crowded region has several blocks
    parts = dealt.groupBy("region").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts")).alias("part")
    index = dealt.join(parts, "region").select("region", part, "vec_id", "v").groupBy("region", "part").applyInArrow(_build(space, k), _INDEX).checkpoint()
    bounds = index.groupBy("region").agg(*[(F.min if b.startswith("low") else F.max)(b).alias(b) for b in _BOUNDS]).toPandas()
    regions, box = bounds["region"].to_numpy(np.int32), bounds[_BOUNDS].to_numpy(float)

    def packed(queries):
        slot = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-asked // BLOCK_QUERIES)))).alias("slot")
        return queries.select("region", "vec_id", "v", "reach", slot).groupBy("region", "slot").applyInArrow(_pack(space), _QUERIES).select(
            "region", *[F.col(c).alias(f"q_{c}") for c in ("ids", "vectors", "reaches")])

    own = dealt.where("asks").dropDuplicates(["vec_id"]).withColumn("reach", F.lit(float("inf")))
    home = index.groupBy("region").agg(F.min("part").alias("part"))
    routed = index.join(home, ["region", "part"]).join(packed(own), "region").mapInArrow(
        _route(space, limit, k, regions, box[:, :PROJECTED], box[:, PROJECTED:]), "vec_id long, v array<double>, reach double, regions array<int>")
    routed = routed.select(F.explode("regions").alias("region"), "vec_id", "v", "reach")
    blocks = index.select("region", "part")
    hits = packed(routed).join(blocks, "region").join(index, ["region", "part"]).mapInArrow(
        _hits(space, limit, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest that are found for every embedding whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
