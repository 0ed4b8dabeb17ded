"""Removing passages that occur more than once, wherever they are.

A passage is a string of ``length`` bytes.  Every passage is sent where its
least hashed run of a few bytes says, so equal passages meet; neighbouring
passages travel together as one piece of text.  Pieces whose run occurs nowhere
else are done.  Of the others, a suffix array over phrases, built by Lyndon
grouping, puts passages that start alike side by side, and neighbours are then
compared whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.steps import Steps
from wavekit.llm.suffix_array import suffix_array
from wavekit.llm.words import IS_SPACE, mix, powers, raw_text, slices
from wavekit.session import checkpoint_dir, ship_package

#: Bytes of a passage, and of the runs that route it.
PASSAGE, RUN = 200, 24
#: Pieces sorted together, about; a route with more is settled by counting hashes.
SHARD_PIECES = 4_000
CROWDED = 20_000

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: First bytes of a word that open a new phrase: about one in four.
_OPENS = _BYTE % np.uint64(4) == 0


class Rolling:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * powers(len(data)), out=self.total[1:])
        self.down = powers(len(data) + 1, down=True)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.total[stop] - self.total[start]) * self.down[start])


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The minimum or maximum of each ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[: len(values) - width + step], values[width - step :]) if step < width else values


def pieces(data: np.ndarray, rows: np.ndarray, length: int = PASSAGE):
    """Cut texts into pieces of passages with one route.

    Returns for each piece: its row, start and end in ``data``, route, hash of
    its text, and whether its route's run occurs in it twice.
    """
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none.astype(bool)
    rolling, width = Rolling(data), length - RUN + 1
    at = np.arange(len(data) - RUN + 1)
    runs = rolling.of(at, at + RUN)
    route = _sliding(runs, width, np.minimum)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    whole = row[: len(route)] == row[length - 1 :]
    new = np.flatnonzero((np.diff(route) != 0) | (np.diff(row[: len(route)]) != 0) | (np.diff(whole) != 0)) + 1
    start, stop = np.append(0, new), np.append(new, len(route))
    keep = whole[start]
    start, stop = start[keep], stop[keep]
    # where a run is the least of some passage, and the next such place has the same run
    edge = np.zeros(width - 1, np.uint64)
    least = np.flatnonzero(runs == _sliding(np.concatenate((edge, route, edge)), width, np.maximum))
    twice = np.flatnonzero(runs[least[1:]] == runs[least[:-1]])
    again = np.searchsorted(least[twice + 1], stop + width - 1) > np.searchsorted(least[twice], start)
    end = stop + length - 1
    text = rolling.of(start, end) ^ mix((end - start).astype(np.uint64))
    return row[start], start, end, route[start].view(np.int64), text.view(np.int64), again


def _describe(length: int):
    def run(batches):
        for part in slices(batches):
            data, rows = raw_text(part.column("text"))
            row, start, end, route, text, again = pieces(data, rows, length)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(row)), pa.array(start - rows[row], pa.int32()),
                pa.array(end - start, pa.int32()), pa.array(route), pa.array(text), pa.array(again),
            ], ["doc_id", "start", "size", "route", "piece", "again"])

    return run


def _cut(batches):
    """Texts with the places of their wanted pieces -> the pieces' bytes."""
    for batch in batches:
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            raw = text.as_buffer().to_pybytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([w["route"] for w in wanted], pa.int64()), pa.array([w["piece"] for w in wanted], pa.int64()),
                pa.array([w["crowded"] for w in wanted], pa.bool_()),
                pa.array([raw[w["start"] : w["start"] + w["size"]] for w in wanted], pa.binary()),
            ], ["route", "piece", "crowded", "bytes"])


def repeated_starts(data: np.ndarray, rows: np.ndarray, length: int = PASSAGE) -> np.ndarray:
    """Where in ``data`` passages start that occur at another place too.

    ``rows`` are the bounds of the texts in ``data``; no passage crosses them.
    """
    after = np.append(IS_SPACE[data[:-1]] & ~IS_SPACE[data[1:]] & _OPENS[data[1:]], False)
    opens = np.flatnonzero(after) + 1  # by the bytes on either side only, so alike in equal passages
    opens = opens[~np.isin(opens, rows)]
    phrases = np.union1d(opens, rows[:-1][np.diff(rows) > 0])
    raw = data.tobytes()
    stops = rows[np.searchsorted(rows, phrases, "right")]
    ends = np.minimum(np.append(phrases[1:], len(data)), stops)
    # a phrase sorts behind those that it begins
    names = [raw[a:b] + b"\xff" for a, b in zip(phrases.tolist(), ends.tolist())]
    number = {name: k for k, name in enumerate(sorted(set(names)), 1)}
    last = ends == stops
    place = np.arange(len(phrases)) + np.cumsum(last) - last
    symbols = np.zeros(len(phrases) + int(last.sum()), np.int64)  # 0 ends each text
    symbols[place] = [number[name] for name in names]
    rank = np.zeros(len(symbols), np.int64)
    rank[suffix_array(symbols)] = np.arange(len(symbols))

    starts = np.arange(len(data) - length + 1)
    row_end = np.repeat(rows[1:], np.diff(rows))[: len(starts)]
    starts = starts[starts + length <= row_end]
    following = np.searchsorted(opens, starts, "right")
    at = np.append(opens, len(data) + length)[following]
    inside = at < starts + length
    rolling = Rolling(data)
    begins = rolling.of(starts, np.where(inside, at, starts + length))
    known = np.append(rank[place], 0)[np.searchsorted(phrases, np.where(inside, at, len(data) + 1))]
    order = np.lexsort((np.where(inside, known, 0), begins))
    whole = rolling.of(starts, starts + length)[order]
    same = whole[1:] == whole[:-1]
    found = np.zeros(len(starts), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return starts[found]


def _merged(starts: np.ndarray, length: int, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches covered by passages at rising ``starts``, kept apart by row."""
    new = np.flatnonzero((np.diff(starts) > length) | (np.diff(row) != 0)) + 1 if len(starts) else np.zeros(0, np.int64)
    first = np.append(0, new)[: len(starts)]
    return first, np.append(new, len(starts))[: len(first)] - 1


def _sort_shard(length: int):
    def run(table: pa.Table) -> pa.Table:
        column = table.column("bytes").combine_chunks()
        data, rows = raw_text(column)
        starts = repeated_starts(data, rows, length)
        row = np.searchsorted(rows, starts, "right") - 1
        first, last = _merged(starts, length, row)
        own = pa.array(row[first])
        return pa.table({
            "route": table.column("route").take(own), "piece": table.column("piece").take(own),
            "low": pa.array((starts[first] - rows[row[first]]).astype(np.int32)),
            "high": pa.array((starts[last] + length - rows[row[first]]).astype(np.int32)),
        })

    return run


def _passages(length: int):
    """Every passage of a piece, as a hash."""

    def run(batches):
        for batch in batches:
            for k, text in enumerate(batch.column("bytes")):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at = np.arange(len(data) - length + 1)
                same = pa.array(np.full(len(at), k))
                yield pa.RecordBatch.from_arrays([
                    batch.column("route").take(same), batch.column("piece").take(same), pa.array(at, pa.int32()),
                    pa.array(Rolling(data).of(at, at + length).view(np.int64)),
                ], ["route", "piece", "low", "passage"])

    return run


def _remove(batches):
    for batch in batches:
        sizes, kept, spans = [], [], []
        for text, found in zip(batch.column("text"), batch.column("found").to_pylist()):
            raw = text.as_buffer().to_pybytes() if text.is_valid else b""
            merged = []
            for low, high in sorted((f["low"], f["high"]) for f in found or ()):
                if merged and low <= merged[-1]["high"]:
                    merged[-1]["high"] = max(merged[-1]["high"], high)
                else:
                    merged.append({"low": low, "high": high})
            bounds = [0, *(x for span in merged for x in (span["low"], span["high"])), len(raw)]
            sizes.append(len(raw))
            kept.append(b"".join(raw[x:y] for x, y in zip(bounds[::2], bounds[1::2])))
            spans.append(merged)
        yield pa.RecordBatch.from_arrays([
            batch.column("given_id"), pa.array(sizes, pa.int64()), pa.array(kept, pa.binary()),
            pa.array(spans, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32())]))),
        ], ["doc_id", "n_bytes", "kept", "spans"])


def repeated_stretches(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """(doc_id long, text) -> (doc_id, low, high): stretches covered by repeated passages.

    Stretches of one document may overlap.
    """
    ship_package(docs.sparkSession)
    found = docs.mapInArrow(_describe(length), "doc_id long, start int, size int, route long, piece long, again boolean")
    routes = found.groupBy("route").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("twice")).where("n > 1 or twice")
    steps = Steps(docs.sparkSession)
    shared = steps.keep("shared", found.join(routes.select("route"), "route", "left_semi"))

    texts = shared.groupBy("route", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.max("again").alias("again"), F.min(F.struct("doc_id", "start", "size")).alias("at"))
    texts = steps.keep("texts", texts)
    kinds = texts.groupBy("route").agg(F.count(F.lit(1)).alias("kinds"))
    wanted = texts.join(kinds, "route").where("kinds > 1 or (again and copies = 1)").select(
        "at.*", "route", "piece", (F.col("kinds") > CROWDED).alias("crowded"))
    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "route", "piece", "crowded")).alias("wanted"))
    cut = steps.keep("cut", docs.join(by_doc, "doc_id").select("text", "wanted").mapInArrow(
        _cut, "route long, piece long, crowded boolean, bytes binary"))
    shards = max(1, -(-cut.count() // SHARD_PIECES))
    sorted_ = cut.where("not crowded").groupBy(F.pmod(F.xxhash64("route"), F.lit(shards))).applyInArrow(
        _sort_shard(length), "route long, piece long, low int, high int")
    counted = cut.where("crowded").mapInArrow(_passages(length), "route long, piece long, low int, passage long")
    often = counted.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = counted.join(often, "passage", "left_semi").select("route", "piece", "low", (F.col("low") + length).alias("high"))

    # a piece with copies is covered whole
    whole = texts.where("copies > 1").select("route", "piece", F.lit(0).alias("low"), F.col("at.size").alias("high"))
    partly = sorted_.unionAll(counted).join(whole.select("route", "piece"), ["route", "piece"], "left_anti")
    found = steps.keep("found", shared.join(whole.unionAll(partly), ["route", "piece"]).select(
        "doc_id", (F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high")))
    steps.drop("shared", "texts", "cut")
    return found


def remove_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """Remove every byte that lies in a passage occurring elsewhere too.

    ``docs`` needs doc_id and text; other columns are ignored.  Passages are
    judged on the input, overlaps and the same document included.  Returns, per
    row: doc_id, n_bytes, kept (the bytes that stay) and spans (the removed
    stretches in order, each from low up to high, without overlaps).  Null counts as empty; texts shorter
    than a passage stay whole.  Ids must not be shared by different texts; rows
    without an id are told apart by their texts.
    """
    checkpoint_dir(docs.sparkSession)
    given = F.col("doc_id").cast("long")
    docs = docs.select(given.alias("given_id"), F.coalesce(given, F.xxhash64("text")).alias("doc_id"), "text")
    found = repeated_stretches(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("found"))
    return docs.join(found, "doc_id", "left").select("given_id", "text", "found").mapInArrow(
        _remove, "doc_id long, n_bytes long, kept binary, spans array<struct<low:int,high:int>>")


def summarize(cleaned: DataFrame) -> DataFrame:
    """What ``remove_repeats`` did: doc_id, n_bytes, n_removed, n_spans, and kept_sha256 of the bytes that stay."""
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur twice."""
    return summarize(remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet")))
