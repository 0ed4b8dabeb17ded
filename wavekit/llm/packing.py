"""Packing documents into training sequences of several permitted lengths.

Longest pieces go first, each into the fullest open sequence that still has
room.  Where none has, a sequence opens in the size that costs least per word
it can expect to hold: long sequences cost more attention, short ones leave gaps
that no later piece fits.  In the end every sequence shrinks to the smallest
permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavekit.llm.words import WORD
from wavekit.session import checkpoint_dir, ship_package

#: Permitted sequence lengths, in words.
LENGTHS = (512, 1024, 2048, 4096, 8192)
#: What a sequence costs besides its length, in words.
FIXED_COST = 32
#: The length at which attention costs as much as all else.
ATTENTION = 24_576
#: Documents packed together.
GROUP_ROWS = 50_000

PLACES = "doc_id long, piece int, start long, length int, bin_id long, capacity int, offset int"
_PLACES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                     ("bin_id", pa.int64()), ("capacity", pa.int32()), ("offset", pa.int32())])


def sequence_cost(length: int, fixed_cost: int = FIXED_COST) -> float:
    """What it costs to train on a sequence, in words: attention grows with the square of its length."""
    return fixed_cost + length + length**2 / ATTENTION


def best_fit(sizes: list[int], lengths=LENGTHS, fixed_cost: int = FIXED_COST) -> tuple[list[int], list[int], list[int]]:
    """Place sizes, given longest first: (each one's bin, each one's offset, each bin's capacity)."""
    lengths = sorted(lengths)
    rooms: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set while a bin has exactly r words of room
    bins, offsets, sized, filled = [], [], [], []
    falling = [-size for size in sizes]
    words_from = np.append(np.cumsum(sizes[::-1], dtype=np.int64)[::-1], 0).tolist()  # in this piece and those after it
    for n, size in enumerate(sizes, 1):
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            # the rest of a sequence can only be filled by later pieces that fit in it
            held = lambda x: size + min(x - size, words_from[max(n, bisect_left(falling, size - x))])
            room = min((x for x in lengths if x >= size), key=lambda x: (sequence_cost(x, fixed_cost) / held(x), x))
            chosen = len(sized)
            sized.append(room)
            filled.append(0)
        bins.append(chosen)
        offsets.append(filled[chosen])
        filled[chosen] += size
        if room > size:
            rooms.setdefault(room - size, []).append(chosen)
            open_rooms |= 1 << (room - size)
    return bins, offsets, [next(x for x in lengths if x >= used) for used in filled]


def _pack(lengths, fixed_cost):
    def run(table: pa.Table) -> pa.Table:
        most = max(lengths)
        given = table.column("doc_id")
        ids, words = given.fill_null(-1).to_numpy(), table.column("words").to_numpy()
        pieces = np.maximum(1, -(-words // most))
        row = np.repeat(np.arange(len(ids)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(words[row] - piece * most, most)
        order = np.lexsort((piece, table.column("number").to_numpy()[row], ids[row], -size))
        row, piece, size = row[order], piece[order], size[order]
        full = int(np.count_nonzero(size))
        bins, offsets, sized = best_fit(size[:full].tolist(), lengths, fixed_cost)
        first = table.column("deal")[0].as_py() << 32
        none = [None] * (len(row) - full)
        return pa.table([
            given.take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * most), pa.array(size, pa.int32()),
            pa.array([first + b for b in bins] + none, pa.int64()), pa.array([sized[b] for b in bins] + none, pa.int32()),
            pa.array(offsets + none, pa.int32()),
        ], schema=_PLACES)

    return run


def pack_documents(docs: DataFrame, lengths=LENGTHS, fixed_cost: int = FIXED_COST) -> DataFrame:
    """Where each document goes: one row per piece.

    ``docs`` needs doc_id and text; other columns are ignored.  Documents longer
    than the longest sequence are cut into pieces.  Returns doc_id, piece,
    start and length (the piece's words within the document), bin_id, capacity
    (the sequence's final length) and offset (the piece's first word within the
    sequence).  Texts without words, empty or null, take no room: one row with
    length 0 and no sequence.  Repeated rows are packed as often as they occur.
    """
    checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words.alias("words"),
                       F.monotonically_increasing_id().alias("number")).checkpoint()
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    deal = F.pmod(F.xxhash64("number"), F.lit(groups)).alias("deal")
    return rows.select("*", deal).groupBy("deal").applyInArrow(_pack(tuple(lengths), fixed_cost), PLACES)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 512 to 8192 words."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
