"""Dealing documents into shards along a Hilbert curve over their metadata.

Documents near each other on the curve are alike in source, language and
length, so each shard covers a small box of all three, and readers that filter
on any of them can skip most shards.  Shards hold equal numbers of rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavekit.session import checkpoint_dir, output_dir

#: Bits per dimension: each is quantised to 16 levels.
BITS = 4
#: Rows of one curve cell that are numbered together.
RUN_ROWS = 100_000
#: Most rows that are written to one file.
FILE_ROWS = 20_000


def hilbert_index(x: Column, y: Column, z: Column, bits: int = BITS) -> Column:
    """The position on a 3-dimensional Hilbert curve of a point with ``bits`` bits a side.

    The usual transform of axes to a transposed index: clear each lower part by
    inversion or exchange from the highest bit down, then Gray-encode.
    """
    point = lambda a, b, c: F.struct(a.cast("int").alias("x"), b.cast("int").alias("y"), c.cast("int").alias("z"))

    def turn(p: Column, axis: str, q: Column) -> Column:
        low = q - 1
        is_set = p[axis].bitwiseAND(q) != 0
        swap = p["x"].bitwiseXOR(p[axis]).bitwiseAND(low)
        x = F.when(is_set, p["x"].bitwiseXOR(low)).otherwise(p["x"].bitwiseXOR(swap))
        if axis == "x":
            return point(F.when(is_set, p["x"].bitwiseXOR(low)).otherwise(p["x"]), p["y"], p["z"])
        other = F.when(is_set, p[axis]).otherwise(p[axis].bitwiseXOR(swap))
        return point(x, other, p["z"]) if axis == "y" else point(x, p["y"], other)

    step = lambda axis: lambda p, q: turn(p, axis, q)
    # one aggregate per axis and bit keeps each expression small
    moves = F.array(*[
        F.struct(F.lit(axis).alias("axis"), F.lit(1 << b).alias("q")) for b in range(bits - 1, 0, -1) for axis in "xyz"
    ])
    turned = F.aggregate(moves, point(x, y, z), lambda p, m: F.when(m["axis"] == "x", step("x")(p, m["q"])).when(
        m["axis"] == "y", step("y")(p, m["q"])).otherwise(step("z")(p, m["q"])))

    def finish(p: Column) -> Column:
        y1 = p["y"].bitwiseXOR(p["x"])
        z1 = p["z"].bitwiseXOR(y1)
        flips = F.aggregate(
            F.array(*[F.lit(1 << b) for b in range(bits - 1, 0, -1)]), F.lit(0),
            lambda t, q: F.when(z1.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t),
        )
        return F.transform(F.array(flips), lambda t: sum(
            (F.shiftright(v.bitwiseXOR(t), b).bitwiseAND(F.lit(1)) * (1 << (3 * b + 2 - i)) for b in range(bits)
             for i, v in enumerate((p["x"], y1, z1))), F.lit(0),
        ))[0]

    return F.transform(F.array(turned), finish)[0]


def value_bounds(docs: DataFrame, column: str) -> list[str]:
    """Values that cut a column's range into levels of about equal numbers of rows.

    All rows count.  Distinct values are sorted across all tasks, and only the
    few that can begin a level are collected.
    """
    levels = (1 << BITS) - 1
    counts = docs.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    part = F.shiftright("at", 33).alias("part")  # the task that made the number
    laid = counts.repartitionByRange("value").sortWithinPartitions("value").withColumn("at", F.monotonically_increasing_id()).checkpoint()
    sums = laid.groupBy(part).agg(F.sum("n").alias("m"))  # a row for each task
    ahead = sums.select("part", (F.sum("m").over(Window.orderBy("part")) - F.col("m")).alias("ahead"), F.sum("m").over(Window.partitionBy()).alias("total"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("at")) - F.col("n") + F.col("ahead")
    placed = laid.select("value", "n", "at", part).join(F.broadcast(ahead), "part").select(
        "value", "part", (before * levels).alias("reached"), "total").withColumn("level", F.expr("reached div total"))
    # a level begins at one of the first values that reach it
    first = F.row_number().over(Window.partitionBy("part", "level").orderBy("value"))
    firsts = placed.where("level > 0").withColumn("nth", first).where(F.col("nth") <= levels)
    out = []
    for value, level in sorted(((r["value"], r["level"]) for r in firsts.select("value", "level").collect()), key=lambda r: r[0].encode()):
        if level > len(out):
            out.append(value)
    return out


def _level(column: Column, bounds: list[str]) -> Column:
    """A text value's level among the bounds, so that neighbours in the order of values share one; null has its own."""
    return F.coalesce(sum(((column >= b).cast("int") for b in bounds), F.when(column.isNotNull(), F.lit(1))), F.lit(0))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, plus 1."""
    return F.octet_length(F.coalesce(text, F.lit("")).cast("binary")).cast("long") + 1


def hilbert_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Number documents along the curve and cut the numbering into equal runs.

    ``docs`` needs doc_id, text, lang and source.  Returns all its columns, with
    curve (position on the curve), shard, and slot (place within the shard, from
    0) behind them, in place of any of these names.  Shards' row counts differ
    by one at most.  Null texts count as empty.  Equal rows get slots of their
    own, in no fixed order.  ``docs`` is read more than once and must not change.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.drop("curve", "shard", "slot")
    top = (1 << BITS) - 1
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("key"),
        *[_level(F.col(c), value_bounds(docs, c)).alias(axis) for c, axis in (("source", "x"), ("lang", "y"))],
        F.least(F.lit(top), F.floor(F.log2(text_size(F.col("text"))))).alias("z"),
    )
    cells = rows.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("n")).select(
        "x", "y", "z", hilbert_index(F.col("x"), F.col("y"), F.col("z")).alias("curve"),
        F.ceil(F.col("n") / RUN_ROWS).alias("parts"),
    ).checkpoint()
    # a crowded cell is numbered in parts, side by side
    dealt = rows.join(F.broadcast(cells), ["x", "y", "z"]).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")))
    runs = dealt.groupBy("curve", "part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    within = runs.withColumn("before", F.sum("n").over(Window.partitionBy("curve").orderBy("part")) - F.col("n"))
    ahead = runs.groupBy("curve").agg(F.sum("n").alias("m")).withColumn(
        "ahead", F.sum("m").over(Window.orderBy("curve")) - F.col("m")
    ).withColumn("total", F.sum("m").over(Window.partitionBy()))
    starts = within.join(F.broadcast(ahead), "curve").select("curve", "part", "total", (F.col("ahead") + F.col("before")).alias("start"))
    # neighbours on the curve lie in one task, so that files can be written from there
    dealt = dealt.repartitionByRange("curve", "part")
    place = F.row_number().over(Window.partitionBy("curve", "part").orderBy("key")) - 1
    numbered = dealt.withColumn("place", place).join(F.broadcast(starts), ["curve", "part"]).withColumn("place", F.col("start") + F.col("place"))
    # shard s begins at ceil(s * total / shards)
    shard = F.expr(f"((place + 1) * {shards} - 1) div total")
    return numbered.withColumn("shard", shard).select(
        "doc.*", "curve", F.col("shard").cast("int").alias("shard"), F.expr(f"place - (shard * total) div {shards}").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16) -> DataFrame:
    """Write documents to the new folder ``path``, a folder per shard, and return them as read from there.

    Each file holds neighbours on the curve, in order, so the value ranges in
    its footer let readers skip it.
    """
    dealt = hilbert_shards(docs, shards)
    dealt.sortWithinPartitions("shard", "slot").write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in 16 shards of equal row counts along the curve; returns where each is, with digests.

    The shards are in a new folder below ``document_shards`` in the output folder.
    """
    path = output_dir(spark, "document_shards", uuid.uuid4().hex)
    written = write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return written.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "curve",
    )
