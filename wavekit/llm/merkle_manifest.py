"""A hash tree over a document set, and proofs that a document belongs to it.

Every document is a leaf.  The leaves of a source, in the order of their ids,
form a tree in which every node is the hash of up to three below it.  The roots
of the sources' trees are the leaves of one more tree, whose root names the
whole set.

Only every third level is stored.  The levels between are worked out again where
a proof needs them, from up to 27 stored nodes that share an ancestor on the next
stored level, and are gone when the proof is written.  No task holds more nodes
of a tree than these, however many documents a source has.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavekit.llm.places import group_key, number
from wavekit.session import checkpoint_dir

#: Nodes that one node of the next level covers.
RUN = 3
#: One level in so many is stored.
STORED = 3
#: Stored nodes below one node of the next stored level.
SPAN = RUN**STORED

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A run on the way to the root: the hashes before and behind the node that leads there.
PROOF = "array<struct<before:string,behind:string>>"


def leaf_hash(*values: Column) -> Column:
    """The hash of a document's values, each with its length in bytes; a null is a dash."""
    texts = [v.cast("string") for v in values]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def _next_level(nodes: Column, whole: Column) -> Column:
    """The hashes of each run; a tree's last node (``whole``: all its nodes are here) stays as it is."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    hashed = F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), ""), 256))
    return F.when(whole & (F.size(nodes) == 1), nodes).otherwise(hashed)


def _families(nodes: DataFrame) -> DataFrame:
    """Stored nodes by their ancestor on the next stored level, with the levels between.

    Returns tree, size, parent (the ancestor's place), family (the rows, in order), and level0 to level3.
    """
    rows = F.struct("place", *[c for c in nodes.columns if c not in ("place", "tree", "size")])
    parent = F.floor(F.col("place") / SPAN).alias("parent")
    out = nodes.groupBy("tree", "size", parent).agg(F.array_sort(F.collect_list(rows)).alias("family"))
    out = out.withColumn("level0", F.col("family.digest"))
    for k in range(STORED):
        out = out.withColumn(f"level{k + 1}", _next_level(F.col(f"level{k}"), F.col("size") <= SPAN))
    return out


def stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """From numbered leaves (tree, place, size, digest) to each tree's root, by way of the stored levels.

    The last level has one row for each tree.
    """
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        size = F.ceil(F.col("size") / SPAN)
        levels.append(_families(levels[-1].select("tree", "place", "size", "digest")).select(
            "tree", F.col("parent").alias("place"), size.alias("size"), F.col(f"level{STORED}")[0].alias("digest")).checkpoint())
        largest = -(-largest // SPAN)
    return levels


def add_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves (``levels[0]``, all columns) with ``proof``, which leads to the root and goes on as ``above`` says.

    ``above``: tree, proof and further columns, which every leaf of the tree gets.
    """
    known = above.withColumn("place", F.lit(0).cast("long"))
    more = [c for c in above.columns if c not in ("tree", "proof")]

    def runs_above(at: Column) -> Column:
        """The runs between a node, by its place in the family, and the next stored level."""
        out = []
        for k in range(STORED):
            nodes, i = F.col(f"level{k}"), F.floor(at / RUN**k).cast("int")
            before = F.array_join(F.slice(nodes, i - i % RUN + 1, i % RUN), "")
            behind = F.array_join(F.slice(nodes, i + 2, RUN - 1 - i % RUN), "")
            is_root = (F.col("size") <= SPAN) & (F.size(nodes) == 1)
            out.append(F.when(~is_root, F.struct(before.alias("before"), behind.alias("behind"))))
        return F.filter(F.array(*out), lambda run: run.isNotNull())

    for nodes in reversed(levels[:-1]):
        kept = [c for c in nodes.columns if c not in ("tree", "size")]
        family = _families(nodes).join(known.withColumnRenamed("place", "parent"), ["tree", "parent"])
        proven = F.transform("family", lambda row, i: F.struct(
            *[row[c].alias(c) for c in kept], F.concat(runs_above(i), F.col("proof")).alias("proof")))
        known = family.select("tree", *more, F.inline(proven))
    return known if len(levels) > 1 else levels[0].drop("size").join(above, "tree")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["behind"]), 256))


def proof_text(proof: Column) -> Column:
    """All hashes of a proof, from the leaf up, left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["behind"])), "")


def check_copies(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each document against it.

    ``docs`` needs the columns of ``FIELDS``; ``received`` maps a field to the
    column that has its value as received (other fields are taken as they are).
    Further columns are ignored.  Returns for each row: doc_id, leaf, subroot (of
    its source), root, proof (see ``PROOF``), and folded_root, which the received
    copy and the proof lead to: it equals root if nothing was changed.

    A null source is a source of its own, before all others.  Rows without an id
    come first in their source, and rows with equal ids are ordered by their
    hashes.  Equal rows are leaves of their own.  An empty table has no rows.
    """
    checkpoint_dir(docs.sparkSession)
    received = received or {}
    leaf = leaf_hash(*map(F.col, FIELDS))
    copy = leaf_hash(*[F.col(received.get(f, f)) for f in FIELDS]) if received else F.lit(None).cast("string")
    leaves = docs.select(group_key("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("digest"), copy.alias("copy"))
    leaves = leaves.withColumn("copy", F.when(F.col("copy") != F.col("digest"), F.col("copy"))).checkpoint()

    levels = stored_levels(number(leaves, "tree", "doc_id", "digest"))
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    top = stored_levels(number(roots, "tree", "source"))
    root = top[-1].select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("root"))
    above = add_proofs(top, root).select(F.col("source").alias("tree"), "proof", "root", F.col("digest").alias("subroot")).checkpoint()
    return add_proofs(levels, above).select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "proof",
        fold(F.coalesce("copy", "digest"), F.col("proof")).alias("folded_root"))


def checked_proofs(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """``check_copies`` with each proof as one hash, and whether the received copy is the document."""
    return check_copies(docs, received).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
