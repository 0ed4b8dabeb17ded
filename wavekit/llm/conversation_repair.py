"""Finding faults in conversations and mending them at the least cost.

A conversation should have an optional system turn, then user and assistant
turns in pairs, each with a whole text that wasn't said before.  Its turns are
numbered and judged side by side, so a very long conversation is no single
task's work until its letters, one for each turn, are put together.  The edits
come from an automaton that all conversations share (see ``repair_automaton``).
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavekit.llm.places import group_key, number
from wavekit.llm.repair_automaton import (
    BLANK, DELETE, DUPLICATE, FOLLOWS, INSERT, NAMES, REROLE, ROLES, SOUND, START, TRUNCATED, Repairs, after, letter,
)
from wavekit.session import checkpoint_dir, ship_package

SPACES = " \t\n\x0b\x0c\r"
#: Letters put together in one step.
PIECE = 2000
#: Letters from the end by which conversations are dealt out, so that equal endings meet.
ENDING = 40

_AUDIT = "conversation string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_MENDED = "conversation string, place long, edit string, role string, text string"
_AUDIT_NAMES, _MENDED_NAMES = ([field.split()[0] for field in schema.split(", ")] for schema in (_AUDIT, _MENDED))


def _judged(turns: DataFrame) -> DataFrame:
    """Turns as conversation, turn, role, digest, initial and fault; a null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.rtrim(text, F.lit(SPACES))
    fault = F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return turns.select(
        group_key("conv_id").alias("conversation"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.position(F.left(role, F.lit(1)), F.lit(ROLES)).alias("initial"), fault.alias("fault"))


def signatures(judged: DataFrame) -> DataFrame:
    """(conversation, gaps, signature): a letter for each turn, by its role and its first fault."""
    numbered = number(judged, "conversation", "turn", "role", "digest")
    first = numbered.groupBy("conversation", "role", "digest").agg(F.min("place").alias("place"))
    marked = numbered.join(first.select("conversation", "place", F.lit(True).alias("first")), ["conversation", "place"], "left")
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    # an initial that no role has, and an empty role, are the last kind
    kind = F.when((F.col("initial") == 0) | (F.col("role") == ""), len(ROLES)).otherwise(F.col("initial") - 1)
    letters = F.array(*[F.lit(letter(r, f)) for f in range(4) for r in range(4)])
    joined = lambda at, column: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, column))), lambda x: x[column]), "")
    pieces = marked.select("conversation", "place", F.element_at(letters, (fault * 4 + kind + 1).cast("int")).alias("letter")).groupBy(
        "conversation", F.floor(F.col("place") / PIECE).alias("piece")).agg(joined("place", "letter").alias("letters"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    return pieces.groupBy("conversation").agg(joined("piece", "letters").alias("signature")).join(
        judged.groupBy("conversation").agg(gaps), "conversation")


def _faults(signature: str) -> tuple[int, int, int, int]:
    """How many turns are blank, duplicate, truncated, or follow a role that they can't follow."""
    kinds = np.frombuffer(signature.encode(), np.uint8) - 65
    count = np.bincount(kinds // 4, minlength=4)
    role = kinds % 4
    pairs = role[:-1] * 4 + role[1:]
    illegal = len(pairs) - np.count_nonzero(np.isin(pairs, [4 * a + b for a, b in ((0, 1), (1, 2), (2, 1))]))
    return int(count[BLANK]), int(count[DUPLICATE]), int(count[TRUNCATED]), int(illegal)


def _audit(batches):
    """Signatures sorted by their reversal -> faults, cost and edits; equal ones are judged once."""
    automaton, last, known = Repairs(), None, None
    for batch in batches:
        rows = []
        for name, gaps, signature in zip(*(c.to_pylist() for c in batch.columns)):
            if signature != last:
                last, known = signature, (*_faults(signature), *automaton.of(signature))
            rows.append((name, gaps, *known))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _AUDIT_NAMES)


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest cost of mending them, and the edits' initials."""
    checkpoint_dir(turns.sparkSession)
    ship_package(turns.sparkSession)
    found = signatures(_judged(turns).checkpoint()).select("conversation", "gaps", "signature")
    ending = F.reverse(F.right("signature", F.lit(ENDING)))
    return found.repartitionByRange(ending, "conversation").sortWithinPartitions(F.reverse("signature")).mapInArrow(_audit, _AUDIT)


def _mend(batches):
    """Each conversation's edits, then its turns in order -> its turns after these edits."""
    name, edits, at, last, place, out = None, "", 0, START, 0, []

    def insertions():
        nonlocal at, last, place
        while at < len(edits) and edits[at] == INSERT:
            last, at, place = FOLLOWS[last], at + 1, place + 1
            out.append((name, place, INSERT, NAMES[last], ""))

    for batch in batches:
        for conversation, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "is_turn", "role", "text"))):
            insertions()
            if not is_turn:
                name, edits, at, last, place = conversation, text, 0, START, 0
                continue
            edit, at = edits[at], at + 1
            if edit != DELETE:
                place += 1
                if edit == REROLE:
                    last = FOLLOWS[last]
                    role = NAMES[last]
                else:
                    last = after(ROLES.index(role[0]), last)
                out.append((name, place, edit, role, text))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], _MENDED_NAMES)
            out.clear()
    insertions()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], _MENDED_NAMES)


def mended_turns(turns: DataFrame, audited: DataFrame) -> DataFrame:
    """The turns after their conversation's edits: conversation, place (from 1), edit, role, text.

    A conversation's turns lie together in one partition, in order.
    """
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit(""))
    rows = turns.select(
        group_key("conv_id").alias("conversation"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"), role,
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    edits = audited.select(
        "conversation", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    order = ["conversation", "is_turn", "turn", "role", "digest"]
    return edits.unionAll(rows).repartition("conversation").sortWithinPartitions(*order).mapInArrow(_mend, _MENDED)


def _fingerprint(batches):
    name, digest = None, None
    for batch in batches:
        out = []
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "role", "text"))):
            if conversation != name:
                if name is not None:
                    out.append((name, digest.hexdigest()))
                name, digest = conversation, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["conversation", "sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["conversation", "sha256"])


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Audit all conversations, mend them, and fingerprint what comes out.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may name further ones by conv_id, which have no turns left.
    Turns go by their number, missing ones first; turns with equal numbers go by
    role, then in an order fixed by their texts.  Returns for each conversation:

    - gaps: numbers missing between its first and last turn
    - blank, duplicate, truncated: turns by their first fault; illegal: turns
      whose role can't follow the one before
    - cost, audit: the cheapest edits, by their initials (keep, re-role, delete, insert)
    - repaired_sha256: the hash of the mended turns, each as ``role:text``, one a line

    A null role or text counts as empty.  Turns without a conv_id are one
    conversation.  One without turns has zeros, no edits and the hash of nothing.
    The fingerprint of a conversation is one stream, read by one task in small batches.
    """
    audited = audits(turns).checkpoint()
    prints = mended_turns(turns, audited).select("conversation", "role", "text").mapInArrow(_fingerprint, "conversation string, sha256 string")
    out = audited.join(prints, "conversation", "left")
    if conversations is not None:
        out = conversations.select(group_key("conv_id").alias("conversation")).distinct().join(out, "conversation", "full_outer")
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return out.select(
        F.substring("conversation", 2, 20).try_cast("long").alias("conv_id"),
        *map(zero, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
