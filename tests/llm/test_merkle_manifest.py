"""The manifest against a tree built leaf by leaf, on made-up documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from wavekit.llm import merkle_manifest
from wavekit.llm.places import number

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received string, tree string, size long, place long"


def hashed(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return hashed("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root of a tree, and each leaf's siblings on the way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            first = k - k % 3
            proofs[i].append((nodes[first:k], nodes[k + 1 : first + 3]))
        nodes = [hashed("".join(nodes[k : k + 3])) for k in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0] if nodes else None, proofs


def expected(rows):
    sources = {}
    for r in rows:
        sources.setdefault(r[1], []).append((r[0] is not None, r[0], leaf(*r[:5]), leaf(*r[:4], r[5])))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: (sorted(sources[s], key=lambda x: (x[0], x[1] or 0, x[2]))) for s in order}
    below = {s: climb([x[2] for x in trees[s]]) for s in order}
    root, tops = climb([below[s][0] for s in order])
    out = []
    for s, top in zip(order, tops):
        for (_, doc_id, own, copy), proof in zip(trees[s], below[s][1]):
            folded = copy
            for before, behind in proof + top:
                folded = hashed("".join(before) + folded + "".join(behind))
            siblings = hashed("".join(h for run in proof + top for side in run for h in side))
            out.append((doc_id, own, below[s][0], root, siblings, folded, folded == root))
    return sorted(out, key=str)


def documents():
    """Sources of 1 to 800 documents; some were changed on the way, some have no id."""
    sizes = {"large": 800, "é": 82, "b": 28, "c": 27, "": 9, None: 4, "two": 2, "one": 1}
    rows = []
    for source, n in sizes.items():
        for i in range(n):
            text = [None, "", "two\nlines", f"text {i} é"][i % 4]
            doc_id = None if source == "é" and i < 3 else 7 * len(rows) % 2003
            rows.append((doc_id, source, None if i % 5 else "en", i if i % 3 else None, text, text and text.replace("\n", ""), "x", 1, 1))
    return rows + rows[:2]


def test_proofs_of_a_changed_copy(spark):
    rows = documents()
    got = merkle_manifest.checked_proofs(spark.createDataFrame(rows, SCHEMA).repartition(5), {"text": "received"})
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_few_documents(spark):
    for n in (0, 1, 2):
        rows = documents()[:n]
        docs = spark.createDataFrame(rows, SCHEMA)
        assert sorted(map(tuple, merkle_manifest.checked_proofs(docs).collect()), key=str) == expected([r[:5] + r[4:5] for r in rows])


def test_only_every_third_level_is_stored(spark):
    leaves = spark.range(800).select(F.lit("t").alias("tree"), F.sha2(F.col("id").cast("string"), 256).alias("digest"), "id")
    levels = merkle_manifest.stored_levels(number(leaves, "tree", "id"))
    assert [level.count() for level in levels] == [800, 30, 2, 1]
