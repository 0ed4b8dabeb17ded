"""Projected search against all inner products, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavekit.llm import projected_search

SCHEMA = "vec_id long, embedding array<float>, v string, region string, part int"


def brute_force(rows, k, step):
    """query -> its best, of all usable vectors."""
    usable = {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    width = max(map(len, usable.values()))
    usable = {i: np.pad(v, (0, width - len(v))) for i, v in usable.items()}
    out = {}
    for i, q in usable.items():
        if i % step == 0:
            scores = sorted((-(q * v).sum(), j) for j, v in usable.items() if j != i)[:k]
            out[i] = [(j, -s) for s, j in scores]
    return out


def made_up(n, rnd):
    """Vectors of several lengths around a few centres, one of them repeated, and some that can't be used."""
    centres = rnd.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.4 * rnd.standard_normal(16)) * rnd.uniform(0.5, 2)) for i in range(n)]
    rows += [(n + i, rows[7][1]) for i in range(60)]
    rows = [(i, [float(x) for x in v], "x", "y", 1) for i, v in rows]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16, [3.0, 1.0]]
    return rows + [(2 * n + i, v, "x", "y", 1) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "x", "y", 1)]


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(projected_search, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(projected_search, "LEAF_VECTORS", 20)
    rows = made_up(2400, np.random.default_rng(2))
    want = brute_force(rows, 20, 20)
    got = {}
    for r in projected_search.nearest(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(got[r["query_id"]])
    assert set(got) == set(want)
    hits = sum(len({j for j, _ in got[q]} & {j for j, _ in want[q]}) for q in want)
    assert hits / sum(map(len, want.values())) >= 0.95
    exact = {(q, j): s for q in want for j, s in want[q]}
    for q, found in got.items():
        assert len(found) == 20 and q not in dict(found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        for j, score in found:
            assert score == pytest.approx(exact.get((q, j), score), abs=1e-12)


def test_few_vectors(spark):
    usable = [(0, [1.0, 0.0], "x", "y", 1), (20, [0.5, 0.5], "x", "y", 1), (3, [1.0, 0.0], "x", "y", 1)]
    ask = F.col("vec_id") % 20 == 0
    rows = projected_search.nearest(spark.createDataFrame(usable, SCHEMA), ask).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 3, 1.0), (0, 2, 20, 0.5), (20, 1, 0, 0.5), (20, 2, 3, 0.5)]
    for few in ([], usable[:1]):
        assert projected_search.nearest(spark.createDataFrame(few, SCHEMA), ask).collect() == []


def test_chi_square_limits():
    """Against the square sums of random normal numbers."""
    drawn = (np.random.default_rng(1).standard_normal((200_000, 8)) ** 2).sum(axis=1)
    for p in (0.5, 0.9, 0.97):
        assert abs(np.quantile(drawn, p) - projected_search.chi_square_limit(p, 8)) < 0.15
