"""A minimal perfect hash over digests: n digests, n slots, no collisions.

Digests fall into small groups; each group has a seed that sends its digests
to slots of their own.  Slots keep the full digest, so a lookup of a digest
that isn't in the table is noticed.
"""

from __future__ import annotations

import numpy as np

from wavekit.llm.words import mix

DIGEST = np.dtype("S32")
_PER_GROUP = 3


def _halves(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.frombuffer(digests.tobytes(), np.uint64).reshape(-1, 4)
    return parts[:, 1], parts[:, 2], parts[:, 3] | np.uint64(1)


def _places(start: np.ndarray, step: np.ndarray, seed, n: int) -> np.ndarray:
    """Slots for a seed: each seed sends a digest to a place that doesn't depend on the other seeds'."""
    return (mix(start + seed * step) % np.uint64(n)).astype(np.int64)


def build(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For distinct digests: (each group's seed, each digest's slot).

    A seed below zero names the slot of a group with one digest.
    """
    n = len(digests)
    pick, start, step = _halves(digests)
    group = (pick % np.uint64(max(1, -(-n // _PER_GROUP)))).astype(np.int64)
    seeds, slot = np.zeros(max(1, -(-n // _PER_GROUP)), np.int64), np.zeros(n, np.int64)
    taken = np.zeros(n, bool)
    order = np.argsort(group, kind="stable")
    found, first, count = np.unique(group[order], return_index=True, return_counts=True)
    # so many seeds are tried at a time
    tries = np.arange(32, dtype=np.uint64)[:, None]
    free = None
    for k in np.argsort(-count, kind="stable").tolist():
        rows = order[first[k] : first[k] + count[k]]
        if len(rows) == 1:
            free = iter(np.flatnonzero(~taken).tolist()) if free is None else free
            slot[rows[0]] = at = next(free)
            seeds[found[k]] = -at - 1
            continue
        seed = 0
        while True:
            at = _places(start[rows], step[rows], tries + np.uint64(seed), n)
            inside = np.sort(at, axis=1)
            fits = np.flatnonzero(~taken[at].any(axis=1) & (inside[:, 1:] != inside[:, :-1]).all(axis=1))
            if len(fits):
                break
            seed += len(tries)
        seeds[found[k]] = seed + fits[0]
        slot[rows] = at[fits[0]]
        taken[at[fits[0]]] = True
    return seeds, slot


def look_up(digests: np.ndarray, seeds: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Each digest's slot, or -1 where its slot holds another digest."""
    if not len(slots) or not len(digests):
        return np.full(len(digests), -1, np.int64)
    pick, start, step = _halves(digests)
    seed = seeds[(pick % np.uint64(len(seeds))).astype(np.int64)]
    at = np.where(seed < 0, -seed - 1, _places(start, step, np.maximum(seed, 0).astype(np.uint64), len(slots)))
    same = (
        np.frombuffer(slots.tobytes(), np.uint64).reshape(-1, 4)[at]
        == np.frombuffer(digests.tobytes(), np.uint64).reshape(-1, 4)
    ).all(axis=1)
    return np.where(same, at, -1)
