"""Joining sets by similarity with a signature tree.

Leaves hold the token bitmaps of a few sets of similar size; inner nodes hold
the OR of their children's bitmaps and the range of their set sizes.  Two
nodes are followed only while the sets below them could still share enough
tokens, so most pairs of sets are never looked at.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
_PAIRS_AT_ONCE = 1 << 23


class SignatureTree:
    """Sets as sorted arrays of distinct 64-bit hashes, arranged by size."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], np.int64)
        self.order = np.argsort(sizes, kind="stable")
        self.sets = [sets[i] for i in self.order]
        sizes = sizes[self.order]
        width = 1 << max(6, int(2 * sizes.max(initial=1)).bit_length())
        bits = np.zeros((len(sets), width // 64), np.uint64)
        for row, tokens in zip(bits, self.sets):
            place = tokens & np.uint64(width - 1)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
        # tokens that share a bit with another token of their set
        spare = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, spare = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at),
            ))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which node pairs may hold two sets that are similar enough."""
        bits, low, high, spare = self.levels[level]
        keep = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        a, b = a[keep], b[keep]
        shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
        # |A and B| / |A or B| >= p needs |A and B| >= p / (1 + p) * (|A| + |B|)
        keep[keep] = (100 + percent) * shared >= percent * (low[a] + low[b])
        return keep

    def candidates(self, percent: int):
        """Pairs of set positions that the bitmaps can't rule out, in chunks."""
        at_once = max(64, _PAIRS_AT_ONCE // (8 * self.levels[0][0].shape[1]))
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > at_once:
                stack += [(level, a[at_once:], b[at_once:]), (level, a[:at_once], b[:at_once])]
                continue
            keep = self._possible(level, a, b, percent)
            a, b = a[keep], b[keep]
            if not level:
                yield a, b
            elif len(a):
                child = np.arange(FANOUT)
                x = (a[:, None, None] * FANOUT + child[:, None] + 0 * child).ravel()
                y = (b[:, None, None] * FANOUT + 0 * child[:, None] + child).ravel()
                count = len(self.levels[level - 1][0])
                inside = (x < count) & (y < count) & ((x < y) if level == 1 else (x <= y))
                stack.append((level - 1, x[inside], y[inside]))

    def links(self, percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
        """Pairs of similar sets that connect every group of similar sets.

        Each returned pair is similar; a pair is left out only when other
        returned pairs, or equal ``known`` labels, already connect it.
        """
        if known is None:
            root = np.arange(len(self.sets))
        else:
            root = np.unique(known, return_inverse=True)[1][self.order]
        found = []
        for a, b in self.candidates(percent):
            apart = root[a] != root[b]
            for x, y in zip(a[apart].tolist(), b[apart].tolist()):
                if root[x] == root[y]:
                    continue
                p, q = self.sets[x], self.sets[y]
                both = np.sort(np.concatenate((p, q)), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared >= percent * (len(p) + len(q) - shared):
                    found.append((int(self.order[x]), int(self.order[y])))
                    root[root == root[y]] = root[x]
        return found
