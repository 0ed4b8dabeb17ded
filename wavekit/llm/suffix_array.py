"""Suffix arrays in linear time, by grouping suffixes on their Lyndon prefixes.

The groups are worked off from the highest down.  Each member's nearest
unfinished position to the left is its previous smaller suffix; that suffix's
prefix goes on with the member's, which moves it up within its own group.  The
finished groups then give the order, from the lowest suffix up.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> list[int]:
    """The positions of ``text`` in the order of their suffixes; an end sorts lowest."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    first = np.flatnonzero(np.diff(np.asarray(text)[order], prepend=-1))
    sizes = np.diff(np.append(first, n))
    head, slot = np.zeros(n, np.int64), np.zeros(n, np.int64)
    head[order], slot[order] = np.repeat(first, sizes), np.arange(n)
    tail = np.zeros(n + 1, np.int64)
    tail[first] = first + sizes
    order, head, slot, tail = order.tolist(), head.tolist(), slot.tolist(), tail.tolist()
    left, right = list(range(-1, n)), list(range(1, n + 2))  # unfinished neighbours

    end = n
    while end:
        start = head[order[end - 1]]
        if end - start == 1:
            i = order[start]
            parent, after = left[i], right[i]
            right[parent], left[after] = after, parent
            if parent >= 0:
                low = head[parent]
                top = tail[low] - 1
                if top > low:
                    at, other = slot[parent], order[top]
                    order[at], order[top], slot[other], slot[parent] = other, parent, at, top
                    head[parent], tail[top], tail[low] = top, top + 1, top
            end = start
            continue
        times: dict[int, int] = {}
        for i in sorted(order[start:end]):
            parent, after = left[i], right[i]
            right[parent], left[after] = after, parent
            if parent >= 0:
                times[parent] = times.get(parent, 0) + 1
        parents, level = list(times), 1
        while parents:
            moved: dict[int, int] = {}
            for p in parents:
                low = head[p]
                top = moved.get(low, tail[low]) - 1
                at, other = slot[p], order[top]
                order[at], order[top], slot[other], slot[p] = other, p, at, top
                moved[low] = top
            for low, new in moved.items():
                if new > low:
                    top = tail[low]
                    tail[new], tail[low] = top, new
                    for p in order[new:top]:
                        head[p] = new
            level += 1
            parents = [p for p in parents if times[p] >= level]
        end = start

    free, out, placed = list(range(n)), [0] * n, bytearray(n)
    for k in range(-1, n):
        i = (n if k < 0 else out[k]) - 1
        while i >= 0 and not placed[i]:
            group = head[i]
            out[free[group]] = i
            free[group] += 1
            placed[i] = 1
            i = left[i]
    return out
