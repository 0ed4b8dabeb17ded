"""Repairs against a search over all edits, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re
from collections import defaultdict

from wavekit.llm.conversation_repair import repair_conversations
from wavekit.llm.repair_automaton import Repairs, letter

SCHEMA = "conv_id long, turn long, role string, text string, conversation long, place string, digest int"
WHOLE = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns):
    """Edits of (role, text, fault) turns by trying all of them, cheapest first, then by name."""
    n = len(turns)
    queue = [(0, "", 0, ())]
    seen = set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        if at == n and WHOLE.match("".join(r[0] for r, _ in out)):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
        state = (at, "".join(r[:1] for r, _ in out)[-1:], len(out) > 0)
        if state in seen:
            continue
        seen.add(state)
        able = lambda role: re.match(r"s?(ua)*u?\Z", "".join(r[:1] or "?" for r, _ in out) + (role[:1] or "?"))
        options = [("I", 5, 0, (role, "")) for role in ("user", "assistant")]
        if at < n:
            role, text, fault = turns[at]
            options.append(("D", 2, 1, None))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                options.append(("K", more, 1, (role, text)))
                options += [("R", 1 + more, 1, (new, text)) for new in ("user", "assistant")]
        for name, price, step, made in options:
            if made is None or able(made[0]):
                heapq.heappush(queue, (cost + price, audit + name, at + step, out + ((made,) if made else ())))


def expected(rows):
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        found[conv].append((turn is not None, turn or 0, role or "", hashlib.sha256((text or "").encode()).digest(), text or ""))
    out = {}
    for conv, turns in found.items():
        turns.sort()
        seen, judged = set(), []
        for _, _, role, _, text in turns:
            said = text.strip(" \t\n\x0b\x0c\r")
            fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
            seen.add((role, text))
            judged.append((role, text, fault))
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(judged))
        cost, audit, text = cheapest(judged)
        counts = [sum(f == name for *_, f in judged) for name in ("blank", "duplicate", "truncated")]
        out[conv] = (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
    return out


def made_up():
    rnd = random.Random(3)
    texts = ["Hello there.", "And then?", "It broke off", "Yes!", "", " \n", None, "Ends so. \t", "é."] + [f"Text {i}." for i in range(20)]
    rows = []
    for conv in range(150):
        for turn in range(rnd.randint(1, 9)):
            role = rnd.choice(["user", "assistant"]) if rnd.random() < 0.4 else ("user", "assistant")[turn % 2]
            role = rnd.choice(["system", "tool", None, "", role]) if rnd.random() < 0.2 else role
            rows.append((conv if conv else None, None if rnd.random() < 0.05 else 2 * turn // rnd.randint(1, 2), role, rnd.choice(texts), 1, "x", 1))
    return rows + rows[:30]


def test_repairs(spark):
    rows = made_up()
    got = repair_conversations(
        spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(5,), (999,)], "conv_id long")).collect()
    want = expected(rows)
    want[999] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert len(got) == len(want)
    for r in got:
        assert tuple(r)[1:] == want[r["conv_id"]], r


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_long_conversation(spark):
    """Pieces of a signature are put together in order."""
    rows = [(1, i, ("user", "assistant")[i % 2], f"Part {i}.", 1, "x", 1) for i in range(5001) if i != 4000]
    r, = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (r["gaps"], r["illegal"], r["cost"]) == (1, 1, 4)
    assert r["audit"] == "K" * 3999 + "D" + "K" * 999 + "D"


def test_endings_are_shared():
    """Longer conversations need no further nodes."""
    repairs = Repairs()
    rnd = random.Random(5)
    letters = [letter(r, f) for r in range(4) for f in range(4)]
    for text in sorted("".join(rnd.choices(letters, k=rnd.randint(0, 60))) for _ in range(3000)):
        repairs.of(text[::-1])
    assert len(repairs._endings.steps) < 300
