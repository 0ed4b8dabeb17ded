"""Corpus operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wavekit.llm import (
    exact_dedup, language_id, mixing, ngram_join, packing, passage_dedup, perfect_hash, sharding, topk_search, url_filter,
)
from wavekit.llm.components import connected
from wavekit.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, id long, n long, size string, route int"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def made_up():
    """Random words; near copies, copies, shared passages and odd texts, all invented."""
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    texts = [prose(rnd.randint(20, 120)) for _ in range(40)]
    texts += [re.sub(r"^\S+ \S+", "other start", t) for t in texts[:12]]  # near copies
    texts += [texts[0], texts[0].replace(" ", " \n"), texts[1].upper()]  # copies but for white space, or case
    shared = prose(60)
    texts += [prose(15) + " " + shared + prose(15) for _ in range(5)] + ["ab " * 300, "x" * 900]
    texts += [None, None, "", "", " \t\n", "one", "one", "Two words", "a b c d e", "123 !!"]
    texts.append(prose(20_000))
    return [(i, t, ("en", "de", None)[i % 3], ("s1", "s2", None, "é", "Z")[i % 5 if i % 2 else 0], 7, 7, "x", 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with further columns, named like columns that the operators use."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_connected_components(spark):
    rnd = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(rnd.randint(100, 400), rnd.randint(100, 400)) for _ in range(150)] + [(5, 5)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = dict(map(tuple, connected(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {x: r for x, r in root.items() if x != r}


def test_suffix_array_orders_suffixes():
    rnd = np.random.default_rng(2)
    for _ in range(300):
        text = rnd.integers(0, rnd.integers(1, 5) + 1, rnd.integers(0, 40))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_perfect_hash_of_any_size():
    digests = np.frombuffer(b"".join(hashlib.sha256(b"document %d" % i).digest() for i in range(320)), perfect_hash.DIGEST)
    for n in range(301):
        seeds, slot = perfect_hash.build(digests[:n])
        assert sorted(slot) == list(range(n))
        slots = np.zeros(n, perfect_hash.DIGEST)
        slots[slot] = digests[:n]
        assert perfect_hash.look_up(digests, seeds, slots).tolist() == slot.tolist() + [-1] * (320 - n)


def shingles(text):
    words = WORDS.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    root = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets} and len(set(root.values())) < len(root) - 10


def test_large_groups_are_joined_in_tiles(docs, monkeypatch):
    whole = set(map(tuple, ngram_join.similar_documents(docs).collect()))
    monkeypatch.setattr(ngram_join, "TREE_SETS", 2)
    assert set(map(tuple, ngram_join.similar_documents(docs).collect())) == whole


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    expected = {(i, min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for first in (None, -5, 30, 10_000):
        assert set(map(tuple, exact_dedup.mark_repeats(docs, first).collect())) == expected


def test_repeated_passages(docs, rows, monkeypatch):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[k : k + 200] for t in texts.values() for k in range(len(t) - 199))
    expected, whole = set(), {}
    for i, t in texts.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        left = np.frombuffer(t, np.uint8)[~gone[:-1]].tobytes()
        spans = int(np.count_nonzero(gone[1:] < gone[:-1]))
        edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
        whole[i] = (left, list(zip(edges[::2], edges[1::2])))
        expected.add((i, len(t), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    cleaned = passage_dedup.remove_repeats(docs)
    assert {r["doc_id"]: (bytes(r["kept"]), list(map(tuple, r["spans"]))) for r in cleaned.collect()} == whole
    assert set(map(tuple, passage_dedup.summarize(cleaned).collect())) == expected
    monkeypatch.setattr(passage_dedup, "CROWDED", 1)
    assert set(map(tuple, passage_dedup.summarize(passage_dedup.remove_repeats(docs)).collect())) == expected


def test_shards_are_even(spark, docs, rows, tmp_path):
    got = sharding.hilbert_shards(docs, 4)
    assert got.columns == [*docs.columns, "curve", "shard", "slot"]
    got = got.collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r[: len(docs.columns)] == rows[r["doc_id"]]
    assert sorted(slots) == [0, 1, 2, 3] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    placed = sharding.document_shards(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in placed) == sorted(r[0] for r in rows)
    for r in placed:
        text = (rows[r["doc_id"]][1] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 1, zlib.crc32(text))


def test_level_bounds_count_all_values(spark):
    docs = spark.range(12_000).selectExpr("format_string('site%05d', id) AS source")
    assert sharding.value_bounds(docs, "source") == [f"site{i:05d}" for i in range(800, 12_000, 800)]


def test_filters_skip_files_of_shards(spark, tmp_path):
    rnd = random.Random(6)
    rows = [(i, "x" * n, rnd.choice(("en", "de", "fr")), rnd.choice("ABCDEF"), n) for i in range(3000) for n in [2 ** rnd.randint(1, 9)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    written = sharding.write_shards(docs, f"{tmp_path}/shards")
    assert sorted(r[:5] for r in written.collect()) == rows
    files = [pq.read_metadata(f).row_group(0) for f in tmp_path.glob("shards/shard=*/*.parquet")]
    assert len(files) == 16
    for k, name in ((2, "lang"), (3, "source"), (4, "n_chars")):
        ranges = [f.column(k).statistics for f in files]
        needed = {v: sum(s.min <= v <= s.max for s in ranges) for v in {r[k] for r in rows}}
        assert min(needed.values()) <= 12, (name, needed)


def test_most_sources_skip_half_of_the_files(spark, tmp_path):
    rnd = random.Random(7)
    sources = [f"src{i}" for i in range(20)] + ["src0"] * 10
    rows = [(i, "x" * 2 ** rnd.randint(1, 9), rnd.choice(("en", "de", "fr", "es")), rnd.choice(sources), 1) for i in range(8000)]
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int"), f"{tmp_path}/shards")
    ranges = [pq.read_metadata(f).row_group(0).column(3).statistics for f in tmp_path.glob("shards/shard=*/*.parquet")]
    needed = {s: sum(r.min <= s <= r.max for r in ranges) for s in set(sources)}
    assert sum(n <= len(ranges) / 2 for n in needed.values()) > len(needed) / 2, needed


def test_hilbert_curve_visits_neighbours(spark):
    n = F.col("id")
    cells = spark.range(4096).select((n % 16).alias("x"), (n / 16 % 16).cast("int").alias("y"), (n / 256).cast("int").alias("z"))
    got = sorted((r[3], r[:3]) for r in cells.select("*", sharding.hilbert_index(F.col("x"), F.col("y"), F.col("z"))).collect())
    assert [i for i, _ in got] == list(range(4096))
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for (_, a), (_, b) in zip(got, got[1:]))


def test_mix_reaches_targets(docs, rows):
    got = {r["doc_id"]: r for r in mixing.mix_sources(docs).collect()}
    assert len(got) == len(rows)
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        g = got[r[0]]
        assert g["size"] == len(WORDS.findall(r[1] or "")) and g["taken"] in (0, g["size"], 2 * g["size"])
        taken[r[3]] += g["taken"]
        target[r[3]] = g["target"]
        largest[r[3]] = max(largest[r[3]], g["size"])
    assert abs(sum(target.values()) - 1.5 * sum(g["size"] for g in got.values())) < 1e-6
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert set(map(tuple, mixing.mix_sources(docs.repartition(5)).collect())) == set(map(tuple, got.values()))


def test_mix_targets_by_hand(spark):
    """What is cut from sources at their limit goes to the others by weight, one round after the other."""
    rnd = random.Random(12)
    for _ in range(3):
        sizes = {name: rnd.choice((3, 40, 500, 6000)) for name in [*"bcdaé", None]}
        order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
        target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
        while open_:
            shares = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
            full = {s for s in open_ if shares[s] > 2 * sizes[s]} or open_
            for s in full:
                target[s] = min(shares[s], 2 * sizes[s])
                left -= target[s]
            open_ = open_ - full
        rows = [(10 * i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())]
        got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
        assert {list(sizes)[r["doc_id"] // 10]: r["target"] for r in got} == pytest.approx(target)


def test_repeated_rows_are_mixed_and_grouped_alike(spark, docs, rows):
    twice = docs.unionAll(docs)
    taken = defaultdict(list)
    for r in mixing.mix_sources(twice).collect():
        taken[r["doc_id"]].append(r["taken"])
    assert all(len(t) == 2 and t[0] == t[1] for t in taken.values())
    once = Counter(map(tuple, ngram_join.similar_documents(docs).collect()))
    assert Counter(map(tuple, ngram_join.similar_documents(twice).collect())) == once + once


def test_passages_of_rows_without_an_id(spark):
    """A passage repeated between rows with and without ids goes everywhere; lone texts stay."""
    rnd = random.Random(13)
    letters = lambda n: "".join(rnd.choices("abcdefgh ", k=n))
    shared = letters(300)
    texts = [shared, letters(20) + shared, letters(400), letters(400)]
    docs = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (None, texts[2]), (2, texts[3])], "doc_id long, text string")
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["kept"].decode()) for r in passage_dedup.remove_repeats(docs).collect())
    assert got == sorted([(False, 1, ""), (True, 0, texts[1][:20]), (True, 0, texts[2]), (False, 2, texts[3])])


def test_packing_is_whole_and_tight(docs, rows):
    got = packing.pack_documents(docs).collect()
    words = Counter()
    bins = defaultdict(list)
    for r in got:
        words[r["doc_id"]] += r["length"]
        if r["length"]:
            bins[r["bin_id"]].append((r["offset"], r["length"], r["capacity"]))
    assert words == {r[0]: len(WORDS.findall(r[1] or "")) for r in rows}
    for places in bins.values():
        end = 0
        for offset, length, capacity in sorted(places):
            assert offset == end and capacity == places[0][2]
            end += length
        assert places[0][2] == min(x for x in packing.LENGTHS if x >= end)


def test_packing_beats_a_single_length():
    """Made-up lengths, from a few words to a full sequence."""
    rnd = np.random.default_rng(9)
    sizes = sorted(np.minimum(8192, np.exp(rnd.normal(5.5, 1.5, 4000)).astype(int) + 1).tolist(), reverse=True)
    spent, used = {}, Counter()
    for lengths in (packing.LENGTHS, *[(x,) for x in packing.LENGTHS if x >= sizes[0]]):
        bins, offsets, capacities = packing.best_fit(sizes, lengths)
        fill = Counter()
        for size, b, offset in zip(sizes, bins, offsets):
            assert offset == fill[b]
            fill[b] += size
        assert all(fill[b] <= c for b, c in enumerate(capacities))
        spent[lengths] = sum(map(packing.sequence_cost, capacities))
        used[lengths] = len(set(capacities))
    assert used[packing.LENGTHS] >= 4
    assert spent[packing.LENGTHS] < 0.95 * min(cost for lengths, cost in spent.items() if lengths != packing.LENGTHS)


def test_top_k_is_exact(spark, monkeypatch):
    rnd = np.random.default_rng(3)
    x = rnd.normal(0, 0.2, (300, 12)).round(2)
    x[50:60] = x[0]  # ties
    odd = [(900, None), (901, [0.1, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    whole = np.floor(x.astype(np.float32).astype(float) * 256).astype(int)
    expected = set()
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(best, 1)}
    monkeypatch.setattr(topk_search, "BLOCK_VECTORS", 70)
    assert set(map(tuple, topk_search.top_k(vectors, F.col("vec_id") % 50 == 0).collect())) == expected
    # several groups of several blocks each; copies of queries for each group aren't broadcast
    for name, size in (("BLOCK_VECTORS", 20), ("BLOCK_QUERIES", 1), ("GROUP_BLOCKS", 4), ("GROUP_QUERIES", 2), ("SPREAD", 1)):
        monkeypatch.setattr(topk_search, name, size, raising=False)
    found = topk_search.top_k(vectors, F.col("vec_id") % 50 == 0)
    assert set(map(tuple, found.collect())) == expected
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    few = vectors.where("vec_id < 3 OR vec_id >= 900")
    assert topk_search.top_k(few, F.col("vec_id") % 50 == 0).count() == 2


def labelled(spark):
    """Made-up addresses with their labels."""
    unwanted = ["casino-royal", "bestcasino", "free-bets-now", "sportsbets", "free-spins", "free-money", "casino-live", "bets-and-odds"]
    wanted = ["museum", "library", "weather", "gardening", "thenews", "townhall", "cooking", "science", "history", "theatre", "nation"]
    rows = [(f"{start}{name}.test/{path}", label) for names, label in ((unwanted, "unwanted"), (wanted, "wanted"))
            for name in names for start, path in (("http://", "en/12"), ("https://www.", "de/77.html"), ("", "es/3"))]
    return spark.createDataFrame([*rows, (None, "wanted"), ("http://x.test", None)], "url string, label string")


def test_addresses_of_unseen_hosts(spark):
    """Addresses are learned on some hosts and judged on others."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labelled_urls.parquet"))
    host = F.regexp_replace(F.lower(F.regexp_extract("url", r"^(?:[^:/]*://)?([^/?#:]*)", 1)), r"^(www|m|blog)\.", "")
    table = table.withColumn("held_out", F.pmod(F.xxhash64(host), F.lit(4)) == 0)
    pages = table.where("held_out and url like '%://%'").select(F.col("url_id").alias("page_id"), "url", "label")
    got = url_filter.judge_urls(pages, url_filter.train(table.where("not held_out")), rules=(("none.invalid/", "block"),))
    right = got.join(pages, "page_id").select(F.avg(((F.col("verdict") == "block") == (F.col("label") == "unwanted")).cast("int"))).first()[0]
    assert right >= 0.85, right


def test_urls(spark):
    urls = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"), "http://b.Example.com/en/1?q": ("b.example.com", "/en/1", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://y.net/es/#t": ("y.net", "/es/", "net/es/", "block"), "http://com": ("com", "", None, "allow"),
        "http://free-casino-bets.org/en/": ("free-casino-bets.org", "/en/", None, "block"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("features", F.lit(1))
    got = url_filter.judge_urls(pages, url_filter.train(labelled(spark)))
    assert url_filter.judge_urls(pages.limit(0), url_filter.train(labelled(spark))).collect() == []
    assert [tuple(r) for r in got.orderBy("page_id").select("host", "path", "rule", "verdict").collect()] == list(urls.values())


def test_language_of_held_out_text(spark):
    rnd = random.Random(6)
    parts = {"aa": ["the", "ing", "and", "wh"], "bb": ["sch", "ung", "der", "ß"]}
    rows = [(i, " ".join("".join(rnd.choices(parts[lang], k=2)) for _ in range(rnd.randint(5, 200))), lang)
            for i, lang in enumerate(["aa", "bb"] * 150)] + [(900, None, "aa"), (901, "12 !", "bb"), (902, "the anding", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in language_id.identify_languages(docs, F.col("doc_id") % 3 != 1).collect()}
    held = [r for r in rows[:300] if r[0] % 3 == 1]
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in held) >= 0.98 * len(held)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und", "und", "aa"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
