"""Checks against brute force and error bounds for jobs without exact SQL."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from wavekit.operators import approx, pay, stacks, usage
from wavekit.operators.conform import harmonize
from wavekit.operators.submissions import latest_responses
from wavekit.plans import tables
from wavekit.sources.waves import read_waves


@pytest.fixture(scope="module")
def h(spark, sf01):
    return harmonize(read_waves(spark, sf01)).persist()


def respondent_items(h, column):
    sets = defaultdict(set)
    for r in h.select("SurveyYear", "ResponseId", column).collect():
        if r[column] is not None:
            sets[(r["SurveyYear"], r["ResponseId"])].update(r[column].split(";"))
    return sets


def test_frequent_stacks_match_brute_force(h):
    sets = respondent_items(h, "LanguageHaveWorkedWith")
    got = {(r["SurveyYear"], tuple(r["items"])): r["respondents"] for r in stacks.frequent_stacks(h).collect()}
    for wave in {w for w, _ in sets}:
        tx = [s for (w, _), s in sets.items() if w == wave]
        need = 0.05 * len(tx)
        counts = Counter()
        for s in tx:
            for k in range(1, len(s) + 1):
                for combo in itertools.combinations(sorted(s), k):
                    counts[combo] += 1
        expected = {c: v for c, v in counts.items() if v >= need}
        mine = {items: v for (w, items), v in got.items() if w == wave}
        assert mine == expected, wave


def test_rules_follow_from_frequent_sets(h):
    sets = {(r["SurveyYear"], tuple(r["items"])): r["respondents"] for r in stacks.frequent_stacks(h).collect()}
    for r in stacks.stack_association_rules(h).collect():
        a = tuple(r["antecedent"])
        whole = tuple(sorted(a + (r["consequent"],)))
        conf = sets[(r["SurveyYear"], whole)] / sets[(r["SurveyYear"], a)]
        assert r["confidence"] == pytest.approx(conf) and conf >= 0.6
        single = sets[(r["SurveyYear"], (r["consequent"],))]
        n = sets[(r["SurveyYear"], whole)] / r["support"]
        assert r["lift"] == pytest.approx(conf / (single / n))


def test_components_match_union_find(h):
    pairs = {(r["SurveyYear"], r["language"], r["database"]): r["n_ld"] for r in usage.technology_lift(h).collect()}
    big_n = {}
    for r in usage.technology_lift(h).select("SurveyYear", "n_ld", "support").collect():
        big_n[r["SurveyYear"]] = round(r["n_ld"] / r["support"])
    got = {(r["SurveyYear"], r["node"]): (r["component"], r["component_size"]) for r in stacks.technology_components(h).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (w, l, d), n in pairs.items():
        a, b = (w, "language:" + l), (w, "database:" + d)
        find(a), find(b)
        if n >= 0.01 * big_n[w]:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in got:
        groups[find(node)].append(node)
    for members in groups.values():
        smallest = min(m[1] for m in members)
        for m in members:
            assert got[m] == (smallest, len(members))


def test_approx_language_users_within_bound(spark, h):
    exact = {
        (r["SurveyYear"], r["Country"], r["item"]): r["n"]
        for r in usage.holdings(h, "LanguageHaveWorkedWith", keys=["SurveyYear", "Country", "ResponseId"])
        .groupBy("SurveyYear", "Country", "item").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    est = {(r["SurveyYear"], r["Country"], r["language"]): r["estimated_respondents"] for r in approx.approx_language_users(h).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= 0.05 * v for k, v in exact.items())
    doubled = approx.approx_language_users(h.unionByName(h)).collect()
    assert {(r[0], r[1], r[2]): r[3] for r in doubled} == est


def test_approx_top_languages_thresholds(h):
    n = {r["SurveyYear"]: r["count"] for r in h.groupBy("SurveyYear").count().collect()}
    f = Counter()
    for r in h.select("SurveyYear", "LanguageHaveWorkedWith").collect():
        if r[1] is not None:
            for item in set(r[1].split(";")):
                f[(r[0], item)] += 1
    got = {(r["SurveyYear"], r["language"]): r["estimated_rows"] for r in approx.approx_top_languages(h).collect()}
    for key, v in f.items():
        if v >= 0.05 * n[key[0]]:
            assert abs(got[key] - v) <= 0.005 * n[key[0]]
        if v < 0.045 * n[key[0]]:
            assert key not in got


def test_approx_quantiles_rank_error(spark, sf01):
    waves = read_waves(spark, sf01)
    pays = defaultdict(list)
    for r in pay.latest_pay(waves, ("Country",)).collect():
        pays[(r["SurveyYear"], r["Country"])].append(r["pay"])
    for r in pay.approx_compensation_quantiles(waves).collect():
        xs = sorted(pays[(r["SurveyYear"], r["Country"])])
        n = len(xs)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert v in xs
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_exact_quartiles_match_linear_interpolation(spark, sf01):
    waves = read_waves(spark, sf01)
    pays = defaultdict(list)
    for r in pay.latest_pay(waves, ("Country",)).collect():
        pays[(r["SurveyYear"], r["Country"])].append(r["pay"])

    def q(xs, p):
        pos = 1 + p * (len(xs) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        return xs[lo - 1] + (pos - lo) * (xs[hi - 1] - xs[lo - 1])

    for r in pay.compensation_by_country(waves).collect():
        xs = sorted(pays[(r["SurveyYear"], r["Country"])])
        assert (r["p25"], r["p50"], r["p75"]) == pytest.approx((q(xs, 0.25), q(xs, 0.5), q(xs, 0.75)))


def test_stratified_sample_bounds_and_reproducible(spark, sf01):
    units = latest_responses(read_waves(spark, sf01)).persist()
    a = approx.stratified_sample(units, 0.1, seed=3)
    b = approx.stratified_sample(units, 0.1, seed=3)
    assert Counter(a.collect()) == Counter(b.collect())
    sizes = Counter((r["SurveyYear"], r["Country"]) for r in units.select("SurveyYear", "Country").collect())
    taken = Counter((r["SurveyYear"], r["Country"]) for r in a.select("SurveyYear", "Country").collect())
    for key, n in sizes.items():
        sd = math.sqrt(n * 0.1 * 0.9)
        assert n * 0.1 - 3 * sd - 1 <= taken[key] <= n * 0.1 + 3 * sd + 1


def test_merge_any_batching_equals_latest(spark, sf001, tmp_path):
    from wavekit.operators.conform import harmonize_with_time

    waves = read_waves(spark, sf001)
    rows = harmonize_with_time(waves)
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=5)
    table = "merge_batching_check"
    for batch in [parts[2], parts[0], parts[1], parts[0]]:  # out of order, one replayed
        result = tables.upsert_latest(batch, table, buckets=4)
    expected = latest_responses(waves)
    assert Counter(result.collect()) == Counter(expected.select(*result.columns).collect())


def test_upsert_keeps_the_bucket_count_of_its_table(spark, sf001):
    from wavekit.operators.conform import harmonize_with_time

    rows = harmonize_with_time(read_waves(spark, sf001))
    first, second = rows.randomSplit([0.5, 0.5], seed=11)
    table = "merge_bucket_count_check"
    tables.upsert_latest(first, table, buckets=3)
    with pytest.raises(ValueError):
        tables.upsert_latest(second, table, buckets=5)
    result = tables.upsert_latest(second, table)
    assert tables.table_buckets(spark, table) == 3
    stored = {r[0] for r in spark.table(table).select(tables.BUCKET).distinct().collect()}
    assert stored <= {0, 1, 2}
    expected = latest_responses(read_waves(spark, sf001))
    assert Counter(result.collect()) == Counter(expected.select(*result.columns).collect())


def test_bucket_count_grows_with_input_bytes():
    assert tables.buckets_for_bytes(0) == 1
    assert tables.buckets_for_bytes(512 * 1024 * 1024) == 1
    assert tables.buckets_for_bytes(512 * 1024 * 1024 + 1) == 2
    assert tables.buckets_for_bytes(100 * 1024**4) == 204800  # grows without a cap


def test_upsert_continues_a_table_found_on_storage(spark, sf001):
    from wavekit.operators.conform import harmonize_with_time

    rows = harmonize_with_time(read_waves(spark, sf001))
    first, second = rows.randomSplit([0.5, 0.5], seed=13)
    table = "merge_recovered_check"
    tables.upsert_latest(first, table, buckets=3)
    spark.sql(f"DROP TABLE {table}")  # the catalog forgets it; its files stay, as in a new session
    result = tables.upsert_latest(second, table)
    assert tables.table_buckets(spark, table) == 3
    expected = latest_responses(read_waves(spark, sf001))
    assert Counter(result.collect()) == Counter(expected.select(*result.columns).collect())


def test_upsert_survives_an_interrupted_swap(spark, sf001, monkeypatch):
    from wavekit.operators.conform import harmonize_with_time
    from wavekit.plans import publish

    rows = harmonize_with_time(read_waves(spark, sf001))
    first, second = rows.randomSplit([0.5, 0.5], seed=17)
    table = "merge_interrupted_check"
    tables.upsert_latest(first, table, buckets=2)

    def interrupted(df, name, *args, **kwargs):
        """Some old partitions are gone and one new one is there when the job dies."""
        publish.publish_partitions(df.where("SurveyYear = '2020'"), name, *args, **kwargs)
        publish.delete_path(spark, f"{publish.table_location(spark, name)}/SurveyYear=2021")
        raise RuntimeError("interrupted")

    with monkeypatch.context() as m:
        m.setattr(tables, "publish_partitions", interrupted)
        with pytest.raises(RuntimeError, match="interrupted"):
            tables.upsert_latest(second, table)
    spark.sql(f"DROP TABLE {table}")  # a new session's catalog doesn't know the table
    expected = latest_responses(read_waves(spark, sf001))
    small = second.where("SurveyYear = '2024'").limit(1)
    for batch in (small, second):  # another batch may come before the replay
        result = tables.upsert_latest(batch, table)
        assert Counter(result.collect()) == Counter(expected.select(*result.columns).collect())
