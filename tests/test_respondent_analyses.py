"""History, weights, privacy, renamed columns and language moves, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wavekit.operators import privacy, versions, weighting
from wavekit.operators.renames import column_rename_candidates
from wavekit.operators.submissions import latest_responses
from wavekit.plans import jobs
from wavekit.sources.waves import read_waves
from wavekit.spec import AGE_BAND_LABELS


def folder(sub):
    return os.path.join(os.environ["TEST_DATA_DIR"], sub)


def test_history_restores_any_past_state(spark):
    """The answers at a moment are the latest of those submitted until then."""
    waves = read_waves(spark, folder("odd"))
    history = jobs.response_history(spark, folder("odd")).cache()
    moment = dt.datetime(2023, 5, 20, tzinfo=dt.timezone.utc)
    then = {w: df.where(F.col("SubmittedAt") <= F.lit(moment)) for w, df in waves.items()}
    for at, expected in ((moment, then), (dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc), waves)):
        want = latest_responses(expected).drop("SubmittedAt")
        got = versions.answers_at(history, at).select(*want.columns)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    doubled = versions.response_history({w: df.unionAll(df) for w, df in waves.items()})
    assert Counter(map(str, doubled.collect())) == Counter(map(str, history.collect()))


def raked(units, rounds=20):
    """Weights by repeated scaling, respondent by respondent."""
    out = {}
    targets = [Counter(u[i] for u in units) for i in (2, 3)]
    for wave in {u[0] for u in units}:
        own = [u for u in units if u[0] == wave]
        weight = np.ones(len(own))
        for _ in range(rounds):
            for i, target in ((3, targets[1]), (2, targets[0])):
                total = defaultdict(float)
                for u, w in zip(own, weight):
                    total[u[i]] += w
                whole = sum(total.values())
                weight = np.array([w * (target[u[i]] / len(units)) / (total[u[i]] / whole) for u, w in zip(own, weight)])
        out |= {u[:2]: w / weight.mean() for u, w in zip(own, weight)}
    return out


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_survey_weights(spark, sub):
    country = lambda c: None if c is None else unicodedata.normalize("NFC", c).strip().lower()
    units = [
        (r["SurveyYear"], r["ResponseId"], country(r["Country"]), r["Age"] if r["Age"] in AGE_BAND_LABELS else "other")
        for r in jobs.latest_responses(spark, folder(sub)).collect()]
    got = {(r["SurveyYear"], r["ResponseId"]): r["weight"] for r in jobs.survey_weights(spark, folder(sub)).collect()}
    want = raked(units)
    assert got.keys() == want.keys()
    for key, weight in want.items():
        assert got[key] == pytest.approx(weight, rel=1e-9)


def test_drivers_add_up(spark):
    rows = jobs.language_change_drivers(spark, folder("sf0.01")).collect()
    assert {r["SurveyYear"] for r in rows} == {"2021", "2022", "2023", "2024"}
    for r in rows:
        assert r["mix_change"] + r["use_change"] == pytest.approx(r["share"] - r["prev_share"], abs=2e-9)


def test_release_by_hand(spark):
    """Made-up answers: groups of the wanted size stay, others lose the last answers first."""
    people = [("a", "b", "c")] * 3 + [("a", "b", "d"), ("a", "b", None), ("a", "x", None), ("a", "y", "z"), ("n", "n", "n"), (None, "b", "c")]
    df = spark.createDataFrame([("w", *p, 1) for p in people], "SurveyYear string, p string, q string, r string, n long")
    groups = df.groupBy("SurveyYear", "p", "q", "r").agg(F.sum("n").alias("n"))
    got = {tuple(r)[1:4]: r["shown"] for r in privacy.shown_answers(groups, ["p", "q", "r"], 2, "SurveyYear").collect()}
    assert got == {
        ("a", "b", "c"): 3, ("a", "b", "d"): 2, ("a", "b", None): 2, ("a", "x", None): 1, ("a", "y", "z"): 1,
        ("n", "n", "n"): 0, (None, "b", "c"): 0}


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_release_hides_everyone_in_a_group(spark, sub):
    personal = list(privacy.PERSONAL_ANSWERS)
    left = Counter((r["SurveyYear"], *(r[c] for c in personal)) for r in jobs.latest_responses(spark, folder(sub)).collect())
    want = Counter()
    for size in range(5, -1, -1):
        alike = Counter()
        for key, n in left.items():
            alike[key[: size + 1]] += n
        for key, n in list(left.items()):
            if alike[key[: size + 1]] >= 5:
                want[(*key[: size + 1], *[None] * (5 - size), size)] += left.pop(key)
    got = Counter((r["SurveyYear"], *(r[c] for c in personal), r["shown"]) for r in jobs.public_release(spark, folder(sub)).collect())
    assert got == want and min(got.values()) >= 5


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_rename_candidates(spark, sub):
    waves = read_waves(spark, folder(sub))
    shares = {}
    for wave, df in waves.items():
        held = defaultdict(Counter)
        for r in df.drop("Comments", "SubmittedAt").collect():
            for name, value in r.asDict().items():
                held[name].update(set() if value is None or value == "NA" else set(str(value).split(";")))
        shares[wave] = {c: {k: n / sum(held[c].values()) for k, n in held[c].items()} for c in df.columns}
    want = {}
    for a, b in itertools.pairwise(waves):
        old, new = set(waves[a].columns) - set(waves[b].columns), set(waves[b].columns) - set(waves[a].columns)
        for x in old:
            overlaps = {y: sum(min(s, shares[b][y].get(k, 0)) for k, s in shares[a][x].items()) for y in new}
            want |= {(b, x, y): (o, o > 0 and o > max(overlaps.values()) - 1e-12) for y, o in overlaps.items()}
    got = {tuple(r)[:3]: (r["overlap"], r["best"]) for r in jobs.column_rename_candidates(spark, folder(sub)).collect()}
    assert got.keys() == want.keys()
    for key, (overlap, best) in want.items():
        assert got[key] == (pytest.approx(overlap, abs=1e-12), best)


def test_equal_columns_overlap_fully(spark):
    old = spark.createDataFrame([("a;b",), ("a",), (None,), ("NA",)], "before string")
    new = spark.createDataFrame([("b;a;a", "x"), ("a", "y")] * 2, "after string, other string")
    rows = sorted(map(tuple, column_rename_candidates({"1": old, "2": new}).collect()))
    assert rows == [("2", "before", "after", 1.0, True), ("2", "before", "other", 0.0, False)]
    assert column_rename_candidates({"1": old, "2": old}).collect() == []


def test_recommendations_shuffle_no_candidates(spark):
    found = jobs.language_recommendations(spark, folder("sf0.001"))
    assert found.count() > 0
    # ranking happens inside each respondent's row
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_language_destinations(spark, sub):
    """The long-run shares against the solution of the linear equations."""
    used, wanted = defaultdict(set), defaultdict(set)
    items = lambda v: set() if v is None or v == "NA" else set(v.split(";"))
    for wave, df in read_waves(spark, folder(sub)).items():
        names = ("Respondent", "LanguageWorkedWith", "LanguageDesireNextYear") if wave == "2020" else (
            "ResponseId", "LanguageHaveWorkedWith", "LanguageWantToWorkWith")
        for r in df.select(*names).collect():
            used[wave, r[0]] |= items(r[1])
            wanted[wave, r[0]] |= items(r[2])
    got = defaultdict(dict)
    for r in jobs.language_destinations(spark, folder(sub)).collect():
        got[r["SurveyYear"]][r["language"]] = (r["used"], r["next_language"], r["pull"])
    for wave in {w for w, _ in used}:
        n, users = Counter(), Counter()
        for key in used:
            if key[0] == wave:
                users.update(used[key])
                n.update(itertools.product(used[key], wanted[key]))
        names = sorted({x for k in used if k[0] == wave for x in used[k] | wanted[k]})
        moves = np.array([[n[a, b] for b in names] for a in names], float)
        total = moves.sum(axis=1, keepdims=True)
        moves = np.where(total > 0, moves / np.maximum(total, 1), 1 / len(names))
        pull = np.linalg.solve(np.eye(len(names)) - 0.85 * moves.T, np.full(len(names), 0.15 / len(names)))
        assert got[wave].keys() == set(names)
        for a, p in zip(names, pull):
            best = min(((-n[a, b], b) for b in names if b != a and n[a, b]), default=(0, None))[1]
            assert got[wave][a] == (users[a], best, pytest.approx(p, abs=1e-12))


def test_weights_of_one_cell():
    import pandas as pd

    cells = pd.DataFrame({"age": ["x"], "country_key": [None], "n": [3], "age_target": [0.5], "country_target": [0.1]})
    assert weighting.rake(cells).tolist() == [1.0]
