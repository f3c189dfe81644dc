"""Nearest-row joins, publishers' fan works and the revenue fit against plain Python.

All games, works and figures are made up for the tests.
"""

from __future__ import annotations

import json
import math
import random

import numpy as np
import pytest

from fanlens.operators.nearest import nearest
from fanlens.plans import market
from fanlens.plans.archive import tag_sets
from fanlens.schemas import GAME_ANALYTIC_FIELDS


@pytest.mark.parametrize("partitions", [1, 7])
def test_nearest_matches_comparing_all(spark, partitions):
    rng = random.Random(partitions)
    # Most rows share one group, and many share one place in it.
    def some(n, first):
        return [(i, rng.choice([1.0, 1.0, 1.0, 2.0, 3.0]), rng.choice([0.5, rng.randint(0, 64) / 64]))
                for i in range(first, first + n)]

    rows, others = some(300, 0), [o for o in some(60, 1000) if o[1] != 3.0]
    schema = "id int, grp double, at double"
    found = nearest(spark.createDataFrame(rows, schema), spark.createDataFrame(others, schema), "grp", "at", "id", partitions)
    got = {r["id"]: r["nearest"] and r["nearest"]["id"] for r in found.collect()}
    want = {i: min(((abs(a - at), o) for o, g, a in others if g == grp), default=(0, None))[1] for i, grp, at in rows}
    assert got == want


def test_nearest_of_nothing(spark):
    schema = "id int, grp double, at double"
    row, empty = spark.createDataFrame([(1, 1.0, 1.0)], schema), spark.createDataFrame([], schema)
    assert [r["nearest"] for r in nearest(row, empty, "grp", "at", "id").collect()] == [None]
    assert nearest(empty, row, "grp", "at", "id").collect() == []


def test_publishers_count_each_work_once(spark):
    games = spark.createDataFrame(
        [(1, "Elm", 5.0), (1, "elm", 5.0), (2, "ELM", 2.0), (3, "Oak", None), (4, "", 1.0), (None, "Oak", 9.0)],
        "appid bigint, publisher string, estimated_revenue double")
    matches = spark.createDataFrame([(1, "Ash"), (2, "Frost"), (3, "Frost"), (None, "Ash")], "appid bigint, fandom_name string")
    tags = spark.createDataFrame([("1", "Ash"), ("2", "Frost"), ("3", "Frost")], "id string, name string")
    works = spark.createDataFrame([("1+2+3",), ("1",), ("1",), ("3+9",), ("9",)], "tags string")
    got = {tuple(r) for r in market.publisher_fan_works(games, matches, works, tags).collect()}
    assert got == {("elm", 2, 2, 7.0, 2, 4), ("oak", 1, 1, None, 1, 2), ("", 1, 0, 1.0, 0, 0)}


def test_publishers_of_one_fandom_do_not_multiply_its_works(spark, monkeypatch):
    rng = random.Random(3)
    fandoms = [f"Fandom {i}" for i in range(7)]
    games = [(i, rng.choice(["Elm", "elm", "Oak", "Fir", "Yew", None]), float(i)) for i in range(40)]
    matches = [(i, rng.choice(fandoms[:2] * 3 + fandoms)) for i in range(36)]
    works = [rng.sample(range(8), rng.randint(1, 6)) for _ in range(200)]  # tag 7 has no fandom
    tag_rows = []

    def recorded(works, tags):
        tag_rows.append(tags.count())
        return tag_sets(works, tags)

    monkeypatch.setattr(market, "tag_sets", recorded)
    got = market.publisher_fan_works(
        spark.createDataFrame(games, "appid bigint, publisher string, estimated_revenue double"),
        spark.createDataFrame(matches, "appid bigint, fandom_name string"),
        spark.createDataFrame([("+".join(map(str, w)),) for w in works], "tags string"),
        spark.createDataFrame([(str(i), name) for i, name in enumerate(fandoms)], "id string, name string"))
    own = {}
    for appid, publisher, _ in games:
        own.setdefault(publisher and publisher.lower(), set()).update(int(f[-1]) for a, f in matches if a == appid)
    assert {r["publisher_clean"]: (r["fandoms"], r["fan_works"]) for r in got.collect()} == {
        p: (len(f), sum(bool(f & set(w)) for w in works)) for p, f in own.items()}
    assert tag_rows == [len({f for _, f in matches})]


FIT = "fic_count bigint, price_usd double, rating double, estimated_revenue double"


def test_revenue_fit_matches_least_squares(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 9999), rng.choice([0.99, 9.99, 59.99]), rng.random(), math.exp(rng.gauss(9, 2))) for _ in range(80)]
    left_out = [(5, 0.0, 0.5, 9.0), (5, 1.0, None, 9.0), (5, 1.0, 0.5, 0.0), (5, 1.0, 0.5, None)]
    got = market.revenue_drivers(spark.createDataFrame(rows + left_out, FIT)).collect()
    x = np.array([[1, math.log(f), math.log(p), r] for f, p, r, _ in rows])
    y = np.array([math.log(v) for *_, v in rows])
    beta, rss, *_ = np.linalg.lstsq(x, y)
    errors = np.sqrt(rss[0] / (len(rows) - 4) * np.diag(np.linalg.inv(x.T @ x)))
    assert [r["term"] for r in got] == ["intercept", "ln_fic_count", "ln_price_usd", "rating"]
    assert np.allclose([r["coefficient"] for r in got], beta) and np.allclose([r["std_error"] for r in got], errors)
    assert {r["games"] for r in got} == {80}


@pytest.mark.parametrize("rows", [
    [], [(i + 1, float(i * i + 1), 0.1 * i * i, 5.0 + i) for i in range(4)],  # too few games
    [(i + 1, 9.99, (i * 7 % 11) / 11, 5.0 + i) for i in range(30)],  # one price for all
    [(i + 1, float(i % 7 + 1), 2 * math.log(i + 1) - math.log(i % 7 + 1), 5.0 + i) for i in range(30)],
])
def test_revenue_fit_of_dependent_terms_is_null(spark, rows):
    got = market.revenue_drivers(spark.createDataFrame(rows, FIT)).collect()
    assert [(r["coefficient"], r["std_error"], r["games"]) for r in got] == [(None, None, len(rows))] * 4


def test_engagement_of_games_by_their_tags(spark):
    fields = {name: 1 for name in GAME_ANALYTIC_FIELDS}

    def line(appid, tags, **other):
        return json.dumps(fields | {"appid": appid} | other)[:-1] + f"{tags}}}"

    lines = [line(1, ', "tags": {"RPG": 5, "rpg ": null}'), line("1", ', "tags": {"War": {"a": 1}, "War": 2}'),
             line(1, ', "tags": {"RPG": 1}'), line(1, ', "tags": {"Lost": 1}', name=None), line(2, ', "tags": "{\\"RPG\\": 1}"'),
             line(3, ', "tags": {"RPG": 1}, "tags": []'), line(4, ""), line("x", ', "tags": {"RPG": 1}'), "", '{"tags"',
             line(5, ', "tags": {}, "tags": {"RPG": 2}')]
    tags = market.game_tags(spark.createDataFrame([(text,) for text in lines], "line string"))
    assert sorted(map(tuple, tags.collect())) == [(1, "RPG"), (1, "War"), (1, "rpg "), (5, "RPG")]
    labelled = spark.createDataFrame(
        [(1, 1, 0, 5.0, 10.0), (5, 0, 1, 0.0, 0.0), (2, 1, 1, 1.0, None), (None, 0, 0, 1.0, 4.0)],
        "appid long, is_top_rated int, is_high_female_engagement int, price_usd double, estimated_revenue double")
    assert {tuple(r) for r in market.engagement_by_game_tag(labelled, tags).collect()} == {
        ("RPG", 2, 1, 1, 10.0), ("War", 1, 1, 0, 10.0), ("rpg ", 1, 1, 0, 10.0), (None, 2, 1, 1, 4.0)}
