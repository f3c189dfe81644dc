"""Distributed statistics checked against plain Python on generated rows."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fanlens.operators.prefix import running_total
from fanlens.operators.stats import (approx_medians, distinct_counts, lower_medians,
                                     top_values)


def lower_median(values):
    v = sorted(values)
    return v[math.ceil(len(v) / 2) - 1] if v else None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"),
                          st.one_of(st.none(), st.integers(-50, 50))), max_size=60),
       st.integers(1, 6))
def test_lower_median_matches_sorting(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, x int").repartition(partitions)
    got = {(r["g"], r["median"]) for r in lower_medians(df, ["x"], by=["g"]).collect()}
    want = set()
    for g in "abc":
        vals = [x for gg, x in rows if gg == g and x is not None]
        if vals:
            want.add((g, float(lower_median(vals))))
    assert got == want


@pytest.mark.parametrize("n", [1, 2, 4, 5000, 30001])
def test_lower_median_large_and_tied(spark, n):
    rng = random.Random(n)
    # Heavy ties around the middle stress the bracketing step.
    values = [rng.choice([100, 100, 100, rng.randint(0, 10 ** 6)]) for _ in range(n)]
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    got = lower_medians(df, ["x"], accuracy=1000).first()["median"]
    assert got == float(lower_median(values))
    approx = approx_medians(df, ["x"]).first()["median"]
    rank = sum(1 for v in values if v <= approx)
    assert abs(rank - math.ceil(n / 2)) <= 0.0001 * n + 1 or approx == float(lower_median(values))


@pytest.mark.parametrize("values", [
    [10.0 ** (i % 300) for i in range(5000)],  # widely spread
    [0.0] * 2500 + [1.0] * 2500,  # two values share all rows
    [float(i) for i in range(9000)] + [float("nan"), float("inf"), -float("inf")],
])
def test_lower_median_narrows_until_few_values_are_left(spark, values):
    rows = [(g, v) for v in values for g in (None, "a")] + [("b", 1.0), ("b", None), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = {r["g"]: r["median"] for r in lower_medians(df, ["x"], by=["g"], most_ranked=3).collect()}
    ordered = sorted(values, key=lambda v: (math.isnan(v), v))
    want = ordered[math.ceil(len(values) / 2) - 1]
    assert got == {None: want, "a": want, "b": 1.0}


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(None, "1"), (None, "1"), ("1", None)], "a string, b string")
    got = {r["column_name"]: r["distinct_values"] for r in distinct_counts(df, ["a", "b"]).collect()}
    assert got == {"a": 2, "b": 2}


def test_top_values_ties_and_null(spark):
    df = spark.createDataFrame([(None,), (None,), (1.0,), (3.0,), (2.0,), (2.0,)], "x double")
    rows = top_values(df, ["x"], k=3, salts=4).orderBy("rank").collect()
    assert [(r["rank"], r["value"], r["frequency"]) for r in rows] == [
        (1, None, 2), (2, 2.0, 2), (3, 1.0, 1)]


def test_running_total_matches_prefix_sums(spark):
    rng = random.Random(3)
    rows = [(p, rng.randint(0, 9)) for p in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "page long, records long")
    got = {r["page"]: r["total"] for r in running_total(df, "page", "records", "total",
                                                         partitions=5).collect()}
    acc, want = 0, {}
    for p, c in sorted(rows):
        acc += c
        want[p] = acc
    assert got == want
