"""The hot-key join returns exactly the rows of a plain inner join."""

from __future__ import annotations

import random

import pytest

from fanlens.operators.skew import frequent_keys, lookup_join, stored_lookup_join


@pytest.mark.parametrize("unique", [True, False])
def test_lookup_join_equals_plain_join(spark, unique):
    rng = random.Random(11)
    keys = ["", "a", "b", "c", None]
    # A third of the rows carry the hot empty key.
    rows = [(i, "" if i % 3 == 0 else rng.choice(keys)) for i in range(300)]
    lookup = [("", "hot-1"), ("a", "a-1"), ("b", "b-1"), ("zz", "none")]
    if not unique:
        lookup += [("", "hot-2"), ("a", "a-2")]
    left = spark.createDataFrame(rows, "row_id int, k string").repartition(4)
    right = spark.createDataFrame(lookup, "lk string, payload string")
    got = sorted(tuple(r) for r in lookup_join(left, right, "k", "lk", hot_keys=[""],
                                                unique=unique).collect())
    want = sorted((rid, k, lk, p) for rid, k in rows for lk, p in lookup
                  if k is not None and k == lk)
    assert got == want
    found = lookup_join(left, right, "k", "lk", unique=unique)  # hot keys are looked for
    assert sorted(tuple(r) for r in found.collect()) == want
    assert sorted(tuple(r) for r in stored_lookup_join(left, right, "k", "lk").collect()) == want


def test_frequent_keys_misses_none(spark):
    keys = ["hot"] * 400 + ["warm"] * 30 + [None] * 500 + [f"k{i % 5000}" for i in range(9000)]
    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(5)
    assert frequent_keys(df, "k", share=50) == ["hot"]
    assert set(frequent_keys(df, "k", share=400)) == {"hot", "warm"}
    assert frequent_keys(df.limit(0), "k") == []
