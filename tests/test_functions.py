"""Column functions on small hand-made rows, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fanlens.functions.columns import (main_title_key, normalize_title, parse_range,
                                       range_midpoint, threshold_flag, to_integer, to_number)
from fanlens.functions.records import is_json_object
from fanlens.plans.archive import explode_ids

TITLES = [
    ("Star Forge: Ember Tide", "star forge ember tide", "star forge"),
    ("Star Forge (Video Game)", "star forge", "star forge"),
    ("Miner's Luck™", "miner s luck", "miner s luck"),
    ("Café Noir", "caf noir", "caf noir"),
    ("星の旅", "", ""),
    ("A (b (c) d) E", "a d e", "a d e"),
    ("Open (paren", "open paren", "open paren"),
    ("Sky(beta)Line", "skyline", "skyline"),
    ("Alpha (x: y) Beta", "alpha beta", "alpha beta"),
    ("Re:Start", "re start", "re"),
    (":Lead", "lead", ""),
]


def test_title_keys(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "t string")
    rows = df.select("t", normalize_title("t").alias("n"),
                     main_title_key("t", "literal").alias("lit"),
                     main_title_key("t", "main_title").alias("main")).collect()
    got = {r["t"]: (r["n"], r["lit"], r["main"]) for r in rows}
    for title, norm, main in TITLES:
        assert got[title] == (norm, norm, main), title


def test_normalising_twice_changes_nothing(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES] + [("  MiXeD  Case ",)], "t string")
    once = df.select(normalize_title("t").alias("n"))
    twice = once.select(normalize_title("n").alias("n2"), "n").collect()
    assert all(r["n"] == r["n2"] for r in twice)


@pytest.mark.parametrize("text,low,high,mid", [
    ("20,000 .. 50,000", 20000.0, 50000.0, 35000.0),
    ("0..20,000", 0.0, 20000.0, 10000.0),
    ("100 ..", 100.0, None, None),
    ("n/a", None, None, None),
    ("", None, None, None),
])
def test_owner_range(spark, text, low, high, mid):
    df = spark.createDataFrame([(text,)], "o string")
    lo, hi = parse_range(F.col("o"))
    row = df.select(lo.alias("lo"), hi.alias("hi")).select(
        "lo", "hi", range_midpoint(F.col("lo"), F.col("hi")).alias("mid")).first()
    assert (row["lo"], row["hi"], row["mid"]) == (low, high, mid)


def test_number_parsing(spark):
    df = spark.createDataFrame([(" 42 ",), ("abc",), ("",), ("1e3",), ("12.5",), (None,),
                                ("1,000",)], "x string")
    rows = df.select(to_number("x").alias("d"), to_integer("x").alias("i")).collect()
    assert [r["d"] for r in rows] == [42.0, None, None, 1000.0, 12.5, None, None]
    assert [r["i"] for r in rows] == [42, None, None, None, None, None, None]


def test_threshold_flag_is_strict_and_null_safe(spark):
    df = spark.createDataFrame([(10000.0,), (10001.0,), (None,)], "w double")
    assert [r[0] for r in df.select(threshold_flag("w", 10000)).collect()] == [0, 1, 0]


def test_explode_ids_keeps_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([("1+2+2",), ("3+",), (None,)], "tags string")
    tokens = sorted(r["tag_id"] for r in explode_ids(df).collect())
    assert tokens == ["", "1", "2", "2", "3"]


def test_line_breaks_end_no_number(spark):
    df = spark.createDataFrame([("12\n",), (" 12 ",)], "t string")
    low, high = parse_range(F.concat(F.lit("1 .. "), F.col("t")))
    assert df.select(to_number("t"), to_integer("t"), low, high).collect() == [
        (None, None, 1.0, None), (12.0, 12, 1.0, None)]


def test_json_objects_stand_alone(spark):
    objects = ['{"a":1}', "{}", ' {"a":{"b":[1,2]}} \n', '{"a":1,"a":2}', '{"text":"],\\"follows\\":0}"}']
    others = ['{"a":1},"b":{"c":2}', '{"a":1},{"b":2}', '{"a":1} x', '{"a":1}]', '[{"a":1}]', '"x"', "1", "", None,
              '{"a":1', '{"a":1}}', "null", '{"a":1}{"b":1}', '{"a":1}],"x":[1']
    df = spark.createDataFrame([(t,) for t in objects + others], "t string")
    assert [r[0] for r in df.select(is_json_object("t")).collect()] == [True] * len(objects) + [False] * len(others)
