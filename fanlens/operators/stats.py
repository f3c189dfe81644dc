"""Distributed statistics: medians, frequency tables, distinct counts, modes.

Every statistic is an aggregation that Spark partially combines on each
executor before the shuffle, so a hot value or a hot group never lands whole in
one task. The exact lower median is computed without sorting a column in one
place: quantile sketches and exact counts narrow the values down to a few, and
only those are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000
MOST_RANKED = 1_000_000  # distinct values that one task may rank for an exact median
SHARES = 1000  # evenly spaced quantiles among which a median's bracket is chosen


def _long_form(df: DataFrame, cols: list[str], by: list[str],
               value_type: str) -> DataFrame:
    """Unpivot ``cols`` into rows of (by..., column_name, x)."""
    wide = df.select(*[F.col(b) for b in by],
                     *[F.col(c).cast(value_type).alias(c) for c in cols])
    return wide.unpivot(by, cols, "column_name", "x")


def lower_medians(df: DataFrame, cols: list[str], by: list[str] | None = None,
                  accuracy: int = DEFAULT_ACCURACY, most_ranked: int = MOST_RANKED) -> DataFrame:
    """Exact lower median of each column, per group of ``by``.

    The lower median is the smallest value v with at least half of the non-null
    values at or below v; it is always a value of the data. Returns rows of
    (by..., column_name, median) for groups with at least one non-null value.

    ``by`` names labels with few values, as one row per group passes through
    the driver. The values themselves are narrowed in passes over ``df``
    (materialise it first if it is expensive):

    1. A quantile sketch per group gives two values that should enclose the median.
    2. While more than about ``most_ranked`` values of a group may lie between them,
       the values below, at, between and above the two are counted. The counts tell
       which part truly holds the median, and only that part is searched further.
    3. The distinct values left in between are counted and ranked.

    Each narrowing leaves about a three-hundredth of the values, so the number of
    passes grows with the logarithm of the rows, and the ranking never grows with them.
    """
    keys = list(by or []) + ["column_name"]
    long = _long_form(df, cols, keys[:-1], "double").where(F.col("x").isNotNull())
    values, ranks = long, {}
    while True:
        brackets, most = _brackets(values, keys, ranks, accuracy)
        if most <= most_ranked:
            return _ranked_medians(values, keys, brackets)
        parts, ranks = _median_parts(values, keys, brackets)
        values = (_with_group_rows(long, keys, parts, "first double, last double")
                  .where(F.col("x").between(F.col("first"), F.col("last"))).select(*keys, "x"))


def _with_group_rows(values: DataFrame, keys: list[str], rows: list[tuple], fields: str) -> DataFrame:
    """``values`` with the fields that ``rows`` hold for their group."""
    types = ", ".join(f"`{k}` {values.schema[k].dataType.simpleString()}" for k in keys)
    table = values.sparkSession.createDataFrame(rows, f"{types}, {fields}").coalesce(1)
    on = [F.col(f"l.`{k}`").eqNullSafe(F.col(f"r.`{k}`")) for k in keys]
    added = [F.col(f"r.{c}") for c in table.columns[len(keys):]]
    return values.alias("l").join(F.broadcast(table.alias("r")), on).select("l.*", *added)


def _brackets(values: DataFrame, keys: list[str], ranks: dict[tuple, int],
              accuracy: int) -> tuple[list[tuple], float]:
    """Rows of (keys..., rank, lo, hi): the median's rank in its group and two values around it;
    and about how many values of one group lie between its two at most.

    The sketch misses a rank by at most n/accuracy; the bracket leaves four times that.
    """
    shares = [i / SHARES for i in range(SHARES + 1)]
    found = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("x", shares, accuracy).alias("quantiles")).collect()
    slack = 4.0 / accuracy
    brackets, most = [], 0.0
    for row in found:
        key = tuple(row[k] for k in keys)
        rank = ranks.get(key, (row["n"] + 1) // 2)
        low = max(0, math.floor((rank / row["n"] - slack) * SHARES))
        high = min(SHARES, math.ceil((rank / row["n"] + slack) * SHARES))
        lo, hi = row["quantiles"][low], row["quantiles"][high]
        brackets.append((*key, rank, lo, hi))
        if lo != hi:
            most = max(most, row["n"] * (high - low) / SHARES)
    return brackets, most


def _median_parts(values: DataFrame, keys: list[str],
                  brackets: list[tuple]) -> tuple[list[tuple], dict[tuple, int]]:
    """The first and last value of the part of each group that holds its median, and the median's
    rank in that part. Parts lie below, at, between and above the two values of the bracket."""
    x, lo, hi = F.col("x"), F.col("lo"), F.col("hi")
    part = F.when(x < lo, 0).when(x == lo, 1).when(x < hi, 2).when(x == hi, 3).otherwise(4)
    counted = (_with_group_rows(values, keys, brackets, "rank bigint, lo double, hi double")
               .groupBy(*keys, "rank", part.alias("part"))
               .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("first"), F.max("x").alias("last")).collect())
    kept, ranks, passed = [], {}, {}
    for row in sorted(counted, key=lambda r: r["part"]):
        key = tuple(row[k] for k in keys)
        below = passed.get(key, 0)
        passed[key] = below + row["n"]
        if below < row["rank"] <= passed[key]:
            kept.append((*key, row["first"], row["last"]))
            ranks[key] = row["rank"] - below
    return kept, ranks


def _ranked_medians(values: DataFrame, keys: list[str], brackets: list[tuple]) -> DataFrame:
    """The value of the wanted rank in each group, found among the distinct values of its bracket.
    Fails if a bracket does not hold it."""
    counts = (_with_group_rows(values, keys, brackets, "rank bigint, lo double, hi double")
              .where(F.col("x") <= F.col("hi"))
              .groupBy(*keys, "rank", F.when(F.col("x") >= F.col("lo"), F.col("x")).alias("v"))
              .agg(F.count(F.lit(1)).alias("c")))
    running = Window.partitionBy(*keys).orderBy(F.col("v").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = F.col("upto") >= F.col("rank")
    outside = F.coalesce(F.max(F.col("v").isNull() & reached), F.lit(False)) | ~F.max(reached)
    return (counts.withColumn("upto", F.sum("c").over(running)).groupBy(*keys)
            .agg(F.when(outside, F.raise_error(F.lit("the median lies outside its bracket")).cast("double"))
                 .otherwise(F.min(F.when(reached, F.col("v")))).alias("median")))


def approx_medians(df: DataFrame, cols: list[str], by: list[str] | None = None,
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Approximate median of each column per group, as ``percentile_approx``.

    The value occurs in the data; its rank is within n/accuracy of the lower
    median's. Rows of (by..., column_name, median), for groups with values.
    """
    by = list(by or [])
    long = _long_form(df, cols, by, "double").where(F.col("x").isNotNull())
    return long.groupBy(*by, "column_name").agg(
        F.percentile_approx("x", 0.5, accuracy).alias("median"))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency table of each column: (column_name, value, count).

    Values are compared as text, exactly; null is its own group.
    """
    long = _long_form(df, cols, [], "string")
    return long.groupBy("column_name", F.col("x").alias("value")).agg(
        F.count(F.lit(1)).alias("count"))


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact number of distinct values of each column, null counting as one.

    (column_name, distinct_values). The values are first reduced to distinct
    (column, value) pairs, which Spark combines on each executor.
    """
    long = _long_form(df, cols, [], "string")
    pairs = long.groupBy("column_name", "x").agg(F.lit(1).alias("one"))
    return pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def approx_distinct_counts(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counts, null counting as one value.

    Values are unpivoted to (column_name, value) and one HyperLogLog++ sketch
    is kept per column; sketches merge across executors. ``rsd`` is the
    relative standard deviation of each estimate.
    """
    long = _long_form(df, cols, [], "string")
    return long.groupBy("column_name").agg(
        (F.approx_count_distinct("x", rsd)
         + F.max(F.when(F.col("x").isNull(), 1).otherwise(0))).alias("distinct_values"))


def summary_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, sample standard deviation, minimum and maximum of each column.

    One aggregation over all columns (one scan); rows of (column_name, mean,
    stddev, min_value, max_value).
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.struct(F.lit(c).alias("column_name"),
                             F.avg(x).alias("mean"),
                             F.stddev_samp(x).alias("stddev"),
                             F.min(x).alias("min_value"),
                             F.max(x).alias("max_value")).alias(c))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("s")).select("s.*")


def top_values(df: DataFrame, cols: list[str], k: int = 5,
               value_type: str = "double", salts: int = 64) -> DataFrame:
    """The ``k`` most frequent values of each column, null being a value.

    Ties go to the smaller value, null first. Rows of (column_name, rank,
    value, frequency). Value counts are ranked in two levels: first within
    (column, salt) buckets spread over the cluster, keeping each bucket's top
    k, then within each column over at most ``salts * k`` candidates. A
    column's global top k is always among its buckets' top k.
    """
    long = _long_form(df, cols, [], value_type)
    counts = long.groupBy("column_name", F.col("x").alias("value")).agg(
        F.count(F.lit(1)).alias("frequency"))
    order = [F.col("frequency").desc(), F.col("value").asc_nulls_first()]
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("value"), F.lit(salts)))
    local = F.row_number().over(Window.partitionBy("column_name", "salt").orderBy(*order))
    candidates = salted.withColumn("r", local).where(F.col("r") <= k)
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(*order))
    return (candidates.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("column_name", "rank", "value", "frequency"))


def ranked_limit(df: DataFrame, order: list[Column], k: int,
                 rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by a total order, numbered 1 to k."""
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias(rank_name), *df.columns)
