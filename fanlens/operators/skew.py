"""Joins that keep hot keys out of the shuffle, and a sketch that finds these keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: A key is hot if it holds more than one in so many rows; there can't be more such keys.
HOT_SHARE = 1000


def frequent_keys(df: DataFrame, key: str, share: int = HOT_SHARE) -> list[str]:
    """Values of ``key`` that hold more than one in ``share`` of its rows: fewer than ``share``.

    A frequent-items sketch counts them in one pass without a shuffle. It tracks enough
    values to miss none; one that holds slightly less may be returned too.
    """
    sketch = F.expr(f"approx_top_k(`{key}`, {share}, {20 * share})")
    top, rows = df.where(F.col(key).isNotNull()).agg(sketch, F.count(F.lit(1))).first()
    return [entry["item"] for entry in top or [] if entry["count"] * share > rows]


def _salted_join(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str,
                 hot_keys: list[str], salts: int) -> DataFrame:
    """Inner join whose hot keys are spread: rows by hash, their lookup rows repeated per part."""
    part = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))
    spread = rows.withColumn("_part", F.when(F.col(row_key).isin(hot_keys), part).otherwise(0))
    parts = F.when(F.col(lookup_key).isin(hot_keys), F.sequence(F.lit(0), F.lit(salts - 1))) \
        .otherwise(F.array(F.lit(0)))
    repeated = lookup.withColumn("_lookup_part", F.explode(parts))
    return spread.join(repeated, (F.col(row_key) == F.col(lookup_key))
                       & (F.col("_part") == F.col("_lookup_part"))).drop("_part", "_lookup_part")


def lookup_join(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str,
                hot_keys: list[str] | None = None, unique: bool = True, salts: int = 64) -> DataFrame:
    """Inner join of ``rows`` to ``lookup``, which holds at most one row per key.

    Without ``hot_keys``, :func:`frequent_keys` finds them in a pass over ``rows``.

    With ``unique=False`` the lookup may hold any number of rows per key; rows of
    hot keys are then dealt into ``salts`` parts, each of which meets all lookup
    rows of its key.

    Rows are read once. They first meet a broadcast of the lookup rows for
    ``hot_keys`` (at most ``len(hot_keys)`` rows). For the shuffle join with the remaining lookup rows, a hot row's
    join key is replaced by a value spread over the cluster that matches
    nothing, so a hot key holding a large share of ``rows`` never lands in one
    shuffle partition. Rows matched by neither join drop out.
    """
    if hot_keys is None:
        hot_keys = frequent_keys(rows, row_key)
    if not unique:
        return _salted_join(rows, lookup, row_key, lookup_key, hot_keys, salts)
    lookup_cols = list(lookup.columns)
    hot_rows = lookup.where(F.col(lookup_key).isin(hot_keys))
    hot_side = F.broadcast(hot_rows.select(*[F.col(c).alias(f"_h_{c}") for c in lookup_cols]))
    cold_side = lookup.where(~F.col(lookup_key).isin(hot_keys)).select(
        *[F.col(c).alias(f"_c_{c}") for c in lookup_cols])
    is_hot = F.col(row_key).isin(hot_keys)
    # Normalised keys never start with a control character, so this misses.
    spread = F.concat(F.lit("\u0001"), F.xxhash64(*[F.col(c) for c in rows.columns])
                      .cast("string"))
    step = rows.join(hot_side, F.col(row_key) == F.col(f"_h_{lookup_key}"), "left") \
        .withColumn("_key", F.when(is_hot, spread).otherwise(F.col(row_key)))
    joined = step.join(cold_side, F.col("_key") == F.col(f"_c_{lookup_key}"), "left")
    matched = joined.where(F.col(f"_h_{lookup_key}").isNotNull()
                           | F.col(f"_c_{lookup_key}").isNotNull())
    return matched.select(*[F.col(c) for c in rows.columns],
                          *[F.coalesce(F.col(f"_h_{c}"), F.col(f"_c_{c}")).alias(c)
                            for c in lookup_cols])


def stored_lookup_join(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str) -> DataFrame:
    """Inner join of stored ``rows``, which are read twice, to ``lookup``.

    Rows of hot keys meet a broadcast of their few lookup rows and are never shuffled;
    the others take part in a join that has no hot key.
    """
    hot_keys = frequent_keys(rows, row_key)
    same = F.col(row_key) == F.col(lookup_key)
    near = rows.where(F.col(row_key).isin(hot_keys)).join(
        F.broadcast(lookup.where(F.col(lookup_key).isin(hot_keys))), same)
    far = rows.where(~F.col(row_key).isin(hot_keys)).join(lookup, same)
    return near.unionByName(far)
