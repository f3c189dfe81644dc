"""Small named transforms the cleaning and analysis steps are made of."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def select_columns(df: DataFrame, cols: list[str],
                   rename: dict[str, str] | None = None) -> DataFrame:
    """Project ``cols`` in order, renaming some of them."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols])


def require_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose named columns are all non-null."""
    return reduce(lambda d, c: d.where(F.col(c).isNotNull()), cols, df)


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows without a null (or NaN) in any column of ``subset`` (default all);
    empty text stays."""
    return df.na.drop(how="any", subset=subset)


def filter_category(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly (case-sensitive)."""
    return df.where(F.col(col) == F.lit(value))


def paid_only(df: DataFrame, price_col: str = "price_usd") -> DataFrame:
    """Rows with a price above 0; null prices drop out too."""
    return df.where(F.col(price_col) > 0)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def sort_by(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows ordered by ``cols`` ascending."""
    return df.orderBy(*cols)


def preview(df: DataFrame, cols: list[str], n: int, order: list[Column] | None = None) -> DataFrame:
    """``n`` rows of some columns; pass ``order`` for a repeatable choice."""
    picked = df.select(*cols)
    return (picked.orderBy(*order) if order else picked).limit(n)


def union_matches(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of two match results, aligned by column name."""
    return a.unionByName(b)


def dedupe_matches(df: DataFrame, keys: list[str], prefer: list[Column]) -> DataFrame:
    """One row per key: the first by ``prefer`` (a total order makes the choice
    repeatable)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*prefer))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def attach_scalars(df: DataFrame, scalars: dict[str, object]) -> DataFrame:
    """Add driver-side scalars (such as a few global medians) as literal
    columns."""
    return df.withColumns({k: F.lit(v) for k, v in scalars.items()})


def lowercase_columns(df: DataFrame, cols: list[str], suffix: str = "_clean") -> DataFrame:
    """Add ``<col>_clean``: the column in Unicode lower case, not trimmed."""
    return df.withColumns({f"{c}{suffix}": F.lower(F.col(c)) for c in cols})
