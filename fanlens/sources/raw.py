"""Loaders for the four raw inputs, stored as Parquet under one folder.

``game_pages`` holds fetched catalogue API pages, ``game_lines`` the lines of
the JSON Lines catalogue export, and ``works_raw`` / ``tags_raw`` the two
archive CSV dumps. The dumps are all text and, as CSV, carry no difference
between an empty field and a missing one, so empty text reads as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.schemas import TAGS_RAW_COLUMNS, WORKS_RAW_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def empty_as_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Read empty text as null, as a CSV reader does."""
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def load_game_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "game_pages")).select(
        "page", "fetched_at", "body")


def load_game_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "game_lines")).select("line")


def load_works_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(base_dir, "works_raw"))
    return archive_dump(raw, WORKS_RAW_COLUMNS)


def load_tags_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(base_dir, "tags_raw"))
    return archive_dump(raw, TAGS_RAW_COLUMNS)


def archive_dump(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Archive dump columns as text, empty text as null.

    Accepts the dump's CSV header name ``creation date`` for
    ``creation_date``.
    """
    if "creation_date" in columns and "creation_date" not in raw.columns \
            and "creation date" in raw.columns:
        raw = raw.withColumnRenamed("creation date", "creation_date")
    return empty_as_null(raw.select(*[F.col(c).cast("string").alias(c) for c in columns]),
                         columns)
