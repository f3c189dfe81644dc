"""Cleaning of the catalogue export and the archive dumps.

Each step is a chain of projections and filters with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import (cents_to_usd, estimated_revenue, parse_range,
                                       range_midpoint, review_rating, to_integer)
from fanlens.functions.records import is_blank, is_json_object, parse_game_record
from fanlens.operators.relational import (drop_incomplete, filter_category, require_not_null,
                                          select_columns)
from fanlens.schemas import (CLEAN_GAMES_COLUMNS, CLEAN_TAGS_COLUMNS, CLEAN_WORKS_COLUMNS,
                             GAME_ANALYTIC_FIELDS, GAME_COUNTER_FIELDS, GAME_RECORD_FIELDS)


def export_records(lines: DataFrame) -> DataFrame:
    """Records of the JSON Lines export: one row per non-blank line.

    Returns the record fields as text plus ``is_object``; a line that is not a
    JSON object gives a row whose fields are all null.
    """
    kept = lines.where(~is_blank("line"))
    return kept.select(is_json_object("line").alias("is_object"),
                       parse_game_record("line").alias("r")).select(
        "is_object", *[F.col(f"r.{f}").alias(f) for f in GAME_RECORD_FIELDS])


def bad_export_lines(lines: DataFrame) -> DataFrame:
    """Non-blank export lines that are not JSON objects (repeats kept)."""
    return lines.where(~is_blank("line") & ~is_json_object("line"))


def clean_game_records(records: DataFrame) -> DataFrame:
    """The cleaned games table from game records with text fields.

    Keeps the 15 analytic fields, drops records with a null among them (empty
    text stays), then derives dollar prices, owner bounds and midpoint, review
    total and rating, and estimated revenue. Derived values may be null.
    """
    selected = drop_incomplete(select_columns(records, GAME_ANALYTIC_FIELDS))
    typed = selected.select(
        to_integer("appid").alias("appid"),
        "name", "developer", "publisher", "discount", "owners",
        *[to_integer(c).alias(c) for c in GAME_COUNTER_FIELDS],
        cents_to_usd("price").alias("price_usd"),
        cents_to_usd("initialprice").alias("initialprice_usd"),
    )
    low, high = parse_range(F.col("owners"))
    total, rating = review_rating(F.col("positive"), F.col("negative"))
    derived = typed.withColumns({
        "owners_low": low,
        "owners_high": high,
    }).withColumns({
        "owners_mid": range_midpoint(F.col("owners_low"), F.col("owners_high")),
        "total_reviews": total,
        "rating": rating,
    }).withColumn("estimated_revenue",
                  estimated_revenue(F.col("price_usd"), F.col("owners_mid")))
    return derived.select(*CLEAN_GAMES_COLUMNS)


def clean_games(lines: DataFrame) -> DataFrame:
    """Clean the JSON Lines catalogue export (one row per kept line)."""
    return clean_game_records(export_records(lines))


WORKS_REQUIRED = ["creation_date", "word_count", "tags"]


def clean_works(works_raw: DataFrame) -> DataFrame:
    """Works with a creation date, word count and tags, five columns kept.

    Values are copied unchanged; repeated rows stay repeated.
    """
    kept = require_not_null(works_raw, WORKS_REQUIRED)
    return select_columns(kept, CLEAN_WORKS_COLUMNS)


def clean_tags(tags_raw: DataFrame, category: str = "Fandom") -> DataFrame:
    """Named tags of one type (case-sensitive), with the type column dropped."""
    named = require_not_null(filter_category(tags_raw, "type", category), ["name"])
    return select_columns(named, CLEAN_TAGS_COLUMNS)


def kept_by_cleaning(table: str) -> Column:
    """Whether a raw row survives cleaning, as a predicate on the raw columns
    (the export's parsed record fields for ``game_lines``), so row counts
    before and after cleaning come from one aggregation."""
    if table == "works_raw":
        columns = WORKS_REQUIRED
    elif table == "game_lines":
        columns = GAME_ANALYTIC_FIELDS
    elif table == "tags_raw":
        return (F.col("type") == F.lit("Fandom")) & F.col("name").isNotNull()
    else:
        raise ValueError(f"unknown table: {table}")
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return condition
