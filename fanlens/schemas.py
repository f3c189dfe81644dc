"""Declared schemas and column lists of the catalogue and archive tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one game record as the catalogue API and its JSON Lines export
# deliver them. Every field is read as text: a JSON number arrives as its digit
# text, so 1499 and "1499" compare equal, and a nested object or list arrives
# as compact JSON text in source key order.
GAME_RECORD_FIELDS = [
    "appid", "name", "developer", "publisher", "score_rank", "positive",
    "negative", "userscore", "owners", "average_forever", "average_2weeks",
    "median_forever", "median_2weeks", "price", "initialprice", "discount",
    "ccu", "tags", "languages", "genre",
]
GAME_RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in GAME_RECORD_FIELDS])

# The 15 record fields the cleaned games table is built from; a record with a
# null among them is dropped.
GAME_ANALYTIC_FIELDS = [
    "appid", "name", "developer", "publisher", "price", "initialprice",
    "discount", "owners", "average_forever", "average_2weeks",
    "median_forever", "median_2weeks", "ccu", "positive", "negative",
]

# Integer activity and review counters of a game record.
GAME_COUNTER_FIELDS = [
    "average_forever", "average_2weeks", "median_forever", "median_2weeks",
    "ccu", "positive", "negative",
]

# The cleaned games table, in stored order.
CLEAN_GAMES_SCHEMA = T.StructType([
    T.StructField("appid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("discount", T.StringType()),
    T.StructField("owners", T.StringType()),
    T.StructField("average_forever", T.LongType()),
    T.StructField("average_2weeks", T.LongType()),
    T.StructField("median_forever", T.LongType()),
    T.StructField("median_2weeks", T.LongType()),
    T.StructField("ccu", T.LongType()),
    T.StructField("positive", T.LongType()),
    T.StructField("negative", T.LongType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("initialprice_usd", T.DoubleType()),
    T.StructField("owners_low", T.DoubleType()),
    T.StructField("owners_high", T.DoubleType()),
    T.StructField("owners_mid", T.DoubleType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("estimated_revenue", T.DoubleType()),
])
CLEAN_GAMES_COLUMNS = CLEAN_GAMES_SCHEMA.fieldNames()

# The sixteen numeric columns of the cleaned games table that are profiled.
GAME_NUMERIC_COLUMNS = [
    "discount", "average_forever", "average_2weeks", "median_forever",
    "median_2weeks", "ccu", "positive", "negative", "price_usd",
    "initialprice_usd", "owners_low", "owners_high", "owners_mid",
    "total_reviews", "rating", "estimated_revenue",
]

# The eleven raw export fields whose distinct values are counted.
GAME_DISTINCT_FIELDS = [
    "appid", "name", "price", "initialprice", "discount", "owners",
    "average_forever", "average_2weeks", "ccu", "positive", "negative",
]

# Columns the flat CSV export puts first, in this order, when present.
CATALOGUE_CSV_PREFERRED = [
    "appid", "name", "developer", "publisher", "score_rank", "owners",
    "average_forever", "average_2weeks", "median_forever", "median_2weeks",
    "ccu", "price", "initialprice", "discount", "tags", "languages", "genre",
]

# Archive dumps: all text.
WORKS_RAW_COLUMNS = ["creation_date", "language", "restricted", "complete",
                     "word_count", "tags"]
TAGS_RAW_COLUMNS = ["id", "type", "name", "canonical", "cached_count",
                    "merger_id"]
CLEAN_WORKS_COLUMNS = ["creation_date", "language", "complete", "word_count",
                       "tags"]
CLEAN_TAGS_COLUMNS = ["id", "name", "canonical", "cached_count", "merger_id"]


def all_text(columns: list[str]) -> T.StructType:
    """A schema of nullable text columns."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


GAME_PAGES_SCHEMA = T.StructType([
    T.StructField("page", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
GAME_LINES_SCHEMA = all_text(["line"])
WORKS_RAW_SCHEMA = all_text(WORKS_RAW_COLUMNS)
TAGS_RAW_SCHEMA = all_text(TAGS_RAW_COLUMNS)
