"""Profiles of the raw and cleaned tables.

Each profile computes its statistics in as few scans as Spark allows: one
aggregation for all summary statistics of a table, one grouped count per
frequency table, and two passes for exact medians.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import threshold_flag, to_number
from fanlens.functions.records import is_json_object, variant_kind
from fanlens.operators.relational import lowercase_columns
from fanlens.operators.stats import (approx_distinct_counts, approx_medians, lower_medians,
                                     summary_stats, top_values, value_counts)
from fanlens.plans.cleaning import export_records
from fanlens.session import cut_lineage
from fanlens.schemas import GAME_DISTINCT_FIELDS, GAME_NUMERIC_COLUMNS


def frequency_tables(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Frequency tables of several tables' columns plus a row count per table.

    ``tables`` maps a source name to (table, columns). Rows of (source,
    column_name, value, count); null is its own value; the row count has
    column_name '*' and a null value.
    """
    parts = []
    for source, (df, cols) in tables.items():
        rows = df.agg(F.count(F.lit(1)).alias("count")).select(
            F.lit("*").alias("column_name"), F.lit(None).cast("string").alias("value"), "count")
        counts = value_counts(df, cols).unionByName(rows)
        parts.append(counts.select(F.lit(source).alias("source"), "column_name", "value", "count"))
    return reduce(DataFrame.unionByName, parts)


def raw_game_distinct_counts(lines: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct values of eleven export fields (null counts as a value; a number
    equals its digit text), plus the '*' row count of non-blank lines.

    The exact form is one pass: values are counted per (field, value), and per
    field the number of groups is its distinct count while the summed counts
    give the number of rows. Without any records, all counts are 0.
    """
    records = export_records(lines)
    if exact:
        per_field = value_counts(records, GAME_DISTINCT_FIELDS).groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_values"), F.sum("count").alias("rows"))
        rows = F.max("rows")
    else:
        total = records.agg(F.count(F.lit(1)).alias("distinct_values")).select(
            F.lit("*").alias("column_name"), "distinct_values")
        per_field = approx_distinct_counts(records, GAME_DISTINCT_FIELDS).unionByName(total)
        rows = F.max(F.when(F.col("column_name") == "*", F.col("distinct_values")))
    counts = {c: F.max(F.when(F.col("column_name") == c, F.col("distinct_values")))
              for c in GAME_DISTINCT_FIELDS} | {"*": rows}
    listed = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                F.coalesce(n, F.lit(0)).cast("bigint").alias("distinct_values"))
                       for c, n in counts.items()])
    return per_field.agg(listed.alias("r")).select(F.explode("r").alias("r")).select("r.*")


def numeric_games(games: DataFrame) -> DataFrame:
    """The sixteen numeric game columns as doubles (discount read as a number)."""
    return games.select(*[(to_number(c) if c == "discount" else F.col(c).cast("double")).alias(c)
                          for c in GAME_NUMERIC_COLUMNS])


def column_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, lower median, sample stddev, min and max of each column."""
    stats = summary_stats(df, cols)
    medians = lower_medians(df, cols).select("column_name", "median")
    return stats.join(medians, "column_name", "left").select(
        "column_name", "mean", "median", "stddev", "min_value", "max_value")


def profile_games(games: DataFrame) -> DataFrame:
    """Statistics of the sixteen numeric game columns; the numeric columns are
    written once and read by the summary aggregate and the median passes."""
    return column_profile(cut_lineage(numeric_games(games), "numeric_games"),
                          GAME_NUMERIC_COLUMNS)


def approx_game_medians(games: DataFrame) -> DataFrame:
    numeric = numeric_games(games)
    medians = approx_medians(numeric, GAME_NUMERIC_COLUMNS)
    names = numeric.sparkSession.createDataFrame(
        [(c,) for c in GAME_NUMERIC_COLUMNS], "column_name string")
    return names.join(medians, "column_name", "left").select("column_name", "median")


def game_column_modes(games: DataFrame, k: int = 5) -> DataFrame:
    return top_values(numeric_games(games), GAME_NUMERIC_COLUMNS, k=k)


def top_rated_split(games: DataFrame) -> DataFrame:
    flagged = games.select(threshold_flag("rating", 0.8).alias("is_top_rated"))
    return flagged.groupBy("is_top_rated").agg(F.count(F.lit(1)).alias("games"))


def lowercased_text(games: DataFrame) -> DataFrame:
    lowered = lowercase_columns(games, ["name", "developer", "publisher"])
    return lowered.select("appid", "name_clean", "developer_clean", "publisher_clean")


def word_counts(works: DataFrame) -> DataFrame:
    return works.select(to_number("word_count").alias("word_count"))


def profile_works(works: DataFrame) -> DataFrame:
    """Word-count statistics of cleaned works in one row.

    The parsed word counts (one double per work) are written once; the summary
    aggregate and the two median passes read that narrow table instead of the
    works.
    """
    wc = cut_lineage(word_counts(works), "word_counts")
    stats = wc.agg(
        F.count("word_count").alias("numeric_works"),
        F.avg("word_count").alias("mean_word_count"),
        F.stddev_samp("word_count").alias("stddev_word_count"),
        F.min("word_count").alias("min_word_count"),
        F.max("word_count").alias("max_word_count"),
        F.when(F.count(F.lit(1)) > 0,
               F.sum(threshold_flag("word_count", 10000)) / F.count(F.lit(1)))
        .alias("long_fic_share"))
    median = lower_medians(wc, ["word_count"]).select(F.col("median").alias("median_word_count"))
    # Both sides hold exactly one row (a global aggregate), so the join is 1x1.
    joined = stats.withColumn("_k", F.lit(0)).join(
        median.withColumn("_k", F.lit(0)), "_k", "left")
    return joined.select("numeric_works", "mean_word_count", "median_word_count",
                         "stddev_word_count", "min_word_count", "max_word_count",
                         "long_fic_share")


def word_count_modes(works: DataFrame, k: int = 5) -> DataFrame:
    top = top_values(word_counts(works), ["word_count"], k=k)
    return top.select("rank", F.col("value").alias("word_count"),
                      F.col("frequency").alias("works"))


def long_fic_split(works: DataFrame) -> DataFrame:
    flagged = works.select(threshold_flag(to_number("word_count"), 10000).alias("is_long_fic"))
    return flagged.groupBy("is_long_fic").agg(F.count(F.lit(1)).alias("works"))


def language_folded(works: DataFrame) -> DataFrame:
    return works.groupBy(F.lower("language").alias("language_clean")).agg(
        F.count(F.lit(1)).alias("works"))


def approx_word_count_median(works: DataFrame) -> DataFrame:
    return word_counts(works).agg(
        F.percentile_approx("word_count", 0.5, 10000).alias("median_word_count"))


def repeated_rows(df: DataFrame, source: str) -> DataFrame:
    """rows, distinct_rows, repeated_groups and extra_copies of a table
    (rows equal in every column, nulls equal, are one distinct row)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_groups"),
    ).select(F.lit(source).alias("source"),
             F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "distinct_rows",
             "repeated_groups",
             (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint")
             .alias("extra_copies"))


def owner_range_failures(games: DataFrame) -> DataFrame:
    return games.where(F.col("owners_low").isNull() | F.col("owners_high").isNull()) \
        .select("appid", "owners", "owners_low", "owners_high")


def export_field_types(lines: DataFrame) -> DataFrame:
    """How many records of the JSON Lines export hold each type of value in each field:
    (field, json_type, records).

    ``json_type`` is string, integer, decimal, boolean, object, array, null, or absent
    for records without the field. The last value of a repeated field counts. The
    number of records returns to the driver.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    records = lines.where(is_json_object("line"))
    parsed = records.select(F.from_json("line", "map<string,variant>").alias("typed"),
                            F.from_json("line", "map<string,string>").alias("texts"))
    fields = F.arrays_zip(F.map_keys("typed").alias("field"), F.map_values("typed").alias("value"),
                          F.map_values("texts").alias("text"))
    last = F.filter("fields", lambda f, i: ~F.exists(
        F.slice("fields", i + 2, F.size("fields")), lambda later: later["field"] == f["field"]))
    kind = variant_kind(F.col("f.value"))
    json_type = (F.when(F.col("f.value").isNull() | (kind == "VOID"), "null")
                 .when(kind.isin("STRING", "BOOLEAN", "OBJECT", "ARRAY"), F.lower(kind))
                 .when(F.col("f.text").rlike("^-?[0-9]+\\z"), "integer").otherwise("decimal"))
    counts = (parsed.select(fields.alias("fields")).select(F.explode(last).alias("f"))
              .groupBy("f.field", json_type.alias("json_type"))
              .agg(F.count("*").alias("records")))
    absent = (counts.groupBy("field").agg((F.lit(records.count()) - F.sum("records")).alias("records"))
              .where("records > 0").select("field", F.lit("absent").alias("json_type"), "records"))
    return counts.unionByName(absent)
