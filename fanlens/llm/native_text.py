"""Column expressions on texts: words are runs of characters other than white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.session import cut_lineage

#: Space, tab, newline, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def trimmed(text: Column) -> Column:
    """The text without white space at its ends; null reads as empty."""
    return F.btrim(F.coalesce(text.cast("string"), F.lit("")), F.lit(WHITE_SPACE))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array if there are none."""
    return F.filter(F.split(trimmed(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words of a text."""
    inner = trimmed(text)
    return F.when(inner == "", F.lit(0)).otherwise(F.size(F.split(inner, r"[\x20\x09-\x0D]+"))).cast("bigint")


def one_text_per_id(docs: DataFrame) -> DataFrame:
    """``doc_id`` (bigint) and ``text``, with one row for each doc_id that is not null.

    Ids are mostly unique already, which a count of ids alone shows; then no text
    is moved. Of several rows, the smallest text stays. Null ids all stay.
    """
    known = docs.select("doc_id", "text")
    if docs.schema["doc_id"].dataType != T.LongType():  # a needless cast keeps joins from sharing a shuffle
        known = known.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    repeated = known.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").drop("count")
    if repeated.isEmpty():
        return known
    single = known.where("doc_id is not null").groupBy("doc_id").agg(F.min("text").alias("text"))
    return cut_lineage(single.union(known.where("doc_id is null")), "texts")
