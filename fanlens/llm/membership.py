"""A first sieve for joins that keep few rows of a wide table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ids share so many bits, which bounds what is broadcast to 2**20 rows of 64 bits.
FILTER_BITS = 1 << 26


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``doc_id`` is in the only column of ``ids``, and a few others.

    Each id sets one bit, chosen by its hash. An exact join has to follow; it then
    moves little more than the rows that it keeps. With very many ids the sieve
    lets more rows pass, but it never holds back one that belongs.
    """
    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bits = (ids.select(place(F.col(ids.columns[0])).alias("at"))
            .groupBy(F.shiftright("at", 6).alias("_word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("_bits")))
    return (rows.withColumn("_at", place(F.col("doc_id"))).withColumn("_word", F.shiftright("_at", 6))
            .join(F.broadcast(bits), "_word").where(F.getbit("_bits", F.expr("cast(_at & 63 as int)")) == 1)
            .select(*rows.columns))
