"""Join of each row to the nearest row of another table, by distance along one column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.session import cut_lineage


def nearest(rows: DataFrame, others: DataFrame, by: str, at: str, tie: str,
            partitions: int | None = None) -> DataFrame:
    """``rows`` with ``nearest``: the row of ``others`` that has the same value of ``by`` and the
    closest value of ``at``, ties going to the lowest ``tie``; null if none has that ``by``.

    Both tables have ``by`` and ``at`` without nulls. They are sorted together into ranges, and
    each row looks for the nearest other row before and after it. The first and last other row of
    each range stand for it in ranges without one, so neither a popular value of ``by`` nor one
    of ``at`` has to fit into a single task.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = F.min(F.struct(tie, *[c for c in others.columns if c != tie]))
    places = others.groupBy(by, at).agg(found.alias("other"))
    both = rows.select(by, at, F.struct(*rows.columns).alias("row")).unionByName(places, allowMissingColumns=True)
    ranged = cut_lineage(both.withColumn("spread", F.xxhash64("row")).repartitionByRange(n, by, at, "spread")
                         .withColumn("range", F.spark_partition_id()), "nearest")
    place = F.when(F.col("other").isNotNull(), F.struct(at, "other"))
    ranges = Window.partitionBy(by).orderBy("range")
    edges = (ranged.groupBy("range", by).agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .select("range", by,
                     F.last("last", True).over(ranges.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                     F.last("first", True).over(Window.partitionBy(by).orderBy(F.desc("range"))
                                                .rowsBetween(Window.unboundedPreceding, -1)).alias("later")))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    up = Window.partitionBy("range", by).orderBy(F.asc(at), F.col("row").isNotNull()).rowsBetween(*so_far)
    down = Window.partitionBy("range", by).orderBy(F.desc(at), F.col("row").isNotNull()).rowsBetween(*so_far)
    beside = ranged.select("range", by, at, "row", F.last(place, True).over(up).alias("below"),
                           F.last(place, True).over(down).alias("above")).where(F.col("row").isNotNull())
    choices = F.filter(F.array(F.coalesce("below", "earlier"), F.coalesce("above", "later")), lambda c: c.isNotNull())
    ranked = F.transform(choices, lambda c: F.struct(F.abs(c[at] - F.col(at)).alias("distance"), c["other"].alias("other")))
    return beside.join(edges, ["range", by]).select(at, ranked.alias("ranked"), "row").select(
        "row.*", F.array_min("ranked")["other"].alias("nearest"))
