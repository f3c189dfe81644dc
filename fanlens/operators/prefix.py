"""Running totals over an ordered key, computed without a single-task window.

Rows are range-partitioned by the order key. Each partition sums its own rows
in order, the per-partition totals (one row per partition) give each
partition's offset, and a row's running total is its partition's offset plus
its running sum within the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fanlens.session import cut_lineage


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  partitions: int | None = None) -> DataFrame:
    """``df`` with ``out_col`` = sum of ``value_col`` over all rows whose
    ``order_col`` is at or before this row's (ties by the value's arrival are
    not split: the key must be unique)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(order_col))
                         .withColumn("_part", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_part").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value_col).over(within))
    totals = ranged.groupBy("_part").agg(F.sum(value_col).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a size bound set by ``n``.
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    joined = local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return joined.withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_part", "_local", "_offset")
