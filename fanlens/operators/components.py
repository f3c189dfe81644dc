"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.session import cut_lineage


def _stars(edges: DataFrame) -> bool:
    """Whether every id has one root, which has none itself."""
    ends = edges.select("id", F.lit(1).alias("above"), F.lit(0).alias("below")).union(
        edges.select("root", F.lit(0), F.lit(1)))
    open_ends = ends.groupBy("id").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    return open_ends.where("above + below > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (smallest id that links reach) of every linked id but the roots.

    ``links`` has two columns of one type, numbers or text. Links are redirected in turn to the
    smallest neighbour on either side and on the smaller side, until only stars are left.
    Every step writes its links, which are never more than it began with.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("root"))
                        .where("id != root").distinct(), "links")
    while not _stars(edges):
        both = edges.union(edges.select("root", "id")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least(F.min("other"), F.first("id")).alias("root"))
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("id"), "root").distinct()
        least = large.groupBy("id").agg(F.min("root").alias("first"))
        small = (large.join(least, "id").where("root != first").select(F.col("root").alias("id"), "first")
                 .union(least).toDF("id", "root").distinct())
        edges = cut_lineage(small, "links")
    return edges
