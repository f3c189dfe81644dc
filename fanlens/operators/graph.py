"""Following parent links to their end, by pointer doubling.

Each node has at most one parent. A node's root is where its walk stops: a
node with no parent. A walk may also run into a cycle; then its root is the
smallest id on that cycle. Rather than walking one link per round, every
round replaces each node's pointer by its pointer's pointer, so a chain of
length L resolves in about log2(L) rounds of one join each. Each round's state
is written to the shared folder, which keeps query plans short and makes a
lost executor replay one round only. A node that very many others point at is looked
up without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.operators.skew import lookup_join
from fanlens.session import cut_lineage


def _double_from(moving: DataFrame, state: DataFrame, carry_min: bool) -> DataFrame:
    """One doubling round for the rows of ``moving`` over (id, nxt, d, end[, mn]),
    looking pointers up in ``state``.

    ``nxt`` is the node 2^k links ahead (walks stop at absorbing nodes), ``d``
    the links actually followed, ``end`` whether ``nxt`` is absorbing and
    ``mn`` the smallest id among the nodes passed.
    """
    cols = [F.col("id").alias("nxt"), F.col("nxt").alias("nxt2"), F.col("d").alias("d2"),
            F.col("end").alias("end2")]
    if carry_min:
        cols.append(F.col("mn").alias("mn2"))
    lookup = state.select(*cols).withColumnRenamed("nxt", "_node")
    joined = lookup_join(moving, lookup, "nxt", "_node")
    out = [F.col("id"), F.col("nxt2").alias("nxt"), (F.col("d") + F.col("d2")).alias("d"),
           F.col("end2").alias("end")]
    if carry_min:
        out.append(F.least("mn", "mn2").alias("mn"))
    return joined.select(*out)


def _with_end_flag(state: DataFrame, absorbing: DataFrame) -> DataFrame:
    """Add ``end``: whether the node ``nxt`` points at is absorbing."""
    flags = absorbing.select(F.col("id").alias("_node"), F.col("absorbing").alias("end"))
    return lookup_join(state, flags, "nxt", "_node").drop("_node")


def _run_rounds(state: DataFrame, rounds: int, carry_min: bool,
                stop_when_ended: bool) -> tuple[DataFrame, bool]:
    """Double until every walk has ended (or ``rounds`` rounds).

    Walks that already point at an absorbing node keep their pointer, so only
    the others take part in the join; that keeps the many nodes that end at
    one popular root out of the join's key distribution.
    """
    for _ in range(rounds):
        moving = state.where(~F.col("end"))
        done = state.where(F.col("end"))
        if carry_min:
            # A walk that ended at a root passes only that root from now on.
            done = done.withColumn("mn", F.least("mn", "nxt"))
        stepped = _double_from(moving, state, carry_min)
        state = cut_lineage(stepped.unionByName(done), "links_state")
        if stop_when_ended and state.where(~F.col("end")).limit(1).count() == 0:
            return state, True
    return state, False


def resolve_links(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Root of every id and the number of links followed to reach it.

    ``ids`` has one row per node (``id``); ``links`` has (id, parent). A link
    counts only when the parent is a known id other than the node itself.
    Returns (id, root_id, hops) for every id; ids on or leading into a cycle
    get the smallest id of the cycle (text order) and the shortest walk to it.
    """
    known = ids.select("id").distinct()
    edges = links.select("id", "parent").where(F.col("parent").isNotNull() & (F.col("parent") != F.col("id")))
    edges = lookup_join(edges, known.select(F.col("id").alias("_node")), "parent", "_node").drop("_node")
    edges = cut_lineage(edges, "links")
    nodes = edges.select("id").unionByName(edges.select(F.col("parent").alias("id"))).distinct()
    base = nodes.join(edges, "id", "left").select(
        "id", F.coalesce("parent", "id").alias("nxt"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("d"),
        F.col("id").alias("mn"), F.col("parent").isNull().alias("absorbing"))
    base = cut_lineage(base, "links_state")
    start = _with_end_flag(base.drop("absorbing"), base)
    size = base.count()
    rounds = math.ceil(math.log2(max(size, 2))) + 2

    state, ended = _run_rounds(start, rounds, carry_min=True, stop_when_ended=True)
    if not ended:
        state = _settle_cycles(base, state, rounds)
    resolved = state.select("id", F.col("nxt").alias("root_id"),
                            F.col("d").cast("int").alias("hops"))
    return known.join(resolved, "id", "left").select(
        "id", F.coalesce("root_id", "id").alias("root_id"),
        F.coalesce("hops", F.lit(0)).alias("hops"))


def _settle_cycles(base: DataFrame, doubled: DataFrame, rounds: int) -> DataFrame:
    """Second pass when some walks never end: stop every walk at its root or
    at the smallest id of the cycle it enters, and count the links to it."""
    # After 2^rounds >= 4 * nodes steps each pointer lies on its walk's final
    # cycle (or at a root), and that node's minimum over as many steps covers
    # the whole cycle.
    ends = doubled.select(F.col("id").alias("nxt"), F.col("mn").alias("target"))
    targets = doubled.join(ends, "nxt").select(F.col("target").alias("id")).distinct() \
        .withColumn("t", F.lit(True))
    marked = base.join(targets, "id", "left").select(
        "id", "nxt", "d", (F.col("absorbing") | F.col("t").isNotNull()).alias("absorbing"))
    stopped = marked.select(
        "id", F.when(F.col("absorbing"), F.col("id")).otherwise(F.col("nxt")).alias("nxt"),
        F.when(F.col("absorbing"), 0).otherwise(1).alias("d"), "absorbing")
    stopped = cut_lineage(stopped, "links_state")
    start = _with_end_flag(stopped.drop("absorbing"), stopped)
    state, _ = _run_rounds(start, rounds, carry_min=False, stop_when_ended=True)
    return state
