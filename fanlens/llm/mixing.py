"""Mix sources to target weights with equal blocks of words.

Blocks are allotted to sources by the highest quotients of target over 1, 3, 5
and so on (Sainte-Laguë), then in the same way to the shards of each source. A
shard's documents stand in a seeded order; its blocks are taken in whole passes
and, for the rest, in a row from a seeded first block.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanlens.llm.native_text import word_count
from fanlens.session import cut_lineage

#: Weights of the sources in order of code points (null last), repeating.
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 8
#: A source has a shard for so many words, up to a number of shards that keeps
#: the list of quotas small; shards then grow with the source.
SHARD_WORDS = 1 << 18
MOST_SHARDS = 4096
#: More sources than this need weights by group, not one by one.
MOST_SOURCES = 100_000
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def capped_targets(sizes: Sequence[float], weights: Sequence[float], total: float,
                   most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; what exceeds ``most`` times a size is shared again."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def apportion(targets: Sequence[float], seats: int, most: Sequence[int]) -> list[int]:
    """Give seats to the highest quotients ``target / (2 * held + 1)``, ties to the first.

    No party gets more than its entry in ``most``. All seats whose quotient is
    surely among the highest are given at once, the others one by one.
    """
    def held(quotient: float) -> list[int]:
        return [min(m, int((t / quotient + 1) / 2)) for t, m in zip(targets, most)]

    seats = min(seats, sum(m for t, m in zip(targets, most) if t > 0))
    if seats <= 0:
        return [0] * len(targets)
    low, high = min(t / (2 * m + 1) for t, m in zip(targets, most) if t > 0 and m) / 2, 2 * max(targets)
    for _ in range(200):
        middle = (low * high) ** 0.5
        if sum(held(middle)) <= seats:
            high = middle
        else:
            low = middle
    given = held(high)
    waiting = [(-t / (2 * g + 1), i) for i, (t, g, m) in enumerate(zip(targets, given, most)) if t > 0 and g < m]
    heapq.heapify(waiting)
    for _ in range(seats - sum(given)):
        _, i = heapq.heappop(waiting)
        given[i] += 1
        if given[i] < most[i]:
            heapq.heappush(waiting, (-targets[i] / (2 * given[i] + 1), i))
    return given


def _blocks(words: int) -> int:
    return -(-words // BLOCK_WORDS)


def _table(spark: SparkSession, rows: list[tuple], **kinds: pa.DataType) -> DataFrame:
    """Rows as a DataFrame. As Arrow data they are read without Python workers, which would stay and hold memory."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(kinds, row)) for row in rows], pa.schema(kinds)))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Decide how much of each document the mix takes.

    Adds to the columns of ``docs`` (which need ``doc_id``, ``text`` and
    ``source``): ``size`` (words), ``source_size``, ``target`` (words of its
    source), ``passes`` (how often the document is taken whole), ``spans`` (word
    ranges taken once more) and ``taken`` (words in all). Null text has size 0 and
    a null source is a source of its own, the last. The same rows and seed give
    the same mix. Columns of these names in ``docs`` are replaced.
    """
    spark = docs.sparkSession
    rows = (docs.withColumn("size", word_count(F.col("text")))
            .withColumn("_spot", F.xxhash64(F.lit(seed), "doc_id", "text")))
    measured = cut_lineage(rows.select("source", "size", "_spot"), "mix-sizes")
    # One row for each source: the classes of the mix, named by its weights.
    totals = sorted(((r["source"], int(r["size"] or 0)) for r in measured.groupBy("source").agg(
        F.sum("size").alias("size")).collect()), key=lambda r: (r[0] is None, r[0] or ""))
    if len(totals) > MOST_SOURCES:
        raise ValueError(f"{len(totals)} sources; at most {MOST_SOURCES} can have weights of their own")
    sizes = [size for _, size in totals]
    targets = capped_targets(sizes, [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sizes))], TOTAL_SHARE * sum(sizes))
    shards = [max(1, min(MOST_SHARDS, -(-size // SHARD_WORDS))) for size in sizes]
    sources = _table(
        spark, [(name, size, target, n) for (name, size), target, n in zip(totals, targets, shards)],
        _source=pa.string(), source_size=pa.int64(), target=pa.float64(), _shards=pa.int32())

    def with_shard(frame: DataFrame) -> DataFrame:
        kept = [F.col(f"`{c}`") for c in frame.columns if c not in ("source_size", "target", "_source", "_shards")]
        return (frame.select(*kept).join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source")))
                .withColumn("_shard", F.pmod("_spot", F.col("_shards")).cast("int")))

    seats = apportion(targets, round(sum(targets) / BLOCK_WORDS), [MOST_PASSES * _blocks(s) for s in sizes])
    by_source: dict[str | None, list[tuple[int, int]]] = {name: [] for name, _ in totals}
    for r in with_shard(measured).groupBy("source", "_shard").agg(F.sum("size").alias("size")).collect():
        by_source[r["source"]].append((r["_shard"], int(r["size"])))
    quotas = []
    for (name, _), count in zip(totals, seats):
        parts = sorted(by_source[name])
        given = apportion([float(w) for _, w in parts], count, [MOST_PASSES * _blocks(w) for _, w in parts])
        for (shard, words), quota in zip(parts, given):
            n = max(1, _blocks(words))
            start = crc32(f"{seed} {name} {shard}".encode()) % n
            quotas.append((name, shard, words, quota // n, start * BLOCK_WORDS, (start + quota % n) * BLOCK_WORDS,
                           n * BLOCK_WORDS))
    quotas = _table(spark, quotas, _name=pa.string(), _part=pa.int32(), _words=pa.int64(), passes=pa.int64(),
                    _from=pa.int64(), _to=pa.int64(), _round=pa.int64())

    before = (Window.partitionBy("source", "_shard").orderBy("_spot", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    first, end = F.col("_first"), F.col("_first") + F.col("size")

    def overlap(start, stop):
        return F.struct((F.greatest(first, start) - first).alias("start"), (F.least(end, stop) - first).alias("end"))

    dealt = (with_shard(rows).withColumn("_first", F.coalesce(F.sum("size").over(before), F.lit(0)))
             .drop("passes", "spans", "taken")
             .join(quotas, F.col("source").eqNullSafe(F.col("_name")) & (F.col("_shard") == F.col("_part")))
             .withColumn("spans", F.filter(F.array(
                 overlap(F.lit(0), F.col("_to") - F.col("_round")), overlap(F.col("_from"), F.col("_to"))),
                 lambda s: s["end"] > s["start"]))
             .withColumn("taken", F.col("size") * F.col("passes") + F.aggregate(
                 "spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])))
    added = ["size", "source_size", "target", "passes", "spans", "taken"]
    return dealt.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *added)


def _cut(text: str, start: int, end: int) -> str:
    """The part of a text from its word ``start`` up to its word ``end``, with the white space between."""
    first = last = 0
    for i, found in enumerate(_WORD.finditer(text)):
        if i == start:
            first = found.start()
        if i == end - 1:
            last = found.end()
            break
    return text[first:last]


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs``.

    A document appears once for each pass that takes it whole and once for each
    part that is taken besides, cut at word ends; ``n_chars`` follows the text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, a, b) for t, a, b in zip(texts, starts, ends)], dtype=object)

    columns = docs.columns
    dealt = mix_sources(docs, seed)
    whole = F.struct(F.lit(0).cast("bigint").alias("start"), F.col("size").alias("end"))
    parts = F.concat(F.array_repeat(whole, F.col("passes").cast("int")), F.col("spans"))
    rows = dealt.where("taken > 0").withColumn("_part", F.explode(parts))
    is_whole = (F.col("_part.start") == 0) & (F.col("_part.end") == F.col("size"))
    # Whole texts do not pass through Python.
    text = F.when(is_whole, F.col("text")).otherwise(
        cut(F.when(~is_whole, F.col("text")).otherwise(""), "_part.start", "_part.end"))
    out = rows.withColumn("text", text)
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return out.select(*[F.col(f"`{c}`") for c in columns])
