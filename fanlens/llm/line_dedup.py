"""Delete lines that an earlier document already has, by aligning pairs of documents.

A line that few documents have tells that they overlap. Each such line pairs a
document with the first one that has it, so that the pairs are never more than the
shared lines. The lines of a pair are aligned as in patience diff: matches in the same
order in both, as many as possible, then the blocks that stand elsewhere. Blocks go
from the later document.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.session import cut_lineage

#: A line with fewer words counts only together with the lines before it.
LEAST_WORDS = 5
#: No more than so many lines can count as frequent. Their first holders are sent to every task.
MOST_FREQUENT = 100_000


def line_keys(text: str) -> list[tuple[int, int]]:
    """(position, key) of each line of a text that can be matched.

    Keys differ within a text: the second of two equal lines has the key of a
    second occurrence. Blank lines, and short ones at the start, have none.
    """
    found, seen, before = [], {}, []
    for at, line in enumerate(text.split("\n")):
        words = line.split()
        if not words:
            continue
        before.append(line.strip())
        if len(words) >= LEAST_WORDS:
            known = line.strip()
            before = [known]
        elif sum(len(x.split()) for x in before[-4:]) >= LEAST_WORDS:
            known = "\n".join(before[-4:])
        else:
            continue
        seen[known] = nth = seen.get(known, 0) + 1
        digest = blake2b(f"{nth}\n{known}".encode(), digest_size=8).digest()
        found.append((at, int.from_bytes(digest, "little", signed=True)))
    return found


def _keyed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "version", "at", "line"]
    for batch in batches:
        ids, versions, at, keys = [], [], [], []
        for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            for place, key in line_keys(text):
                ids.append(doc)
                versions.append(version)
                at.append(place)
                keys.append(key)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(at, pa.int32()),
             pa.array(keys, pa.int64())], names=names)


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    kept = []
    for text, lines in zip(texts, dropped):
        gone = set(lines)
        kept.append("\n".join([line for at, line in enumerate(text.split("\n")) if at not in gone]))
    return pd.Series(kept, dtype=object)


def align(matches: list[tuple[int, int]]) -> list[tuple[int, int, int, bool]]:
    """Blocks of lines that two documents share, from the places of each line in both.

    Returns (first line, line after the last, first line in the other document, moved) of
    each block. Blocks that are not moved stand in the same order in both documents, and
    have as many lines as any such choice. No line is in two matches.
    """
    matches = sorted(matches)
    # For each length, the chain of matches that ends earliest in the other document.
    last, ends, before = [], [], [-1] * len(matches)
    for i, (_, other) in enumerate(matches):
        length = bisect_left(last, other)
        before[i] = ends[length - 1] if length else -1
        last[length:length + 1], ends[length:length + 1] = [other], [i]
    in_order, i = set(), ends[-1] if ends else -1
    while i >= 0:
        in_order.add(i)
        i = before[i]
    blocks: list[list] = []
    for i, (at, other) in enumerate(matches):
        moved = i not in in_order
        if blocks and blocks[-1][1] == at and blocks[-1][2] + at - blocks[-1][0] == other and blocks[-1][3] == moved:
            blocks[-1][1] += 1
        else:
            blocks.append([at, at + 1, other, moved])
    return [tuple(block) for block in blocks]


_BLOCKS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                    T.StructField("other_start", T.IntegerType()), T.StructField("moved", T.BooleanType())]))


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("other_start", pa.int32()), ("moved", pa.bool_())]))
    names = ["start", "end", "other_start", "moved"]
    for batch in batches:
        found = [[dict(zip(names, block)) for block in align([(m["at"], m["other_at"]) for m in matches])]
                 for matches in batch.column(3).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)],
                                         names=["doc_id", "version", "other", "blocks"])


def shared_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of lines that documents share with earlier ones: one row for each pair.

    Returns ``doc_id``, ``version`` (hash of the text), ``other`` (the earlier document) and
    ``blocks`` (see :func:`align`). Each line is in the block of one pair, that with the
    first document that has it.
    """
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("version"), "text")
             .where("doc_id is not null and text is not null"))
    lines = cut_lineage(texts.mapInArrow(_keyed_lines, "doc_id bigint, version bigint, at int, line bigint"), "lines")
    holders = (lines.groupBy("line").agg(F.min(F.struct("doc_id", "version", "at")).alias("first"),
                                         F.max(F.struct("doc_id", "version")).alias("last"), F.count("*").alias("n"))
               .where("struct(first.doc_id, first.version) != last").drop("last"))
    holders = cut_lineage(holders, "holders")
    # Lines that more than this many documents have are at most MOST_FREQUENT.
    many = lines.count() // MOST_FREQUENT
    frequent = F.broadcast(holders.where(F.col("n") > many).select("line", F.col("first").alias("known")))
    marked = lines.join(frequent, "line", "left")
    rare = (marked.where("known is null").drop("known")
            .join(holders.where(F.col("n") <= many).select("line", "first"), "line"))
    pairs = rare.unionByName(marked.where("known is not null").withColumnRenamed("known", "first"))
    return (pairs.where("struct(first.doc_id, first.version) < struct(doc_id, version)")
            .groupBy("doc_id", "version", F.col("first.doc_id").alias("other"), F.col("first.version").alias("other_version"))
            .agg(F.collect_set(F.struct("at", F.col("first.at").alias("other_at"))).alias("matches"))
            .select("doc_id", "version", "other", "matches")
            .mapInArrow(_aligned, T.StructType([*[T.StructField(n, T.LongType()) for n in ("doc_id", "version", "other")],
                                                T.StructField("blocks", _BLOCKS)])))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and ``dropped`` (line positions) of documents that lose lines."""
    block = F.explode("blocks").alias("block")
    return (shared_blocks(docs).select("doc_id", "version", block).groupBy("doc_id", "version")
            .agg(F.flatten(F.collect_list(F.expr("sequence(block.start, block.end - 1)"))).alias("dropped")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete from every document the lines that it shares with earlier ones.

    Earlier means a smaller doc_id. The columns of ``docs`` stay, with what is
    left in ``text`` (and its length in ``n_chars``, if there); ``n_lines`` and
    ``n_dropped`` are added, in place of columns of these names. Null texts and
    documents without a doc_id stay as they are; rows repeated in full are equal
    in the result too. Lines that repeat within one document stay.
    """
    found = repeated_lines(docs).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "dropped")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = (docs.select(*[F.col(f"`{c}`") for c in kept if c != "dropped"],
                          *([F.col("dropped").alias("_own_dropped")] if "dropped" in kept else []))
              .withColumn("_of", F.xxhash64("text"))
              .join(found, (F.col("doc_id") == F.col("_doc")) & (F.col("_of") == F.col("_version")), "left"))
    hit = F.col("dropped").isNotNull()
    text = F.when(hit, _without(F.when(hit, F.col("text")).otherwise(""),
                                F.coalesce("dropped", F.array().cast("array<int>")))).otherwise(F.col("text"))
    out = (joined.withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("bigint"))
           .withColumn("n_dropped", F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint"))
           .withColumn("text", text))
    if "n_chars" in kept:
        out = out.withColumn("n_chars", F.when(hit, F.char_length("text")).otherwise(F.col("n_chars")).cast("bigint"))
    own = {"dropped": F.col("_own_dropped").alias("dropped")} if "dropped" in kept else {}
    return out.select(*[own.get(c, F.col(f"`{c}`")) for c in kept], "n_lines", "n_dropped")
