"""Exact search for documents whose word shingles overlap, by grouped prefixes.

Two sets that are alike enough share one of the first few shingles of each, in
any order that holds for all sets; here frequent shingles come last. Documents
with equal sets are joined first, then those with equal prefixes and sizes form a
group. Groups that share a prefix shingle are compared, then their members.

Where the first shingle that two sets share stands in each prefix tells how many
shingles they do not share at least; that rules out most pairs of a group of texts
which only resemble each other.

A shingle's group may be large. Each member is first compared with one of the
group only; those links already join most members. What is left to compare are
pairs in different components, found from the members outside of the group's
largest one, so that a large group of copies never yields all its pairs, and no
link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.membership import likely_among
from fanlens.llm.native_text import one_text_per_id
from fanlens.llm.words import mixed, shingle_sets
from fanlens.operators.components import components
from fanlens.session import cut_lineage

#: So many of the most frequent shingles come last in prefixes.
FREQUENT = 500_000
#: Bits of the parity sketch that rules out most pairs without their sets.
SKETCH_BITS = 1024
#: Numbers of 64 bits in the short form of the sketch, which joins compare.
FOLDS = 4
#: Rows of pairs or texts that a Python worker handles at a time.
_STEP = 256


class Likeness(NamedTuple):
    """When two documents link: 100 times their shared shingles are at least ``percent`` times all of theirs."""

    words: int
    percent: int

    def prefix_length(self, size: int) -> int:
        """How many first shingles of a set are sure to hold one of any set that is alike enough."""
        return size - -(-self.percent * size // 100) + 1

    def sizes_fit(self, one: Column, other: Column) -> Column:
        return F.least(one, other) * 100 >= F.greatest(one, other) * self.percent

    def may_differ(self, differ: Column | np.ndarray, sizes: Column | np.ndarray) -> Column | np.ndarray:
        """Whether sets with this sum of sizes can link although so many shingles are in one of them only."""
        return differ * (100 + self.percent) <= sizes * (100 - self.percent)


def _frequent(texts: DataFrame, words: int) -> np.ndarray:
    """Hashes of the most frequent shingles, in ascending order of frequency.

    Partitions count their own shingles over all documents; those met once in a
    partition are left out of its counts. Counts only set an order, on which no
    result depends.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column(0), words)])
            hashes.sort()
            # Most shingles are met once; only the others are copied.
            again, counts = np.unique(hashes[1:][hashes[1:] == hashes[:-1]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(again.view(np.int64)), pa.array(counts.astype(np.int64) + 1)],
                                             names=["shingle", "n"])

    counts = cut_lineage(texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle")
                         .agg(F.sum("n").alias("n")), "shingle-counts")
    # How many shingles have each order of magnitude of counts, in steps of a tenth.
    level = F.floor(F.log2("n") * 8).cast("int")
    least, held = None, 0
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64)
    found = counts.where(level >= least).toArrow()
    order = np.lexsort([found["shingle"].to_numpy(), found["n"].to_numpy()])
    return found["shingle"].to_numpy()[order].view(np.uint64)


def _parity(shingles: np.ndarray) -> bytes:
    """One bit for each class of hashes: whether the set has an odd number of the class."""
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def _signatures(docs: DataFrame, frequent: np.ndarray, alike: Likeness) -> DataFrame:
    """Set size, set hash, prefix and parity sketch, also in short, of each document."""
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for batch in batches:
            sizes, sums, prefixes, sketches, folds = [], [], [], [], []
            for found in shingle_sets(batch.column(1), alike.words):
                length = alike.prefix_length(len(found)) if len(found) else 0
                late = np.zeros(len(found), np.int64)
                if len(known) and len(found):
                    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                    late = np.where(known[at] == found, ranks[at] + 1, 0)
                first = found[np.argsort(late, kind="stable")[:length]]
                sizes.append(len(found))
                sums.append(int((mixed(found + np.uint64(1)).sum(dtype=np.uint64) ^ np.uint64(len(found))).view(np.int64)))
                prefixes.append(first.view(np.int64))
                sketches.append(_parity(found))
                folds.append(np.bitwise_xor.reduce(np.frombuffer(sketches[-1], np.int64).reshape(-1, FOLDS)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()),
                 pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
                 pa.array(folds, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_hash", "prefix", "sketch", "folds"])
        pa.default_memory_pool().release_unused()  # the process outlives its task

    return docs.mapInArrow(run, "doc_id bigint, n_shingles bigint, set_hash bigint, prefix array<bigint>, "
                                "sketch binary, folds array<bigint>")


def _folds_differ(folds: Column, other_folds: Column) -> Column:
    """In how many bits short sketches differ; their sets differ in at least so many shingles."""
    return sum(F.bit_count(folds[i].bitwiseXOR(other_folds[i])) for i in range(FOLDS))


def _may_link(alike: Likeness) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps pairs whose sketches differ in no more bits than linked sets can differ in shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(len(batch), -1)
                          for i in (4, 5))
            differ = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int64)
            total = batch.column(2).to_numpy() + batch.column(3).to_numpy()
            yield batch.select([0, 1]).filter(pa.array(alike.may_differ(differ, total)))

    return run


def _linked(alike: Likeness) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps pairs whose sets share enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), _STEP):
                part = batch.slice(first, _STEP)
                keep = []
                for one, other in zip(part.column(2), part.column(3)):
                    a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                    shared = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * shared >= alike.percent * (len(a) + len(b) - shared))
                yield part.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def _verify(pairs: DataFrame, docs: DataFrame, signatures: DataFrame, alike: Likeness) -> DataFrame:
    """The pairs (a, b) that link."""
    own = likely_among(signatures.select("doc_id", "n_shingles", "sketch"), pairs.select(F.explode(F.array("a", "b"))))
    close = cut_lineage(
        pairs.join(own.toDF("a", "size_a", "sketch_a"), "a").join(own.toDF("b", "size_b", "sketch_b"), "b")
        .where(alike.sizes_fit(F.col("size_a"), F.col("size_b")))
        .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b").mapInArrow(_may_link(alike), "a bigint, b bigint"),
        "close-pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in shingle_sets(batch.column(1), alike.words)],
                                           pa.binary())], names=["doc_id", "shingles"])

    wanted = close.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    known = cut_lineage(likely_among(docs, wanted).join(wanted, "doc_id", "left_semi")
                        .mapInArrow(sets, "doc_id bigint, shingles binary"), "shingle-sets")
    return (close.join(known.toDF("a", "set_a"), "a").join(known.toDF("b", "set_b"), "b")
            .select("a", "b", "set_a", "set_b").mapInArrow(_linked(alike), "a bigint, b bigint"))


def jaccard_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id that links reach from the document,
    itself included. Texts are compared by the set of their shingles of ``words``
    words, A-Z in lower case; shorter texts have their whole word sequence as one.
    Two link if they share at least ``percent`` % of all their shingles. A null text, or one without words, has an empty set and no links. Rows that share a
    doc_id are one document, whose text is the smallest of theirs; it is returned
    once. A null doc_id is returned with a null component. Other columns are
    ignored.
    """
    alike = Likeness(words, percent)
    known = one_text_per_id(docs)
    signatures = cut_lineage(_signatures(known, _frequent(known, words), alike).withColumn("key", F.xxhash64("prefix", "n_shingles")),
                             "signatures")
    full = signatures.where("n_shingles > 0 and doc_id is not null")
    # Equal sets have equal prefixes, so the smallest id of a group is the smallest of its set, too.
    sets = cut_lineage(full.groupBy("set_hash", "n_shingles", "key", "folds").agg(F.min("doc_id").alias("doc_id")), "sets")
    copies = (full.select("set_hash", "n_shingles", F.col("doc_id").alias("a"))
              .join(sets.select("set_hash", "n_shingles", F.col("doc_id").alias("b")), ["set_hash", "n_shingles"])
              .where("a != b").select("a", "b"))
    members = cut_lineage(sets.join(sets.groupBy("key").agg(F.min("doc_id").alias("group")), "key")
                          .select("doc_id", "n_shingles", "group", "folds"), "members")

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = full.groupBy("key").agg(F.min("doc_id").alias("group"), F.max("n_shingles").alias("size"),
                                     F.any_value("prefix").alias("prefix"))
    # Dealt out once; both the hubs and the rows that meet them are read from it.
    tokens = (groups.select("group", "size", F.posexplode("prefix").alias("place", "token"))
              .repartition(partitions, "token"))
    hubs = (tokens.groupBy("token").agg(F.min(F.struct("place", "group", "size")).alias("hub"), F.count("*").alias("n"))
            .where("n > 1").drop("n"))
    # No partner has the shingle in an earlier place than the hub.
    shared = cut_lineage(tokens.join(hubs, "token").where(
        (F.col("place") + F.col("hub.place")) * percent <= F.col("size") * (100 - percent)), "shared-tokens")
    inside = members.where("doc_id != group").select("doc_id", "group")
    first = cut_lineage(
        shared.where((F.col("group") != F.col("hub.group")) & alike.sizes_fit(F.col("size"), F.col("hub.size"))
                     & alike.may_differ(F.col("place") + F.col("hub.place"), F.col("size") + F.col("hub.size")))
        .select(F.col("group").alias("a"), F.col("hub.group").alias("b")).union(inside).distinct(), "first-pairs")
    links = cut_lineage(_verify(first, known, signatures, alike), "first-links")

    # Members of each shingle's groups, and of each group, with their components so far.
    roots = components(links)
    placed = (members.join(roots.withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("root", F.coalesce("root", "doc_id")))
    meeting = (shared.select("token", "group", "place")
               .union(inside.select(F.xxhash64("group").alias("token"), "group", F.lit(0)).distinct()))
    rows = cut_lineage(meeting.join(placed, "group")
                       .select("token", "place", "doc_id", "n_shingles", "root", "folds"), "meeting")
    main = (rows.groupBy("token", "root").count().groupBy("token")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.count("*").alias("parts")).where("parts > 1"))
    apart = rows.join(main, "token").where("root != main").select(
        "token", F.col("doc_id").alias("a"), F.col("n_shingles").alias("size"), F.col("root").alias("own"),
        F.col("place").alias("at"), F.col("folds").alias("own_folds"))
    rest = cut_lineage(
        apart.join(rows, "token").where(
            (F.col("own") != F.col("root")) & alike.sizes_fit(F.col("size"), F.col("n_shingles"))
            & alike.may_differ(F.col("at") + F.col("place"), F.col("size") + F.col("n_shingles"))
            & alike.may_differ(_folds_differ(F.col("own_folds"), F.col("folds")), F.col("size") + F.col("n_shingles")))
        .select(F.greatest("a", "doc_id").alias("a"), F.least("a", "doc_id").alias("b")).distinct()
        .join(first.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"),
        "other-pairs")
    more = _verify(rest, known, signatures, alike)
    found = components(roots.toDF("a", "b").union(more).union(copies))
    return (signatures.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id; columns stay."""
    found = jaccard_components(docs, words, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(found, F.col("doc_id") == F.col("_copy"), "left_anti")
