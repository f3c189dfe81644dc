"""How filters on documents overlap: what each one removes, in every order of applying them.

A byte transducer measures the texts in one pass. Its tables say, for a state
(inside or outside of a word) and a class of bytes, what to count and whether a word
starts or ends. White space always leads outside and all else inside, so the states
of all bytes are known at once, and whole arrays of bytes go through the tables.
Words go into a hash table by their places in the text; equal hashes are verified
on the bytes.

Documents that fail the same filters are counted together before any order of the
filters is looked at, so an audit costs little more than the measures.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.words import TextChunk, mixed, prefix_hashes, span_hashes, text_chunks
from fanlens.session import cut_lineage

SYMBOLS = "#$%&*|"
#: Classes of bytes.
_SPACE, _PLAIN, _CAPITAL, _SYMBOL, _CONTINUED = range(5)
_CLASS = np.full(256, _PLAIN, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[ord("A"):ord("Z") + 1] = _CAPITAL
_CLASS[[ord(c) for c in SYMBOLS]] = _SYMBOL
_CLASS[0x80:0xC0] = _CONTINUED
#: What to do with a byte, as bits.
_STARTS, _ENDS, _COUNT_CAPITAL, _COUNT_SYMBOL, _NO_CODE_POINT = (1 << i for i in range(5))
#: State after a byte: outside (0) or inside (1) of a word.
_NEXT = np.array([0, 1, 1, 1, 1], np.uint8)
_COUNTS = np.array([0, 0, _COUNT_CAPITAL, _COUNT_SYMBOL, _NO_CODE_POINT], np.uint8)
#: Actions by state before the byte and class of the byte.
_ACTIONS = np.stack([_COUNTS | np.where(_NEXT == 1, _STARTS, 0), _COUNTS | np.where(_NEXT == 0, _ENDS, 0)]).astype(np.uint8)
#: Masks for the first bytes of a 64-bit number, by how many.
_FIRST_BYTES = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
#: Longer words are compared one by one.
_LONG = 64


class Measures:
    """Counts of each row of a chunk, and the places of its words."""

    def __init__(self, chunk: TextChunk):
        offsets = chunk.offsets
        classes = _CLASS[chunk.data]
        states = np.zeros(len(classes), np.uint8)
        states[1:] = _NEXT[classes[:-1]]
        states[offsets[:-1][offsets[:-1] < len(classes)]] = 0
        actions = _ACTIONS[states, classes]

        def per_row(action: int) -> np.ndarray:
            return np.diff(np.searchsorted(np.flatnonzero(actions & action), offsets))

        self.capitals, self.symbols = per_row(_COUNT_CAPITAL), per_row(_COUNT_SYMBOL)
        self.code_points = np.diff(offsets) - per_row(_NO_CODE_POINT)
        self.starts = np.flatnonzero(actions & _STARTS)
        self.bounds = np.searchsorted(self.starts, offsets)
        # A word ends at white space or with its text.
        closed = np.flatnonzero(actions & _ENDS)
        open_ = offsets[1:][(np.diff(offsets) > 0)]
        self.ends = np.sort(np.concatenate([closed, open_[_NEXT[classes[open_ - 1]] == 1]]))
        self.words = np.diff(self.bounds)
        self.distinct = np.diff(np.searchsorted(first_words(chunk.data, self.starts, self.ends, self.bounds), self.bounds))


def same_bytes(data: np.ndarray, one: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether the strings of ``lengths`` bytes at two places each are equal."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    equal = np.ones(len(one), bool)
    for at in np.flatnonzero(lengths > _LONG).tolist():
        a, b, size = one[at], other[at], lengths[at]
        equal[at] = np.array_equal(data[a:a + size], data[b:b + size])
    left, done = np.flatnonzero(lengths <= _LONG), 0
    while len(left):
        mask = _FIRST_BYTES[np.minimum(lengths[left] - done, 8)]
        differ = (eights[one[left] + done] ^ eights[other[left] + done]) & mask != 0
        equal[left[differ]] = False
        done += 8
        left = left[~differ & (lengths[left] > done)]
    return equal


def first_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Indices, ascending, of one word for each different word of each row.

    All words look for a place in a hash table at once. A free place takes one of
    those that want it; those equal to a place's holder are done, and the others try
    the next place.
    """
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = mixed(span_hashes(prefix_hashes(data), starts, ends) + rows.astype(np.uint64))
    lengths = ends - starts
    size = 1 << (2 * len(starts)).bit_length()
    holders = np.full(size, -1, np.int64)
    places = (keys & np.uint64(size - 1)).astype(np.int64)
    waiting, found = np.arange(len(starts)), []
    while len(waiting):
        wanted = places[waiting]
        free = holders[wanted] < 0
        holders[wanted[free]] = waiting[free]
        held = holders[wanted]
        found.append(waiting[held == waiting])
        alike = (keys[held] == keys[waiting]) & (rows[held] == rows[waiting]) & (lengths[held] == lengths[waiting])
        check = np.flatnonzero(alike)
        alike[check] = same_bytes(data, starts[held[check]], starts[waiting[check]], lengths[waiting[check]])
        waiting = waiting[~alike]
        places[waiting] = (places[waiting] + 1) & (size - 1)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


_MEASURED = ("doc_id bigint, part string, n_words bigint, n_distinct bigint, n_capitals bigint, n_chars bigint, "
             "n_symbols bigint, digest binary")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _MEASURED.split(", ")]
    for batch in batches:
        for chunk in text_chunks(batch.column(2)):
            found = Measures(chunk)
            data, ends = chunk.data.tobytes(), chunk.offsets.tolist()
            digests = [hashlib.blake2b(data[a:b], digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:])]
            rows = batch.slice(chunk.first, len(digests))
            counts = (found.words, found.distinct, found.capitals, found.code_points, found.symbols)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.binary())],
                names=names)


def measure(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` (a column of ``docs``; null reads as empty), the counts of each text and its digest.

    Counts are ``n_words``, ``n_distinct`` words, ``n_capitals`` (A-Z), ``n_chars`` and
    ``n_symbols`` (of :data:`SYMBOLS`). Null text reads as empty.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("string").alias("text")).mapInArrow(_measure, _MEASURED)


def later_copies(measured: DataFrame) -> DataFrame:
    """Rows of ``measured`` with ``is_copy``: whether a smaller doc_id has the same text.

    The first document of each text is joined by its id, so that many copies of a text
    never meet in one task. A row without a doc_id is no copy.
    """
    firsts = (measured.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .select("doc_id", "digest", F.lit(True).alias("_first")))
    return (measured.join(firsts, ["doc_id", "digest"], "left")
            .withColumn("is_copy", F.col("_first").isNull() & F.col("doc_id").isNotNull()).drop("_first"))


def _orders(filters: str) -> Column:
    """Every step of every order: the filter's bit, and the bits of those before it."""
    steps = [{"filter_order": "".join(order), "step": at + 1, "own": 1 << filters.index(order[at]),
              "before": sum(1 << filters.index(f) for f in order[:at])}
             for order in permutations(filters) for at in range(len(filters))]
    return F.explode(F.from_json(F.lit(json.dumps(steps)),
                                 "array<struct<filter_order: string, step: int, own: int, before: int>>"))


def audit(flagged: DataFrame, filters: str) -> DataFrame:
    """Count what each step of each order of ``filters`` does, for each part of a table.

    ``flagged`` has one row for each document: ``part``, a boolean for each letter of
    ``filters`` (whether it fails that filter), ``good`` and ``toxic``. Each part gets a
    row for each ``filter_order`` and ``step``: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed
    here), and ``shapley`` (removed by its filter, summed over all orders). An empty
    table has no parts.
    """
    bits = sum((F.col(f).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))
    counts = flagged.groupBy("part", bits.alias("fails"), "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    steps = counts.select("*", _orders(filters).alias("s")).select("*", "s.*")
    fails_here = F.col("fails").bitwiseAND(F.col("own")) != 0
    gone_before = F.col("fails").bitwiseAND(F.col("before")) != 0
    removed = fails_here & ~gone_before

    def total(condition: Column, weight: Column | str = "n") -> Column:
        return F.sum(F.when(condition, F.col(weight) if isinstance(weight, str) else weight).otherwise(0)).cast("bigint")

    # Of the filters that a document fails, each comes first in equally many orders.
    share = F.col("n") * F.floor(F.lit(factorial(len(filters))) / F.greatest(F.bit_count("fails"), F.lit(1)))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails_here & ~gone_before).alias("kept"), total(removed).alias("removed"),
        total(fails_here & gone_before).alias("redundant"), total(F.col("fails") == F.col("own")).alias("unique_fails"),
        total(removed & F.col("good")).alias("good_lost"), total(removed & F.col("toxic")).alias("toxic_lost"),
        total(fails_here, share).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Audit five filters on whole texts: too few words (A, under 100), repetitive (B, under 80 %
    different words), capitals (C, over 10 % of characters), symbols (D) and copies of an earlier text (E).

    ``labels`` (``doc_id``, ``quality``, ``toxic``) tells good and toxic documents; those
    without a label are neither, and one label of 1 is enough where a document has
    several. Repeated rows of ``docs`` count each time.
    """
    measured = cut_lineage(measure(docs, part), "measured")
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flagged = later_copies(measured).join(known, "doc_id", "left").select(
        "part", (F.col("n_words") < 100).alias("A"), (100 * F.col("n_distinct") < 80 * F.col("n_words")).alias("B"),
        (100 * F.col("n_capitals") > 10 * F.col("n_chars")).alias("C"), (F.col("n_symbols") > 0).alias("D"),
        F.col("is_copy").alias("E"), F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"))
    return audit(flagged, "ABCDE")
