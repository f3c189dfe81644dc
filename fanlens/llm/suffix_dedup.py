"""Remove byte strings that an earlier document has, exactly.

Every string of :data:`LENGTH` bytes has anchors: its 24-byte grams with the
smallest hash. Equal strings have equal anchors at equal places, so only texts
around equal anchors need comparing. Anchors whose whole surroundings occur in an
earlier document are settled by hashes. Where surroundings differ, at the edges of
repeated passages, their bytes are fetched and sorted as suffixes, and neighbours in
that order give the common extensions, byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.native_text import one_text_per_id
from fanlens.llm.words import TextChunk, mixed, prefix_hashes, span_hashes, text_chunks
from fanlens.session import cut_lineage

LENGTH = 50
GRAM = 24
#: An anchor lies at most so many bytes after the start of a string it stands for.
REACH = LENGTH - GRAM
#: Anchors are dealt into parts that stand for about so many bytes of text, as a task holds its part in memory.
PART_BYTES = 8 << 20


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` values in a row."""
    size, found = 1, values
    while size * 2 <= width:
        found = pick(found[:-size], found[size:])
        size *= 2
    return pick(found[:len(values) - width + 1], found[width - size:])


def anchors(chunk: TextChunk, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a chunk's anchors in ascending order, and the hashes of their grams."""
    size = len(chunk.data)
    if size < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(size - GRAM + 1)
    grams = span_hashes(sums, at, at + GRAM) | np.uint64(1)
    least = _sliding(grams, REACH + 1, np.minimum)
    # No string may reach beyond its text.
    open_ = np.zeros(size + 1, np.int32)
    ends = chunk.offsets[1:]
    np.add.at(open_, np.maximum(chunk.offsets[:-1], ends - LENGTH + 1), 1)
    np.add.at(open_, ends, -1)
    least[np.cumsum(open_)[:len(least)] > 0] = 0
    edge = np.zeros(REACH, np.uint64)
    found = np.flatnonzero(grams == _sliding(np.concatenate([edge, least, edge]), REACH + 1, np.maximum))
    return found, grams[found]


def _surroundings(chunk: TextChunk, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last byte (and one) of all strings that each anchor can stand for."""
    rows = np.searchsorted(chunk.offsets, found, "right") - 1
    return (rows, np.maximum(chunk.offsets[rows], found - REACH), np.minimum(chunk.offsets[rows + 1], found + LENGTH))


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``gram`` (40 bits of its hash, then 24 of its surroundings'), ``place`` (32 more, then the position)."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for chunk in text_chunks(batch.column(1)):
            sums = prefix_hashes(chunk.data)
            found, grams = anchors(chunk, sums)
            rows, first, last = _surroundings(chunk, found)
            around = mixed(span_hashes(sums, first, last) + ((found - first) * 64 + last - found).astype(np.uint64))
            gram = grams >> np.uint64(24) << np.uint64(24) | around >> np.uint64(40)
            place = around << np.uint64(32) | (found - chunk.offsets[rows]).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram.view(np.int64)), pa.array(place.view(np.int64)), pa.array(ids[chunk.first + rows])],
                names=["gram", "place", "doc_id"])


def _load(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [b for b in batches if len(b)]
    return pa.Table.from_batches(held).combine_chunks() if held else None


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new group begins in sorted keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all anchors of a partition, 24 bytes each.

    ``open`` is false where an earlier document has the same surroundings, and true
    for the first document with these surroundings if others have the gram too.
    """
    table = _load(batches)
    if table is None:
        return
    gram, place = (table[c].to_numpy().view(np.uint64) for c in ("gram", "place"))
    ids = table["doc_id"].to_numpy()
    order = np.lexsort([ids, place >> np.uint64(32), gram])
    gram, place, ids = gram[order], place[order], ids[order]
    around = _starts(gram, place >> np.uint64(32))
    firsts = ids[around][np.cumsum(around) - 1]
    same = _starts(gram >> np.uint64(24))
    begins = np.flatnonzero(same)
    groups = np.cumsum(same) - 1
    several = (np.add.reduceat(around.astype(np.int64), begins) > 1) & (
        np.minimum.reduceat(ids, begins) < np.maximum.reduceat(ids, begins))
    later = ids > firsts
    open_ = ~later & several[groups]
    keep = later | open_
    at = (place[keep] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(at), pa.array(open_[keep])],
                                     names=["doc_id", "at", "open"])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around the wanted anchors of each text."""
    for batch in batches:
        for step in range(0, len(batch), 64):
            part = batch.slice(step, 64)
            grams, ids, at, left, around = [], [], [], [], []
            for doc, text, places in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), part.column(2)):
                data = text.encode()
                for a in places.values.to_numpy().tolist():
                    first = max(0, a - REACH)
                    grams.append(hashlib.blake2b(data[a:a + GRAM], digest_size=8).digest())
                    ids.append(doc)
                    at.append(a)
                    left.append(a - first)
                    around.append(data[first:a + LENGTH])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(b"".join(grams), np.int64)), pa.array(ids, pa.int64()), pa.array(at, pa.int64()),
                 pa.array(left, pa.int32()), pa.array(around, pa.binary())],
                names=["gram", "doc_id", "at", "left", "around"])


class Suffixes:
    """Suffixes of a byte array, each up to a length, held as big-endian numbers of eight bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        # The eight bytes from every place on.
        eights = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
        masks = np.array([(1 << 64) - (1 << 64 - 8 * n) for n in range(9)], np.uint64)
        self.words = []
        for first in range(0, int(lengths.max(initial=0)), 8):
            word = eights[np.minimum(starts + first, len(data))].astype(np.uint64)
            self.words.append(word & masks[np.clip(lengths - first, 0, 8)])

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common beginning of each pair of suffixes."""
        shared, equal = np.zeros(len(one), np.int64), np.ones(len(one), bool)
        for word in self.words:
            apart = word[one] ^ word[other]
            for bits in range(0, 64, 8):
                shared += equal & (apart < np.uint64(1 << bits))
            equal &= apart == 0
        return np.minimum(shared, np.minimum(self.lengths[one], self.lengths[other]))

    def order(self) -> np.ndarray:
        """The suffixes in ascending order; of equal ones, the first comes first."""
        return np.lexsort([self.lengths, *reversed(self.words)])


def _classes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes, and the length that each shares with the one before it."""
    suffixes = Suffixes(data, starts, lengths)
    order = suffixes.order()
    shared = np.zeros(len(order), np.int64)
    shared[1:] = suffixes.common(order[:-1], order[1:])
    return order, shared


def repeated_around(gram: np.ndarray, ids: np.ndarray, left: np.ndarray, data: np.ndarray,
                    offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings around anchors that a smaller id has too: the anchor's index and the bytes before it.

    ``data[offsets[i]:offsets[i + 1]]`` holds ``left[i]`` bytes before anchor i and those from it on.
    """
    places = offsets[:-1] + left
    after = offsets[1:] - places
    order, shared = _classes(data, places, after)
    back, shared_back = _classes(data[::-1], len(data) - places, left)
    found, reach = [], []
    for before in range(REACH + 1):
        # Suffixes with as many equal bytes follow each other; so do the beginnings, read backwards.
        ends, begins = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
        ends[order] = np.cumsum(shared < LENGTH - before)
        begins[back] = np.cumsum(shared_back < before)
        fits = np.flatnonzero((left >= before) & (after >= LENGTH - before))
        if not len(fits):
            continue
        sort = fits[np.lexsort([ids[fits], begins[fits], ends[fits]])]
        new = _starts(ends[sort], begins[sort])
        later = sort[ids[sort] > ids[sort][new][np.cumsum(new) - 1]]
        found.append(later)
        reach.append(np.full(len(later), before))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(reach)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = _load(batches)
    if table is None:
        return
    around = table["around"].combine_chunks().cast(pa.large_binary())
    offsets = np.frombuffer(around.buffers()[1], np.int64)[around.offset:around.offset + len(around) + 1]
    data = np.frombuffer(around.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    ids, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
    found, before = repeated_around(table["gram"].to_numpy(), ids, table["left"].to_numpy().astype(np.int64), data,
                                    offsets - offsets[0])
    # One row for each anchor: a bit for each distance at which a repeated string starts.
    bits = np.zeros(len(ids), np.int64)
    np.bitwise_or.at(bits, found, np.int64(1) << before)
    keep = np.flatnonzero(bits)
    yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(at[keep]), pa.array(bits[keep])],
                                     names=["doc_id", "at", "starts"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeated strings of each text."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data = (text or "").encode()
            removed = spans = 0
            if found.is_valid and len(found.values):
                at = found.values.field(0).to_numpy()
                bits = found.values.field(1).to_numpy()
                covered = np.zeros(len(data) + 1, np.int32)
                whole = at[bits == 0]
                np.add.at(covered, np.maximum(whole - REACH, 0), 1)
                np.add.at(covered, np.minimum(whole + LENGTH, len(data)), -1)
                for before in range(REACH + 1):
                    starts = at[bits >> before & 1 == 1] - before
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + LENGTH, -1)
                gone = np.cumsum(covered)[:-1] > 0
                removed = int(gone.sum())
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                data = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((doc, len(data) + removed, removed, spans, hashlib.sha256(data).hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, pa.string() if n == "kept_sha256" else pa.int64()) for n, v in zip(names, zip(*rows))],
                names=names)


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte that lies in a 50-byte string which a smaller doc_id has too.

    Strings are judged on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept_sha256`` of the bytes left. Null text reads
    as empty. Rows that share a doc_id are one document, with the smallest text; a
    text with a null doc_id is left whole and matches nothing.
    """
    every = one_text_per_id(docs)
    # Both joins with the texts read them from one shuffle, as they start from the same rows.
    known = every.where("doc_id is not null").select("doc_id", "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    listed = known.where("text is not null").mapInArrow(_list_anchors, "gram bigint, place bigint, doc_id bigint")
    settled = cut_lineage(listed.repartition(partitions, F.shiftright("gram", 24))
                          .mapInArrow(_settle, "doc_id bigint, at bigint, open boolean"), "anchors")
    wanted = settled.where("open").groupBy("doc_id").agg(F.collect_list("at").alias("at"))
    edges = (known.join(wanted, "doc_id").select("doc_id", "text", "at")
             .mapInArrow(_fetch, "gram bigint, doc_id bigint, at bigint, left int, around binary")
             .repartition(partitions, "gram").mapInArrow(_compare, "doc_id bigint, at bigint, starts bigint"))
    found = (settled.where("not open").select("doc_id", "at", F.lit(0).cast("bigint").alias("starts")).union(edges)
             .groupBy("doc_id").agg(F.collect_list(F.struct("at", "starts")).alias("found")))
    unmatched = every.where("doc_id is null").select("doc_id", "text", F.lit(None).cast(found.schema["found"].dataType)
                                                     .alias("found"))
    return (known.join(found, "doc_id", "left").select("doc_id", "text", "found").union(unmatched)
            .mapInArrow(_cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"))
