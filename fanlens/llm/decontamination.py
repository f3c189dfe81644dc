"""Find passages of benchmark items in documents, by Wu-Manber search over terms.

The search looks at the last two terms of a window of text. A table tells how far
the window can move on before these two could stand at the same place of any
passage; mostly they are in none, and the window skips nearly its whole length.
Where it can't move, the terms at both of its ends select the passages to test,
and their bytes are compared. Texts are searched in many places at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fanlens.llm.terms import item_blocks, term_hashes, term_spans
from fanlens.llm.words import TextChunk, mixed, text_chunks
from fanlens.session import cut_lineage

#: Terms of a passage; an item with fewer is one passage.
WINDOW = 10
#: Text of items that one search holds; more items take further searches.
ITEM_BYTES = 16 << 20
#: Places of the shift table, as a power of two.
_TABLE_BITS = 22
#: Windows of a text that one cursor passes.
_STRETCH = 128
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * _PAIR + second)


class Passages:
    """All passages of one length, ready to be searched for."""

    def __init__(self, length: int, hashes: np.ndarray, firsts: np.ndarray):
        """``firsts`` are the places in ``hashes`` at which a passage starts."""
        self.length, self.block = length, min(2, length)
        places = 1 << min(_TABLE_BITS, max(10, int(len(firsts) * length).bit_length() + 3))
        self.mask = np.uint64(places - 1)
        self.shifts = np.full(places, length - self.block + 1, np.uint8)
        for end in range(self.block - 1, length):
            at = (self.blocks(hashes, firsts + end) & self.mask).astype(np.int64)
            self.shifts[at] = np.minimum(self.shifts[at], length - 1 - end)
        keys = self.keys(hashes, firsts + length - 1)
        self.order = np.argsort(keys, kind="stable")
        self.sorted_keys = keys[self.order]

    def blocks(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the last terms up to each place."""
        return _pairs(hashes[ends - 1], hashes[ends]) if self.block == 2 else hashes[ends]

    def keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the terms at both ends of each window, which selects passages to test."""
        return _pairs(self.blocks(hashes, ends - self.length + self.block), self.blocks(hashes, ends))

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last terms of windows that may be a passage, and that passage, for rows of terms."""
        first, last = bounds[:-1] + self.length - 1, bounds[1:]
        cursors = np.maximum(-(-(last - first) // _STRETCH), 0)
        number = np.arange(cursors.sum()) - np.repeat(np.cumsum(cursors) - cursors, cursors)
        at = np.repeat(first, cursors) + number * _STRETCH
        stop = np.minimum(at + _STRETCH, np.repeat(last, cursors))
        held = []
        while len(at):
            step = self.shifts[(self.blocks(hashes, at) & self.mask).astype(np.int64)]
            held.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(held) if held else np.zeros(0, np.int64)
        keys = self.keys(hashes, ends)
        low = np.searchsorted(self.sorted_keys, keys, "left")
        count = np.searchsorted(self.sorted_keys, keys, "right") - low
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(ends, count), self.order[np.repeat(low, count) + inside]


class ItemSearch:
    """The passages of a block of items, by length."""

    def __init__(self, items: list[Row]):
        self.ids = [None if r["item_id"] is None else str(r["item_id"]) for r in items]
        chunks = list(text_chunks(pa.array([r["text"] for r in items], pa.string()), lower=True))
        self.data = b"".join(c.data.tobytes() for c in chunks)
        none = np.zeros(0, np.int64)
        starts, ends, owners, hashes, firsts, before = [none], [none], [none], [none.astype(np.uint64)], {}, 0
        for chunk in chunks:
            start, end, bounds = term_spans(chunk)
            total = sum(map(len, starts))
            for row, count in enumerate(np.diff(bounds).tolist()):
                if count:
                    first = total + bounds[row]
                    firsts.setdefault(min(count, WINDOW), []).append(np.arange(first, first + max(count - WINDOW, 0) + 1))
            starts.append(start + before)
            ends.append(end + before)
            owners.append(np.repeat(chunk.first + np.arange(len(bounds) - 1), np.diff(bounds)))
            hashes.append(term_hashes(chunk, start, end))
            before += len(chunk.data)
        self.starts, self.ends, self.owners = (np.concatenate(v) for v in (starts, ends, owners))
        self.firsts = {length: np.concatenate(found) for length, found in firsts.items()}
        self.passages = [Passages(length, np.concatenate(hashes), found) for length, found in self.firsts.items()]

    def occurrences(self, chunk: TextChunk, starts: np.ndarray, ends: np.ndarray,
                    bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """First term, end and item of every passage in a chunk, compared byte by byte."""
        hashes = term_hashes(chunk, starts, ends)
        data = chunk.data.tobytes()

        def words(text: bytes, begins: np.ndarray, stops: np.ndarray) -> list[bytes]:
            return [text[s:e] for s, e in zip(begins.tolist(), stops.tolist())]

        for passages in self.passages:
            length, firsts = passages.length, self.firsts[passages.length]
            for last, found in zip(*(v.tolist() for v in passages.candidates(hashes, bounds))):
                here, own = slice(last - length + 1, last + 1), slice(firsts[found], firsts[found] + length)
                if words(data, starts[here], ends[here]) == words(self.data, self.starts[own], self.ends[own]):
                    yield here.start, here.stop, int(self.owners[own.start])


_searches: dict[str, ItemSearch] = {}


def _search_of(items: Broadcast, key: str) -> ItemSearch:
    """The process's search tables of a block of items."""
    if key not in _searches:
        _searches.clear()
        _searches[key] = ItemSearch(items.value)
    return _searches[key]


def _spans(covered: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First term and end of each run of covered terms; runs end with their row."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], covered[:-1]])
    after = np.concatenate([covered[1:], [False]])
    return (np.flatnonzero(covered & (~before | edge[:-1])), np.flatnonzero(covered & (~after | edge[1:])) + 1)


SCHEMA = "doc_id bigint, text string, n_words bigint, starts array<int>, ends array<int>, items array<string>"


def _searching(items: Broadcast, keep_text: bool):
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _search_of(items, key)
        for batch in batches:
            for chunk in text_chunks(batch.column(1), lower=True):
                starts, ends, bounds = term_spans(chunk)
                size = len(bounds) - 1
                rows = batch.slice(chunk.first, size)
                marks = np.zeros(len(starts) + 1, np.int64)
                named: list[set[str]] = [set(known or ()) for known in rows.column(4).to_pylist()]
                # What earlier searches found in these texts.
                for row, (a, b) in enumerate(zip(rows.column(2).to_pylist(), rows.column(3).to_pylist())):
                    for first, end in zip(a or (), b or ()):
                        marks[bounds[row] + first] += 1
                        marks[bounds[row] + end] -= 1
                found = list(search.occurrences(chunk, starts, ends, bounds))
                if found:
                    first, end, item = (np.array(v) for v in zip(*found))
                    np.add.at(marks, first, 1)
                    np.add.at(marks, end, -1)
                    for row, own in set(zip((np.searchsorted(bounds, first, "right") - 1).tolist(), item.tolist())):
                        if search.ids[own] is not None:
                            named[row].add(search.ids[own])
                low, high = _spans(np.cumsum(marks[:-1]) > 0, bounds)
                places = np.searchsorted(low, bounds)
                row = np.repeat(bounds[:-1], np.diff(places))
                lists = [pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(v - row, pa.int32()))
                         for v in (low, high)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1) if keep_text else pa.nulls(size, pa.string()),
                     pa.array(np.diff(bounds), pa.int64()), *lists,
                     pa.array([sorted(v) for v in named], pa.list_(pa.string()))],
                    names=["doc_id", "text", "n_words", "starts", "ends", "items"])
    return run


def find_items(docs: DataFrame, items: DataFrame, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Find passages of ``items`` (``item_id``, ``text``) in all documents.

    A passage is any :data:`WINDOW` consecutive terms of an item, or all of them if
    it has fewer; an item without terms has none. Returns one row for each row of
    ``docs``: ``doc_id``, ``n_words`` (its terms), ``starts`` and ``ends`` (first
    term, and the one after the last, of each stretch that passages cover) and
    ``items`` (ids, as text in ascending order, of the items found). Null text has no
    terms. Repeated rows of either table are searched like any others; items without
    an id cover terms but aren't listed. Other columns are ignored.

    Items are sent to all tasks in blocks of about ``item_bytes``. Each further
    block takes one more pass over the documents.
    """
    spark = docs.sparkSession
    nothing = F.lit(None).cast("array<int>")
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                        nothing.alias("starts"), nothing.alias("ends"),
                        F.lit(None).cast("array<string>").alias("items"))
    waiting = None
    for block in item_blocks(items, item_bytes):
        if waiting is not None:
            found = cut_lineage(found.mapInArrow(_searching(waiting, True), SCHEMA).drop("n_words"), "searched")
        waiting = spark.sparkContext.broadcast(block)
    return found.mapInArrow(_searching(waiting, False), SCHEMA).drop("text")
