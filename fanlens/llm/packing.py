"""Pack token ids of documents into rows of equal length.

Longer documents are cut into whole rows and a rest, so no token is lost. The
pieces are placed best-fit decreasing: the longest first, each in the row whose
free room is the least that holds it, which a segment tree over room sizes finds.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
#: Documents are packed together until they have so many tokens.
SHARD_TOKENS = 1 << 22
#: How the byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class RoomTree:
    """Open rows by free room; finds the smallest room of at least a size."""

    def __init__(self, most: int):
        self.size = 1 << (most + 1).bit_length()
        self.counts = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (row, room) with the smallest room of at least ``least``."""
        node = least + self.size
        if not self.counts[node]:
            # Climb until a subtree on the right has rows, then go down on its left.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.rows[room].pop(), room


def pack(lengths: list[int], most: int) -> list[list[int]]:
    """Indices of the pieces in each row; no length exceeds ``most``."""
    tree, rows = RoomTree(most), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[piece])
        if found is None:
            found = len(rows), most
            rows.append([])
        row, room = found
        rows[row].append(piece)
        if room > lengths[piece]:
            tree.put(row, room - lengths[piece])
    return rows


def read_encoding(path: str, split: str = SPLIT) -> tiktoken.Encoding:
    """A byte-level BPE from a file of ranks; the id after the last rank ends a text."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={"<end>": len(ranks)})


def _rows_of(shard: str, ids: list[int | None], tokens: list[np.ndarray], width: int) -> pa.RecordBatch:
    pieces = [(i, first) for i, found in enumerate(tokens) for first in range(0, len(found), width)]
    rows = pack([min(width, len(tokens[i]) - first) for i, first in pieces], width)
    columns: list[list] = [[] for _ in range(7)]
    for number, row in enumerate(rows):
        parts = [tokens[pieces[p][0]][pieces[p][1]:pieces[p][1] + width] for p in row]
        ends = np.cumsum([len(p) for p in parts])
        filled = np.zeros(width, "<u4")
        filled[:ends[-1]] = np.concatenate(parts)
        for values, value in zip(columns, (
                shard, number, int(ends[-1]), filled.tobytes(), [0, *ends.tolist()], [ids[pieces[p][0]] for p in row],
                [pieces[p][1] for p in row])):
            values.append(value)
    kinds = [pa.string(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()),
             pa.list_(pa.int32())]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, k) for v, k in zip(columns, kinds)],
        names=["shard", "row", "n_tokens", "token_ids", "segment_bounds", "doc_ids", "first_tokens"])


def packed_rows(docs: DataFrame, ranks_path: str, width: int = ROW_TOKENS) -> DataFrame:
    """Encode every whole text, with an end id, and pack the ids.

    Each row of the result has ``token_ids`` (``width`` little-endian 32-bit ids,
    zeros after ``n_tokens``), ``segment_bounds`` (cumulative lengths, from 0),
    where positions start at 0 again, and for each segment its ``doc_ids`` and
    ``first_tokens`` (its place in the document, above 0 for a later part). Rows are
    numbered within a ``shard``. Null text reads as empty and has the end id only;
    other columns are ignored.
    """
    encoding = read_encoding(ranks_path)
    shared = docs.sparkSession.sparkContext.broadcast((encoding._mergeable_ranks, encoding._pat_str))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, split = shared.value
        coder = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={})
        ids, tokens, held, number = [], [], 0, 0
        task = TaskContext.get().partitionId()
        for batch in batches:
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc)
                tokens.append(np.array(coder.encode_ordinary(text or "") + [len(ranks)], np.uint32))
                held += len(tokens[-1])
                if held >= SHARD_TOKENS:
                    yield _rows_of(f"{task}-{number}", ids, tokens, width)
                    ids, tokens, held, number = [], [], 0, number + 1
        if ids:
            yield _rows_of(f"{task}-{number}", ids, tokens, width)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "shard string, row int, n_tokens int, token_ids binary, segment_bounds array<int>, doc_ids array<bigint>, "
             "first_tokens array<int>")
