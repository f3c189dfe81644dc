"""Terms of texts, and small tables of texts that searches compare with all documents.

A term is a maximal run of letters, digits and other characters beyond ASCII, with
A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fanlens.llm.words import TextChunk, prefix_hashes, span_hashes

_INSIDE = np.zeros(256, bool)
_INSIDE[ord("0"):ord("9") + 1] = _INSIDE[ord("a"):ord("z") + 1] = _INSIDE[128:] = True


def term_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all terms of a chunk in lower case, and each row's first term (and the end)."""
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = _INSIDE[chunk.data]
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def term_hashes(chunk: TextChunk, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each term, wherever it stands."""
    return span_hashes(prefix_hashes(chunk.data), starts, ends)


def item_blocks(items: DataFrame, most_bytes: int) -> Iterator[list[Row]]:
    """Distinct rows of ``item_id`` and ``text`` in blocks of about ``most_bytes`` of text.

    Each block is small enough to send to every task. Items without a text are left out.
    """
    known = items.select("item_id", "text").where("text is not null").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // most_bytes))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        yield known.where(block == number).collect()
