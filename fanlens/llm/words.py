"""Words, word hashes and shingles of Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in chunks of about this many bytes, so that the working
# arrays stay small; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 20
# Shingles take about ten arrays of eight times a chunk's size, so their chunks are smaller.
SHINGLE_CHUNK_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_seeded = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _seeded.integers(1, 2**63, 256, dtype=np.uint64)
_POSITION_FACTORS = _seeded.integers(1, 2**62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


class TextChunk(NamedTuple):
    """Consecutive rows: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n (kept and extended as needed)."""
    if len(_powers[base]) < n:
        grown = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.cumprod(grown)
    return _powers[base][:n]


def inverse_powers(n: int) -> np.ndarray:
    """Factors that make the hash of a span independent of its first n places."""
    return powers(pow(_BASE, -1, 2**64), n)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value's entropy over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_chunks(column: pa.Array | pa.ChunkedArray, lower: bool = False,
                size: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """UTF-8 bytes of a text column in chunks of whole rows; null reads as empty.

    ``lower`` turns A-Z into a-z; ``size`` is about how many bytes a chunk has.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_large_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(column))
        part = data[offsets[first]:offsets[end]]
        yield TextChunk(first, _LOWER[part] if lower else part, offsets[first:end + 1] - offsets[first])
        first = end


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix, from which :func:`span_hashes` reads any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, wherever it stands."""
    return mixed((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts])


def word_spans(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the first word's index of each row (and the end)."""
    size = len(chunk.data)
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = ~_SPACE[chunk.data]
    edge = np.zeros(size + 1, bool)
    edge[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def word_hashes(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and each row's first word (and the end)."""
    starts, ends, bounds = word_spans(chunk)
    return span_hashes(prefix_hashes(chunk.data), starts, ends), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``length`` words, and each row's first (and the end).

    A row with fewer words, but at least one, has its whole sequence as its only
    shingle.
    """
    counts = np.diff(bounds)
    factors = _POSITION_FACTORS[:length]
    padded = np.concatenate([words, np.zeros(length, np.uint64)])
    joined = np.zeros(len(words), np.uint64)
    for j, factor in enumerate(factors):
        joined += padded[j:j + len(words)] * factor
    whole = np.ones(len(words), bool)
    for j in range(1, length):
        whole[bounds[1:][counts >= j] - j] = False
        short = bounds[:-1][counts == j]
        joined[short] = sum(words[short + i] * factors[i] for i in range(j))
    whole[bounds[:-1][(counts > 0) & (counts < length)]] = True
    ranks = np.concatenate([[0], np.cumsum(whole)])
    return mixed(joined[whole]), ranks[bounds]


def shingle_sets(column: pa.Array | pa.ChunkedArray, length: int) -> Iterator[np.ndarray]:
    """For each row, the sorted distinct hashes of its shingles, A-Z in lower case."""
    for chunk in text_chunks(column, lower=True, size=SHINGLE_CHUNK_BYTES):
        hashes, bounds = shingle_hashes(*word_hashes(chunk), length)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(hashes[start:end])
