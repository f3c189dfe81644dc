"""Languages of documents as mixtures.

The model holds, for each language, how often every hashed 4-byte gram occurs in
labelled texts. A document is a mixture: each word comes from one language, with
the likelihood of its grams. Expectation-maximisation estimates the proportions,
and the set of languages is the one with the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.llm.words import CHUNK_BYTES, TextChunk, _LOWER, word_spans

GRAM_BITS = 16
#: The model has a column for each language, so their number must be small.
MOST_LANGUAGES = 200
#: Rounds of expectation-maximisation over all languages, then over each smaller set.
ROUNDS = 10
SET_ROUNDS = 4
#: Added to each gram's count before frequencies are taken.
SMOOTHING = 0.5
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Log-likelihood of every gram (rows) in every language (columns)."""

    languages: list[str]
    grams: np.ndarray


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, TextChunk]]:
    """Texts in lower case between spaces, about a megabyte at a time."""
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        parts.append(b" " + (text or "").encode() + b"   ")
        size += len(parts[-1])
        if size >= CHUNK_BYTES or i == len(texts) - 1:
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
            yield first, TextChunk(first, _LOWER[np.frombuffer(b"".join(parts), np.uint8)], offsets)
            first, parts, size = i + 1, [], 0


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashed gram that starts at each byte but the last three."""
    wide = data.astype(np.uint32)
    joined = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return joined * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)


def fit(labelled: DataFrame) -> LanguageModel:
    """Count the grams of all texts with a ``lang``; other columns are not read."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(1).to_pylist(), object)
            texts = np.array(batch.column(0).to_pylist(), object)
            for language in set(languages):
                held = counts.setdefault(language, np.zeros(1 << GRAM_BITS, np.int64))
                for _, chunk in _chunks(texts[languages == language].tolist()):
                    held += np.bincount(_grams(chunk.data), minlength=1 << GRAM_BITS)
        for language, held in counts.items():
            found = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found, pa.int32()),
                 pa.array(held[found], pa.int64())], names=["lang", "gram", "n"])

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    names = sorted(r["lang"] for r in rows.select("lang").distinct().limit(MOST_LANGUAGES + 1).collect())
    if len(names) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    counts = np.full((1 << GRAM_BITS, len(names)), SMOOTHING)
    # At most one row for each gram and language.
    totals = (rows.mapInArrow(count, "lang string, gram int, n bigint").groupBy("lang", "gram")
              .agg(F.sum("n").alias("n")).toArrow())
    places = {name: i for i, name in enumerate(names)}
    counts[totals["gram"].to_numpy(), [places[x] for x in totals["lang"].to_pylist()]] += totals["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _mix(likelihoods: np.ndarray, bounds: np.ndarray, shares: np.ndarray,
         rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Better the shares of the languages in each document; also its log-likelihood before the last round."""
    counts = np.diff(bounds)
    for _ in range(rounds):
        parts = likelihoods * np.repeat(shares, counts, axis=0)
        sums = np.maximum(parts.sum(axis=1), 1e-300)
        parts /= sums[:, None]
        shares = np.add.reduceat(parts, bounds[:-1], axis=0) / counts[:, None]
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-300)
    return shares, np.add.reduceat(np.log(sums), bounds[:-1])


def proportions(model: LanguageModel, chunk: TextChunk) -> np.ndarray:
    """Share of each language in each text of a chunk; a text without words has none."""
    starts, ends, bounds = word_spans(chunk)
    found = np.zeros((len(chunk.offsets) - 1, len(model.languages)))
    full = np.flatnonzero(np.diff(bounds))
    if not len(full):
        return found
    grams = _grams(chunk.data)
    words = np.empty((len(starts), len(model.languages)))
    for i in range(len(model.languages)):
        sums = np.concatenate([[0.0], np.cumsum(model.grams[grams, i], dtype=np.float64)])
        words[:, i] = sums[np.maximum(starts, ends - 2)] - sums[starts - 1]
    top = words.max(axis=1, keepdims=True)
    words = np.exp(words - top)
    edges = np.append(bounds[full], len(starts))
    everything = np.full((len(full), len(model.languages)), 1 / len(model.languages))
    everything = _mix(words, edges, everything, ROUNDS)[0]
    ranked = np.argsort(-everything, axis=1, kind="stable")
    best = np.full(len(full), -np.inf)
    growing = np.ones(len(full), bool)
    for size in range(1, len(model.languages) + 1):
        allowed = np.zeros_like(everything)
        np.put_along_axis(allowed, ranked[:, :size], 1.0, axis=1)
        start = np.maximum(everything, 1e-6) * allowed
        shares, fitted = _mix(words, edges, start / start.sum(axis=1, keepdims=True), SET_ROUNDS)
        # Each language more must raise the likelihood by more than chance would.
        worth = fitted - size * np.log(np.diff(edges) + 1)
        better = growing = growing & (worth > best)
        if not growing.any():
            break
        best[better] = worth[better]
        found[full[better]] = shares[better]
    return found


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``shares`` (languages of the set) of each text.

    The prediction is the language with the largest share, which is the score;
    ties go to the first name. It is ``und``, with score 0, for a text that is null
    or has no letter, and if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = shared.value.languages
        for batch in batches:
            texts = batch.column(1).to_pylist()
            labels, scores, sets = [], [], []
            for first, chunk in _chunks(texts):
                found = proportions(shared.value, chunk) if names else np.zeros((len(chunk.offsets) - 1, 1))
                for text, shares in zip(texts[first:], found):
                    known = bool(names) and text is not None and any(map(str.isalpha, text))
                    labels.append(names[int(shares.argmax())] if known else UNKNOWN)
                    scores.append(min(1.0, float(shares.max())) if known else 0.0)
                    sets.append([(names[i], float(shares[i])) for i in np.flatnonzero(shares)] if known else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(labels, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "shares"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, shares map<string,double>")


def held_out(doc_id: Column) -> Column:
    """True for a fixed quarter of the ids, on which a model is tested."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
