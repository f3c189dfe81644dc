"""Find secrets in texts, with a random forest that tells them from look-alikes.

Candidates are long strings with digits, and whatever follows an assignment or a
word such as password or key. They may overlap; each is judged by itself. The
forest judges their length, how usual their character transitions are, how much of
them frequent words cover, whether they are part of a path, and the words around
them. It learns from labelled findings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, log2
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.words import text_chunks
from fanlens.session import cut_lineage

#: An equals sign belongs to a candidate only as padding at its end, so that ``name=value`` gives the value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{16,}(?:={1,2}(?![A-Za-z0-9+/=_\-]))?")
#: What announces a value: an assignment, or a word for secrets, with up to one short word such as "is" between.
ANNOUNCED = re.compile(
    r"(?:(?:passw(?:or)?d|passwort|passphrase|passcode|pwd|secret|token|key|credential|bearer)s?(?!\w)"
    r"(?:\s++[^\W\d_]{1,3}(?=\s))?\s++(?![:=])|(?:=+>?|:=?(?!//))\s*+)[\"'`]?", re.IGNORECASE)
#: In quotes up to the same quote, else up to a space, a quote, a tag or the next assignment of a list. What starts with
#: a name and an equals sign is no value; the value follows.
VALUE = re.compile(r"(?<=\")[^\s\"]+(?=\")|(?<=')[^\s']+(?=')|"
                   r"(?![A-Za-z_][\w.\-]*=[^\s=])(?:(?![&,;][\w.\-]+=)[^\s\"'`<>])+")
#: Announced values have as many characters as a PIN at least.
LEAST_ANNOUNCED = 4
_WORD = re.compile(r"[^\W\d_]+")
#: Frequent words that make up the dictionary.
DICTIONARY_WORDS = 20_000
#: Labelled findings used for training at most; more are sampled down to about so many.
MOST_LABELLED = 50_000
#: Words next to a candidate are hashed to so many features on either side.
NEIGHBOURS = 24
#: Characters read on either side of a candidate.
AROUND = 40
TREES, DEPTH = 40, 10


class Language(NamedTuple):
    """Log-probabilities of character transitions, and frequent words, of a corpus."""

    transitions: np.ndarray
    words: frozenset[str]


def _most_frequent(totals: DataFrame, most: int) -> DataFrame:
    """The rows with the highest ``n``, ``most`` at most; counts within about 1 % are in or out together.

    Only the sizes of a few thousand classes of counts reach the driver to find where to stop.
    """
    step = F.floor(F.log2("n") * 64)
    taken, least = 0, None
    for row in totals.groupBy(step.alias("step")).agg(F.count("*").alias("size")).orderBy(F.desc("step")).collect():
        taken += row["size"]
        if taken > most:
            break
        least = row["step"]
    return totals.where(step >= F.lit(least))


def learn_language(docs: DataFrame) -> Language:
    """Count character transitions and words over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(1 << 14, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                plain = np.minimum(chunk.data, 127).astype(np.int64)
                pairs += np.bincount(plain[:-1] << 7 | plain[1:], minlength=1 << 14)
            words: Counter[str] = Counter()
            for text in batch.column(0).to_pylist():
                words.update((text or "").lower().split())
            kept = [(w, n) for w, n in words.items() if 3 <= len(w) <= 30 and w.isalpha()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                names=["key", "n"])
        found = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array([f"#{i}" for i in found], pa.string()), pa.array(pairs[found])],
                                         names=["key", "n"])

    totals = cut_lineage(docs.select("text").mapInArrow(count, "key string, n bigint").groupBy("key").agg(F.sum("n").alias("n")),
                         "language-counts")
    is_pair = F.col("key").startswith("#")
    counts = np.ones(1 << 14)
    for row in totals.where(is_pair).collect():
        counts[int(row["key"][1:])] += row["n"]
    counts = counts.reshape(128, 128)
    words = [r["key"] for r in _most_frequent(totals.where(~is_pair & (F.col("n") > 3)), DICTIONARY_WORDS).collect()]
    return Language(np.log(counts / counts.sum(axis=1, keepdims=True)), frozenset(words))


def _covered(value: str, words: frozenset[str]) -> float:
    """Share of the characters that lie in dictionary words of three letters or more."""
    covered = at = 0
    lower = value.lower()
    while at < len(lower):
        size = next((n for n in range(min(12, len(lower) - at), 2, -1) if lower[at:at + n] in words), 0)
        covered += size
        at += size or 1
    return covered / len(value)


def features(text: str, start: int, end: int, language: Language) -> list[float]:
    """What the forest sees of the string ``text[start:end]``."""
    value = text[start:end]
    codes = np.minimum(np.frombuffer(value.encode(), np.uint8), 127)
    usual = float(language.transitions[codes[:-1], codes[1:]].mean())
    counts = Counter(value)
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in counts.values())
    before, after = text[max(0, start - AROUND):start], text[end:end + AROUND]
    found = [log(len(value)), usual, entropy, _covered(value, language.words),
             sum(c.isdigit() for c in value) / len(value), sum(c.isupper() for c in value) / len(value),
             value.count("/") + value.count("-"), float(before[-1:] in ("/", "\\", ".", "@")),
             float(after[:1] in ("/", ".", "@")), float("://" in before), float(before[-1:] in "\"'" and before != ""),
             float("=" in before[-4:]), float(":" in before[-4:])]
    near = [0.0] * (2 * NEIGHBOURS)
    for word in _WORD.findall(before.lower())[-2:]:
        near[crc32(word.encode()) % NEIGHBOURS] = 1.0
    for word in _WORD.findall(after.lower())[:1]:
        near[NEIGHBOURS + crc32(word.encode()) % NEIGHBOURS] = 1.0
    return found + near


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate of a text."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    for announced in ANNOUNCED.finditer(text):
        value = VALUE.match(text, announced.end())
        if value:
            quoted = text[value.start() - 1] in "\"'" and text[value.end():value.end() + 1] == text[value.start() - 1]
            size = len(value[0] if quoted else value[0].rstrip(".,:;)]}"))
            if size >= LEAST_ANNOUNCED:
                found.add((value.start(), value.start() + size))
    return sorted(found)


def candidates(docs: DataFrame, language: Language) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``value`` and ``features`` of every candidate of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(*(c.to_pylist() for c in batch.columns)):
                for start, end in candidate_spans(text or ""):
                    rows.append((doc, start, end, text[start:end], features(text, start, end, shared.value)))
            columns = list(zip(*rows)) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "start", "end", "value", "features"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, start bigint, end bigint, value string, features array<double>")


def labelled_candidates(labelled: DataFrame, language: Language) -> DataFrame:
    """``label`` and ``features`` of the candidates that overlap a finding; a finding without any has null features."""
    shared = labelled.sparkSession.sparkContext.broadcast(language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, seen = [], []
            for text, value, label in zip(*(c.to_pylist() for c in batch.columns)):
                places = [m.start() for m in re.finditer(f"(?={re.escape(value)})", text)] if value else []
                found = [features(text, start, end, shared.value) for start, end in candidate_spans(text)
                         if any(start < at + len(value) and at < end for at in places)]
                seen += found or [None]
                labels += [label] * max(1, len(found))
            yield pa.RecordBatch.from_arrays([pa.array(labels, pa.float64()), pa.array(seen, pa.list_(pa.float64()))],
                                             names=["label", "features"])

    return labelled.select("text", "value", F.col("is_secret").cast("double")).mapInArrow(
        run, "label double, features array<double>")


def train(labelled: DataFrame, language: Language) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings: ``text``, the finding's ``value`` in it, and ``is_secret``.

    Raises ValueError if no candidate overlaps a finding, as nothing could be learned from it.
    """
    total = labelled.count()
    if total > MOST_LABELLED:
        labelled = labelled.where(F.pmod(F.xxhash64("text", "value"), F.lit(total)) < MOST_LABELLED)
    known = labelled.where("text is not null and value is not null and is_secret is not null")
    found = cut_lineage(labelled_candidates(known, language), "labelled-candidates")
    missed = found.where("features is null").count()
    if missed:
        raise ValueError(f"{missed} labelled findings have no candidate in their text")
    return RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=7, featuresCol="seen").fit(
        found.select("label", array_to_vector("features").alias("seen")))


def find_secrets(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every candidate of every document with the probability that it is a secret.

    Returns ``doc_id``, ``start`` and ``end`` (code points), ``value_sha256``,
    ``probability`` and ``is_secret`` (at least a half). The value itself isn't
    returned. A null text has no candidates, and an empty table no rows; other columns are ignored.
    """
    language = learn_language(docs)
    found = candidates(docs, language).withColumn("seen", array_to_vector("features"))
    if docs.where("text is not null").isEmpty():  # nothing to judge, and maybe nothing to learn from
        judged, probability = found, F.lit(0.0)
    else:
        judged, probability = train(labelled, language).transform(found), vector_to_array("probability")[1]
    return judged.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"),
                         probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
