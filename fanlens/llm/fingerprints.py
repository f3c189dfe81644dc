"""Threshold-scaled sketches of documents.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range,
so a long text keeps more hashes than a short one, two fingerprints merge into
that of the joined texts, and the share of one text's shingles found in another
can be estimated however unequal their lengths are. Short texts would keep next
to nothing, so at least :data:`LEAST_HASHES` of the smallest hashes are kept;
merging stays exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.llm.words import shingle_sets

SHINGLE_WORDS = 5
FRACTION = 1 / 64
LEAST_HASHES = 64
#: Hashes are cut to this many bits, written as 12 hexadecimal digits.
HASH_BITS = 48
_LIMIT = int(2**HASH_BITS * FRACTION)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The kept hashes of a set of 64-bit shingle hashes, in ascending order."""
    hashes = np.unique(shingles >> np.uint64(64 - HASH_BITS))
    return hashes[:max(int(np.searchsorted(hashes, _LIMIT)), LEAST_HASHES)]


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets, from their sketches."""
    hashes = np.union1d(one, other)
    return hashes[:max(int(np.searchsorted(hashes, _LIMIT)), LEAST_HASHES)]


def to_text(hashes: np.ndarray) -> str:
    """12 hexadecimal digits for each kept hash."""
    digits = hashes.astype(">u8").tobytes().hex()
    return "".join([digits[i + 4:i + 16] for i in range(0, len(digits), 16)])


def from_text(fingerprint: str) -> np.ndarray:
    return np.array([int(fingerprint[i:i + 12], 16) for i in range(0, len(fingerprint), 12)], np.uint64)


def _complete_below(hashes: np.ndarray) -> int:
    """The hash value below which the sketch holds every hash of its text."""
    if len(hashes) < LEAST_HASHES:
        return 2**HASH_BITS
    return max(_LIMIT, int(hashes[-1]) + 1)


def likeness(one: np.ndarray, other: np.ndarray) -> tuple[float, float, float]:
    """Estimated shared part of the union, of the first set, and of the second.

    Two empty sets are alike (1), an empty and another set are not (0).
    """
    if not len(one) or not len(other):
        same = float(len(one) == len(other))
        return same, same, same
    limit = min(_complete_below(one), _complete_below(other))
    one, other = one[:np.searchsorted(one, limit)], other[:np.searchsorted(other, limit)]
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return (shared / max(1, len(one) + len(other) - shared),
            shared / max(1, len(one)), shared / max(1, len(other)))


def pair_with_next(docs: DataFrame) -> DataFrame:
    """Deal documents out so that one partition holds each document and the next.

    Order is by descending doc_id, nulls last, then by text. Returns ``stretch``
    (a range of ids), ``ahead`` (true for a copy of the document that follows the
    stretch), ``doc_id`` and ``text``, sorted within partitions. Only the first
    document of every stretch is copied, to the stretch before it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / (4 * partitions) for i in range(1, 4 * partitions)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 40 * partitions)).first()[0] or []
    edges = np.unique(np.array(cuts, np.int64))

    @F.pandas_udf("int")
    def stretch_of(ids: pd.Series) -> pd.Series:
        found = len(edges) - np.searchsorted(edges, ids.fillna(0).to_numpy(np.int64), "left")
        return pd.Series(np.where(ids.isna(), len(edges) + 1, found))

    # The number of stretches follows from the number of partitions.
    firsts = (docs.select("doc_id").withColumn("stretch", stretch_of("doc_id"))
              .groupBy("stretch").agg(F.max("doc_id").alias("doc_id")).orderBy("stretch").collect())
    before = {row["doc_id"]: firsts[i - 1]["stretch"] for i, row in enumerate(firsts)}
    ids = np.array(sorted(k for k in before if k is not None), np.int64)
    previous = np.array([before[k] for k in ids.tolist()], np.int64)

    @F.pandas_udf("int")
    def copied_to(found: pd.Series) -> pd.Series:
        if not len(ids):
            return pd.Series(np.where(found.isna(), before.get(None, -1), -1))
        at = np.minimum(np.searchsorted(ids, found.fillna(0).to_numpy(np.int64)), len(ids) - 1)
        first = ~found.isna() & (ids[at] == found.fillna(0))
        return pd.Series(np.where(first, previous[at], np.where(found.isna(), before.get(None, -1), -1)))

    places = F.array(F.struct(stretch_of("doc_id").alias("stretch"), F.lit(False).alias("ahead")),
                     F.struct(copied_to("doc_id").alias("stretch"), F.lit(True).alias("ahead")))
    return (docs.withColumn("place", F.explode(places)).where("place.stretch >= 0")
            .select("place.stretch", "place.ahead", "doc_id", "text")
            .repartition(partitions, "stretch")
            .sortWithinPartitions("stretch", "ahead", F.desc_nulls_last("doc_id"), "text"))


_EDIT_SCHEMA = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double, contained_in_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document and its edited text, and compare it with the next."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64())]
                       + [(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")]
                       + [(c, pa.float64()) for c in ("near_edited", "near_next", "contained_in_next")])
    waiting = None
    for batch in batches:
        stretches, ahead, ids = (batch.column(i).to_pylist() for i in range(3))
        texts = ["" if t is None else t for t in batch.column(3).to_pylist()]
        sketches = [sketch(s) for s in shingle_sets(batch.column(3), SHINGLE_WORDS)]
        found = []
        for row in zip(stretches, ahead, ids, texts, sketches):
            if waiting is not None and waiting[0] == row[0]:
                found.append((waiting, row))
            waiting = None if row[1] else row
        if not found:
            continue
        edited = [own[3][:len(own[3]) - len(own[3]) // 2] + after[3][:len(own[3]) // 2] for own, after in found]
        changed = [sketch(s) for s in shingle_sets(pa.array(edited, pa.large_string()), SHINGLE_WORDS)]
        rows = []
        for (own, after), text, new in zip(found, edited, changed):
            near, inside, _ = likeness(own[4], after[4])
            rows.append((own[2], len(own[3]), hashlib.sha256(text.encode()).hexdigest(), to_text(own[4]),
                         to_text(new), likeness(own[4], new)[0], near, inside))
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version, and compare with the next one.

    The edited text has its last ``floor(n_chars / 2)`` code points replaced by
    the first as many (or all) of the next document by descending doc_id; after
    the last comes the first. Null text reads as empty; rows repeated in full are
    kept; a null doc_id comes last. Other columns of ``docs`` are ignored.
    """
    return pair_with_next(docs).mapInArrow(_compare, _EDIT_SCHEMA)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document; null text gives an empty one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [to_text(sketch(s)) for s in shingle_sets(batch.column(1), SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())],
                                             names=["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id bigint, fingerprint string"))
