"""Rank all documents for each of many queries by the weights of the terms they share.

Documents stay where they are: each task searches its own and returns the best of
them, and the best of those are ranked. Within a task, a query's terms have lists of
the documents that hold them. Short lists are summed up term by term into
accumulators. These then act as one more list, with a bound on its scores, beside the
long lists. Documents are visited in order, and only those that lists with high enough
bounds name; the other lists are merely looked up, as long as a document can still
reach the best found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from fanlens.llm.native_text import one_text_per_id
from fanlens.llm.terms import item_blocks, term_hashes, term_spans
from fanlens.llm.words import text_chunks
from fanlens.session import cut_lineage

#: Text of queries that one search holds; more queries take further searches.
QUERY_BYTES = 4 << 20
#: Documents whose lists are in memory at a time.
DOCS = 4096
#: Lists are short as long as their total is at most this part of the documents.
SHORT_SHARE = 4


class Queries(NamedTuple):
    """Queries as term numbers: those of query i are ``terms[bounds[i]:bounds[i + 1]]``."""

    ids: list[int]
    vocabulary: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray


def read_queries(items: list[Row]) -> Queries:
    """Number the different terms of all queries."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in text_chunks(pa.array([r["text"] for r in items], pa.string()), lower=True):
        starts, ends, bounds = term_spans(chunk)
        hashes.append(term_hashes(chunk, starts, ends))
        rows.append(np.repeat(chunk.first + np.arange(len(bounds) - 1), np.diff(bounds)))
    vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
    places, repeats = np.unique(np.concatenate(rows) * max(len(vocabulary), 1) + terms, return_counts=True)
    return Queries([r["item_id"] for r in items], vocabulary,
                   np.searchsorted(places, np.arange(len(items) + 1) * max(len(vocabulary), 1)),
                   places % max(len(vocabulary), 1), repeats)


def _counting(vocabulary: np.ndarray):
    """List the query terms of each document and how often it has them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1), lower=True):
                starts, ends, bounds = term_spans(chunk)
                hashes = term_hashes(chunk, starts, ends)
                size = len(vocabulary)
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(size - 1, 0))
                known = np.flatnonzero(vocabulary[at] == hashes) if size else np.zeros(0, np.int64)
                rows = np.searchsorted(bounds, known, "right") - 1
                keys, counts = np.unique(rows * max(size, 1) + at[known], return_counts=True)
                places = pa.array(np.searchsorted(keys, np.arange(len(bounds)) * max(size, 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(bounds) - 1), pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(places, pa.array(keys % max(size, 1), pa.int32())),
                     pa.ListArray.from_arrays(places, pa.array(counts, pa.int64()))],
                    names=["doc_id", "n_terms", "terms", "counts"])
    return run


class Best:
    """The best documents of one query so far; of equal ones, those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The lowest score that can still get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort([ids, -scores])[:self.k]
        self.scores, self.ids = scores[order], ids[order]


class Lists:
    """For each term, the documents of a block that hold it, in order, and how well it fits them."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, fits: np.ndarray, vocabulary: int, size: int):
        order = np.argsort(terms, kind="stable")
        self.docs, self.fits, self.size = docs[order], fits[order], size
        self.bounds = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.highest = np.zeros(vocabulary, np.int64)
        np.maximum.at(self.highest, terms, fits)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> tuple[np.ndarray, np.ndarray]:
        """Documents, as places in the block, that can be among the best, and their scores."""
        lengths = self.bounds[terms + 1] - self.bounds[terms]
        use = np.flatnonzero((lengths > 0) & (weights > 0))
        use = use[np.argsort(lengths[use], kind="stable")]
        short = int(np.searchsorted(np.cumsum(lengths[use]), self.size // SHORT_SHARE, "right"))
        summed = np.zeros(self.size, np.int64)
        for at in use[:short]:
            own = slice(self.bounds[terms[at]], self.bounds[terms[at] + 1])
            summed[self.docs[own]] += weights[at] * self.fits[own]
        # Every list is now its documents, their scores and a bound; the sums are the first.
        lists = [(np.flatnonzero(summed), summed, int(summed.max(initial=0)))]
        for at in use[short:]:
            own = slice(self.bounds[terms[at]], self.bounds[terms[at] + 1])
            lists.append((self.docs[own], weights[at] * self.fits[own], int(weights[at] * self.highest[terms[at]])))
        lists = [(docs, scores[docs] if scores is summed else scores, bound) for docs, scores, bound in lists]
        lists.sort(key=lambda entry: entry[2])
        reach = np.cumsum([bound for _, _, bound in lists])
        least = best.least()
        # Documents named only by the first lists, even by all of these, don't reach the best.
        looked_up = int(np.searchsorted(reach, least, "left"))
        totals = np.zeros(self.size, np.int64)
        for docs, scores, _ in lists[looked_up:]:
            totals[docs] += scores
        found = np.flatnonzero(totals)
        for at in range(looked_up - 1, -1, -1):
            found = found[totals[found] + reach[at] >= least]
            docs, scores, _ = lists[at]
            if len(docs) and len(found):
                place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                totals[found] += np.where(docs[place] == found, scores[place], 0)
        found = found[totals[found] >= least]
        return found, totals[found]


def _length_factors(lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """75, and 25 times each length over the mean one, rounded down."""
    if len(lengths) and 25 * int(lengths.max()) * documents >= 1 << 63:
        return 75 + np.array([25 * n * documents // total for n in lengths.tolist()], np.int64)
    return 75 + 25 * lengths * documents // max(total, 1)


def _searching(queries: Queries, weights: np.ndarray, documents: int, total: int, k: int):
    """Find the best documents of a task for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries.ids]
        for batch in batches:
            for first in range(0, len(batch), DOCS):
                part = batch.slice(first, DOCS)
                ids, lengths = part.column(0).to_numpy(), part.column(1).to_numpy()
                docs = np.repeat(np.arange(len(part)), part.column(2).value_lengths().to_numpy())
                terms, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
                factors = _length_factors(lengths, documents, total)
                fits = 1_000_000_000 * counts // (1000 * counts + 12 * factors[docs])
                lists = Lists(terms, docs, fits, len(queries.vocabulary), len(part))
                for number, own in enumerate(best):
                    at = slice(queries.bounds[number], queries.bounds[number + 1])
                    found, scores = lists.search(queries.terms[at], weights[queries.terms[at]] * queries.repeats[at], own)
                    if len(found):
                        own.add(scores, ids[found])
        names = np.repeat(np.array(queries.ids, np.int64), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names)] + [pa.array(np.concatenate([getattr(b, n) for b in best] + [np.zeros(0, np.int64)]))
                                 for n in ("ids", "scores")], names=["item_id", "doc_id", "score"])
    return run


def _search(known: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best ``k`` documents of each task for a block of queries."""
    queries = read_queries(items)
    listed = cut_lineage(known.mapInArrow(
        _counting(queries.vocabulary), "doc_id bigint, n_terms bigint, terms array<int>, counts array<bigint>"), "terms")
    sizes = listed.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    documents, total = sizes[0], sizes[1] or 0
    holding = np.zeros(len(queries.vocabulary), np.int64)
    # One row for each term of the queries, whose number is bounded.
    for term, count in listed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    return listed.where("doc_id is not null").mapInArrow(
        _searching(queries, weights, documents, total, k), "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A document's score sums, over the item's terms (repeats included), the term's weight
    times how well it fits: w * (10**9 tf div (1000 tf + 12 m)), where tf counts the term
    in the document, m = 75 + (25 n N div L) for a document of n terms among N documents
    of L terms in all, and w = floor(1000 ln((2 N + 2) / (2 df + 1))) for a term in df
    documents. Only scores above 0 count, and equal ones go by ascending doc_id.

    Rows that share a doc_id are one document, with the smallest text, and items that
    share an item_id likewise one item. Documents without a doc_id count in N, L and df
    but are never returned; items without an id or a text have no results. Queries go to
    all tasks in blocks of about ``query_bytes``, each of which is a search of its own.
    """
    known = one_text_per_id(docs)
    single = (items.where("item_id is not null").groupBy(F.col("item_id").cast("bigint").alias("item_id"))
              .agg(F.min("text").alias("text")))
    found = reduce(DataFrame.union, [_search(known, block, k) for block in item_blocks(single, query_bytes)])
    # Each task brings up to k documents for each item. They are thinned out in parts first.
    order = (F.desc("score"), F.asc("doc_id"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    thinned = (found.withColumn("part", part)
               .withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*order)))
               .where(F.col("rank") <= k))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*order))
    return thinned.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
