"""Searches of all documents and the filter audit, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fanlens.llm import ranked_search
from fanlens.llm.decontamination import WINDOW, find_items
from fanlens.llm.filter_audit import Measures, audit_documents
from fanlens.llm.ranked_search import rank_documents
from fanlens.llm.words import text_chunks

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def items(texts):
    """Passages of the documents in other case and punctuation, short items, repeats and nulls."""
    known = [t for t in texts.values() if t and len(terms(t)) > 60]
    cut = [terms(t)[20:20 + n] for t, n in zip(known, (25, 11, 10, 9, 3, 1, 40))]
    found = [(i, " - ".join(words).upper().replace("É", "é")) for i, words in enumerate(cut)]
    return found + [(20, None), (21, ""), (22, "?!"), (23, found[0][1]), (0, found[0][1]), (None, found[1][1]),
                    (24, " ".join(cut[0][:12] + ["unknown"] + cut[1][:9])), (25, "ab " * 12), (26, "nowhere at all")]


@pytest.fixture(scope="module")
def item_rows(spark, items):
    return spark.createDataFrame([(*i, "own") for i in items], "item_id bigint, text string, score string")


def passages_in(text, items):
    found, hit, ids = terms(text), set(), set()
    for item, own in ((i, terms(t)) for i, t in items):
        size = min(WINDOW, len(own))
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(found) - size + 1):
            if tuple(found[k:k + size]) in windows:
                hit.update(range(k, k + size))
                ids |= set() if item is None else {str(item)}
    return len(found), hit, sorted(ids)


def test_passages_of_items(docs, texts, items, item_rows, no_docs, doubled):
    expected = {i: passages_in(t, items) for i, t in texts.items()}
    assert sum(bool(hit) for _, hit, _ in expected.values()) > 10
    for item_bytes in (1 << 20, 400):  # one search, and several that add up
        for row in find_items(docs, item_rows, item_bytes).collect():
            hit = {k for a, b in zip(row["starts"], row["ends"]) for k in range(a, b)}
            assert (row["n_words"], hit, row["items"]) == expected[row["doc_id"]]
            assert all(a > b for a, b in zip(row["starts"][1:], row["ends"]))
    assert find_items(no_docs, item_rows).count() == 0
    assert find_items(doubled, item_rows).count() == doubled.count()
    assert find_items(docs, item_rows.limit(0)).where("size(starts) > 0 or size(items) > 0").count() == 0


def ranked(texts, items, k):
    counts = {i: Counter(terms(t)) for i, t in texts.items()}
    held = [c for c in counts.values() if c]
    total = sum(sum(c.values()) for c in held)
    holding = Counter(t for c in held for t in c)
    rows = set()
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            factor = 75 + 25 * sum(c.values()) * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * factor)) for t in terms(text) if t in c)
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, at + 1, doc, -score) for at, (score, doc) in enumerate(sorted(scores)[:k])}
    return rows


def test_ranked_search(docs, texts, items, item_rows, no_docs, doubled):
    single = {i: t for i, t in items if i is not None}.items()
    expected = ranked(texts, single, 4)
    assert {tuple(r) for r in rank_documents(docs, item_rows, 4).collect()} == expected
    assert {tuple(r) for r in rank_documents(docs, item_rows, 4, query_bytes=300).collect()} == expected
    assert rank_documents(no_docs, item_rows).count() == 0
    assert rank_documents(docs, item_rows.limit(0)).count() == 0
    found = rank_documents(doubled, item_rows, 4)
    assert found.where("doc_id is null").count() == 0
    assert found.count() == found.select("item_id", "doc_id").distinct().count()


def test_search_skips_without_loss():
    """Blocks of documents searched one after another give the same best as scoring all."""
    pick = np.random.default_rng(4)
    terms_of = [np.unique(pick.zipf(1.4, 30) % 50) for _ in range(3000)]
    docs = np.repeat(np.arange(3000), [len(t) for t in terms_of])
    every, fits = np.concatenate(terms_of), pick.integers(1, 1000, len(docs))
    for _ in range(20):
        own, weights = pick.choice(50, 12, replace=False), pick.integers(0, 500, 12)
        scores = np.zeros(3000, np.int64)
        for term, weight in zip(own, weights):
            scores[docs[every == term]] += weight * fits[every == term]
        best = ranked_search.Best(20)
        for first in range(0, 3000, 500):
            part = (docs >= first) & (docs < first + 500)
            lists = ranked_search.Lists(every[part], docs[part] - first, fits[part], 50, 500)
            found, values = lists.search(own, weights, best)
            best.add(values, found + first)
        order = np.lexsort([np.arange(3000), -scores])[:20]
        assert best.ids.tolist() == order.tolist() and best.scores.tolist() == scores[order].tolist()


def test_transducer_measures_texts(texts):
    column = pa.array(list(texts.values()) + ["x" * 70 + "a " + "x" * 70 + "b " + "x" * 70 + "a"], pa.string())
    for chunk in text_chunks(column):
        found = Measures(chunk)
        for at, text in enumerate(column.slice(chunk.first, len(chunk.offsets) - 1).to_pylist()):
            words = WORD.findall(text or "")
            assert (found.words[at], found.distinct[at], found.code_points[at], found.capitals[at], found.symbols[at]) == (
                len(words), len(set(words)), len(text or ""), len(re.findall("[A-Z]", text or "")),
                len(re.findall(r"[#$%&*|]", text or "")))


def audited(rows, labels):
    """Walk through all orders of the filters for each part."""
    firsts = {}
    for doc, text, _ in rows:
        firsts[text or ""] = min(firsts.get(text or "", doc), doc)
    found = {}
    for doc, text, part in rows:
        words = WORD.findall(text or "")
        fails = [len(words) < 100, 100 * len(set(words)) < 80 * len(words),
                 100 * len(re.findall("[A-Z]", text or "")) > 10 * len(text or ""),
                 bool(re.search(r"[#$%&*|]", text or "")), firsts[text or ""] < doc]
        found.setdefault(part or "", []).append(({f for f, bad in zip("ABCDE", fails) if bad}, labels.get(doc, (0, 0))))
    result = {}
    for part, own in found.items():
        shares = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                shares[name] += len(gone)
                result[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(name in r[0] for r in own) - len(gone), sum(r[0] == {name} for r in own),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone), name]
        for key, counts in result.items():
            if key[0] == part:
                counts[-1] = shares[counts[-1]]
    return result


def test_filter_audit(spark, docs, texts, no_docs, doubled):
    labels = {i: (i % 2, int(i % 9 == 0)) for i in texts if i % 4}
    table = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(3, None, None), (None, 1, 1)],
                                  "doc_id bigint, quality int, toxic int")
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    found = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in audit_documents(docs, table).collect()}
    assert found == audited(rows, labels)
    assert audit_documents(no_docs, table).count() == 0
    kept = audit_documents(doubled, table.limit(0)).where("filter_order = 'ABCDE' and step = 1")
    assert kept.agg(F.sum(F.col("kept") + F.col("removed"))).first()[0] == doubled.count()
