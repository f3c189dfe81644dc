"""All stages of the corpus pipeline, and repeated rows in the operators that judge each row by itself."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from fanlens.llm import packing, pieces, quality

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _run(spark, docs, folder):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, folder)


def test_stages_leave_one_of_each_group(spark, docs, tmp_path):
    # Made-up prose: forty documents of their own, exact and near copies of the first,
    # one too short, one that repeats itself, and odd rows with null fields.
    pick = random.Random(9)
    words = ["".join(pick.choices("abdeiklmnorstu", k=6)) for _ in range(2000)]
    own = {1000 + i: " ".join(pick.choices(words, k=120)) for i in range(40)}
    first = own[1000].split()
    near = {1100 + i: " ".join([*first[:i * 9], "changed", *first[i * 9 + 1:]]) for i in range(1, 6)}
    bad = {1200: "too short", 1201: "again and again " * 60}
    rows = [(i, t, "xx", None if i % 3 == 0 else f"s{i % 3}", len(t), "own", "own", "own")
            for i, t in (own | near | bad | {1300: own[1000], 1301: own[1001]}).items()]
    table = spark.createDataFrame(rows, docs.schema).union(docs)
    columns = corpus_pipeline.STAGES[0][1](spark, table, "").columns
    assert columns == table.columns and len(corpus_pipeline.STAGES) == 5
    found = _run(spark, table, str(tmp_path)).collect()
    left = {r["doc_id"] for r in found}
    assert not left & (near.keys() | bad.keys() | {1300, 1301})
    # The mix may leave out a document, but no other stage drops one that has no copy.
    assert len(left & own.keys()) >= 0.8 * len(own)
    for r in found:
        assert r["ids_sha256"] == hashlib.sha256(np.array(r["token_ids"], "<u4").tobytes()).hexdigest()


def test_stages_of_an_empty_table(spark, no_docs, tmp_path):
    assert _run(spark, no_docs, str(tmp_path)).collect() == []


def test_repeated_rows_count_each_time(docs, doubled):
    def counted(rows):
        return Counter((r["doc_id"], r["n_words"], r["n_symbols"], r["n_repeat_words"]) for r in rows.collect())

    once, twice = counted(quality.with_measures(docs)), counted(quality.with_measures(doubled))
    assert all(twice[row] == 2 * n for row, n in once.items()) and sum(twice.values()) == 2 * sum(once.values()) + 1
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    ids = defaultdict(list)
    for r in pieces.encode_documents(doubled, path).collect():
        ids[r["doc_id"]].append(r["ids_sha256"])
    assert {len(found) for i, found in ids.items() if i is not None} == {2} and all(len(set(f)) == 1 for f in ids.values())
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    extra = len(packing.read_encoding(ranks).encode_ordinary("a text that has no id")) + 1
    single, double = (sum(r["n_tokens"] for r in packing.packed_rows(d, ranks, width=64).collect()) for d in (docs, doubled))
    assert double == 2 * single + extra
