"""Corpus operators against brute force, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from fanlens.llm import fingerprints, languages, line_dedup, mixing, packing, pieces, quality, secrets, suffix_dedup
from fanlens.llm.jaccard_join import drop_near_copies, jaccard_components
from fanlens.llm.words import shingle_sets
from fanlens.operators.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def shingles(text, length, lower=True):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "") if lower else text or ""
    found = WORD.findall(text)
    return {tuple(found[i:i + length]) for i in range(max(1, len(found) - length + 1))} if found else set()


def test_shingle_sets_count_distinct_shingles(texts):
    column = pa.array(list(texts.values()), pa.string())
    for length in (3, 5):
        assert [len(s) for s in shingle_sets(column, length)] == [len(shingles(t, length)) for t in texts.values()]


def test_shingles_take_little_memory():
    texts = pa.array([" ".join(f"w{i * j % 997}" for j in range(400)) for i in range(1, 2001)])
    tracemalloc.start()
    try:
        assert sum(1 for _ in shingle_sets(texts, 5)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 16 << 20


def test_sketches_merge_and_estimate():
    numbers = np.random.default_rng(1).integers(0, 2**64, 40_000, dtype=np.uint64)
    one, other = numbers[:30_000], numbers[20_000:21_000]
    assert (fingerprints.merge(fingerprints.sketch(one), fingerprints.sketch(numbers)) == fingerprints.sketch(numbers)).all()
    near, _, inside = fingerprints.likeness(fingerprints.sketch(one), fingerprints.sketch(other))
    assert inside == 1.0 and abs(near - 1 / 30) < 0.02
    found = fingerprints.sketch(other)
    assert (fingerprints.from_text(fingerprints.to_text(found)) == found).all()


def test_edited_fingerprints(docs, texts, no_docs, doubled):
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    for at, doc in enumerate(order):
        text, after = texts[doc] or "", texts[order[(at + 1) % len(order)]] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        row = rows[doc]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        a, b = shingles(text, 5), shingles(edited, 5)
        assert abs(row["near_edited"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
    assert fingerprints.fingerprint_with_edits(no_docs).count() == 0
    assert fingerprints.fingerprint_with_edits(doubled).count() == doubled.count()


def measures(text):
    text = text or ""
    found, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(found[i:i + 3]) for i in range(len(found) - 2))
    repeated = {i + j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in range(3)}
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in quality.SYMBOLS), len(lines) - len(set(lines)),
            len(repeated))


def test_quality_measures_and_votes(docs, texts, no_docs):
    measured = quality.with_measures(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r[0]: tuple(r)[1:] for r in measured.select("doc_id", *names).collect()} == {
        i: measures(t) for i, t in texts.items()}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    long = {i for i, t in texts.items() if measures(t)[0] >= 50 and measures(t)[4] * 2 <= measures(t)[0]}
    assert ids <= long and len(ids) > 0.9 * len(long)
    assert quality.keep_good(no_docs).count() == 0


def test_votes_find_documents_with_symbols(spark):
    good, bad = " ".join(f"word{i}" for i in range(90)), " ".join(f"word{i}%%%" for i in range(90))
    rows = spark.createDataFrame([(i, bad if i % 10 == 0 else f"{good} {i}") for i in range(200)], "doc_id int, text string")
    assert {r["doc_id"] % 10 for r in quality.keep_good(rows).collect()} == set(range(1, 10))


def test_languages_on_held_out_documents(spark, no_docs):
    # Two invented languages with letters of their own.
    pick = np.random.default_rng(3)
    parts = {"aa": ["ka", "lo", "ren", "tu"], "bb": ["schi", "wo", "gra", "pe"]}

    def prose(lang, size):
        return " ".join("".join(pick.choice(parts[lang], 3)) for _ in range(size))

    rows = [(i, prose(lang := ["aa", "bb"][i % 2], 40), lang) for i in range(60)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    tests = [(1, prose("aa", 30), "aa"), (2, prose("bb", 30), "bb"), (3, prose("aa", 70) + " " + prose("bb", 30), "aa"),
             (4, None, "und"), (5, "12 34 !", "und"), (6, "", "und")]
    found = {r["doc_id"]: r for r in languages.predict(
        spark.createDataFrame([t[:2] for t in tests], "doc_id int, text string"), model).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {i: lang for i, _, lang in tests}
    assert len(found[1]["shares"]) == 1 and abs(found[3]["shares"]["bb"] - 0.3) < 0.1
    unknown = languages.fit(no_docs)
    assert {r["lang_pred"] for r in languages.predict(spark.createDataFrame([(1, "abc")], "doc_id int, text string"),
                                                      unknown).collect()} == {"und"}


def test_texts_in_many_languages_and_without_letters(spark):
    # Seven invented languages, each with words of its own.
    pick = np.random.default_rng(5)
    words = {f"l{i}": ["".join(pick.choice(list("bcdfglmnprstaeiou"), 6)) for _ in range(12)] for i in range(7)}

    def prose(lang, size):
        return " ".join(pick.choice(words[lang], size))

    model = languages.fit(spark.createDataFrame([(i, prose(f"l{i % 7}", 60), f"l{i % 7}") for i in range(70)],
                                                "doc_id int, text string, lang string"))
    mixed = " ".join(prose(f"l{i}", 40) for i in range(6))
    rows = spark.createDataFrame([(1, mixed), (1, mixed), (2, "½ ² ① 7"), (3, prose("l6", 50))], "doc_id int, text string")
    found = languages.predict(rows, model).collect()
    assert [len(r["shares"]) for r in found] == [6, 6, 0, 1]
    assert [r["lang_pred"] for r in found][2:] == ["und", "l6"]
    assert languages.predict(rows.limit(0), model).count() == 0


def test_apportionment_takes_the_highest_quotients():
    pick = np.random.default_rng(2)
    for _ in range(200):
        size = pick.integers(1, 6)
        targets = [float(x) for x in pick.choice([0, 1, 2, 5, 7.5, 31.25], size)]
        most, seats = [int(x) for x in pick.integers(0, 20, size)], int(pick.integers(0, 50))
        given = [0] * size
        for _ in range(seats):
            open_ = [(-t / (2 * g + 1), i) for i, (t, g, m) in enumerate(zip(targets, given, most)) if t > 0 and g < m]
            if open_:
                given[min(open_)[1]] += 1
        assert mixing.apportion(targets, seats, most) == given


def test_mix_comes_near_its_targets(docs, texts, no_docs, doubled):
    rows = mixing.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken").collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    taken, total = defaultdict(int), sum(r["size"] for r in rows)
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        taken[r["source"], r["source_size"], r["target"]] += r["taken"]
    assert abs(sum(t for _, _, t in taken) - 1.5 * total) < 1
    assert all(abs(n - target) <= 2 * mixing.BLOCK_WORDS + 1 for (_, _, target), n in taken.items())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r["text"])) for r in mixed.collect()) == sum(taken.values())
    assert mixing.mix_sources(no_docs).count() == 0
    assert mixing.mix_sources(doubled).count() == doubled.count()


def test_packed_rows_hold_every_token_once(docs, texts, no_docs):
    ranks = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    rows, parts = packing.packed_rows(docs, ranks, width=64).collect(), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["token_ids"], "<u4")
        assert len(ids) == 64 and r["segment_bounds"][-1] == r["n_tokens"] <= 64 and not ids[r["n_tokens"]:].any()
        for doc, first, start, end in zip(r["doc_ids"], r["first_tokens"], r["segment_bounds"], r["segment_bounds"][1:]):
            parts[doc].append((first, ids[start:end].tolist()))
    coder = packing.read_encoding(ranks)
    for doc, text in texts.items():
        ids = [i for _, part in sorted(parts[doc]) for i in part]
        assert coder.decode(ids) == (text or "") + "<end>"
    assert packing.packed_rows(no_docs, ranks).count() == 0


def test_pieces_go_to_the_tightest_row():
    pick = np.random.default_rng(4)
    lengths = [int(x) for x in pick.integers(1, 33, 300)]
    rooms, expected = [], []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [r for r in rooms if r >= lengths[piece]]
        if fits:
            rooms.remove(min(fits))
        else:
            expected.append(1)
        rooms.append((min(fits) if fits else 32) - lengths[piece])
    rows = packing.pack(lengths, 32)
    assert len(rows) == len(expected) and sorted(p for row in rows for p in row) == list(range(300))
    assert max(sum(lengths[p] for p in row) for row in rows) <= 32


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 120)] + [(5, 119), (7, 7)]
    found = {r["id"]: r["root"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 10 for i in range(11, 31)}, **{i: 5 for i in range(100, 120)}}


def linked(texts, words=3, percent=90):
    sets, root = {i: shingles(t, words) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in texts}


def test_jaccard_components(docs, texts, no_docs, doubled):
    expected = linked(texts)
    assert len({r for _, r in expected.values()}) < len(texts) - 5
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(docs).collect()} == expected
    assert {r["doc_id"] for r in drop_near_copies(docs).collect()} == {r for _, r in expected.values()}
    assert jaccard_components(no_docs).count() == 0
    twice = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_components(doubled).collect()}
    assert twice.pop(None)[1] is None and twice == expected


def test_near_copies_by_longer_shingles_and_a_lower_share(spark):
    # Each invented text differs from the first of its kind in more and more words.
    pick = np.random.default_rng(6)
    texts = {}
    for kind in range(4):
        words = [f"w{i}" for i in pick.integers(0, 5000, 150)]
        for changes in range(12):
            places = set(pick.choice(150, changes, replace=False).tolist())
            texts[len(texts)] = " ".join(f"new{len(texts)}" if i in places else w for i, w in enumerate(words))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    expected = linked(texts, 5, 80)
    assert expected != {i: (len(shingles(texts[i], 5)), root) for i, (_, root) in linked(texts).items()}
    found = jaccard_components(docs, words=5, percent=80).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    kept = corpus_pipeline.near_copies(spark, docs, "").collect()
    assert {r["doc_id"] for r in kept} == {root for _, root in expected.values()}


def test_piece_ids_equal_the_library(docs, texts, no_docs):
    path = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = pieces.encode_documents(docs, path).collect()
    for r in rows:
        ids = model.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert (r["token_ids"], r["decoded"]) == (ids, model.decode(ids))
        assert r["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
    assert len(rows) == len(texts) and pieces.encode_documents(no_docs, path).count() == 0


def test_idle_processes_hold_no_words(spark, docs):
    pieces.encode_documents(docs, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).count()

    def held(batches):
        for _ in batches:
            pass
        codecs = pieces._codecs.values()
        yield pa.RecordBatch.from_arrays([pa.array([sum(len(c.words) + len(c.pairs) for c in codecs)])], names=["n"])

    assert {r["n"] for r in spark.range(0, 16, 1, 16).mapInArrow(held, "n bigint").collect()} == {0}


def test_repeated_bytes(docs, texts, no_docs, doubled):
    known, expected = set(), {}
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        windows = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 2, bool)
        for i, window in enumerate(windows):
            if window in known:
                gone[i + 1:i + 51] = True
        known.update(windows)
        kept = np.frombuffer(data, np.uint8)[~gone[1:-1]].tobytes()
        expected[doc] = (len(data), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in suffix_dedup.remove_repeated_bytes(docs).collect()} == expected
    assert suffix_dedup.remove_repeated_bytes(no_docs).count() == 0
    twice = {r[0]: tuple(r)[1:] for r in suffix_dedup.remove_repeated_bytes(doubled).collect()}
    assert twice.pop(None)[1] == 0 and twice == expected


def test_suffixes_sort_like_bytes():
    data = np.frombuffer(b"abracadabra abracadabra banana bandana", np.uint8)
    starts = np.arange(len(data))
    order = suffix_dedup.Suffixes(data, starts, np.minimum(12, len(data) - starts)).order()
    found = [data[i:i + 12].tobytes() for i in order]
    assert found == sorted(found)


def test_memory_of_a_passage_in_many_texts():
    rng, n = np.random.default_rng(1), 5000  # one passage of made-up letters after different beginnings
    rows = np.concatenate([rng.integers(97, 123, (n, 26)), np.tile(rng.integers(97, 123, 50), (n, 1))], axis=1).astype(np.uint8)
    tracemalloc.start()
    found, before = suffix_dedup.repeated_around(
        np.zeros(n, np.int64), np.arange(n), np.full(n, 26), rows.ravel(), np.arange(n + 1) * 76)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found[before == 0].tolist()) == set(range(1, n))
    assert most < 500 * n


def test_line_dedup(docs, texts, no_docs, doubled):
    known, expected = set(), {}
    for doc in sorted(i for i in texts if texts[i] is not None):
        keys = line_dedup.line_keys(texts[doc])
        gone = {at for at, key in keys if key in known}
        known.update(key for _, key in keys)
        expected[doc] = "\n".join(x for i, x in enumerate(texts[doc].split("\n")) if i not in gone)
    found = line_dedup.drop_repeated_lines(docs)
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert {r["doc_id"]: r["text"] for r in found.collect() if r["text"] is not None} == expected
    assert {r["dropped"] for r in found.collect()} == {"own"}
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0
    assert line_dedup.drop_repeated_lines(doubled).count() == doubled.count()


def test_lines_in_another_order_are_dropped(spark):
    one, other = ([f"{name} passage has a line {i}" for i in range(3)] for name in ("this", "that"))
    texts = [one + other, other + one, ["a line of its own here", *other, *one], one[::-1]]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["text"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {0: ("\n".join(texts[0]), 0), 1: ("", 6), 2: ("a line of its own here", 6), 3: ("", 3)}


def test_shared_lines_go_from_later_documents(spark, monkeypatch):
    """Documents of long lines, some held by all: each line stays where it stands first."""
    pick = np.random.default_rng(8)
    lines = [" ".join(f"w{n}" for n in pick.integers(0, 10_000, 6)) for _ in range(150)]
    texts = [[lines[i] for i in pick.choice(150, 12, replace=False)] + [lines[0]] * (doc % 2 == 0) for doc in range(40)]
    texts = [list(dict.fromkeys(t)) for t in texts]
    seen, expected = set(), {}
    for doc, own in enumerate(texts):
        expected[doc] = "\n".join(line for line in own if line not in seen)
        seen |= set(own)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for many in (line_dedup.MOST_FREQUENT, 2):
        monkeypatch.setattr(line_dedup, "MOST_FREQUENT", many)
        assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()} == expected
    for row in line_dedup.shared_blocks(docs).collect():
        for block in row["blocks"]:
            size = block["end"] - block["start"]
            assert texts[row["doc_id"]][block["start"]:block["end"]] == (
                texts[row["other"]][block["other_start"]:block["other_start"] + size])


def test_alignment_keeps_the_longest_order():
    # Lines 0 to 4 stand in order; a block of two came from behind them.
    matches = [(0, 10), (1, 11), (2, 30), (3, 31), (4, 12), (5, 14), (6, 15)]
    assert line_dedup.align(matches[::-1]) == [(0, 2, 10, False), (2, 4, 30, True), (4, 5, 12, False), (5, 7, 14, False)]
    assert line_dedup.align([]) == []


def test_secrets_are_told_from_look_alikes(spark, docs):
    # Invented values: digests of numbers.
    def finding(i):
        value = hashlib.sha256(str(i).encode()).hexdigest()[:40]
        return (f"some words here token = {value} and more" if i % 2 else f"we merged commit {value} today"), value, i % 2

    labelled = spark.createDataFrame([finding(i) for i in range(200)], "text string, value string, is_secret int")
    new = spark.createDataFrame([(i, finding(i)[0]) for i in range(200, 240)] + [(1000, None)], "doc_id int, text string")
    found = secrets.find_secrets(new, labelled).collect()
    assert len(found) == 40 and all(r["is_secret"] == bool(r["doc_id"] % 2) for r in found)


def test_no_secrets_in_an_empty_table(spark, no_docs):
    labelled = spark.createDataFrame([], "text string, value string, is_secret int")
    assert secrets.find_secrets(no_docs, labelled).count() == 0


def test_values_are_candidates_without_their_names():
    # Invented values.
    for before, value in [("password=", "abcdefgh12345678"), ("x token = ", "abcdefgh1234567890=="), ("a=b=", "0" * 16)]:
        text = f"{before}{value} and more"
        assert [text[start:end] for start, end in secrets.candidate_spans(text)] == [value]


def test_every_labelled_finding_is_learned_from(spark, docs):
    # Invented values; the second is part of a longer path.
    rows = [("set password=abcdefgh12345678 here", "abcdefgh12345678", 1), ("in /usr/share/doc/package-12", "package-12", 0)]
    labelled = spark.createDataFrame(rows, "text string, value string, is_secret int")
    language = secrets.learn_language(docs)
    found = secrets.labelled_candidates(labelled, language).collect()
    assert sorted(r["label"] for r in found) == [0, 1] and all(r["features"] for r in found)
    lost = spark.createDataFrame([("nothing to see", "see", 1)], labelled.schema)
    with pytest.raises(ValueError, match="1 labelled findings"):
        secrets.train(labelled.union(lost), language)


@pytest.mark.parametrize("text, value", [
    # Invented passwords and keys.
    ("the password is Ab.3!x@$9 and", "Ab.3!x@$9"), ("password: hunter2.", "hunter2"), ('{"key":"onlyletters"}', "onlyletters"),
    ("open ?token=abc.def&user=me now", "abc.def"), ("pwd='ends.with.' here", "ends.with."), ("a secret  swordfish", "swordfish")])
def test_announced_values_are_candidates(text, value):
    assert value in [text[start:end] for start, end in secrets.candidate_spans(text)]


def test_short_passwords_are_told_from_words(spark):
    # Invented passwords: parts of digests, with signs between.
    def finding(i):
        digest = hashlib.sha256(str(i).encode()).hexdigest()
        value = f"{digest[:3]}!{digest[3:6]}.{digest[6:8]}" if i % 2 else ["required", "missing", "forgotten"][i % 3]
        return f"some words here password: {value} and more", value, i % 2

    labelled = spark.createDataFrame([finding(i) for i in range(200)], "text string, value string, is_secret int")
    new = spark.createDataFrame([(i, finding(i)[0]) for i in range(200, 240)], "doc_id int, text string")
    found = secrets.find_secrets(new, labelled).collect()
    assert len(found) == 40 and all(r["is_secret"] == bool(r["doc_id"] % 2) for r in found)


def test_words_count_over_all_documents(spark):
    # Each partition has the word once.
    docs = spark.createDataFrame([(i, f"thinly {'x' * (i + 3)}") for i in range(8)], "doc_id int, text string").repartition(8)
    assert secrets.learn_language(docs).words == {"thinly"}


def test_most_frequent_words(spark):
    totals = spark.createDataFrame([("a", 900), ("b", 70), ("c", 70), ("d", 5)], "key string, n bigint")
    found = [{r["key"] for r in secrets._most_frequent(totals, most).collect()} for most in range(5)]
    assert found == [set(), {"a"}, {"a"}, {"a", "b", "c"}, {"a", "b", "c", "d"}]
    assert secrets._most_frequent(totals.limit(0), 3).count() == 0
