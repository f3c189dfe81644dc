"""Merger chains against a plain walk, and streams across stops and restarts.

Tag ids, names and works below are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
import random

from pyspark.sql import functions as F

from fanlens import jobs
from fanlens.operators.graph import resolve_links
from fanlens.plans import archive, cleaning
from fanlens.schemas import TAGS_RAW_SCHEMA, WORKS_RAW_SCHEMA
from fanlens.sources.raw import archive_dump
from fanlens.streaming import incremental, ledger, streams


def walk(parents: dict[str, str | None]):
    out = {}
    for start in parents:
        path, node = [start], start
        while True:
            nxt = parents.get(node)
            if nxt is None or nxt not in parents or nxt == node:
                out[start] = (node, len(path) - 1)
                break
            if nxt in path:
                cycle = path[path.index(nxt):]
                root = min(cycle)
                out[start] = (root, path.index(root))
                break
            path.append(nxt)
            node = nxt
    return out


def test_links_match_plain_walk(spark):
    rng = random.Random(7)
    ids = [str(i) for i in range(60)]
    parents = {}
    for i in ids:
        r = rng.random()
        parents[i] = None if r < 0.4 else (str(rng.randint(0, 80)) if r < 0.95 else i)
    # a three-cycle with a tail, a two-cycle and a self link
    parents.update({"10": "11", "11": "12", "12": "10", "13": "10", "14": "14",
                    "15": "16", "16": "15", "17": "16"})
    df = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r["id"]: (r["root_id"], r["hops"]) for r in resolve_links(df.select("id"), df).collect()}
    assert got == walk(parents)


def _write_batches(spark, folder, rows, schema, sizes):
    start = 0
    for i, size in enumerate(sizes):
        part = rows[start:start + size]
        start += size
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"batch-{i:03d}"))


WORKS_SCHEMA = ("creation_date string, language string, restricted string, complete string, "
                "word_count string, tags string")
TAGS = [("1", "Fandom", "Alpha", "true", "5", None), ("2", "Fandom", "Beta", "true", "", None),
        ("3", "Rating", "General", "true", "9", None), ("4", "Fandom", "Alpha", "true", "1", None)]


def _works(n):
    rng = random.Random(n)
    rows = []
    for i in range(n):
        tags = "+".join(rng.choice(["1", "2", "3", "4", "99", ""]) for _ in range(rng.randint(1, 4)))
        wc = rng.choice([str(rng.randint(1, 20000)), "", " 12 ", "abc", None])
        rows.append((rng.choice(["2020-01-01", "", None]), "en", "false", "true", wc,
                     rng.choice([tags, tags, None])))
    return rows + rows[:5]  # exact repeats


def _raw(spark, rows):
    return archive_dump(spark.createDataFrame(rows, WORKS_SCHEMA),
                        ["creation_date", "language", "restricted", "complete", "word_count",
                         "tags"])


def test_works_streams_survive_restarts(spark, tmp_path):
    rows = _works(120)
    src = str(tmp_path / "src")
    tags = spark.createDataFrame(TAGS, "id string, type string, name string, canonical string, "
                                       "cached_count string, merger_id string")
    fandom_tags = cleaning.clean_tags(archive_dump(tags, ["id", "type", "name", "canonical",
                                                          "cached_count", "merger_id"]))
    out, ckpt = str(tmp_path / "clean"), str(tmp_path / "ckpt")
    roll_out, roll_ckpt = str(tmp_path / "roll"), str(tmp_path / "roll_ckpt")
    # Works arrive in deliveries; both streams stop after each one and restart.
    _write_batches(spark, src, rows[:50], WORKS_SCHEMA, [20, 30])
    streams.clean_works_stream(spark, src, out, ckpt)
    streams.fandom_rollup_stream(spark, src, tags, roll_out, roll_ckpt)
    partial = sorted(map(tuple, streams.streamed_rollup(spark, roll_out).collect()))
    assert partial == sorted(map(tuple, archive.fandom_rollup(
        cleaning.clean_works(_raw(spark, rows[:50])), fandom_tags).collect()))

    _write_batches(spark, os.path.join(src, "later"), rows[50:], WORKS_SCHEMA, [40, 35])
    streams.clean_works_stream(spark, src, out, ckpt)
    streams.fandom_rollup_stream(spark, src, tags, roll_out, roll_ckpt)
    streams.clean_works_stream(spark, src, out, ckpt)  # nothing new: nothing written

    want = sorted(map(tuple, cleaning.clean_works(_raw(spark, rows)).collect()), key=str)
    got = sorted(map(tuple, streams.read_clean_works_output(spark, out).collect()), key=str)
    assert got == want
    full = sorted(map(tuple, archive.fandom_rollup(cleaning.clean_works(_raw(spark, rows)),
                                                   fandom_tags).collect()))
    assert sorted(map(tuple, streams.streamed_rollup(spark, roll_out).collect())) == full


def test_rollup_upsert_equals_full_rollup(spark, tmp_path):
    rows = _works(200)
    tags = archive_dump(spark.createDataFrame(TAGS, "id string, type string, name string, "
                                                    "canonical string, cached_count string, "
                                                    "merger_id string"),
                        ["id", "type", "name", "canonical", "cached_count", "merger_id"])
    fandom_tags = cleaning.clean_tags(tags)
    works = archive_dump(spark.createDataFrame(rows, WORKS_SCHEMA).repartition(3),
                         ["creation_date", "language", "restricted", "complete", "word_count",
                          "tags"])
    batched = jobs.works_batches(works, 7)
    keys = sorted({r["batch"] for r in batched.select("batch").collect()})
    assert keys == list(range(7))
    root = str(tmp_path / "store")
    for number in keys + keys[:2]:  # the last two merges repeat earlier batches
        rows_b = batched.where(F.col("batch") == number).drop("batch")
        incremental.merge_rollup_batch(spark, root, cleaning.clean_works(rows_b), fandom_tags, str(number))
    got = sorted(map(tuple, incremental.stored_rollup(spark, root).collect()))
    want = sorted(map(tuple, archive.fandom_rollup(cleaning.clean_works(works),
                                                   fandom_tags).collect()))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    for g, w in zip(got, want):
        assert (g[2] is None and w[2] is None) or abs(g[2] - w[2]) < 1e-6


PAGES_SCHEMA = "page bigint, fetched_at timestamp, body string"


def _fetches():
    """Made-up fetches of one page, an hour apart, over a night in which clocks are set back."""
    start = datetime.datetime(2023, 11, 5, 3, tzinfo=datetime.timezone.utc)
    bodies = ['{"7": {"appid": 7, "name": "fetch %d", "ccu": %d}, "%d": {"name": "new"}}' % (i, i, 100 + i)
              for i in range(6)]
    return [(1, start + datetime.timedelta(hours=i), b) for i, b in enumerate([*bodies, "<html>busy</html>"])]


def test_streamed_rollup_takes_small_files_together(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    rows = [("2020-01-01", "en", "false", "true", "10", "1+2")] * 12
    spark.createDataFrame(rows, WORKS_RAW_SCHEMA).repartition(6).write.parquet(src)
    tags = spark.createDataFrame([("1", "Fandom", "Frost", "true", "3", None)], TAGS_RAW_SCHEMA)
    streams.fandom_rollup_stream(spark, src, tags, out, str(tmp_path / "ckpt"))
    assert [tuple(r) for r in streams.streamed_rollup(spark, out).collect()] == [("Frost", 12, 10.0, 36.0)]
    assert len(ledger.committed_ids(spark, f"{out}/_ledger")) == 1


def test_incremental_catalogues_end_in_any_time_zone(spark, tmp_path):
    spark.createDataFrame(_fetches(), PAGES_SCHEMA).write.parquet(str(tmp_path / "game_pages.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        latest = {r["appid"]: r["ccu"] for r in jobs.upsert_catalogue_latest(spark, str(tmp_path)).collect()}
        firsts = {r["appid"]: r["name"] for r in jobs.resume_catalogue_ingest(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    new = [str(100 + i) for i in range(6)]
    assert latest == {"7": 5} | dict.fromkeys(new) and firsts == {"7": "fetch 0"} | dict.fromkeys(new, "new")


def test_synonym_rollup_counts_under_final_tag(spark, tmp_path):
    # Made-up tags: 21 was merged into 22, which was merged into 20; 23 names
    # a missing tag; 24 and 25 merge into each other.
    tags = [("20", "Fandom", "Root Saga", "true", "1", None),
            ("21", "Fandom", "Root Saga (old)", "false", "2", "22"),
            ("22", "Fandom", "Root Saga!", "false", "3", "20"),
            ("23", "Fandom", "Orphan", "false", "4", "999"),
            ("24", "Fandom", "Loop A", "false", "5", "25"),
            ("25", "Fandom", "Loop B", "false", "6", "24")]
    works = [("2020-01-01", "en", "false", "true", "100", "21+23"),
             ("2020-01-01", "en", "false", "true", "300", "22+25"),
             ("2020-01-01", "en", "false", "true", "x", "20+24")]
    base = str(tmp_path)
    spark.createDataFrame(tags, "id string, type string, name string, canonical string, "
                                "cached_count string, merger_id string") \
        .write.parquet(os.path.join(base, "tags_raw.parquet"))
    spark.createDataFrame(works, WORKS_SCHEMA).write.parquet(
        os.path.join(base, "works_raw.parquet"))
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.fandom_synonym_rollup(spark, base).collect()}
    assert got == {"Root Saga": (3, 200.0, 6.0), "Orphan": (1, 100.0, 4.0),
                   "Loop A": (2, 300.0, 11.0)}
