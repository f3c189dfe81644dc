"""Catalogue page ingestion on small made-up pages, odd entries included."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from fanlens import jobs

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)
PAGES = [
    (0, T0, '{"30": {"appid": 0, "name": "A", "tags": {"rpg": 2, "é": "ü"}}, '
            '"10": "junk", "20": {"appid": 20, "name": "B"}}'),
    (1, T0 + dt.timedelta(minutes=1),
     '{"21": {"appid": "20", "name": "B again"}, "40": {"name": "C"}, '
     '"x9": {"appid": "", "name": "D"}, "007": {"appid": null, "name": "E"}, "8": [1, 2], '
     '"9": {"appid": false, "name": "F"}}'),
    (2, T0 + dt.timedelta(minutes=2), '{}'),
    (3, T0 + dt.timedelta(minutes=3), '["rate limited"]'),
    (0, T0 + dt.timedelta(hours=5), '{"30": {"appid": 30, "name": "A later", "ccu": "7"}}'),
]


@pytest.fixture(scope="module")
def pages_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(PAGES, "page long, fetched_at timestamp, body string") \
        .coalesce(1).write.parquet(os.path.join(base, "game_pages.parquet"))
    return base


def test_first_seen_catalogue(spark, pages_dir):
    rows = {r["appid"]: (r["entry_key"], r["page"], r["name"])
            for r in jobs.ingest_catalogue_pages(spark, pages_dir).collect()}
    assert rows == {"30": ("30", 0, "A"), "20": ("20", 0, "B"), "40": ("40", 1, "C"),
                    "x9": ("x9", 1, "D"), "7": ("007", 1, "E"), "9": ("9", 1, "F")}


def test_page_counts_and_report(spark, pages_dir):
    counts = [tuple(r) for r in jobs.catalogue_page_counts(spark, pages_dir).orderBy("page")
              .collect()]
    assert counts == [(0, 2, 2), (1, 4, 6), (2, 0, 6), (3, 0, 6)]
    report = {(r["page"], r["fetched_at"]): r for r in
              jobs.catalogue_ingest_report(spark, pages_dir).collect()}
    first = report[(0, T0)]
    assert (first["entries"], first["non_records"], first["backfilled"], first["repeats"],
            first["kept"]) == (3, 1, 1, 0, 2)
    second = report[(1, T0 + dt.timedelta(minutes=1))]
    assert (second["entries"], second["non_records"], second["backfilled"],
            second["repeats"], second["kept"]) == (6, 1, 4, 1, 4)
    assert report[(3, T0 + dt.timedelta(minutes=3))]["valid"] is False
    for r in report.values():
        assert r["entries"] == r["non_records"] + r["repeats"] + r["kept"]


def test_flatten_keeps_source_order_and_text(spark, pages_dir):
    rows = {r["appid"]: r["tags_json"] for r in
            jobs.flatten_catalogue_records(spark, pages_dir).collect()}
    assert rows["30"] == '{"rpg":2,"é":"ü"}'
    assert rows["20"] is None


def test_latest_merge_is_order_independent(spark, pages_dir, tmp_path):
    from fanlens.streaming import incremental
    pages = jobs._pages(spark, pages_dir)
    batches = [pages.where(f"page = {p}") for p in range(4)]
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for i, b in enumerate(batches):
        incremental.merge_latest(spark, forward, b, f"b{i}")
    for i, b in reversed(list(enumerate(batches))):
        incremental.merge_latest(spark, backward, b, f"b{i}")
    incremental.merge_latest(spark, backward, batches[0], "b0")  # a repeat is ignored
    f = sorted(tuple(r) for r in incremental.latest_catalogue(spark, forward).collect())
    b = sorted(tuple(r) for r in incremental.latest_catalogue(spark, backward).collect())
    assert f == b
    latest = {r[0]: (r[3], r[4]) for r in f}
    assert latest["30"] == ("A later", 7)
    assert latest["20"] == ("B again", None)


def test_resumable_ingest_matches_one_run(spark, pages_dir, tmp_path):
    from fanlens.streaming import incremental
    pages = jobs._pages(spark, pages_dir)
    root = str(tmp_path / "resume")
    assert incremental.ingest_next_batch(spark, root, pages, 2)
    # A stop here and a fresh start resume after the committed batch.
    while incremental.ingest_next_batch(spark, root, pages, 2):
        pass
    got = sorted(tuple(r) for r in incremental.resumable_catalogue(spark, root).collect())
    want = sorted(tuple(r) for r in jobs.ingest_catalogue_pages(spark, pages_dir).collect())
    assert got == want
    assert incremental.resumable_quarantine(spark, root).count() == 1


def test_stream_survives_restarts(spark, scratch):
    from fanlens.streaming import streams

    def run():
        streams.catalogue_ingest_stream(spark, f"{scratch}/src", f"{scratch}/out", f"{scratch}/progress")
        return {(r["appid"], r["name"]) for r in streams.streamed_catalogue(spark, f"{scratch}/out").collect()}

    schema = "page long, fetched_at timestamp, body string"
    spark.createDataFrame(PAGES[:1], schema).write.parquet(f"{scratch}/src/first")
    assert run() == {("30", "A"), ("20", "B")}
    spark.createDataFrame(PAGES[1:], schema).write.parquet(f"{scratch}/src/second")
    expected = {("30", "A"), ("20", "B"), ("40", "C"), ("x9", "D"), ("7", "E"), ("9", "F")}
    assert run() == expected
    assert run() == expected
