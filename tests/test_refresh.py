"""The end-to-end refresh writes every output and a rerun converges."""

from __future__ import annotations

import os

from tables import scale_dir
from fanlens import jobs

OUTPUTS = ["catalogue_jsonl", "catalogue_csv", "catalogue_quarantine", "catalogue_page_counts",
           "games", "works_cleaned", "tags_cleaned", "fandom_rollup", "analysis", "matches",
           "reports/combo_counts", "reports/revenue_by_combo", "reports/word_count_by_combo",
           "profiles/profile_games", "profiles/profile_works"]


def snapshot(spark, out):
    return {name: sorted(map(repr, spark.read.parquet(os.path.join(out, name)).collect()))
            for name in ["analysis", "reports/combo_counts", "reports/revenue_by_combo",
                         "fandom_rollup", "games"]}


def test_refresh_writes_everything_and_reruns_identically(spark, tmp_path):
    out = str(tmp_path / "refresh")
    first = sorted(tuple(r) for r in jobs.refresh_all(spark, scale_dir("sf0.001"), out).collect())
    for name in OUTPUTS:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS")), name
    before = snapshot(spark, out)
    second = sorted(tuple(r) for r in jobs.refresh_all(spark, scale_dir("sf0.001"), out).collect())
    assert first == second
    assert snapshot(spark, out) == before
    assert {r["tableName"] for r in spark.sql("SHOW TABLES").collect()} >= {"works_cleaned",
                                                                           "tags_cleaned"}
