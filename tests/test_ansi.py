"""Results do not depend on the session's ANSI setting or on shuffle width."""

from __future__ import annotations

import pytest

from tables import canon, scale_dir
from fanlens import jobs

QUERIES = ["clean_games", "fandom_rollup", "profile_works", "engagement_analysis",
           "catalogue_ingest_report"]


@pytest.mark.parametrize("name", QUERIES)
def test_same_rows_with_ansi_on_and_off(spark, name):
    base = scale_dir("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    results = {}
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results[ansi] = canon(getattr(jobs, name)(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert results["true"] == results["false"]


@pytest.mark.parametrize("name", ["fandom_rollup", "engagement_analysis", "game_column_modes",
                                  "catalogue_page_counts"])
def test_same_rows_for_any_shuffle_width(spark, name):
    base = scale_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for width in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results[width] = canon(getattr(jobs, name)(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]
