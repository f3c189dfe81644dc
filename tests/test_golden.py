"""A small hand-built catalogue and archive run end to end.

The games, tags and works below are made up for the test. They cover a game
with two candidate fandoms, a subtitle, a free game rated exactly 0.8, a game
without reviews, a title written wholly outside a-z, a bad owner range, a game
without a fandom and a record dropped in cleaning.
"""

from __future__ import annotations

import json
import os

import pytest

from fanlens import jobs

GAMES = [
    # appid, name, publisher, price, owners, avg_forever, med_forever, ccu, positive, negative
    (1, "Star Forge", "P", 1999, "20,000 .. 50,000", 900, 600, 300, 90, 10),
    (2, "Star Forge: Ember Tide", "P", 999, "0 .. 20,000", 300, 300, 30, 50, 50),
    (3, "Miner’s Luck™", "P", 0, "1,000,000 .. 2,000,000", 100, 40, 500, 80, 20),
    (4, "Café Noir", "P", 499, "50,000 .. 100,000", 400, 500, 5, 0, 0),
    (5, "星の旅", "P", 1499, "0 .. 20,000", 50, 20, 1, 95, 5),
    (6, "Moon Harbor (2019)", "P", 2500, "n/a", 60, 30, 2, 30, 70),
    (7, "Lonely Road", "P", 100, "0 .. 20,000", 10, 10, 10, 1, 1),
    (8, "Moon Harbor", None, 100, "0 .. 20,000", 10, 10, 10, 1, 1),
]
TAGS = [
    ("10", "Fandom", "Star Forge (Video Game)", "true", "3", ""),
    ("11", "Fandom", "Star Forge (Anime)", "true", "1", ""),
    ("12", "Fandom", "Miner’s Luck", "true", "2", ""),
    ("13", "Fandom", "Café Noir", "true", "1", ""),
    ("14", "Fandom", "海の歌", "true", "1", ""),
    ("15", "Fandom", "Moon Harbor", "true", "2", ""),
    ("16", "Character", "Lonely Road", "true", "1", ""),
    ("17", "Fandom", None, "true", "0", ""),
]
WORKS = [
    ("2020-01-01", "1000", "10+16"), ("2020-01-01", "3000", "10+12"),
    ("2020-01-01", "20000", "10+11"), ("2020-01-01", "10000", "12+15"),
    ("2020-01-01", "500", "13"), ("2020-01-01", "100", "14+999"),
    ("2020-01-01", "abc", "15"), ("2020-01-01", None, "10"),
    ("2020-01-01", "700", None), (None, "800", "10"),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    lines = []
    for appid, name, pub, price, owners, avg, med, ccu, pos, neg in GAMES:
        record = {"appid": appid, "name": name, "developer": "D", "publisher": pub,
                  "price": price, "initialprice": price, "discount": "0", "owners": owners,
                  "average_forever": avg, "average_2weeks": 1, "median_forever": med,
                  "median_2weeks": 1, "ccu": ccu, "positive": pos, "negative": neg}
        lines.append((json.dumps(record, ensure_ascii=False),))
    lines += [("",), ("{not json",)]
    spark.createDataFrame(lines, "line string").coalesce(1).write.parquet(
        os.path.join(base, "game_lines.parquet"))
    spark.createDataFrame(TAGS, "id string, type string, name string, canonical string, "
                                "cached_count string, merger_id string").coalesce(1).write.parquet(
        os.path.join(base, "tags_raw.parquet"))
    spark.createDataFrame([(c, "en", "false", "true", w, t) for c, w, t in WORKS],
                          "creation_date string, language string, restricted string, "
                          "complete string, word_count string, tags string").coalesce(1) \
        .write.parquet(os.path.join(base, "works_raw.parquet"))
    return base


def test_cleaning_counts(spark, golden_dir):
    stages = {r["stage"]: r["rows"] for r in jobs.stage_row_counts(spark, golden_dir).collect()}
    assert stages["games_cleaned"] == 7
    assert stages["tags_cleaned"] == 6
    assert stages["works_cleaned"] == 7


def test_fandom_rollup(spark, golden_dir):
    rows = {r["fandom_name"]: (r["fic_count"], r["avg_word_count"], r["cached_count"])
            for r in jobs.fandom_rollup(spark, golden_dir).collect()}
    assert rows == {
        "Star Forge (Video Game)": (3, 8000.0, 9.0),
        "Star Forge (Anime)": (1, 20000.0, 1.0),
        "Miner’s Luck": (2, 6500.0, 4.0),
        "Café Noir": (1, 500.0, 1.0),
        "海の歌": (1, 100.0, 1.0),
        "Moon Harbor": (2, 10000.0, 4.0),
    }


def test_engagement_labels(spark, golden_dir):
    rows = {r["appid"]: r for r in jobs.engagement_analysis(spark, golden_dir).collect()}
    assert set(rows) == {1, 3, 4, 5, 6}
    expect = {1: ("Star Forge (Video Game)", 3, "11", 699650.0),
              3: ("Miner’s Luck", 1, "00", 0.0),
              4: ("Café Noir", 2, "01", 374250.0),
              5: ("海の歌", 0, "10", 149900.0),
              6: ("Moon Harbor", 0, "00", None)}
    for appid, (fandom, score, label, revenue) in expect.items():
        r = rows[appid]
        assert (r["fandom_name"], r["female_engagement_score"], r["rating_engagement_combo"]) \
            == (fandom, score, label)
        assert r["estimated_revenue"] == pytest.approx(revenue) if revenue is not None \
            else r["estimated_revenue"] is None
    medians = jobs.ratio_medians(spark, golden_dir).first()
    assert tuple(medians) == (50.0, 20.0, 5.0)


def test_grid_reports(spark, golden_dir):
    counts = {r[0]: r[1] for r in jobs.combo_counts(spark, golden_dir).collect()}
    assert counts == {"00": 2, "01": 1, "10": 1, "11": 1}
    revenue = {r[0]: tuple(r[1:]) for r in jobs.revenue_by_combo(spark, golden_dir).collect()}
    assert revenue["00"] == (None, None, None, None, 1)
    assert revenue["01"] == (374250.0, 374250.0, 374250.0, 374250.0, 1)
    words = {r[0]: tuple(r[1:]) for r in jobs.word_count_by_combo(spark, golden_dir).collect()}
    assert words["00"] == (6500.0, 10000.0, 8250.0, 6500.0, 2)


def test_match_modes(spark, golden_dir):
    main = {r[0]: r[1] for r in jobs.combo_counts_main_title(spark, golden_dir).collect()}
    assert main == {"00": 2, "01": 2, "10": 1, "11": 1}
    no_empty = {r[0]: r[1] for r in jobs.combo_counts_no_empty_keys(spark, golden_dir).collect()}
    assert no_empty == {"00": 2, "01": 1, "11": 1}
    counts = jobs.match_counts(spark, golden_dir).first()
    assert tuple(counts) == (6, 6, 5)
