"""Approximate statistics stay within their stated error of the exact ones."""

from __future__ import annotations

import math

import pytest

from tables import scale_dir
from fanlens import jobs

SCALES = ["sf0.01", "odd"]


def within_rank(values, got):
    """``got`` occurs in ``values`` and its rank is within 0.0001 n + 1 of the
    lower median's rank."""
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return got is None
    n = len(vals)
    target = math.ceil(n / 2)
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.0001 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_counts_within_five_percent(spark, scale):
    base = scale_dir(scale)
    exact = {r[0]: r[1] for r in jobs.profile_raw_games(spark, base).collect()}
    approx = {r[0]: r[1] for r in jobs.approx_distinct_counts(spark, base).collect()}
    assert set(exact) == set(approx)
    assert approx["*"] == exact["*"]
    for name, value in exact.items():
        assert abs(approx[name] - value) <= math.ceil(0.05 * value), name


@pytest.mark.parametrize("scale", SCALES)
def test_game_medians_within_rank_bound(spark, scale):
    base = scale_dir(scale)
    games = jobs.profiling.numeric_games(jobs._games(spark, base)).collect()
    for row in jobs.approx_game_medians(spark, base).collect():
        values = [g[row["column_name"]] for g in games]
        assert within_rank(values, row["median"]), row


@pytest.mark.parametrize("scale", SCALES)
def test_word_count_median_within_rank_bound(spark, scale):
    base = scale_dir(scale)
    values = [r[0] for r in jobs.profiling.word_counts(jobs._works(spark, base)).collect()]
    got = jobs.approx_word_count_median(spark, base).first()[0]
    assert within_rank(values, got)


@pytest.mark.parametrize("scale", SCALES)
def test_ratio_medians_and_labels(spark, scale):
    base = scale_dir(scale)
    exact_rows = jobs.engagement_analysis(spark, base).collect()
    approx_rows = jobs.engagement_analysis_approx(spark, base).collect()
    medians = jobs.approx_ratio_medians(spark, base).first()
    for c in ("avg_per_tag", "med_per_tag", "ccu_per_tag"):
        assert within_rank([r[c] for r in exact_rows], medians[f"{c}_median"])
    by_key = {(r["appid"], r["tag_norm"]): r for r in exact_rows}
    assert set(by_key) == {(r["appid"], r["tag_norm"]) for r in approx_rows}
    for r in approx_rows:
        e = by_key[(r["appid"], r["tag_norm"])]
        assert (r["avg_per_tag"], r["med_per_tag"], r["ccu_per_tag"], r["is_top_rated"]) == \
            (e["avg_per_tag"], e["med_per_tag"], e["ccu_per_tag"], e["is_top_rated"])
        assert r["rating_engagement_combo"][0] == str(r["is_top_rated"])
        assert r["rating_engagement_combo"][1] == ("1" if r["female_engagement_score"] >= 2
                                                   else "0")


@pytest.mark.parametrize("scale", SCALES)
def test_combo_revenue_with_approximate_median(spark, scale):
    base = scale_dir(scale)
    exact = {r[0]: r for r in jobs.revenue_by_combo(spark, base).collect()}
    approx = {r[0]: r for r in jobs.approx_combo_revenue_medians(spark, base).collect()}
    assert set(exact) == set(approx)
    rows = [r for r in jobs.engagement_analysis(spark, base).collect()
            if r["price_usd"] is not None and r["price_usd"] > 0]
    for label, e in exact.items():
        a = approx[label]
        assert (a["min_estimated_revenue"], a["max_estimated_revenue"], a["group_count"]) == \
            (e["min_estimated_revenue"], e["max_estimated_revenue"], e["group_count"])
        assert a["avg_estimated_revenue"] == pytest.approx(e["avg_estimated_revenue"]) \
            if e["avg_estimated_revenue"] is not None else a["avg_estimated_revenue"] is None
        values = [r["estimated_revenue"] for r in rows if r["rating_engagement_combo"] == label]
        assert within_rank(values, a["median_estimated_revenue"])
