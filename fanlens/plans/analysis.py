"""Engagement labelling of matched games and the rating-by-engagement grid.

For each matched (game, fandom) row the game's activity (mean playtime, median
playtime and concurrent users) is divided by the fandom's number of works.
A game is "high engagement" when at least two of its three ratios lie strictly
above the ratio's median over all matched rows. Note the direction: more fan
works *lower* every ratio, so the flag marks games with fewer works per unit of
play. Crossed with the top-rated flag (positive share above 0.8) this gives a
2x2 grid, reported with counts, revenue and fan-work length per cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import combo_label, majority_vote, safe_ratio, threshold_flag
from fanlens.operators.relational import attach_scalars, paid_only
from fanlens.operators.stats import approx_medians, lower_medians
from fanlens.schemas import CLEAN_GAMES_COLUMNS

RATIOS = {"avg_per_tag": "average_forever", "med_per_tag": "median_forever",
          "ccu_per_tag": "ccu"}
RATIO_COLUMNS = list(RATIOS)
FLAGS = {"avg_per_tag": "avg_above_med", "med_per_tag": "med_above_med",
         "ccu_per_tag": "ccu_above_med"}
LABEL = "rating_engagement_combo"

# Columns of the stored labelled table, in order.
ANALYSIS_COLUMNS = CLEAN_GAMES_COLUMNS + [
    "is_top_rated", "name_norm", "name_main", "fandom_name", "fic_count",
    "avg_word_count", "cached_count", "tag_norm", "tag_main",
    "avg_per_tag", "med_per_tag", "ccu_per_tag",
    "avg_above_med", "med_above_med", "ccu_above_med",
    "female_engagement_score", "is_high_female_engagement", LABEL,
]


def engagement_metrics(matched: DataFrame) -> DataFrame:
    """Matched rows with the top-rated flag and the three per-work ratios;
    rows with a null ratio are dropped."""
    ratios = {name: safe_ratio(F.col(source), F.col("fic_count"))
              for name, source in RATIOS.items()}
    with_ratios = matched.withColumn("is_top_rated", threshold_flag("rating", 0.8)) \
        .withColumns(ratios)
    return with_ratios.na.drop(how="any", subset=RATIO_COLUMNS)


def ratio_medians(metrics: DataFrame, exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """One row of ``<ratio>_median``: lower medians over all metric rows (free
    games included), exact or approximate; null when there are no rows."""
    if exact:
        long = lower_medians(metrics, RATIO_COLUMNS, accuracy=accuracy)
    else:
        long = approx_medians(metrics, RATIO_COLUMNS, accuracy=accuracy)
    wide = long.groupBy().pivot("column_name", RATIO_COLUMNS).agg(F.first("median"))
    return wide.select(*[F.col(c).cast("double").alias(f"{c}_median") for c in RATIO_COLUMNS])


def label_engagement(metrics: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Flags, score, engagement flag and grid label from the three medians."""
    with_medians = attach_scalars(metrics, {f"_{c}_median": medians.get(c)
                                            for c in RATIO_COLUMNS})
    flags = {FLAGS[c]: F.when(F.col(c) > F.col(f"_{c}_median"), 1).otherwise(0)
             for c in RATIO_COLUMNS}
    flagged = with_medians.withColumns(flags)
    score, high = majority_vote([F.col(FLAGS[c]) for c in RATIO_COLUMNS], at_least=2)
    return flagged.withColumns({"female_engagement_score": score,
                                "is_high_female_engagement": high}) \
        .withColumn(LABEL, combo_label(F.col("is_top_rated"),
                                       F.col("is_high_female_engagement"))) \
        .select(*ANALYSIS_COLUMNS)


def collect_medians(medians: DataFrame) -> dict[str, float | None]:
    """The three medians of a one-row median table, as driver-side scalars."""
    row = medians.first()
    return {c: (row[f"{c}_median"] if row is not None else None) for c in RATIO_COLUMNS}


def combo_counts(analysis: DataFrame) -> DataFrame:
    """Rows per grid cell; empty cells are absent."""
    return analysis.groupBy(LABEL).agg(F.count(F.lit(1)).alias("count"))


def _cell_stats(rows: DataFrame, column: str, names: dict[str, str],
                exact: bool, accuracy: int) -> DataFrame:
    stats = rows.groupBy(LABEL).agg(
        F.min(column).alias(names["min"]),
        F.max(column).alias(names["max"]),
        F.avg(column).alias(names["avg"]),
        F.count(F.lit(1)).alias("group_count"))
    if exact:
        # The label takes one of four values ('00', '01', '10', '11').
        medians = lower_medians(rows, [column], by=[LABEL], accuracy=accuracy)
    else:
        medians = approx_medians(rows, [column], by=[LABEL], accuracy=accuracy)
    medians = medians.select(LABEL, F.col("median").alias(names["median"]))
    joined = stats.join(medians, LABEL, "left")
    return joined.select(LABEL, names["min"], names["max"], names["avg"],
                         names["median"], "group_count")


def revenue_by_combo(analysis: DataFrame, exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Paid games only: min, max, mean and lower median of estimated revenue
    (over non-null values) and the cell's row count, per grid cell."""
    paid = paid_only(analysis)
    names = {k: f"{k}_estimated_revenue" for k in ("min", "max", "avg", "median")}
    return _cell_stats(paid, "estimated_revenue", names, exact, accuracy)


def word_count_by_combo(analysis: DataFrame, exact: bool = True,
                        accuracy: int = 10000) -> DataFrame:
    """All matched games: statistics of the per-game mean fan-work length per
    grid cell (the mean is an unweighted mean of the games' means)."""
    names = {k: f"{k}_word_count_per_game" for k in ("min", "max", "avg", "median")}
    return _cell_stats(analysis, "avg_word_count", names, exact, accuracy)


def rating_engagement_correlation(analysis: DataFrame) -> DataFrame:
    """Pearson correlation of rating with each ratio over rows with a rating.

    One row per ratio: pairs (rows) and pearson, null for fewer than two rows
    or when either side is constant.
    """
    rated = analysis.where(F.col("rating").isNotNull())
    aggs = [F.count(F.lit(1)).alias("pairs"), F.var_pop("rating").alias("v_rating")]
    for c in RATIO_COLUMNS:
        aggs += [F.corr("rating", c).alias(f"corr_{c}"), F.var_pop(c).alias(f"v_{c}")]
    wide = rated.agg(*aggs)
    rows = []
    for c in RATIO_COLUMNS:
        defined = (F.col("pairs") >= 2) & (F.col("v_rating") > 0) & (F.col(f"v_{c}") > 0)
        rows.append(F.struct(F.lit(c).alias("ratio"),
                             F.col("pairs").cast("bigint").alias("pairs"),
                             F.when(defined, F.col(f"corr_{c}")).alias("pearson")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
