"""Games as products beside their fan works: comparable games, publishers, and what revenue goes with."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import to_integer
from fanlens.functions.records import is_json_object, parse_game_record, variant_kind
from fanlens.operators.nearest import nearest
from fanlens.plans.archive import numbered, tag_sets
from fanlens.schemas import GAME_ANALYTIC_FIELDS
from fanlens.session import cut_lineage


def comparable_revenue(games: DataFrame, matches: DataFrame) -> DataFrame:
    """Each paid game that has a fandom, with the game without one that has the same price and the
    closest rating: (appid, price_usd, rating, estimated_revenue, control_appid, control_rating,
    control_revenue).

    Equally close games are told apart by the lowest appid; one game may be the control of many.
    The control is null if no game without a fandom has that price. An appid listed more than
    once counts with its smallest (price_usd, rating, estimated_revenue).
    """
    measures = ["price_usd", "rating", "estimated_revenue"]
    paid = (games.where(F.col("price_usd") > 0).na.drop(subset=["appid", "rating", "estimated_revenue"])
            .groupBy("appid").agg(F.min(F.struct(*measures)).alias("g")).select("appid", "g.*"))
    known = matches.select("appid", F.lit(True).alias("has_fandom")).distinct()
    sided = cut_lineage(paid.join(known, "appid", "left"), "paid_games")
    with_fandom = sided.where("has_fandom").drop("has_fandom")
    without = sided.where("has_fandom is null").drop("has_fandom")
    return nearest(with_fandom, without, by="price_usd", at="rating", tie="appid").select(
        "appid", *measures, F.col("nearest.appid").alias("control_appid"),
        F.col("nearest.rating").alias("control_rating"), F.col("nearest.estimated_revenue").alias("control_revenue"))


def publisher_fan_works(games: DataFrame, matches: DataFrame, works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """What each publisher's games earn and how many works their fandoms have drawn: (publisher_clean,
    games, matched_games, total_revenue, fandoms, fan_works).

    Publishers are compared in lower case. A work counts once for a publisher, however many of its
    fandoms the work names: the works of a publisher's fandoms are added up, less the repeats that
    :func:`repeated_works` finds. So a fandom that very many games match doesn't multiply its works by
    their publishers.
    """
    listed = cut_lineage(
        games.where(F.col("appid").isNotNull())
        .select(F.lower("publisher").alias("publisher_clean"), "appid", "estimated_revenue").distinct(), "listed_games")
    apps = listed.groupBy("publisher_clean", "appid").agg(F.sum("estimated_revenue").alias("revenue"))
    earned = apps.groupBy("publisher_clean").agg(F.count(F.lit(1)).alias("games"), F.sum("revenue").alias("total_revenue"))
    publishers = numbered(apps, "publisher_clean").withColumnRenamed("number", "publisher")
    matched = cut_lineage(
        apps.join(publishers, apps["publisher_clean"].eqNullSafe(publishers["publisher_clean"]))
        .select("publisher", "appid").join(matches.select("appid", "fandom_name").distinct(), "appid"), "matched_games")
    names = numbered(matched, "fandom_name").withColumnRenamed("number", "fandom")
    drawn = cut_lineage(matched.join(names, "fandom_name").select("publisher", "fandom").distinct(), "publisher_fandoms")
    tags = fandom_tags.join(names, F.col("name") == F.col("fandom_name")).select("id", F.col("fandom").alias("name"))
    sets = cut_lineage(tag_sets(works, tags).groupBy(F.array_sort("names").alias("names"))
                       .agg(F.count(F.lit(1)).alias("works")), "fandom_sets")
    single = sets.select(F.explode("names").alias("fandom"), "works").groupBy("fandom").agg(F.sum("works").alias("works"))
    every = drawn.join(single, "fandom", "left").groupBy("publisher").agg(
        F.count(F.lit(1)).alias("fandoms"), F.coalesce(F.sum("works"), F.lit(0)).alias("all_works"))
    found = (matched.groupBy("publisher").agg(F.countDistinct("appid").alias("matched_games"))
             .join(every, "publisher").join(repeated_works(sets, drawn), "publisher", "left")
             .join(publishers, "publisher")
             .select(F.col("publisher_clean").alias("_publisher"), "matched_games", "fandoms",
                     (F.col("all_works") - F.coalesce("repeats", F.lit(0))).alias("fan_works")))
    return (earned.join(found, F.col("publisher_clean").eqNullSafe(F.col("_publisher")), "left")
            .na.fill(0, ["matched_games", "fandoms", "fan_works"])
            .select("publisher_clean", "games", "matched_games", "total_revenue", "fandoms", "fan_works"))


def repeated_works(sets: DataFrame, drawn: DataFrame) -> DataFrame:
    """How often works were counted again for a publisher that has several of their fandoms: (publisher, repeats).

    ``sets`` has (names, works), the number of works for each sorted set of fandoms, and ``drawn`` (publisher,
    fandom). Only pairs of fandoms that works share are looked up, from the side of the fandom with fewer
    publishers. A set that has n fandoms of a publisher gives n * (n - 1) / 2 pairs and n - 1 repeats.
    """
    first = sets.where(F.size("names") > 1).select("names", "works", F.posexplode("names").alias("at", "a"))
    pairs = first.select("names", "works", "a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("b"))
    spread = drawn.groupBy("fandom").agg(F.count(F.lit(1)).alias("n"))
    shared = pairs.select("a", "b").distinct()
    for side in ("a", "b"):
        shared = shared.join(spread.select(F.col("fandom").alias(side), F.col("n").alias(f"n_{side}")), side)
    fewer = F.col("n_a") <= F.col("n_b")
    shared = shared.select("a", "b", F.when(fewer, F.col("a")).otherwise(F.col("b")).alias("fandom"),
                           F.when(fewer, F.col("b")).otherwise(F.col("a")).alias("other"))
    both = (shared.join(drawn, "fandom").select("a", "b", "publisher", F.col("other").alias("fandom"))
            .join(drawn, ["publisher", "fandom"]).select("a", "b", "publisher"))
    counted = pairs.join(both, ["a", "b"]).groupBy("publisher", "names", "works").agg(F.count(F.lit(1)).alias("n"))
    repeats = ((F.sqrt(8 * F.col("n") + 1) - 1) / 2).cast("bigint")
    return counted.groupBy("publisher").agg(F.sum(F.col("works") * repeats).alias("repeats"))


def game_tags(lines: DataFrame) -> DataFrame:
    """Distinct (appid, game_tag) of the export's complete records: the field names of ``tags``.

    A ``tags`` field that isn't an object gives none, and the last value of a repeated field counts;
    the session is set to parse such records. All records of a game add to its tags.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    fields = F.map_entries(F.from_json("line", "map<string,variant>"))
    tags = F.try_element_at(F.filter(fields, lambda field: field["key"] == "tags"), F.lit(-1))["value"]
    records = lines.where(is_json_object("line")).select(parse_game_record("line").alias("r"), tags.alias("tags"))
    complete = records.na.drop(subset=[f"r.{name}" for name in GAME_ANALYTIC_FIELDS]).where(variant_kind(F.col("tags")) == "OBJECT")
    names = F.map_keys(F.try_variant_get("tags", "$", "map<string,variant>"))
    return complete.select(to_integer("r.appid").alias("appid"), F.explode(names).alias("game_tag")).where(
        "appid is not null").distinct()


def engagement_by_game_tag(analysis: DataFrame, tags: DataFrame) -> DataFrame:
    """What kinds of games do well: (game_tag, games, top_rated_games, high_engagement_games,
    avg_estimated_revenue) over the labelled games of each tag.

    A game counts under each of its tags; those without any come under null. Revenue is the mean over
    paid games.
    """
    tagged = analysis.join(tags, "appid", "left")
    return tagged.groupBy("game_tag").agg(
        F.count(F.lit(1)).alias("games"), F.sum(F.col("is_top_rated").cast("bigint")).alias("top_rated_games"),
        F.sum(F.col("is_high_female_engagement").cast("bigint")).alias("high_engagement_games"),
        F.avg(F.when(F.col("price_usd") > 0, F.col("estimated_revenue"))).alias("avg_estimated_revenue"))


TERMS = ["ln_fic_count", "ln_price_usd", "rating"]
DEPENDENT = 1e-10  # smallest eigenvalue of the terms' correlations at which they count as independent


def revenue_drivers(analysis: DataFrame) -> DataFrame:
    """Least squares of the logarithm of revenue on those of fan works and price, and on rating:
    (term, coefficient, std_error, games), one row per term and the intercept.

    Paid games with revenue and a rating take part. Spark sums up means and covariances, then the
    squared residuals; only these few numbers reach the driver. Coefficients and errors are null
    for fewer than five games or terms that depend on each other.
    """
    rows = analysis.where((F.col("price_usd") > 0) & (F.col("estimated_revenue") > 0) & F.col("rating").isNotNull()).select(
        F.ln("fic_count").alias("ln_fic_count"), F.ln("price_usd").alias("ln_price_usd"), "rating",
        F.ln("estimated_revenue").alias("y"))
    columns = [*TERMS, "y"]
    sums = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in columns],
                    *[F.covar_pop(a, b) for a in columns for b in columns]).first()
    games, fitted = sums[0], [(None, None)] * 4
    if games >= 5:
        means, covariances = np.array(sums[1:5]), np.array(sums[5:]).reshape(4, 4)
        within, spread = covariances[:3, :3], np.sqrt(np.diag(covariances)[:3])
        if spread.all() and np.linalg.eigvalsh(within / np.outer(spread, spread))[0] > DEPENDENT:
            slopes = np.linalg.solve(within, covariances[:3, 3])
            intercept = means[3] - means[:3] @ slopes
            residual = F.col("y") - float(intercept)
            for term, slope in zip(TERMS, slopes):
                residual -= F.col(term) * float(slope)
            variance = rows.agg(F.sum(residual * residual)).first()[0] / (games - 4)
            inverse = np.linalg.inv(within) / games
            errors = np.sqrt(variance * np.array([1 / games + means[:3] @ inverse @ means[:3], *np.diag(inverse)]))
            fitted = [(float(c), float(e)) for c, e in zip([intercept, *slopes], errors)]
    return analysis.sparkSession.createDataFrame(
        [(term, *fit, games) for term, fit in zip(["intercept", *TERMS], fitted)],
        "term string, coefficient double, std_error double, games bigint")
