"""Title matching between cleaned games and fandom roll-up rows.

Both sides are keyed by a normalised title. Rather than join every game to
every fandom of its key and then keep one fandom per (game, key), the fandom
side is first reduced to its best fandom per key (most works, then the
smallest name). The join is then many-to-one, its output is the result's size,
and a hot key (titles written wholly outside a-z and 0-9 all share the empty
key) is a skewed but bounded lookup that adaptive execution splits across
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fanlens.functions.columns import main_title_key, normalize_title
from fanlens.operators.skew import lookup_join
from fanlens.schemas import CLEAN_GAMES_COLUMNS

FANDOM_COLUMNS = ["fandom_name", "fic_count", "avg_word_count", "cached_count"]


def game_keys(games: DataFrame, mode: str = "literal") -> DataFrame:
    """Games with ``name_norm`` and ``name_main`` added."""
    return games.withColumns({"name_norm": normalize_title("name"),
                              "name_main": main_title_key("name", mode)})


def fandom_keys(fandoms: DataFrame, mode: str = "literal") -> DataFrame:
    """Fandom roll-up rows with ``tag_norm`` and ``tag_main`` added."""
    return fandoms.withColumns({"tag_norm": normalize_title("fandom_name"),
                                "tag_main": main_title_key("fandom_name", mode)})


def title_normal_forms(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Distinct (source, title) with its normalised and main-title keys."""
    game_titles = games.select(F.lit("game").alias("source"), F.col("name").alias("title"))
    fandom_titles = fandoms.select(F.lit("fandom").alias("source"),
                                   F.col("fandom_name").alias("title"))
    titles = game_titles.unionByName(fandom_titles).distinct()
    return titles.select("source", "title",
                         normalize_title("title").alias("title_norm"),
                         main_title_key("title", "literal").alias("title_main"))


def title_join_pairs(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Every (game row, fandom) pair whose normalised titles are equal,
    empty keys included: appid, name, fandom_name, tag_norm."""
    g = game_keys(games).select("appid", "name", "name_norm")
    f = fandom_keys(fandoms).select("fandom_name", "tag_norm")
    # The empty key pairs every such game with every such fandom.
    pairs = lookup_join(g, f, "name_norm", "tag_norm", hot_keys=[""], unique=False)
    return pairs.select("appid", "name", "fandom_name", "tag_norm")


def match_candidates(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Every fandom whose normalised title equals a game's, once per game name: (appid,
    name, fandom_name, tag_norm, fic_count, kept).

    ``kept`` marks the fandom that matching chooses for the key.
    """
    keyed = fandom_keys(fandoms)
    best = best_fandom_per_key(keyed, ["tag_norm"]).select("fandom_name", F.lit(True).alias("best"))
    flagged = keyed.join(best, "fandom_name", "left").select(
        "fandom_name", "tag_norm", "fic_count", F.coalesce("best", F.lit(False)).alias("kept"))
    names = game_keys(games.select("appid", "name").distinct()).select("appid", "name", "name_norm")
    pairs = lookup_join(names, flagged, "name_norm", "tag_norm", hot_keys=[""], unique=False)
    return pairs.select("appid", "name", "fandom_name", "tag_norm", "fic_count", "kept")


def _spellings(key: str) -> Column:
    """Hashes of a title and of the title without any one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(key)), lambda i: F.concat(
        F.substring(F.col(key), F.lit(1), i - 1), F.substring(F.col(key), i + 1, F.length(key))))
    every = F.concat(F.array(key), shorter)
    return F.array_distinct(F.transform(every, lambda s: F.xxhash64(s)))


def suggest_matches(games: DataFrame, fandoms: DataFrame) -> DataFrame:
    """For games without a match, the fandoms whose title is at most one character away:
    (appid, name, fandom_name, fic_count, distance).

    Normalised titles are compared without spaces; empty ones take no part. Titles
    one insertion, deletion or replacement apart share a spelling once a character is
    left out of one or both, so an equality join finds them.
    """
    keyed = fandom_keys(fandoms)
    names = game_keys(games.select("appid", "name").distinct()).where("name_norm != ''")
    unmatched = names.join(keyed.select(F.col("tag_norm").alias("name_norm")), "name_norm",
                           "left_anti")
    left = unmatched.select("appid", "name", F.replace("name_norm", F.lit(" ")).alias("game_key"))
    right = keyed.select("fandom_name", "fic_count",
                         F.replace("tag_norm", F.lit(" ")).alias("fandom_key"))
    left = left.where("game_key != ''").withColumn("spelling", F.explode(_spellings("game_key")))
    right = right.where("fandom_key != ''") \
        .withColumn("spelling", F.explode(_spellings("fandom_key")))
    distance = F.levenshtein("game_key", "fandom_key")
    return (left.join(right, "spelling").where(distance <= 1)
            .select("appid", "name", "fandom_name", "fic_count", distance.alias("distance"))
            .distinct())


def pair_counts(games: DataFrame, fandoms: DataFrame, mode: str = "literal") -> DataFrame:
    """Sizes of the exact-key and main-title joins, without building pairs.

    Each side is counted per key, and the pair count is the sum over keys of
    the product of the two counts. One row: exact_pairs, main_pairs.
    """
    g = game_keys(games, mode)
    f = fandom_keys(fandoms, mode)

    def keyed(df: DataFrame, exact_key: str, main_key: str, name: str) -> DataFrame:
        both = df.select(F.explode(F.array(
            F.struct(F.lit("exact").alias("kind"), F.col(exact_key).alias("k")),
            F.struct(F.lit("main").alias("kind"), F.col(main_key).alias("k")))).alias("e"))
        return both.groupBy("e.kind", "e.k").agg(F.count(F.lit(1)).alias(name))

    left = keyed(g, "name_norm", "name_main", "a")
    right = keyed(f, "tag_norm", "tag_main", "b")
    sizes = left.join(right, ["kind", "k"]).withColumn("p", F.col("a") * F.col("b"))
    return sizes.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "exact", F.col("p"))), F.lit(0))
        .cast("bigint").alias("exact_pairs"),
        F.coalesce(F.sum(F.when(F.col("kind") == "main", F.col("p"))), F.lit(0))
        .cast("bigint").alias("main_pairs"))


def best_fandom_per_key(fandoms: DataFrame, keys: list[str]) -> DataFrame:
    """One fandom per key: the most works, then the smallest name."""
    best = F.min(F.struct((-F.col("fic_count")).alias("neg"),
                          *[F.col(c) for c in FANDOM_COLUMNS + ["tag_norm", "tag_main"]
                            if c not in keys]))
    picked = fandoms.groupBy(*keys).agg(best.alias("b"))
    return picked.select(*keys, *[F.col(f"b.{c}").alias(c)
                                  for c in FANDOM_COLUMNS + ["tag_norm", "tag_main"]
                                  if c not in keys])


def match_titles(games: DataFrame, fandoms: DataFrame, mode: str = "literal",
                 drop_empty_keys: bool = False) -> DataFrame:
    """Match games to fandoms; one row per (appid, tag_norm).

    ``literal`` joins on the normalised title. ``main_title`` also pairs a game
    with the fandoms whose main title (text before the first ':') equals its
    own; a game may then match several fandoms. Per (appid, tag_norm) the
    fandom with the most works, then the smallest name, is kept; repeated game
    rows collapse. ``drop_empty_keys`` keeps titles whose key is empty out of
    matching. Rows carry all game columns, the game keys, the fandom roll-up
    columns and the fandom keys.
    """
    g = game_keys(games, mode)
    f = fandom_keys(fandoms, mode)
    if drop_empty_keys:
        g = g.where(F.col("name_norm") != "")
        f = f.where(F.col("tag_norm") != "")
    # One fandom per key, so the join is many-to-one; the empty key, shared by
    # every title written outside a-z and 0-9, is joined by broadcast.
    exact = lookup_join(g, best_fandom_per_key(f, ["tag_norm"]), "name_norm", "tag_norm",
                        hot_keys=[""])
    candidates = exact
    if mode == "main_title":
        gm, fm = g, f
        if drop_empty_keys:
            gm = gm.where(F.col("name_main") != "")
            fm = fm.where(F.col("tag_main") != "")
        by_main = best_fandom_per_key(fm, ["tag_main", "tag_norm"])
        # Several fandoms may share a main key; the empty main key is hot here too.
        main = (lookup_join(gm, by_main, "name_main", "tag_main", hot_keys=[""], unique=False)
                .where(F.col("tag_norm") != F.col("name_norm")))
        candidates = exact.unionByName(main)
    columns = CLEAN_GAMES_COLUMNS + ["name_norm", "name_main"] + FANDOM_COLUMNS \
        + ["tag_norm", "tag_main"]
    rest = [c for c in columns if c not in ("appid", "tag_norm")]
    one = candidates.groupBy("appid", "tag_norm").agg(
        # The fandom with most works, then the smallest name.
        F.min(F.struct((-F.col("fic_count")).alias("_rank"), F.col("fandom_name").alias("_name"),
                       *[F.col(c) for c in rest])).alias("r"))
    return one.select(*[F.col(c) if c in ("appid", "tag_norm") else F.col(f"r.{c}").alias(c)
                        for c in columns])
