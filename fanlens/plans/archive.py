"""Fan-works archive: tag tokens, fandom roll-up and tag usage.

A work names its tags as ids joined by '+'. Every work names the same handful
of rating, warning and category tags and one fandom appears in about a tenth of
all works, so a join of raw tokens to tags would send those ids' rows to single
tasks. Tokens are therefore first totalled per tag id (Spark combines the
totals on each executor before the shuffle), and only one row per distinct id
meets the tag table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanlens.functions.columns import normalize_title, to_number
from fanlens.operators.components import components
from fanlens.operators.skew import lookup_join, stored_lookup_join
from fanlens.session import cut_lineage


def explode_ids(df: DataFrame, column: str = "tags", sep: str = "+",
                out: str = "tag_id") -> DataFrame:
    """One row per token of a separated id list, repeats and empty tokens
    kept; a null list gives no rows."""
    pattern = "\\" + sep if sep in ".+*?^$|()[]{}\\" else sep
    return df.withColumn(out, F.explode(F.split(F.col(column), pattern, -1)))


def token_totals(works: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per distinct tag token (and value of ``by``): uses, word-count sum and number
    of numeric word counts (each token of each work counts once)."""
    by = by or []
    tokens = explode_ids(works.select("tags", to_number("word_count").alias("wc"), *by))
    return tokens.groupBy("tag_id", *by).agg(
        F.count(F.lit(1)).alias("uses"),
        F.sum("wc").alias("wc_sum"),
        F.count("wc").alias("wc_n"))


def fandom_partials(works: DataFrame, fandom_tags: DataFrame,
                    by: list[str] | None = None) -> DataFrame:
    """Additive roll-up parts per fandom name (and value of ``by``): fic_count, wc_sum,
    wc_n and cached_count (each tag's cached count times its uses)."""
    by = by or []
    tags = fandom_tags.select(F.col("id").alias("tag_id"),
                              F.col("name").alias("fandom_name"),
                              to_number("cached_count").alias("cached"))
    joined = token_totals(works, by).join(tags, "tag_id")
    return joined.groupBy("fandom_name", *by).agg(
        F.sum("uses").alias("fic_count"),
        F.sum("wc_sum").alias("wc_sum"),
        F.sum("wc_n").alias("wc_n"),
        F.sum(F.col("cached") * F.col("uses")).alias("cached_count"))


def finish_rollup(partials: DataFrame) -> DataFrame:
    """Roll-up columns from additive parts."""
    return partials.select(
        "fandom_name",
        F.col("fic_count").cast("bigint").alias("fic_count"),
        F.when(F.col("wc_n") > 0, F.col("wc_sum") / F.col("wc_n")).alias("avg_word_count"),
        F.col("cached_count").cast("double").alias("cached_count"))


def fandom_rollup(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Per fandom tag name: fic_count (joined tokens), avg_word_count (mean of
    numeric word counts over joined tokens) and summed cached_count.

    ``works`` and ``fandom_tags`` are cleaned tables. Tags with different ids
    and one name merge; unknown tokens drop out.
    """
    return finish_rollup(fandom_partials(works, fandom_tags))


def fandom_years(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Tagged works per fandom and year of creation, with a running total: (fandom_name,
    year, fic_count, running_total).

    The year is null, and comes first, where the creation date isn't in the form
    YYYY-MM-DD.
    """
    dated = F.col("creation_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    year = F.when(dated, F.substring("creation_date", 1, 4).try_cast("int"))
    counts = fandom_partials(works.withColumn("year", year), fandom_tags, ["year"])
    so_far = Window.partitionBy("fandom_name").orderBy(F.col("year").asc_nulls_first())
    return counts.select("fandom_name", "year", "fic_count",
                         F.sum("fic_count").over(so_far).alias("running_total"))


def top_fandoms_by_language(works: DataFrame, fandom_tags: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fandoms with the most works of each lowercased language, ties by name:
    (language_clean, rank, fandom_name, fic_count, avg_word_count)."""
    folded = works.withColumn("language_clean", F.lower("language"))
    counts = fandom_partials(folded, fandom_tags, ["language_clean"])
    order = Window.partitionBy("language_clean").orderBy(F.desc("fic_count"), "fandom_name")
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "language_clean", "rank", "fandom_name", "fic_count",
        F.when(F.col("wc_n") > 0, F.col("wc_sum") / F.col("wc_n")).alias("avg_word_count"))


def tag_usage_counts(works: DataFrame, tags_raw: DataFrame) -> DataFrame:
    """How often each archive tag is used by works, with its type and stale
    cached count; unused tags are absent."""
    usage = token_totals(works).select("tag_id", "uses")
    tags = tags_raw.select(F.col("id").alias("tag_id"), "type", "cached_count")
    return usage.join(tags, "tag_id").select("tag_id", "type", "cached_count",
                                             F.col("uses").cast("bigint").alias("uses"))


def unknown_tag_tokens(works: DataFrame, tags_raw: DataFrame) -> DataFrame:
    """Distinct tokens (the empty token included) naming no archive tag, with
    their number of occurrences."""
    usage = token_totals(works).select(F.col("tag_id").alias("token"), "uses")
    ids = tags_raw.select(F.col("id").alias("token"))
    return usage.join(ids, "token", "left_anti").select(
        "token", F.col("uses").cast("bigint").alias("occurrences"))


def synonym_fandom_tags(fandom_tags: DataFrame, roots: DataFrame,
                        tags_raw: DataFrame) -> DataFrame:
    """Fandom tags relabelled with the name of the tag they were finally
    merged into (``roots``: id, root_id), when that tag has a name; a tag that
    was never merged keeps its own name."""
    names = tags_raw.select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    rooted = fandom_tags.join(roots.select("id", F.col("root_id").alias("_root")), "id")
    relabelled = lookup_join(rooted, names, "_root", "root_id")
    return relabelled.select(
        "id", F.coalesce("root_name", "name").alias("name"), "canonical",
        "cached_count", "merger_id")


def tag_sets(works: DataFrame, tags: DataFrame, values: dict[str, Column] | None = None) -> DataFrame:
    """What works are tagged with: ``names``, the set of ``name`` values of each work that has any,
    beside the columns that ``values`` names.

    ``tags`` has (id, name), where a name can be any value; tokens that name no tag drop
    out, and a name counts once however many of its tokens a work has. Tokens that very many
    works have, ratings and popular fandoms, find their tag without a shuffle. A name is moved
    once for each work that has it, so callers with long names pass numbers for them
    (:func:`numbered`).
    """
    kept = list(values or {})
    # Stored numbers stay the same however often the rows are read.
    lists = cut_lineage(works.where("tags is not null").select(
        F.monotonically_increasing_id().alias("work"), "tags", *[v.alias(n) for n, v in (values or {}).items()]), "tag_lists")
    tokens = lists.select("work", *kept, F.explode(F.array_distinct(F.split("tags", r"\+", -1))).alias("tag_id"))
    named = stored_lookup_join(tokens, tags.select(F.col("id").alias("_id"), "name"), "tag_id", "_id")
    return named.groupBy("work", *kept).agg(F.collect_set("name").alias("names")).drop("work")


def numbered(rows: DataFrame, *columns: str) -> DataFrame:
    """Distinct values of ``columns`` with a ``number`` from 0 on, which grows in their order."""
    ordered = rows.select(*columns).distinct().orderBy(*columns)
    return cut_lineage(ordered.withColumn("number", F.monotonically_increasing_id()), "numbered")


def fandom_crossovers(works: DataFrame, fandom_tags: DataFrame) -> DataFrame:
    """Works that each pair of fandoms shares: (fandom_a, fandom_b, shared_works, overlap).

    ``overlap`` divides them by the works that belong to at least one of the two. Works with
    the same fandoms are counted first. Pairs are formed within each such set and summed up
    before they meet the totals of the single fandoms, so a popular fandom's works are never
    joined to themselves. Names are compared by code points, the smaller one first.
    """
    names = numbered(fandom_tags, "name")
    tags = fandom_tags.select("id", "name").join(names, "name").select("id", F.col("number").alias("name"))
    sets = cut_lineage(tag_sets(works, tags).groupBy(F.array_sort("names").alias("names"))
                       .agg(F.count(F.lit(1)).alias("works")), "fandom_sets")
    single = (sets.select(F.explode("names").alias("number"), "works").groupBy("number").agg(F.sum("works").alias("total"))
              .join(names, "number"))
    first = sets.where(F.size("names") > 1).select("works", F.posexplode("names").alias("at", "a"), "names")
    pairs = (first.select("works", "a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("b"))
             .groupBy("a", "b").agg(F.sum("works").alias("shared_works")))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("number").alias(side), F.col("name").alias(f"fandom_{side}"),
                                         F.col("total").alias(f"total_{side}")), side)
    either = F.col("total_a") + F.col("total_b") - F.col("shared_works")
    return pairs.select("fandom_a", "fandom_b", "shared_works", (F.col("shared_works") / either).alias("overlap"))


CONTENT_TYPES = ["Rating", "ArchiveWarning", "Category"]


def fandom_content_mix(works: DataFrame, fandom_tags: DataFrame, tags_raw: DataFrame) -> DataFrame:
    """How each fandom's works spread over ratings, warnings and pairing categories:
    (fandom_name, tag_type, tag_name, works, share of the fandom's works).

    A work counts once for each fandom and content tag that it has. Both are read from
    its tags in one pass. Shares of a type needn't add up to 1, as works may have several
    tags of a type or none.
    """
    content = tags_raw.where(F.col("type").isin(CONTENT_TYPES) & F.col("name").isNotNull())
    labelled = fandom_tags.select("id", F.struct(F.lit("Fandom").alias("type"), "name").alias("name")).unionByName(
        content.select("id", F.struct("type", "name").alias("name")))
    sets = tag_sets(works, labelled).select(
        F.filter("names", lambda n: n["type"] == "Fandom").alias("fandoms"),
        F.filter("names", lambda n: n["type"] != "Fandom").alias("content"))
    # The fandom itself is counted like a content tag, which gives its total.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("name")))
    counts = cut_lineage(
        sets.select("content", F.explode("fandoms.name").alias("fandom_name"))
        .select("fandom_name", F.explode(F.concat("content", itself)).alias("tag"))
        .groupBy("fandom_name", F.col("tag.type").alias("tag_type"), F.col("tag.name").alias("tag_name"))
        .agg(F.count(F.lit(1)).alias("works")), "content_counts")
    totals = counts.where("tag_type is null").select("fandom_name", F.col("works").alias("total"))
    return counts.where("tag_type is not null").join(totals, "fandom_name").select(
        "fandom_name", "tag_type", "tag_name", "works", (F.col("works") / F.col("total")).alias("share"))


def tag_home_fandoms(works: DataFrame, fandom_tags: DataFrame, tags_raw: DataFrame) -> DataFrame:
    """The fandom that most works with each character or relationship tag belong to: (tag_id, tag_type,
    tag_name, works, home_fandom, home_works, share of the tag's works).

    Ties go to the fandom whose name comes first by code points. A tag whose works have no
    fandom gets null and 0. Only numbers stand for tags and fandoms until the homes are found.
    """
    fandoms = numbered(fandom_tags, "name")
    themes = numbered(tags_raw.where(F.col("type").isin("Character", "Relationship")), "id", "type", "name")
    # Numbers of fandoms are below zero, with the first name the greatest.
    labelled = (fandom_tags.select("id", "name").join(fandoms, "name").select("id", (-1 - F.col("number")).alias("name"))
                .unionByName(themes.select("id", F.col("number").alias("name"))))
    every = F.array(F.lit(None).cast("bigint"))  # counts each work of the tag once
    counts = (tag_sets(works, labelled)
              .select(F.concat(F.filter("names", lambda n: n < 0), every).alias("fandoms"),
                      F.explode(F.filter("names", lambda n: n >= 0)).alias("tag"))
              .select("tag", F.explode("fandoms").alias("fandom"))
              .groupBy("tag", "fandom").agg(F.count(F.lit(1)).alias("n")))
    homes = counts.groupBy("tag").agg(
        F.max(F.when(F.col("fandom").isNull(), F.col("n"))).alias("works"),
        F.max(F.when(F.col("fandom").isNotNull(), F.struct("n", "fandom"))).alias("home"))
    named = (homes.withColumn("home_number", -1 - F.col("home.fandom"))
             .join(fandoms.select(F.col("number").alias("home_number"), F.col("name").alias("home_fandom")), "home_number", "left")
             .join(themes.withColumnRenamed("number", "tag"), "tag"))
    home_works = F.coalesce("home.n", F.lit(0))
    return named.select(
        F.col("id").alias("tag_id"), F.col("type").alias("tag_type"), F.col("name").alias("tag_name"), "works", "home_fandom",
        home_works.alias("home_works"), (home_works / F.col("works")).alias("share"))


def franchise_tags(fandom_tags: DataFrame) -> DataFrame:
    """The franchise of each fandom tag: (id, name, franchise), where ``franchise`` is the title key
    that stands for it.

    Tags belong together if they share a title, or if one was merged into the other, directly or
    through further tags. Tags with one title are a single node of the search for components. A
    title without Latin letters or digits has an empty key, so such tags only share a title if their names are equal.
    """
    key = normalize_title("name")
    # Title keys never hold an equals sign.
    titled = cut_lineage(fandom_tags.select(
        "id", "name", "merger_id", F.when(key == "", F.concat(F.lit("="), "name")).otherwise(key).alias("title")), "titles")
    homes = titled.groupBy("id").agg(F.min("title").alias("home"))
    merged = lookup_join(titled.where("merger_id is not null").select("title", "merger_id"),
                         homes.withColumnRenamed("id", "_id"), "merger_id", "_id").select("title", "home")
    repeated = titled.join(homes, "id").select("title", "home")  # an id listed with several names
    roots = components(merged.union(repeated).where("title != home")).withColumnRenamed("id", "title")
    return titled.join(roots, "title", "left").select("id", "name", F.coalesce("root", "title").alias("franchise"))


def franchise_works(works: DataFrame, fandom_tags: DataFrame, fandoms: DataFrame) -> DataFrame:
    """Works per franchise, see :func:`franchise_tags`: (franchise_id, main_fandom, tags, works,
    avg_word_count).

    A work counts once, however many of the franchise's tags it has. ``franchise_id`` is the smallest
    tag id, and ``main_fandom`` the name with the most works in the roll-up ``fandoms``, ties going to
    the first by code points. ``tags`` includes unused ones; franchises without works are left out.
    """
    placed = cut_lineage(franchise_tags(fandom_tags), "franchise_tags")
    sets = tag_sets(works, placed.select("id", F.col("franchise").alias("name")), {"wc": to_number("word_count")})
    counted = sets.select(F.explode("names").alias("franchise"), "wc").groupBy("franchise").agg(
        F.count(F.lit(1)).alias("works"), F.sum("wc").alias("wc_sum"), F.count("wc").alias("wc_n"))
    ids = placed.groupBy("franchise").agg(F.min("id").alias("franchise_id"), F.countDistinct("id").alias("tags"))
    names = placed.select("franchise", F.col("name").alias("fandom_name")).distinct().join(fandoms, "fandom_name")
    main = names.groupBy("franchise").agg(F.min(F.struct(-F.col("fic_count"), "fandom_name"))["fandom_name"].alias("main_fandom"))
    return counted.join(ids, "franchise").join(main, "franchise").select(
        "franchise_id", "main_fandom", "tags", "works",
        F.when(F.col("wc_n") > 0, F.col("wc_sum") / F.col("wc_n")).alias("avg_word_count"))
