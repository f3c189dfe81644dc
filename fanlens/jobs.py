"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads ``game_pages``, ``game_lines``, ``works_raw`` and ``tags_raw``
(Parquet) from ``base_dir`` as it needs them, writes the outputs its step
produces into a fresh folder under the session's shared folder, and returns
its result as a DataFrame (read back from the written output where there is
one). Only small control values reach the driver: the three engagement
medians, the catalogue's field names, batch bounds and keys of the
incremental jobs, and committed batch ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.operators import graph
from fanlens.operators.relational import preview, sort_by
from fanlens.operators.stats import ranked_limit
from fanlens.functions.records import is_blank
from fanlens.plans import analysis, archive, catalogue, cleaning, market, matching, profiling
from fanlens.schemas import (CATALOGUE_CSV_PREFERRED, CLEAN_GAMES_SCHEMA, CLEAN_TAGS_COLUMNS,
                             CLEAN_WORKS_COLUMNS, GAME_RECORD_FIELDS, GAME_RECORD_SCHEMA,
                             TAGS_RAW_COLUMNS, WORKS_RAW_COLUMNS, all_text)
from fanlens.session import cut_lineage, run_dir
from fanlens.sources import files, raw
from fanlens.sources.quoted_csv import read_quoted_csv
from fanlens.sources.versions import replace_table, stored_path
from fanlens.streaming import incremental, streams


@dataclass
class CleanInputs:
    """The cleaned tables a job builds on.

    ``games``, ``works`` and ``tags`` are lazy. The fandom roll-up, the one
    aggregation over the largest table that matching reads on both sides of
    its joins, is written once to the shared folder on first use.
    """

    games: DataFrame
    works: DataFrame
    tags: DataFrame
    _fandoms: DataFrame | None = None

    @property
    def fandoms(self) -> DataFrame:
        if self._fandoms is None:
            self._fandoms = cut_lineage(archive.fandom_rollup(self.works, self.tags),
                                        "fandom_rollup")
        return self._fandoms


def clean_inputs(spark: SparkSession, base_dir: str, games: DataFrame | None = None) -> CleanInputs:
    if games is None:
        games = cleaning.clean_games(raw.load_game_lines(spark, base_dir))
    return CleanInputs(
        games=games,
        works=cleaning.clean_works(raw.load_works_raw(spark, base_dir)),
        tags=cleaning.clean_tags(raw.load_tags_raw(spark, base_dir)))


# ---------------------------------------------------------------- cleaning

def clean_games(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the JSON Lines export and replace the cleaned games Parquet table.

    Without ``out_dir``, that is the table ``games`` in the shared folder, whose new
    version takes over once it is complete. Lines that are not JSON objects are set
    aside in a table of their own.
    """
    lines = raw.load_game_lines(spark, base_dir)
    if out_dir is None:
        replace_table(cleaning.bad_export_lines(lines), stored_path(spark, "games_quarantine"))
        return replace_table(cleaning.clean_games(lines), stored_path(spark, "games"))
    out = out_dir
    files.write_parquet(cleaning.bad_export_lines(lines), out.rstrip("/") + "_quarantine")
    files.write_parquet(cleaning.clean_games(lines), out)
    return spark.read.schema(CLEAN_GAMES_SCHEMA).parquet(out)


def clean_works(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the works dump and write it as a new CSV folder with a header."""
    out = out_dir or run_dir(spark, "works_cleaned")
    files.write_csv(cleaning.clean_works(raw.load_works_raw(spark, base_dir)), out, mode="error")
    return files.read_csv(spark, out, schema=all_text(CLEAN_WORKS_COLUMNS))


def clean_tags(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep named fandom tags and write them as a new CSV folder with a header."""
    out = out_dir or run_dir(spark, "tags_cleaned")
    files.write_csv(cleaning.clean_tags(raw.load_tags_raw(spark, base_dir)), out, mode="error")
    return files.read_csv(spark, out, schema=all_text(CLEAN_TAGS_COLUMNS))


# ---------------------------------------------------------------- fandoms

def fandom_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fandom name: works, mean word count and summed cached count."""
    inputs = clean_inputs(spark, base_dir)
    return archive.fandom_rollup(inputs.works, inputs.tags)


def top_fandoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty fandoms with the most works (ties by name)."""
    fandoms = fandom_rollup(spark, base_dir)
    return ranked_limit(fandoms, [F.col("fic_count").desc(), F.col("fandom_name").asc()], 20)


def fandom_works_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each fandom grows: works per year of creation, with a running total."""
    inputs = clean_inputs(spark, base_dir)
    return archive.fandom_years(inputs.works, inputs.tags)


def top_fandoms_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty fandoms with the most works in each lowercased language."""
    inputs = clean_inputs(spark, base_dir)
    return archive.top_fandoms_by_language(inputs.works, inputs.tags)


def fandom_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fandoms are written about together, and how far their works overlap."""
    inputs = clean_inputs(spark, base_dir)
    return archive.fandom_crossovers(inputs.works, inputs.tags)


def fandom_content_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each fandom's works spread over ratings, warnings and pairing categories."""
    inputs = clean_inputs(spark, base_dir)
    return archive.fandom_content_mix(inputs.works, inputs.tags, raw.load_tags_raw(spark, base_dir))


def tag_home_fandoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fandom each character and relationship tag belongs to, by its works."""
    inputs = clean_inputs(spark, base_dir)
    return archive.tag_home_fandoms(inputs.works, inputs.tags, raw.load_tags_raw(spark, base_dir))


def franchise_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Works per franchise: fandom tags that are synonyms or share a title, each work once."""
    inputs = clean_inputs(spark, base_dir)
    return archive.franchise_works(inputs.works, inputs.tags, inputs.fandoms)


def tag_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uses of each archive tag by cleaned works, with type and cached count."""
    works = cleaning.clean_works(raw.load_works_raw(spark, base_dir))
    return archive.tag_usage_counts(works, raw.load_tags_raw(spark, base_dir))


def unknown_tag_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag tokens of cleaned works that name no archive tag."""
    works = cleaning.clean_works(raw.load_works_raw(spark, base_dir))
    return archive.unknown_tag_tokens(works, raw.load_tags_raw(spark, base_dir))


# ---------------------------------------------------------------- matching

def title_normal_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised and main-title keys of every game and fandom title."""
    inputs = clean_inputs(spark, base_dir)
    return matching.title_normal_forms(inputs.games, inputs.fandoms)


def empty_key_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game and fandom titles whose normalised key is empty."""
    forms = title_normal_forms(spark, base_dir)
    return forms.where(F.col("title_norm") == "").select("source", "title")


def title_join_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (game row, fandom) pair with equal normalised titles."""
    inputs = clean_inputs(spark, base_dir)
    return matching.title_join_pairs(inputs.games, inputs.fandoms)


def match_title_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per game, every fandom that shares its normalised key, the chosen one marked."""
    inputs = clean_inputs(spark, base_dir)
    return matching.match_candidates(inputs.games, inputs.fandoms)


def suggest_title_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fandoms whose title is one character away from that of a game without a match."""
    inputs = clean_inputs(spark, base_dir)
    return matching.suggest_matches(inputs.games, inputs.fandoms)


MATCH_COLUMNS = ["appid", "name", "name_norm", "tag_norm", "fandom_name", "fic_count",
                 "avg_word_count"]


def match_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games matched to fandoms by normalised title, one fandom per key."""
    inputs = clean_inputs(spark, base_dir)
    return matching.match_titles(inputs.games, inputs.fandoms).select(*MATCH_COLUMNS)


def match_titles_main_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games matched on the normalised title or the main title before a colon."""
    inputs = clean_inputs(spark, base_dir)
    matched = matching.match_titles(inputs.games, inputs.fandoms, mode="main_title")
    return matched.select(*[c for c in MATCH_COLUMNS if c != "name_norm"])


def match_titles_no_empty_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games matched by normalised title, empty keys kept out."""
    inputs = clean_inputs(spark, base_dir)
    matched = matching.match_titles(inputs.games, inputs.fandoms, drop_empty_keys=True)
    return matched.select(*MATCH_COLUMNS)


def match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-key pairs, main-title pairs and matched rows, in one row."""
    inputs = clean_inputs(spark, base_dir)
    fandoms = inputs.fandoms
    pairs = matching.pair_counts(inputs.games, fandoms)
    combined = matching.match_titles(inputs.games, fandoms).agg(
        F.count(F.lit(1)).alias("combined"))
    return _side_by_side([pairs, combined], ["exact_pairs", "main_pairs", "combined"])


def _side_by_side(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """The BIGINT columns of several one-row aggregates as one row (a union
    of name/value rows folded back into columns, no join)."""
    long = None
    for f in frames:
        part = f.unpivot([], f.columns, "name", "value")
        long = part if long is None else long.unionByName(part)
    return long.agg(*[F.max(F.when(F.col("name") == c, F.col("value"))).cast("bigint").alias(c)
                      for c in columns])


def fandom_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised fandom keys shared by several fandom names."""
    fandoms = matching.fandom_keys(clean_inputs(spark, base_dir).fandoms)
    best = matching.best_fandom_per_key(fandoms, ["tag_norm"])
    sizes = fandoms.groupBy("tag_norm").agg(
        F.count(F.lit(1)).alias("fandoms"),
        F.sum("fic_count").cast("bigint").alias("total_fic_count"))
    return (sizes.where(F.col("fandoms") >= 2)
            .join(best.select("tag_norm", F.col("fandom_name").alias("kept_fandom")), "tag_norm")
            .select("tag_norm", "fandoms", "total_fic_count", "kept_fandom"))


# ---------------------------------------------------------------- analysis

def label_matches(inputs: CleanInputs, mode: str = "literal", drop_empty_keys: bool = False,
                  exact: bool = True) -> DataFrame:
    """Match, compute ratios and medians, and label.

    The metric rows are materialised once (they feed both the medians and the
    labelling), and the three medians come back to the driver as scalars.
    """
    matched = matching.match_titles(inputs.games, inputs.fandoms, mode=mode,
                                    drop_empty_keys=drop_empty_keys)
    metrics = cut_lineage(analysis.engagement_metrics(matched))
    medians = analysis.collect_medians(analysis.ratio_medians(metrics, exact=exact))
    return analysis.label_engagement(metrics, medians)


def build_analysis(spark: SparkSession, inputs: CleanInputs, exact: bool = True,
                   out_dir: str | None = None) -> DataFrame:
    """Label the matches, write them as Parquet and read them back."""
    out = out_dir or run_dir(spark, "analysis")
    files.write_parquet(label_matches(inputs, exact=exact), out)
    return spark.read.parquet(out)


ANALYSIS_RESULT_COLUMNS = [
    "appid", "tag_norm", "fandom_name", "fic_count", "avg_word_count", "price_usd",
    "rating", "estimated_revenue", "avg_per_tag", "med_per_tag", "ccu_per_tag",
    "avg_above_med", "med_above_med", "ccu_above_med", "female_engagement_score",
    "is_high_female_engagement", "is_top_rated", "rating_engagement_combo",
]


def engagement_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flagship: label matched games by rating and engagement; replace the stored table
    ``engagement_analysis`` in the shared folder."""
    table = replace_table(label_matches(clean_inputs(spark, base_dir)), stored_path(spark, "engagement_analysis"))
    return table.select(*ANALYSIS_RESULT_COLUMNS)


def engagement_analysis_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship labelling with approximate ratio medians."""
    table = build_analysis(spark, clean_inputs(spark, base_dir), exact=False)
    return table.select("appid", "tag_norm", "avg_per_tag", "med_per_tag", "ccu_per_tag",
                        "female_engagement_score", "is_top_rated", "rating_engagement_combo")


def combo_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched games per cell of the rating-by-engagement grid."""
    return analysis.combo_counts(label_matches(clean_inputs(spark, base_dir)))


def combo_counts_main_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid counts when games also match on the main title before a colon."""
    table = label_matches(clean_inputs(spark, base_dir), mode="main_title")
    return analysis.combo_counts(table)


def combo_counts_no_empty_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid counts with empty title keys kept out of matching."""
    table = label_matches(clean_inputs(spark, base_dir), drop_empty_keys=True)
    return analysis.combo_counts(table)


def combo_counts_synonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid counts when works of merged tags count for the tag they were merged into."""
    inputs = clean_inputs(spark, base_dir)
    inputs._fandoms = cut_lineage(fandom_synonym_rollup(spark, base_dir), "fandom_rollup")
    return analysis.combo_counts(label_matches(inputs))


def revenue_by_combo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue statistics of paid matched games per grid cell."""
    return analysis.revenue_by_combo(label_matches(clean_inputs(spark, base_dir)))


def approx_combo_revenue_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue statistics per grid cell with an approximate median."""
    table = label_matches(clean_inputs(spark, base_dir))
    return analysis.revenue_by_combo(table, exact=False)


def word_count_by_combo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-game mean fan-work length statistics per grid cell."""
    return analysis.word_count_by_combo(label_matches(clean_inputs(spark, base_dir)))


def _metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = clean_inputs(spark, base_dir)
    metrics = analysis.engagement_metrics(matching.match_titles(inputs.games, inputs.fandoms))
    return cut_lineage(metrics.select("avg_per_tag", "med_per_tag", "ccu_per_tag"))


def ratio_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three exact engagement-ratio medians."""
    return analysis.ratio_medians(_metrics(spark, base_dir), exact=True)


def approx_ratio_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three engagement-ratio medians, approximate."""
    return analysis.ratio_medians(_metrics(spark, base_dir), exact=False)


def rating_engagement_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of rating with each engagement ratio."""
    table = label_matches(clean_inputs(spark, base_dir))
    return analysis.rating_engagement_correlation(table)


# ---------------------------------------------------------------- profiling

def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_games(raw.load_game_lines(spark, base_dir))


def _works(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.clean_works(raw.load_works_raw(spark, base_dir))


def profile_raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and frequency tables of the raw works and tags dumps."""
    return profiling.frequency_tables({
        "works_raw": (raw.load_works_raw(spark, base_dir), ["language", "complete", "restricted"]),
        "tags_raw": (raw.load_tags_raw(spark, base_dir), ["type", "canonical"]),
    })


def profile_clean_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and frequency tables of the cleaned works and tags."""
    return profiling.frequency_tables({
        "works_cleaned": (_works(spark, base_dir), ["language", "complete"]),
        "tags_cleaned": (cleaning.clean_tags(raw.load_tags_raw(spark, base_dir)), ["canonical"]),
    })


def profile_raw_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and exact distinct values of eleven raw export fields."""
    return profiling.raw_game_distinct_counts(raw.load_game_lines(spark, base_dir))


def describe_raw_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every field of the raw export with the value types it holds, and how often."""
    return profiling.export_field_types(raw.load_game_lines(spark, base_dir))


def approx_distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and approximate distinct values of eleven raw export fields."""
    return profiling.raw_game_distinct_counts(raw.load_game_lines(spark, base_dir), exact=False)


def profile_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, lower median, stddev, min and max of the numeric game columns."""
    return profiling.profile_games(_games(spark, base_dir))


def approx_game_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate medians of the numeric game columns."""
    return profiling.approx_game_medians(_games(spark, base_dir))


def game_column_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent values of each numeric game column."""
    return profiling.game_column_modes(_games(spark, base_dir))


def top_rated_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned games counted by the top-rated flag."""
    return profiling.top_rated_split(_games(spark, base_dir))


def games_lowercased_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lowercased name, developer and publisher of each cleaned game."""
    return profiling.lowercased_text(_games(spark, base_dir))


def owner_range_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned games whose owner range did not give both bounds."""
    return profiling.owner_range_failures(_games(spark, base_dir))


def profile_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-count statistics of the cleaned works."""
    return profiling.profile_works(_works(spark, base_dir))


def word_count_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent word counts of cleaned works."""
    return profiling.word_count_modes(_works(spark, base_dir))


def long_fic_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned works counted by the long-work flag."""
    return profiling.long_fic_split(_works(spark, base_dir))


def works_language_folded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned works counted by lowercased language."""
    return profiling.language_folded(_works(spark, base_dir))


def approx_word_count_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median word count of cleaned works."""
    return profiling.approx_word_count_median(_works(spark, base_dir))


def repeated_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows in the raw works dump and the export lines."""
    lines = raw.load_game_lines(spark, base_dir).where(~is_blank("line"))
    return profiling.repeated_rows(raw.load_works_raw(spark, base_dir), "works_raw") \
        .unionByName(profiling.repeated_rows(lines, "game_lines"))


def stage_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts before and after each cleaning step, one scan per table."""
    tables = [
        ("game_lines_read", "games_cleaned", "game_lines",
         cleaning.export_records(raw.load_game_lines(spark, base_dir))),
        ("works_raw", "works_cleaned", "works_raw", raw.load_works_raw(spark, base_dir)),
        ("tags_raw", "tags_cleaned", "tags_raw", raw.load_tags_raw(spark, base_dir)),
    ]
    parts = []
    for before, after, table, df in tables:
        counts = df.agg(F.count(F.lit(1)).alias("b"),
                        F.count(F.when(cleaning.kept_by_cleaning(table), 1)).alias("a"))
        parts.append(counts.select(F.explode(F.array(
            F.struct(F.lit(before).alias("stage"), F.col("b").alias("rows")),
            F.struct(F.lit(after).alias("stage"), F.col("a").alias("rows")))).alias("r"))
            .select("r.stage", "r.rows"))
    return reduce(DataFrame.unionByName, parts)


def write_clean_tables(spark: SparkSession, base_dir: str, out_root: str) -> dict[str, str]:
    """Write the cleaned games (Parquet), works and tags (CSV) under ``out_root``."""
    paths = {"games": f"{out_root}/games", "works_cleaned": f"{out_root}/works_cleaned",
             "tags_cleaned": f"{out_root}/tags_cleaned"}
    clean_games(spark, base_dir, paths["games"])
    clean_works(spark, base_dir, paths["works_cleaned"])
    clean_tags(spark, base_dir, paths["tags_cleaned"])
    return paths


def describe_clean_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names and types of the cleaned tables as written."""
    paths = write_clean_tables(spark, base_dir, run_dir(spark, "clean"))
    written = {
        "games": spark.read.parquet(paths["games"]),
        "works_cleaned": files.read_csv(spark, paths["works_cleaned"]),
        "tags_cleaned": files.read_csv(spark, paths["tags_cleaned"]),
    }
    return reduce(DataFrame.unionByName,
                  [files.describe_schema(df, name) for name, df in written.items()])


def register_archive_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the cleaned works and tags CSV folders as SQL tables and count
    their rows through SQL."""
    out = run_dir(spark, "archive")
    works_path, tags_path = f"{out}/works_cleaned", f"{out}/tags_cleaned"
    clean_works(spark, base_dir, works_path)
    clean_tags(spark, base_dir, tags_path)
    files.register_csv_table(spark, "works_cleaned", works_path, all_text(CLEAN_WORKS_COLUMNS))
    files.register_csv_table(spark, "tags_cleaned", tags_path, all_text(CLEAN_TAGS_COLUMNS))
    return spark.sql("SELECT 'works_cleaned' AS table_name, count(*) AS rows FROM works_cleaned "
                     "UNION ALL SELECT 'tags_cleaned', count(*) FROM tags_cleaned")


# ---------------------------------------------------------------- catalogue pages

def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return raw.load_game_pages(spark, base_dir)


def _kept_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-seen records of the fetched pages, stored once per run."""
    entries = catalogue.explode_entries(_pages(spark, base_dir))
    return cut_lineage(catalogue.first_seen(entries), "catalogue_kept")


def explode_page_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry of every object page with its position and resolved id."""
    return catalogue.page_entry_listing(_pages(spark, base_dir))


def write_catalogue(spark: SparkSession, kept: DataFrame, out_root: str) -> dict[str, str]:
    """Write the kept records as JSON Lines and as a flat CSV export."""
    columns = catalogue.record_fields(kept)
    ordered = files.export_column_order(columns, CATALOGUE_CSV_PREFERRED)
    paths = {"jsonl": f"{out_root}/catalogue_jsonl", "csv": f"{out_root}/catalogue_csv"}
    catalogue.jsonl_rows(kept, ordered).write.mode("overwrite").text(paths["jsonl"])
    files.write_csv(catalogue.export_rows(kept, ordered), paths["csv"], mode="overwrite")
    return paths


def ingest_catalogue_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn fetched pages into one first-seen record per game; write the
    records as JSON Lines and CSV, the quarantined pages and the page counts."""
    pages = _pages(spark, base_dir)
    out = run_dir(spark, "catalogue")
    kept = _kept_records(spark, base_dir)
    write_catalogue(spark, kept, out)
    files.write_parquet(catalogue.bad_pages(pages), f"{out}/quarantine")
    files.write_parquet(catalogue.page_counts(pages, kept), f"{out}/page_counts")
    return kept.select("appid", "entry_key", "page", "fetched_at", "name")


def catalogue_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept records per page number with a running total in page order."""
    return catalogue.page_counts(_pages(spark, base_dir), _kept_records(spark, base_dir))


def catalogue_value_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value of a game that changed from one fetch to the next."""
    return catalogue.value_changes(catalogue.explode_entries(_pages(spark, base_dir)))


def catalogue_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch: entries, non-records, backfilled ids, repeats and kept."""
    return catalogue.ingest_report(_pages(spark, base_dir))


def flatten_catalogue_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested fields of each kept record as JSON text."""
    return catalogue.flatten_records(_kept_records(spark, base_dir))


def export_catalogue_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the flat CSV export and return its column layout."""
    kept = _kept_records(spark, base_dir)
    paths = write_catalogue(spark, kept, run_dir(spark, "export"))
    header = files.read_csv(spark, paths["csv"]).columns
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(header)],
                                 "position int, column_name string")


def catalogue_games(kept: DataFrame) -> DataFrame:
    """Cleaned games from kept page records (appid set to the resolved id; an
    id that is not an integer drops its record)."""
    fields = F.from_json("record_text", GAME_RECORD_SCHEMA)
    records = kept.select(fields.alias("r"), "appid").select(
        *[(F.when(F.trim("appid").rlike(r"^[+-]?[0-9]+\z")
                  & F.trim("appid").try_cast("bigint").isNotNull(), F.col("appid")) if f == "appid"
           else F.col(f"r.{f}")).alias(f) for f in GAME_RECORD_FIELDS])
    return cleaning.clean_game_records(records)


def clean_catalogue_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the games ingested from pages; replace the cleaned games table."""
    return replace_table(catalogue_games(_kept_records(spark, base_dir)), stored_path(spark, "games_from_pages"))


def combo_counts_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid counts when the games come from the ingested pages."""
    games = catalogue_games(_kept_records(spark, base_dir))
    table = label_matches(clean_inputs(spark, base_dir, games=games))
    return analysis.combo_counts(table)


def quarantine_bad_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages and export lines that are not JSON objects."""
    pages = catalogue.bad_pages(_pages(spark, base_dir)).select(
        F.lit("game_pages").alias("source"), F.col("page").cast("string").alias("item"),
        "fetched_at")
    lines = cleaning.bad_export_lines(raw.load_game_lines(spark, base_dir)).select(
        F.lit("game_lines").alias("source"), F.col("line").alias("item"),
        F.lit(None).cast("timestamp").alias("fetched_at"))
    return pages.unionByName(lines)


# ---------------------------------------------------------------- tag mergers

def tag_roots(tags_raw: DataFrame) -> DataFrame:
    """Every archive tag with the tag it was finally merged into."""
    links = tags_raw.select("id", F.col("merger_id").alias("parent"))
    return graph.resolve_links(tags_raw.select("id"), links)


def resolve_tag_mergers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map every archive tag to the end of its merger chain, with the hops."""
    return tag_roots(raw.load_tags_raw(spark, base_dir))


def fandom_synonym_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fandom roll-up with merged synonyms counted under the name of the tag
    they were finally merged into (a tag never merged keeps its own name)."""
    tags_raw = raw.load_tags_raw(spark, base_dir)
    roots = tag_roots(tags_raw)
    fandom_tags = cleaning.clean_tags(tags_raw)
    relabelled = archive.synonym_fandom_tags(fandom_tags, roots, tags_raw)
    works = cleaning.clean_works(raw.load_works_raw(spark, base_dir))
    return archive.fandom_rollup(works, relabelled)


# ---------------------------------------------------------------- games as products

def comparable_game_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether fandoms go with higher revenue: each paid game that has one beside the
    most similar game that has none."""
    inputs = clean_inputs(spark, base_dir)
    return market.comparable_revenue(inputs.games, matching.match_titles(inputs.games, inputs.fandoms))


def publisher_fan_works(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue of each publisher's games and the fan works that they have drawn."""
    inputs = clean_inputs(spark, base_dir)
    matches = matching.match_titles(inputs.games, inputs.fandoms)
    return market.publisher_fan_works(inputs.games, matches, inputs.works, inputs.tags)


def engagement_by_game_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which kinds of games win high ratings, fan engagement and revenue, by the tags players gave them."""
    table = label_matches(clean_inputs(spark, base_dir))
    return market.engagement_by_game_tag(table, market.game_tags(raw.load_game_lines(spark, base_dir)))


def revenue_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How revenue goes with fan works once price and rating are accounted for."""
    return market.revenue_drivers(build_analysis(spark, clean_inputs(spark, base_dir)))


# ---------------------------------------------------------------- incremental and streaming

def upsert_catalogue_latest(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Merge the fetched pages into a latest-fetch catalogue table in ``batches``
    parts of about equal size in fetch-time order, so that later fetches update
    ids that earlier merges inserted.

    Times are compared in microseconds, which no time zone changes.
    """
    root = run_dir(spark, "catalogue_latest")
    pages = _pages(spark, base_dir)
    at = F.unix_micros("fetched_at")
    shares = F.array(*[F.lit(i / batches) for i in range(1, batches)])
    bounds = sorted(set(pages.agg(F.percentile_approx(at, shares)).first()[0] or []))
    for low, high in zip([None, *bounds], [*bounds, None]):
        batch = pages if low is None else pages.where(at > low)
        batch = batch if high is None else batch.where(at <= high)
        incremental.merge_latest(spark, root, batch, label=f"after {low}")
    return incremental.latest_catalogue(spark, root)


def resume_catalogue_ingest(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Ingest the pages in about ``batches`` batches in fetch order, resuming from
    what is not committed yet, until no fetch is left."""
    root = run_dir(spark, "catalogue_resumable")
    pages = _pages(spark, base_dir)
    fetches = pages.select("fetched_at").distinct().count()
    while incremental.ingest_next_batch(spark, root, pages, max(1, -(-fetches // batches))):
        pass
    return incremental.resumable_catalogue(spark, root)


def works_batches(works_raw: DataFrame, batches: int) -> DataFrame:
    """Works with ``batch``: one of at most ``batches`` consecutive parts of the table,
    numbered from 0.

    Input splits are as many as the table needs, so parts are cut by a row's split and
    its place within it.
    """
    row_in_split = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = cut_lineage(works_raw.withColumns({"_split": F.spark_partition_id(), "_row": row_in_split}),
                         "works_batches")
    splits, rows = placed.agg(F.max("_split") + 1, F.max("_row") + 1).first()
    share = (F.col("_split") + F.col("_row") / F.lit(rows or 1)) / F.lit(splits or 1)
    return placed.withColumn("batch", F.floor(share * batches).cast("int")).drop("_split", "_row")


def fandom_rollup_upsert(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """Merge the works dump into a stored fandom roll-up in ``batches`` consecutive
    batches (table order), one merge per batch."""
    root = run_dir(spark, "rollup_store")
    fandom_tags = cleaning.clean_tags(raw.load_tags_raw(spark, base_dir))
    batched = works_batches(raw.load_works_raw(spark, base_dir), batches)
    for number in range(batches):
        rows = batched.where(F.col("batch") == number).drop("batch")
        incremental.merge_rollup_batch(spark, root, cleaning.clean_works(rows), fandom_tags, label=str(number))
    return incremental.stored_rollup(spark, root)


def clean_works_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the works dump as a stream into a CSV folder."""
    out = run_dir(spark, "works_stream")
    streams.clean_works_stream(spark, raw.table_path(base_dir, "works_raw"), f"{out}/works",
                               f"{out}/_checkpoint")
    return streams.read_clean_works_output(spark, f"{out}/works")


def fandom_rollup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the fandom roll-up current over the works dump read as a stream."""
    out = run_dir(spark, "rollup_stream")
    tags = spark.read.parquet(raw.table_path(base_dir, "tags_raw"))
    streams.fandom_rollup_stream(spark, raw.table_path(base_dir, "works_raw"), tags,
                                 f"{out}/rollup", f"{out}/_checkpoint")
    return streams.streamed_rollup(spark, f"{out}/rollup")


def catalogue_ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the fetched pages as a stream into a first-seen catalogue."""
    out = run_dir(spark, "catalogue_stream")
    streams.catalogue_ingest_stream(spark, raw.table_path(base_dir, "game_pages"),
                                    f"{out}/catalogue", f"{out}/_checkpoint")
    return streams.streamed_catalogue(spark, f"{out}/catalogue")


# ---------------------------------------------------------------- end to end

PREVIEW_COLUMNS = ["name", "fandom_name", "rating", "fic_count", "estimated_revenue", analysis.LABEL]


def write_grid_reports(table: DataFrame, out_root: str) -> None:
    """Write the three reports per grid cell of a labelled table, in ascending label order."""
    reports = {
        "combo_counts": analysis.combo_counts(table),
        "revenue_by_combo": analysis.revenue_by_combo(table),
        "word_count_by_combo": analysis.word_count_by_combo(table),
    }
    for name, report in reports.items():
        files.write_parquet(sort_by(report, [analysis.LABEL]), f"{out_root}/{name}")


def analyse_files(spark: SparkSession, export_path: str, works_path: str, tags_path: str,
                  out_root: str) -> DataFrame:
    """Run the whole analysis from the files as they were downloaded: the catalogue
    export as JSON Lines, the works and tags dumps as CSV with a header row.

    Writes the cleaned tables, the labelled table, the three grid reports and a preview
    of the labelled table under ``out_root``, and returns the labelled table. The CSV
    files are read in parallel whatever their fields hold.
    """
    def out(name: str) -> str:
        return f"{out_root.rstrip('/')}/{name}"

    lines = files.read_lines(spark, export_path)
    works = raw.archive_dump(read_quoted_csv(spark, works_path), WORKS_RAW_COLUMNS)
    tags = raw.archive_dump(read_quoted_csv(spark, tags_path), TAGS_RAW_COLUMNS)
    files.write_parquet(cleaning.clean_games(lines), out("games"))
    files.write_parquet(cleaning.bad_export_lines(lines), out("games_quarantine"))
    files.write_csv(cleaning.clean_works(works), out("works_cleaned"), mode="overwrite")
    files.write_csv(cleaning.clean_tags(tags), out("tags_cleaned"), mode="overwrite")
    inputs = CleanInputs(games=spark.read.schema(CLEAN_GAMES_SCHEMA).parquet(out("games")),
                         works=read_quoted_csv(spark, out("works_cleaned")),
                         tags=read_quoted_csv(spark, out("tags_cleaned")))
    table = build_analysis(spark, inputs, out_dir=out("analysis"))
    write_grid_reports(table, out("reports"))
    order = [F.desc("estimated_revenue"), F.asc("name"), F.asc("fandom_name")]
    files.write_parquet(preview(table, PREVIEW_COLUMNS, 20, order), out("preview"))
    return table

def refresh_all(spark: SparkSession, base_dir: str, out_root: str) -> DataFrame:
    """Rebuild every output from the raw tables under ``base_dir`` into
    ``out_root`` and return the grid counts.

    Every output folder is replaced, and every step is deterministic, so a
    rerun, or a run started again after a stop part way, ends with the same
    outputs as one clean run. Later steps read the tables that earlier steps
    wrote.
    """
    def out(name: str) -> str:
        return f"{out_root.rstrip('/')}/{name}"

    pages = _pages(spark, base_dir)
    kept = catalogue.first_seen(catalogue.explode_entries(pages))
    files.write_parquet(kept, out("catalogue_records"))
    kept = spark.read.parquet(out("catalogue_records"))
    columns = files.export_column_order(catalogue.record_fields(kept), CATALOGUE_CSV_PREFERRED)
    catalogue.jsonl_rows(kept, columns).write.mode("overwrite").text(out("catalogue_jsonl"))
    files.write_csv(catalogue.export_rows(kept, columns), out("catalogue_csv"), mode="overwrite")
    files.write_parquet(catalogue.bad_pages(pages), out("catalogue_quarantine"))
    files.write_parquet(catalogue.page_counts(pages, kept), out("catalogue_page_counts"))

    lines = raw.load_game_lines(spark, base_dir)
    works_raw = raw.load_works_raw(spark, base_dir)
    tags_raw = raw.load_tags_raw(spark, base_dir)
    files.write_parquet(cleaning.clean_games(lines), out("games"))
    files.write_parquet(cleaning.bad_export_lines(lines), out("games_quarantine"))
    files.write_csv(cleaning.clean_works(works_raw), out("works_cleaned"), mode="overwrite")
    files.write_csv(cleaning.clean_tags(tags_raw), out("tags_cleaned"), mode="overwrite")
    files.register_csv_table(spark, "works_cleaned", out("works_cleaned"),
                             all_text(CLEAN_WORKS_COLUMNS))
    files.register_csv_table(spark, "tags_cleaned", out("tags_cleaned"),
                             all_text(CLEAN_TAGS_COLUMNS))
    games = spark.read.schema(CLEAN_GAMES_SCHEMA).parquet(out("games"))
    works = spark.table("works_cleaned")
    tags = spark.table("tags_cleaned")

    profiles = {
        "profile_raw_archive": profiling.frequency_tables({
            "works_raw": (works_raw, ["language", "complete", "restricted"]),
            "tags_raw": (tags_raw, ["type", "canonical"])}),
        "profile_clean_archive": profiling.frequency_tables({
            "works_cleaned": (works, ["language", "complete"]),
            "tags_cleaned": (tags, ["canonical"])}),
        "profile_raw_games": profiling.raw_game_distinct_counts(lines),
        "profile_games": profiling.profile_games(games),
        "game_column_modes": profiling.game_column_modes(games),
        "top_rated_split": profiling.top_rated_split(games),
        "profile_works": profiling.profile_works(works),
        "word_count_modes": profiling.word_count_modes(works),
        "long_fic_split": profiling.long_fic_split(works),
    }
    for name, table in profiles.items():
        files.write_parquet(table, out(f"profiles/{name}"))

    files.write_parquet(archive.fandom_rollup(works, tags), out("fandom_rollup"))
    inputs = CleanInputs(games=games, works=works, tags=tags,
                         _fandoms=spark.read.parquet(out("fandom_rollup")))
    build_analysis(spark, inputs, out_dir=out("analysis"))
    table = spark.read.parquet(out("analysis"))
    files.write_parquet(table.select(*MATCH_COLUMNS), out("matches"))
    write_grid_reports(table, out("reports"))
    return spark.read.parquet(out("reports/combo_counts"))


def end_to_end_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild every output from the raw tables into a fresh folder."""
    return refresh_all(spark, base_dir, run_dir(spark, "refresh"))
