"""Fandom growth, languages, title candidates, field types and value changes on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fanlens.plans import archive, matching, profiling

TAGS = "id string, name string, cached_count string"
WORKS = "creation_date string, language string, word_count string, tags string"


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_fandoms_by_year_and_language(spark):
    tags = spark.createDataFrame([("1", "Frost", "5"), ("2", "Frost", None), ("3", "Ash", "x")], TAGS)
    works = spark.createDataFrame([
        ("2020-01-02", "en", "10", "1+2+9"), ("2020-01-02", "EN", "20", "1"), ("2019-12-31", None, "x", "3+1"),
        ("2020-1-2", "en ", "5", "3"), ("2021-01-01\n", "en", None, "3+3")], WORKS)
    assert _rows(archive.fandom_years(works, tags)) == {
        ("Frost", 2019, 1, 1), ("Frost", 2020, 3, 4), ("Ash", None, 3, 3), ("Ash", 2019, 1, 4)}
    assert _rows(archive.top_fandoms_by_language(works, tags)) == {
        ("en", 1, "Frost", 3, 40 / 3), ("en", 2, "Ash", 2, None), (None, 1, "Ash", 1, None),
        (None, 2, "Frost", 1, None), ("en ", 1, "Ash", 1, 5.0)}
    assert _rows(archive.top_fandoms_by_language(works.where("language = 'en'"), tags, k=1)) == {
        ("en", 1, "Ash", 2, None)}


def test_title_candidates_and_suggestions(spark):
    games = spark.createDataFrame([(1, "Frost"), (1, "Frost"), (2, "Frost 2"), (3, "霜"), (4, "Fr ots")],
                                  "appid long, name string")
    fandoms = spark.createDataFrame(
        [("frost", 3), ("FROST", 3), ("Frosty", 9), ("灰", 1), ("F", 7)], "fandom_name string, fic_count long") \
        .selectExpr("*", "0d AS avg_word_count", "0d AS cached_count")
    assert _rows(matching.match_candidates(games, fandoms)) == {
        (1, "Frost", "FROST", "frost", 3, True), (1, "Frost", "frost", "frost", 3, False),
        (3, "霜", "灰", "", 1, True)}
    assert _rows(matching.suggest_matches(games, fandoms)) == {
        (2, "Frost 2", "FROST", 3, 1), (2, "Frost 2", "frost", 3, 1), (2, "Frost 2", "Frosty", 9, 1)}


def test_field_types(spark):
    lines = spark.createDataFrame([
        ('{"a": 1, "a": "x", "b": 1.0, "it\'s": null}',), ('{"a": "{}", "b": 12345678901234567890}',),
        ('{"b": [1]} and more',), ("",), (None,), ('{"a": {}}',)], "line string")
    assert _rows(profiling.export_field_types(lines)) == {
        ("a", "string", 2), ("a", "object", 1), ("b", "decimal", 1), ("b", "integer", 1), ("b", "absent", 1),
        ("it's", "null", 1), ("it's", "absent", 2)}


def test_profiles_of_empty_tables_count_no_rows(spark):
    empty = spark.createDataFrame([], WORKS)
    assert _rows(profiling.frequency_tables({"works": (empty, ["language"])})) == {("works", "*", None, 0)}
    lines = spark.createDataFrame([], "line string")
    for exact in (True, False):
        counts = _rows(profiling.raw_game_distinct_counts(lines, exact))
        assert ("*", 0) in counts and len(counts) == 12 and {n for _, n in counts} == {0}


def test_fandoms_that_share_works(spark):
    tags = spark.createDataFrame([("1", "Ash"), ("2", "Frost"), ("3", "Frost"), ("4", "é")], "id string, name string")
    raw_tags = spark.createDataFrame(
        [("7", "Rating", "Teen"), ("8", "Rating", "Teen"), ("9", "Category", None), ("6", "rating", "Other"),
         ("5", "Freeform", "Slow")], "id string, type string, name string")
    works = spark.createDataFrame([("1+2+3+7",)] * 2 + [("2+2+8+7+9+6+5+",), ("4+1+77",), ("3+4+1",), ("7",), ("",)],
                                  "tags string")
    assert _rows(archive.fandom_crossovers(works, tags)) == {
        ("Ash", "Frost", 3, 3 / 5), ("Ash", "é", 2, 2 / 4), ("Frost", "é", 1, 1 / 5)}
    assert _rows(archive.fandom_content_mix(works, tags, raw_tags)) == {
        ("Ash", "Rating", "Teen", 2, 2 / 4), ("Frost", "Rating", "Teen", 3, 3 / 4)}


def _name_types(monkeypatch):
    """The types of the names that are looked up for each work's tags."""
    types, plain = [], archive.tag_sets

    def recorded(works, tags, *values):
        types.append(tags.schema["name"].dataType.simpleString())
        return plain(works, tags, *values)

    monkeypatch.setattr(archive, "tag_sets", recorded)
    return types


def test_home_fandoms_move_numbers_in_place_of_names(spark, monkeypatch):
    types = _name_types(monkeypatch)
    raw = spark.createDataFrame(
        [("1", "Fandom", "é"), ("2", "Fandom", "z"), ("3", "Fandom", "z"), ("4", "Character", "Ann"), ("5", "Relationship", None),
         ("6", "Character", "Ann"), ("7", "character", "Bo")], "id string, type string, name string")
    works = spark.createDataFrame([("1+2+4+4",), ("2+3+4+7",), ("1+4",), ("1+2+6",), ("5+7",), ("4+9",), (None,)], "tags string")
    assert _rows(archive.tag_home_fandoms(works, raw.where("type = 'Fandom'"), raw)) == {
        ("4", "Character", "Ann", 4, "z", 2, 0.5), ("5", "Relationship", None, 1, None, 0, 0.0),
        ("6", "Character", "Ann", 1, "z", 1, 1.0)}
    assert types == ["bigint"]


def test_crossovers_move_numbers_in_place_of_names(spark, monkeypatch):
    types = _name_types(monkeypatch)
    tags = spark.createDataFrame([("1", "é"), ("2", "Z"), ("3", "a"), ("4", "a")], "id string, name string")
    works = spark.createDataFrame([("1+2+3",), ("4+3+1",), ("2",), ("3+2+9",)], "tags string")
    assert _rows(archive.fandom_crossovers(works, tags)) == {("Z", "a", 2, 0.5), ("Z", "é", 1, 0.25), ("a", "é", 2, 2 / 3)}
    assert types == ["bigint"]


def test_works_of_franchises_count_once(spark):
    tags = spark.createDataFrame([
        ("1", "Frost", None), ("2", "FROST (Game)", None), ("3", "Old Frost", "2"), ("4", "Ancient Frost", "3"),
        ("5", "霜", None), ("6", "灰", None), ("7", "灰", "99"), ("8", "Elm", "8"), ("9", "Unused", None), ("10", "Elm!", None),
        ("11", "Ash", None), ("11", "Oak", None)], "id string, name string, merger_id string")
    works = spark.createDataFrame([
        ("1+2+4", "10"), ("1+2+4", "20"), ("4+5", "x"), ("6", "7"), ("7+6+6", "9"), ("8+12", "x"), ("11", "4")],
        "tags string, word_count string")
    fandoms = archive.fandom_rollup(works, tags.withColumn("cached_count", F.lit("1")))
    assert _rows(archive.franchise_works(works, tags, fandoms)) == {
        ("1", "Ancient Frost", 4, 3, 15.0), ("5", "霜", 1, 1, None), ("6", "灰", 2, 2, 8.0), ("10", "Elm", 2, 1, None),
        ("11", "Ash", 1, 1, 4.0)}
    assert _rows(archive.franchise_works(works.limit(0), tags, fandoms)) == set()
