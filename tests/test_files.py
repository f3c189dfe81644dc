"""Sources and sinks round-trip through fresh temporary folders.

The names below are made up for the test; they carry commas, doubled quotes
and surrounding spaces on purpose.
"""

from __future__ import annotations

import csv
import json
import os
import random

from fanlens.schemas import all_text
from fanlens.sources import files
from fanlens.sources.quoted_csv import read_quoted_csv
from fanlens.sources.versions import current_table, replace_table

ROWS = [("1", 'The "Q", Saga', "  padded  "), ("2", "plain", None), ("3", "a,b,c", "")]


def test_csv_round_trip_keeps_quotes_commas_and_spaces(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame(ROWS, "id string, name string, note string")
    files.write_csv(df, path)
    back = files.read_csv(spark, path, schema=all_text(["id", "name", "note"]))
    got = sorted(tuple(r) for r in back.collect())
    # CSV has no empty-versus-missing distinction: the empty note reads as null.
    assert got == [("1", 'The "Q", Saga', "  padded  "), ("2", "plain", None), ("3", "a,b,c", None)]


def test_csv_writer_refuses_an_existing_folder(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame(ROWS, "id string, name string, note string")
    files.write_csv(df, path)
    try:
        files.write_csv(df, path)
    except Exception as error:
        assert "already exists" in str(error).lower() or "path_already_exists" in str(error).lower()
    else:
        raise AssertionError("second write should fail")


def test_registered_table_binds_by_position_and_honours_quotes(spark, tmp_path):
    path = str(tmp_path / "names")
    df = spark.createDataFrame(ROWS, "a string, b string, c string")
    files.write_csv(df, path)
    files.register_csv_table(spark, "names_for_test", path, all_text(["id", "name", "note"]))
    rows = spark.sql("SELECT id, name FROM names_for_test ORDER BY id").collect()
    assert [tuple(r) for r in rows] == [("1", 'The "Q", Saga'), ("2", "plain"), ("3", "a,b,c")]
    tables = [r["tableName"] for r in files.list_tables(spark).collect()]
    assert "names_for_test" in tables


def test_jsonl_and_parquet_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "é", None), (2, None, "x")], "k int, a string, b string")
    files.write_jsonl(df, str(tmp_path / "j"))
    lines = [json.loads(line) for name in os.listdir(tmp_path / "j") if name.endswith(".json")
             for line in open(tmp_path / "j" / name, encoding="utf-8")]
    assert sorted(lines, key=lambda r: r["k"]) == [{"k": 1, "a": "é", "b": None},
                                                   {"k": 2, "a": None, "b": "x"}]
    files.write_parquet(df, str(tmp_path / "p"))
    assert sorted(tuple(r) for r in files.read_parquet(spark, str(tmp_path / "p")).collect()) \
        == sorted(tuple(r) for r in df.collect())


def test_export_puts_preferred_columns_first(spark, tmp_path):
    df = spark.createDataFrame([("1", "n", "z", "m")], "zeta string, name string, appid string, "
                                                        "alpha string")
    order = files.export_csv(df, str(tmp_path / "e"), preferred=["appid", "name", "tags"])
    assert order == ["appid", "name", "alpha", "zeta"]
    assert files.read_csv(spark, str(tmp_path / "e")).columns == order


def test_describe_schema(spark):
    df = spark.createDataFrame([(1, "a", 1.5)], "n bigint, s string, d double")
    rows = [tuple(r) for r in files.describe_schema(df, "t").orderBy("position").collect()]
    assert rows == [("t", 1, "n", "BIGINT"), ("t", 2, "s", "STRING"), ("t", 3, "d", "DOUBLE")]


def test_csv_fields_keep_line_breaks(spark, scratch):
    rows = [("1", 'Line\nbreak, "quoted"'), ("2", "plain")]
    path = scratch + "/breaks"
    files.write_csv(spark.createDataFrame(rows, "id string, name string"), path)
    assert sorted(tuple(r) for r in files.read_csv(spark, path).collect()) == rows


def test_quoted_csv_splits_anywhere(spark, tmp_path):
    """Made-up fields full of quotes and line breaks, in files cut into blocks of a few lines."""
    pick = random.Random(1)
    parts = ["a", "é", '"', ",", "\n", "\r\n", "\r", " ", "\\", "x" * 50, "霜"]
    rows = [tuple("".join(pick.choices(parts, k=pick.randint(0, 6))) for _ in range(3)) for _ in range(300)]
    rows[50] = ("\n" * 1500, '"' * 1000, "z")  # spans several blocks
    for name, end, quoting in (("one.csv", "\n", csv.QUOTE_MINIMAL), ("two.csv", "\r\n", csv.QUOTE_ALL)):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=end, quoting=quoting)
            writer.writerows([("a b", "b", "c"), *rows])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        found = read_quoted_csv(spark, str(tmp_path))
        assert found.columns == ["a b", "b", "c"]
        got = sorted(map(tuple, found.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert got == sorted([tuple(v or None for v in row) for row in rows * 2], key=repr)


def test_json_lines_read_back(spark, tmp_path):
    df = spark.createDataFrame([(1, "é\n"), (2, None)], "k int, a string")
    files.write_jsonl(df, str(tmp_path / "j"))
    assert sorted(map(tuple, files.read_jsonl(spark, str(tmp_path / "j"), df.schema).collect())) == [(1, "é\n"), (2, None)]
    assert sorted(r["line"] for r in files.read_lines(spark, str(tmp_path / "j")).collect()) == [
        '{"k":1,"a":"é\\n"}', '{"k":2,"a":null}']


def test_replaced_table_is_never_half_written(spark, tmp_path):
    root = str(tmp_path / "t")
    first = replace_table(spark.range(3), root)
    broken = spark.range(5).selectExpr("id", "raise_error('stopped') AS x")
    try:
        replace_table(broken, root)
    except Exception as error:
        assert "stopped" in str(error)
    assert current_table(spark, root).count() == 3
    assert replace_table(spark.range(7), root).count() == current_table(spark, root).count() == 7
    assert first.count() == 3


def test_quoted_records_are_parsed_once(spark, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text('a,b,c\n"1","x ""y""",\n"2","",z\n')
    kept = read_quoted_csv(spark, str(path)).where("a is not null and b is not null")
    assert [tuple(r) for r in kept.collect()] == [("1", 'x "y"', None)]
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
