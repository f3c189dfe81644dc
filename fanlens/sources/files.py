"""Readers, writers and catalog helpers for the file formats the jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options shared by the writer and the reader: fields are quoted and
# quotes doubled as in RFC 4180, quoted fields may hold line breaks, and
# surrounding spaces are kept as data.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file whose fields may hold line breaks is read by one task.
ROWS_PER_CSV_FILE = 1_000_000


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Read a CSV file or folder with a header row.

    Without a schema every column is text, named from the header. With one, the
    columns are bound by position and the header line is skipped. Empty fields
    read as null.
    """
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "true")
    return reader.csv(path)


def read_jsonl(spark: SparkSession, path: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read JSON Lines; a declared schema skips the inference pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``line``; LF, CR and CR LF end a line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder."""
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write a CSV folder with a header; by default fail if it exists."""
    df.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_CSV_FILE).options(**CSV_OPTIONS).csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write (by default replace) an unpartitioned Parquet folder."""
    df.write.mode(mode).parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 JSON Lines, keeping nesting and writing absent fields as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def export_csv(df: DataFrame, path: str, preferred: list[str],
               mode: str = "overwrite") -> list[str]:
    """Write a flat CSV export: preferred columns first, then the rest by name.

    Nested values (structs, maps, arrays) are written as JSON text and missing
    values as blank fields. Returns the column order used.
    """
    order = export_column_order(df.columns, preferred)
    flat = []
    for name in order:
        dtype = df.schema[name].dataType
        column = F.col(f"`{name}`")
        if isinstance(dtype, (T.StructType, T.MapType, T.ArrayType)):
            column = F.to_json(column)
        flat.append(column.alias(name))
    df.select(*flat).write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return order


def export_column_order(columns: list[str], preferred: list[str]) -> list[str]:
    """Preferred columns that exist, in their order, then the others by name."""
    present = set(columns)
    first = [c for c in preferred if c in present]
    rest = sorted(c for c in present if c not in set(preferred))
    return first + rest


def register_csv_table(spark: SparkSession, name: str, path: str,
                       schema: T.StructType) -> None:
    """Expose a CSV folder with a header as a SQL table in the session catalog.

    Columns are bound by position to ``schema``; quoted fields keep their
    commas.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}"
                        for f in schema.fields)
    options = ", ".join(f"{k} '{v}'" for k, v in CSV_OPTIONS.items())
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.sql(f"CREATE TABLE `{name}` ({columns}) USING csv "
              f"OPTIONS ({options}) LOCATION '{path}'")


def describe_schema(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, 1-based position, name and SQL type."""
    spark = df.sparkSession
    rows = [(table_name, i + 1, f.name, f.dataType.simpleString().upper())
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string")


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables registered in the session catalog (``SHOW TABLES``)."""
    return spark.sql("SHOW TABLES")
