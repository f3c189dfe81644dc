"""Read large CSV files in parallel though their fields may hold line breaks.

A line break ends a record only outside of quotes, and a task that starts in the
middle of a file can't tell which side it is on. So each block of a file is first read
for its number of quotes: the sum over all earlier blocks tells whether a block starts
inside of a quoted field. Until then, records are numbered for both cases. Lines that
are whole records, nearly all of them, never leave their task; only the lines of broken
records are brought together.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fanlens.session import cut_lineage

#: How fields are written: quotes doubled, all spaces and line breaks kept.
FIELD_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

_NUMBERED = ("block bigint, value string, row bigint, odd boolean, quoted boolean, "
             "starts_outside bigint, starts_inside bigint")


def _runs(blocks: np.ndarray) -> Iterator[tuple[int, int]]:
    """First line and line after the last of each block in a batch."""
    edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
    return ((first, end) for first, end in zip(edges[:-1], edges[1:]) if first < end)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each batch with its lines' numbers in their block, and the columns ``odd``, ``quoted`` and ``starts_``
    of :func:`_number_lines`."""
    current, row, quotes, counts = None, 0, 0, [0, 0]
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        found = pc.count_substring(batch.column(1), '"').to_numpy().astype(np.int64)
        rows, quoted, starts = np.zeros(len(blocks), np.int64), np.zeros(len(blocks), bool), np.zeros((2, len(blocks)), np.int64)
        for first, end in _runs(blocks):
            if blocks[first] != current:
                current, row, quotes, counts = blocks[first], 0, 0, [0, 0]
            own = found[first:end]
            before = (quotes + np.cumsum(own) - own) % 2
            rows[first:end] = row + np.arange(end - first)
            quoted[first:end] = before == 1
            for side in (0, 1):
                starts[side, first:end] = counts[side] + np.cumsum(before == side)
                counts[side] = int(starts[side, end - 1])
            row, quotes = row + end - first, quotes + int(own.sum())
        yield batch, rows, found % 2 == 1, quoted, starts


def _number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each block, and its records for a start outside and inside of quotes.

    ``quoted`` is whether a line starts inside of quotes if its block starts outside;
    ``odd`` whether it has an odd number of quotes.
    """
    for batch, rows, odd, quoted, starts in _counted(batches):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(rows), pa.array(odd), pa.array(quoted),
             pa.array(starts[0]), pa.array(starts[1])],
            names=["block", "value", "row", "odd", "quoted", "starts_outside", "starts_inside"])


def _count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: its place, its lines with an odd number of quotes, and its records for either start."""
    totals: dict[int, list[int]] = {}
    for batch, _, odd, _, starts in _counted(batches):
        blocks = batch.column(0).to_numpy()
        for first, end in _runs(blocks):
            seen = totals.setdefault(int(blocks[first]), [batch.column(2)[first].as_py(), batch.column(3)[first].as_py(), 0, 0, 0])
            seen[2] += int(odd[first:end].sum())
            seen[3:] = starts[:, end - 1].tolist()
    rows = [(block, *seen) for block, seen in totals.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                         names=["block", "file", "start", "odd_lines", "outside", "inside"])


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a file or folder with the file and the place in it at which their block starts."""
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                       "value").withColumn("block", F.xxhash64("file", "start"))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row for each block: whether it starts inside of quotes, and the record that it continues."""
    totals = lines.select("block", "value", F.xxhash64("file").alias("file"), "start").mapInArrow(
        _count_records, "block bigint, file bigint, start bigint, odd_lines bigint, outside bigint, inside bigint")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    sided = totals.withColumn("starts_quoted", F.coalesce(F.sum("odd_lines").over(earlier), F.lit(0)) % 2 == 1)
    records = F.when(F.col("starts_quoted"), F.col("inside")).otherwise(F.col("outside"))
    last = F.when(records > 0, F.struct(F.col("block").alias("of"), records.alias("record")))
    return sided.select("block", "start", "odd_lines", "starts_quoted", F.last(last, ignorenulls=True).over(earlier).alias("continued"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Text of each record (``record``) of a CSV file or folder, the first record of each file left out."""
    lines = _lines(spark, path)
    numbered = lines.select("block", "value").mapInArrow(_number_lines, _NUMBERED)
    # A stored table has a known size: while it is small, Spark sends it to all tasks.
    blocks = cut_lineage(_blocks(lines), "csv_blocks")
    number = F.when(F.col("starts_quoted"), F.col("starts_inside")).otherwise(F.col("starts_outside"))
    placed = numbered.join(blocks, "block").select(
        "value", "start", "row", "odd", (F.col("quoted") != F.col("starts_quoted")).alias("within"),
        F.when(number > 0, F.struct(F.col("block").alias("of"), number.alias("record"))).otherwise(F.col("continued")).alias("key"),
        ((F.col("start") == 0) & (number == 1)).alias("is_header"))
    kept = placed.where("not is_header")
    whole = kept.where("not within and not odd").select(F.col("value").alias("record"))
    if not blocks.where("odd_lines > 0").isEmpty():  # else no record has several lines
        whole = whole.unionByName(_broken_records(kept))
    return whole.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def _broken_records(lines: DataFrame) -> DataFrame:
    """Records that stand on several lines, put together."""
    return (lines.where("within or odd").groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct("start", "row", "value"))).alias("lines"))
            .select(F.array_join("lines.value", "\n").alias("record")))


def read_quoted_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with a header row, all columns as text.

    Quoted fields may hold line breaks, and every file is still read in parallel.
    Columns are named by the header, which stands on one line and is the same in all
    files. Values are kept as they are; an empty field reads as null.
    """
    header = _lines(spark, path).where("start = 0").select("value").first()
    names = next(csv.reader([header["value"].removeprefix("\ufeff").rstrip("\r")])) if header else []
    if not names:
        raise ValueError(f"{path} has no header row")
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    fields = F.from_csv("record", schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "),
                        FIELD_OPTIONS)
    # Unlike a plain column, generated ones are never computed again for each use or filter.
    return csv_records(spark, path).select(F.inline(F.array(fields))).select(
        *[F.nullif(F.col(f"c{i}"), F.lit("")).alias(name) for i, name in enumerate(names)])
