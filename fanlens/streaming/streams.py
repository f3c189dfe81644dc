"""Structured Streaming jobs over arriving works and catalogue pages.

Each job reads its source folder (or file) as a file stream and keeps its
progress in a checkpoint folder, so it can be stopped and restarted at any
point:

* cleaned works are appended through Spark's file sink, whose commit log
  writes every micro-batch exactly once;
* the fandom roll-up is additive: each micro-batch totals its own works and
  writes the parts into a folder named after the batch, committed in a ledger,
  and the current table is the sum of the committed parts;
* the first-seen catalogue keeps the earliest record of each id as streaming
  state; each micro-batch writes the ids it touched, so the order in which pages
  arrive makes no difference and stored records are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fanlens.plans import archive, catalogue, cleaning
from fanlens.schemas import (CLEAN_WORKS_COLUMNS, GAME_PAGES_SCHEMA, TAGS_RAW_COLUMNS,
                             WORKS_RAW_SCHEMA, all_text)
from fanlens.session import cut_lineage
from fanlens.sources import files
from fanlens.sources.raw import archive_dump
from fanlens.streaming import incremental, ledger

#: Each batch reads the tags and commits its results, so many small files are taken together.
BATCH_BYTES = 1 << 30

FIRST_SEEN_COLUMNS = ["appid", "entry_key", "page", "fetched_at", "name", "pos"]


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))


def parquet_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files (searched recursively, so
    each delivery may be its own subfolder) or over one file.

    Batches hold :data:`BATCH_BYTES` of files, however small these are, or ``files_per_batch`` files.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    reader = spark.readStream.schema(schema).option(*limit)
    # A stream takes a single file only by a pattern; this one matches just the source.
    path = source.rstrip("/")
    return reader.option("recursiveFileLookup", "true").parquet(f"{path[:-1]}[{path[-1]}]")


def read_works_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw works arriving as Parquet files, empty text read as null."""
    stream = parquet_stream(spark, source, WORKS_RAW_SCHEMA, files_per_batch)
    return archive_dump(stream, WORKS_RAW_SCHEMA.fieldNames())


def clean_works_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None) -> None:
    """Clean works as they arrive and append them to a CSV folder exactly once.
    Processes everything available, then stops."""
    cleaned = cleaning.clean_works(read_works_stream(spark, source, files_per_batch))
    query = (cleaned.writeStream.format("csv").options(**files.CSV_OPTIONS)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start(out_dir))
    _run(query)


def read_clean_works_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return files.read_csv(spark, out_dir, schema=all_text(CLEAN_WORKS_COLUMNS))


def fandom_rollup_stream(spark: SparkSession, source: str, tags_raw: DataFrame,
                         out_root: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Keep the fandom roll-up current while works arrive. Processes
    everything available, then stops; the result table is under ``out_root``."""
    works = cleaning.clean_works(read_works_stream(spark, source, files_per_batch))
    fandom_tags = cut_lineage(cleaning.clean_tags(archive_dump(tags_raw, TAGS_RAW_COLUMNS)), "fandom_tags")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Tokens are totalled before they meet the tags. A replayed batch
        # rewrites its own folder.
        archive.fandom_partials(batch, fandom_tags).write.mode("overwrite") \
            .parquet(ledger.batch_path(f"{out_root}/parts", batch_id))
        if batch_id not in ledger.committed_ids(spark, f"{out_root}/_ledger"):
            ledger.commit(spark, f"{out_root}/_ledger", batch_id)

    query = (works.writeStream.foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


ROLLUP_PARTS_SCHEMA = ("fandom_name string, fic_count bigint, wc_sum double, wc_n bigint, "
                       "cached_count double")


def streamed_rollup(spark: SparkSession, out_root: str) -> DataFrame:
    """The roll-up as of the last committed micro-batch."""
    parts = ledger.read_committed(spark, f"{out_root}/parts", f"{out_root}/_ledger",
                                  ROLLUP_PARTS_SCHEMA)
    sums = [F.sum(c).alias(c) for c in ("fic_count", "wc_sum", "wc_n", "cached_count")]
    return archive.finish_rollup(parts.groupBy("fandom_name").agg(*sums))


def catalogue_ingest_stream(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                            files_per_batch: int | None = None) -> None:
    """Ingest fetched pages as they arrive, keeping each id's first-seen
    record and quarantining non-object pages. Processes everything
    available, then stops.

    The first entry is that of the earliest fetch, not of the earliest arrival.
    """
    pages = parquet_stream(spark, source, GAME_PAGES_SCHEMA, files_per_batch)
    firsts = catalogue.first_entries(catalogue.explode_entries(pages))
    led = f"{out_root}/_ledger"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*FIRST_SEEN_COLUMNS).write.mode("overwrite").parquet(
            ledger.batch_path(f"{out_root}/records", batch_id))
        if batch_id not in ledger.committed_ids(spark, led):
            ledger.commit(spark, led, batch_id)

    _run(firsts.writeStream.foreachBatch(publish).outputMode("update")
         .option("checkpointLocation", f"{checkpoint}/records").trigger(availableNow=True).start())
    _run(catalogue.bad_pages(pages).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True)
         .start(f"{out_root}/quarantine"))


def streamed_catalogue(spark: SparkSession, out_root: str) -> DataFrame:
    """The first-seen catalogue as of the last committed micro-batch."""
    return incremental.first_stored(ledger.read_committed(
        spark, f"{out_root}/records", f"{out_root}/_ledger", incremental.FIRST_SEEN_SCHEMA))
