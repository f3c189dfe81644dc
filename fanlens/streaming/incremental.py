"""Incremental jobs: merges into stored tables and resumable ingestion.

All three keep their tables as batch folders plus a ledger of committed
batches (see :mod:`fanlens.streaming.ledger`), so every step can be stopped at
any point and re-run.

* Latest-fetch catalogue: each merge writes a new full version of the table,
  choosing per id the entry with the greatest (fetched_at, position, page).
  That choice is a maximum, so batches merged in any order give one table.
* Fandom roll-up: the stored table keeps per fandom the additive parts of the
  roll-up (works, word-count sum and count, cached count), so a new batch is
  added by summing parts; a batch already in the ledger is skipped.
* Resumable first-seen catalogue: batches are taken in fetch-time order from
  the fetches not committed yet, so one that arrives late is still read; each
  appends the records that come before what is stored of their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.plans import archive, catalogue
from fanlens.streaming import ledger

LATEST_SCHEMA = "appid string, page bigint, fetched_at timestamp, name string, ccu bigint, pos int"
PARTS_SCHEMA = ("fandom_name string, fic_count bigint, wc_sum double, wc_n bigint, "
                "cached_count double")
FIRST_SEEN_SCHEMA = ("appid string, entry_key string, page bigint, fetched_at timestamp, "
                     "name string, pos int")
FETCH_SCHEMA = "fetched_at timestamp, page bigint"
QUARANTINE_SCHEMA = "page bigint, fetched_at timestamp, body string"


def _current_version(spark: SparkSession, root: str, schema: str) -> DataFrame:
    latest = ledger.latest_committed(spark, f"{root}/_ledger")
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger.batch_path(f"{root}/versions", latest))


def _next_id(spark: SparkSession, root: str) -> int:
    latest = ledger.latest_committed(spark, f"{root}/_ledger")
    return 0 if latest is None else latest + 1


def _already_merged(spark: SparkSession, root: str, label: str) -> bool:
    done = ledger.committed(spark, f"{root}/_ledger").where(F.col("label") == label)
    return done.limit(1).count() > 0


def _write_version(spark: SparkSession, root: str, table: DataFrame, label: str) -> None:
    version = _next_id(spark, root)
    table.write.mode("overwrite").parquet(ledger.batch_path(f"{root}/versions", version))
    ledger.commit(spark, f"{root}/_ledger", version, label)


# ------------------------------------------------------------ latest-fetch catalogue

def merge_latest(spark: SparkSession, root: str, pages_batch: DataFrame, label: str) -> None:
    """Merge a batch of fetched pages into the latest-fetch catalogue at
    ``root``: newer entries update an id, new ids are inserted, nothing is
    deleted. A batch whose label is already committed is skipped."""
    if _already_merged(spark, root, label):
        return
    incoming = catalogue.latest_seen(catalogue.explode_entries(pages_batch))
    current = _current_version(spark, root, LATEST_SCHEMA)
    merged = catalogue.latest_by_id(current.unionByName(incoming))
    _write_version(spark, root, merged, label)


def latest_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return _current_version(spark, root, LATEST_SCHEMA).select(
        "appid", "page", "fetched_at", "name", "ccu")


# ------------------------------------------------------------ fandom roll-up

def merge_rollup_batch(spark: SparkSession, root: str, works_batch: DataFrame,
                       fandom_tags: DataFrame, label: str) -> None:
    """Add a batch of cleaned works to the stored roll-up parts at ``root``."""
    if _already_merged(spark, root, label):
        return
    parts = archive.fandom_partials(works_batch, fandom_tags)
    current = _current_version(spark, root, PARTS_SCHEMA)
    summed = current.unionByName(parts.select(
        "fandom_name", F.col("fic_count").cast("bigint").alias("fic_count"),
        F.col("wc_sum").cast("double").alias("wc_sum"), F.col("wc_n").cast("bigint").alias("wc_n"),
        F.col("cached_count").cast("double").alias("cached_count")))
    merged = summed.groupBy("fandom_name").agg(
        F.sum("fic_count").cast("bigint").alias("fic_count"),
        F.sum("wc_sum").alias("wc_sum"),
        F.sum("wc_n").cast("bigint").alias("wc_n"),
        F.sum("cached_count").alias("cached_count"))
    _write_version(spark, root, merged, label)


def stored_rollup(spark: SparkSession, root: str) -> DataFrame:
    return archive.finish_rollup(_current_version(spark, root, PARTS_SCHEMA))


# ------------------------------------------------------------ resumable first-seen catalogue

def _fetch_order() -> Column:
    return F.struct("fetched_at", "pos", "page")


def ingest_next_batch(spark: SparkSession, root: str, pages: DataFrame,
                      fetches_per_batch: int) -> bool:
    """Ingest the next batch of fetches that are not committed yet.

    The batch holds the next ``fetches_per_batch`` distinct fetch times; its
    bound is found from the data, so a retry after a stop takes the same rows.
    Times are compared in microseconds, which no time zone changes.
    Returns False when nothing is left.
    """
    led = f"{root}/_ledger"
    done = ledger.read_committed(spark, f"{root}/fetches", led, FETCH_SCHEMA)
    pending = pages.join(done, ["fetched_at", "page"], "left_anti").select(*pages.columns)
    at = F.unix_micros("fetched_at")
    bound = (pending.select(at.alias("at")).distinct().orderBy("at").limit(fetches_per_batch)
             .agg(F.max("at").alias("bound")).first()["bound"])
    if bound is None:
        return False
    batch = pending.where(at <= bound)
    batch_id = _next_id(spark, root)
    seen = ledger.read_committed(spark, f"{root}/records", led, FIRST_SEEN_SCHEMA)
    firsts = catalogue.first_seen(catalogue.explode_entries(batch)).select(
        "appid", "entry_key", "page", "fetched_at", "name", "pos")
    earlier = seen.select(F.col("appid").alias("known"), _fetch_order().alias("stored"))
    new = firsts.join(earlier, (F.col("appid") == F.col("known")) & (F.col("stored") <= _fetch_order()), "left_anti")
    new.write.mode("overwrite").parquet(ledger.batch_path(f"{root}/records", batch_id))
    catalogue.bad_pages(batch).write.mode("overwrite").parquet(
        ledger.batch_path(f"{root}/quarantine", batch_id))
    batch.select("fetched_at", F.col("page").cast("bigint").alias("page")).distinct().write.mode("overwrite").parquet(
        ledger.batch_path(f"{root}/fetches", batch_id))
    ledger.commit(spark, led, batch_id, str(bound))
    return True


def resumable_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return first_stored(ledger.read_committed(spark, f"{root}/records", f"{root}/_ledger", FIRST_SEEN_SCHEMA))


def first_stored(stored: DataFrame) -> DataFrame:
    """The first record of each id among those that batches have stored."""
    kept = F.min_by(F.struct("entry_key", "page", "fetched_at", "name"), _fetch_order()).alias("kept")
    return stored.groupBy("appid").agg(kept).select("appid", "kept.*")


def resumable_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ledger.read_committed(spark, f"{root}/quarantine", f"{root}/_ledger",
                                 QUARANTINE_SCHEMA)
