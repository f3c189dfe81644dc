"""Stored tables that a rerun replaces in one step.

Each run writes its rows into a new folder and then names that folder in a small
ledger beside it. Readers take the folder named last, so a run that stops part way
leaves the table as it was, and readers at work keep the version they began with.
Earlier versions stay until the owner of the storage removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanlens.session import shared_dir
from fanlens.streaming import ledger


def stored_path(spark: SparkSession, name: str) -> str:
    """The lasting place of a table in the shared folder."""
    return f"{shared_dir(spark)}/fanlens/tables/{name}"


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the current version of the table at ``root``, and read it back."""
    spark = df.sparkSession
    latest = ledger.latest_committed(spark, f"{root}/_ledger")
    version = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{root}/version={version}")
    ledger.commit(spark, f"{root}/_ledger", 0 if latest is None else latest + 1, version)
    return spark.read.schema(df.schema).parquet(f"{root}/version={version}")


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The version of the table at ``root`` that was completed last."""
    last = ledger.committed(spark, f"{root}/_ledger").agg(F.max(F.struct("batch_id", "label")).alias("v")).first()["v"]
    if last is None:
        raise FileNotFoundError(f"no version of {root} has been completed")
    return spark.read.parquet(f"{root}/version={last['label']}")
