"""Commit records for batch-by-batch jobs.

A batch job writes its output for batch ``b`` into a folder named after the
batch (replacing whatever an interrupted attempt left there), and only then
appends ``b`` to a small ledger table. Readers take the folders of committed
batches only, so a job stopped part way and started again neither loses nor
doubles a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LEDGER_SCHEMA = "batch_id bigint, label string"


def committed(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Committed batches: (batch_id, label); empty before the first commit."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def committed_ids(spark: SparkSession, ledger_path: str) -> list[int]:
    """Ids of committed batches (one small row per batch)."""
    return [r["batch_id"] for r in committed(spark, ledger_path).select("batch_id").collect()]


def commit(spark: SparkSession, ledger_path: str, batch_id: int, label: str = "") -> None:
    """Record ``batch_id`` as committed."""
    row = spark.createDataFrame([(batch_id, label)], LEDGER_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(ledger_path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_committed(spark: SparkSession, root: str, ledger_path: str, schema: str,
                   before: int | None = None) -> DataFrame:
    """Rows of the committed batch folders under ``root`` (optionally only
    batches numbered below ``before``)."""
    ids = committed_ids(spark, ledger_path)
    if before is not None:
        ids = [i for i in ids if i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_path(root, i) for i in sorted(ids)])


def latest_committed(spark: SparkSession, ledger_path: str) -> int | None:
    row = committed(spark, ledger_path).agg(F.max("batch_id").alias("m")).first()
    return None if row is None else row["m"]
