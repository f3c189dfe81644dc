"""Spark session settings and shared storage locations.

Jobs write their outputs and lineage cuts under the shared folder the cluster
names in ``spark.checkpoint.dir``. That setting is read from the session; only
when it is unset (a laptop or a test) does :func:`shared_dir` fall back to the
session's SQL warehouse folder, which a cluster also keeps on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: adaptive execution re-plans joins and
# splits skewed shuffle partitions at run time; UTC keeps timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Suggested additions on a large cluster: start shuffles wide and let adaptive
# execution merge small partitions toward the advisory size, read input in
# 256 MB splits, and treat a shuffle partition as skewed at 5x the median and
# 256 MB. Executors keep their shuffle files on external storage when the
# cluster provides a shuffle service, so a lost executor costs only its tasks.
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "fanlens",
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect;
    ``cluster`` adds :data:`CLUSTER_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {}), **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job outputs and checkpoints."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    else:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            root = warehouse.rstrip("/") + "/_fanlens_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder, unique to this run, under the shared folder."""
    return f"{shared_dir(spark)}/fanlens/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh shared folder and read it back.

    Used before a table is read by several passes (for example an exact median
    and the labelling that uses it): each pass then reads stored rows instead
    of recomputing the plan, and a lost executor does not replay the lineage.
    One job writes the table, where a reliable RDD checkpoint of an unpersisted
    plan would compute it twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
