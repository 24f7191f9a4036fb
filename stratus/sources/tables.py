"""Warehouse tables: one Parquet dataset per table under a root URI."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Columns of the raw landing tables, in table order.
LANDED_FILE_COLUMNS = ("file_key", "load_id", "landed_at", "body")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` stored as `<root>/<name>.parquet`."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Is there a file or folder at this Hadoop-compatible URI?"""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's `spark.checkpoint.dir`. Where it is not set, a local session falls
    back to a folder under its SQL warehouse directory; a cluster, whose executors may not
    share that folder, raises an error.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not conf and context is not None:
        conf = context.getCheckpointDir()
    if not conf and not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_stratus_checkpoints"
        if context is not None:
            context.setCheckpointDir(conf)
        else:
            spark.conf.set("spark.checkpoint.dir", conf)
    elif context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(conf)
    return conf.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/stratus-{purpose}-{uuid.uuid4().hex[:12]}"


def spread_rows(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a table of few, large rows over the cluster before CPU-heavy parsing.

    A landed-document table can sit in a handful of Parquet row groups, which would
    leave most cores idle while each task parses megabytes of JSON. When the scan
    yields fewer partitions than the cluster's parallelism, rows are dealt round-robin
    to that many partitions; a scan that is already wide is left untouched. Adaptive
    execution splits partitions above its advisory size (64 MB by default), so what a task
    reads does not grow with the table.
    """
    if df.isStreaming:
        return df
    try:
        target = parallelism or df.sparkSession.sparkContext.defaultParallelism
        width = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own layout.
        return df
    if width >= target:
        return df
    return df.hint("rebalance", target)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that any executor can read, not from a lineage that
    a lost executor would make them repeat; their size is also known to the planner.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drop_copies(raw: DataFrame, keys=("file_key", "load_id")) -> DataFrame:
    """One row per key of a landed table read from files, whose equal-key rows are copies.

    Each row's file and place in it are read in a narrow pass that never touches the
    bodies; a partially aggregated minimum per key names the copy that stays. Only keys
    with copies are stored and joined back, so Spark knows how few they are and need not
    shuffle the table for them. A key landed many times never gathers in one task.
    """
    place = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("row"))
    first = raw.select(*keys, place.alias("place")).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("first"))
    repeated = stored(first.where("copies > 1").select(*keys, "first"), "copies")
    placed = raw.select("*", place.alias("place")).join(repeated, list(keys), "left")
    return placed.where(F.col("first").isNull() | (F.col("place") == F.col("first"))).drop("place", "first")
