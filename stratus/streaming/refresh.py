"""Incremental refresh of the silver tables with Structured Streaming.

Landed rows are read as a file stream and folded in per micro-batch with
`foreachBatch`. There is no watermark: a file landed years late must still replace
or add days. Each micro-batch writes its outputs under its own epoch number and
derives them from the versions committed before that epoch and the batch alone, so a
replayed epoch rewrites exactly the same files and a restart from the checkpoint
neither loses nor double-counts rows. The streaming checkpoint records which input
files have been processed, so a third run over unchanged input changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.operators import places as P
from stratus.operators import weather as W
from stratus.sources.documents import parse_poi_documents, parse_weather_documents, quarantined
from stratus.sources.tables import path_exists, stored

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SILVER_WITH_SOURCE = (*W.SILVER_DAILY_COLUMNS, "batch", "load_id")


def upsert_daily(existing: DataFrame, new_days: DataFrame) -> DataFrame:
    """Merge per-file daily rows into a silver table that carries batch and load_id.

    A (city, date) row is replaced only by a row from a greater (batch, load_id); new
    days are inserted. Merging the same rows twice changes nothing, because an equal
    source only ever brings an equal row.
    """
    incoming = W.keep_last_per_day(new_days).select(
        *[c for c in W.SILVER_DAILY_COLUMNS if c != "daily_sunshine_hours"],
        (F.col("daily_sunshine_seconds") / F.lit(3600.0)).alias("daily_sunshine_hours"),
        "batch",
        "load_id",
    )
    merged = W.keep_last_per_day(existing.select(*SILVER_WITH_SOURCE).unionByName(incoming))
    return merged.select(*SILVER_WITH_SOURCE)


def run_stream(spark: SparkSession, source: str, state_dir: str, fold, max_files_per_trigger: int | None) -> None:
    """Fold landed rows that no earlier run has seen into the state, a micro-batch at a time."""
    source = source.rstrip("/")
    if not spark.read.schema(LANDED_FILE_SCHEMA).parquet(source).inputFiles():
        raise FileNotFoundError(f"no landed files under {source}")
    reader = spark.readStream.schema(LANDED_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        # As a pattern, the path may name a folder of files or a single file.
        reader.parquet(f"{source[:-1]}[{source[-1]}]")
        .writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_versions(spark: SparkSession, folder: str, part: str, before_epoch: int | None = None) -> DataFrame | None:
    """Current rows of a versioned store: per `part` value, its highest committed epoch.

    The store holds `<part>=P/epoch=E` folders; a folder only holds data files once its
    write has committed. Partition values are bounded (calendar months or hash
    buckets), so the per-partition latest epochs are broadcast.
    """
    if not path_exists(spark, folder):
        return None
    versions = spark.read.parquet(folder)
    if before_epoch is not None:
        versions = versions.where(F.col("epoch") < before_epoch)
    latest = versions.groupBy(part).agg(F.max("epoch").alias("epoch"))
    return versions.join(F.broadcast(latest), [part, "epoch"], "left_semi").drop("epoch")


def merge_days(spark: SparkSession, silver_dir: str, new_days: DataFrame, version: int) -> None:
    """Merge per-file daily rows into a silver store, as `version` of the months they touch.

    Other months stay as they are, so the cost follows the new rows. Merging again under the
    same version writes the same files. `new_days` is read twice: pass a stored table.
    """
    new_days = new_days.withColumn("month_key", F.trunc("date", "MM"))
    touched = new_days.select("month_key").distinct()
    previous = _latest_versions(spark, silver_dir, "month_key", version)
    if previous is None:
        previous = spark.createDataFrame([], _silver_schema()).withColumn("month_key", F.lit(None).cast("date"))
    prior = previous.join(F.broadcast(touched), "month_key", "left_semi")
    merged = upsert_daily(prior, new_days).withColumn("month_key", F.trunc("date", "MM"))
    (
        merged.withColumn("epoch", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month_key", "epoch")
        .parquet(silver_dir)
    )


def current_days(spark: SparkSession, silver_dir: str) -> DataFrame:
    """The silver table of a store written by `merge_days`, with each row's batch and load_id."""
    current = _latest_versions(spark, silver_dir, "month_key")
    if current is None:
        return spark.createDataFrame([], _silver_schema())
    return current.select(*SILVER_WITH_SOURCE)


def upsert_weather(spark: SparkSession, landed: DataFrame, silver_dir: str) -> DataFrame:
    """Merge landed weather files into the silver store `silver_dir`; returns the whole table.

    A day is replaced only by one from a greater (batch, load_id), so merging files again
    changes no row. One run at a time may write to a store.
    """
    last = spark.read.parquet(silver_dir).agg(F.max("epoch")).first()[0] if path_exists(spark, silver_dir) else None
    days = stored(W.daily_per_file(W.unnest_hourly(parse_weather_documents(landed))), "file-days")
    merge_days(spark, silver_dir, days, 0 if last is None else last + 1)
    return current_days(spark, silver_dir)


def refresh_weather(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fold newly landed weather files into silver; returns the current silver table.

    `source` is a Parquet table of landed rows (file_key, load_id, landed_at, body), one
    file or a folder of them; a source without files raises. Outputs
    under `state_dir`: quarantine/epoch=N, the stream checkpoint, and silver stored as
    `month_key=M/epoch=N` versions. A micro-batch rewrites only the months its files
    touch, merging them with the previous version of those months, so its cost
    follows the batch rather than the whole table.
    """
    silver_dir = f"{state_dir}/silver"

    def fold(batch: DataFrame, epoch: int) -> None:
        # Days are stored, not the parsed hours, which would fill a task's memory.
        days = stored(W.file_days(parse_weather_documents(batch)), "file-days")
        quarantined(days).write.mode("overwrite").parquet(f"{state_dir}/quarantine/epoch={epoch}")
        merge_days(spark, silver_dir, days.where("date IS NOT NULL"), epoch)

    run_stream(spark, source, state_dir, fold, max_files_per_trigger)
    return current_days(spark, silver_dir).select(*W.SILVER_DAILY_COLUMNS)


def _silver_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("city", T.StringType()),
            T.StructField("date", T.DateType()),
            T.StructField("month", T.IntegerType()),
            T.StructField("month_year", T.StringType()),
            *[T.StructField(m, T.DoubleType()) for m in W.DAILY_MEASURES],
            T.StructField("daily_sunshine_hours", T.DoubleType()),
            T.StructField("batch", T.StringType()),
            T.StructField("load_id", T.LongType()),
        ]
    )


def _search_schema() -> T.StructType:
    from stratus.sources.documents import POI_FEATURE_SCHEMA

    return T.StructType(
        [
            T.StructField("city", T.StringType()),
            T.StructField("file_key", T.StringType()),
            T.StructField("load_id", T.LongType()),
            T.StructField("landed_at", T.TimestampNTZType()),
            T.StructField("features", T.ArrayType(POI_FEATURE_SCHEMA)),
        ]
    )


def refresh_pois(
    spark: SparkSession,
    source: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Keep silver activities current as POI searches land; returns the silver table.

    The state is one chosen search per city (latest landed_at, then load_id, among
    valid loads), stored as `bucket=B/epoch=N` versions over a hash of the city. A
    batch's candidates are merged with the previous version of the buckets they fall
    in, so an older load arriving last never displaces a newer one, and a batch
    rewrites only those buckets.
    """
    state_path = f"{state_dir}/searches"
    bucket_of = F.pmod(F.hash("city"), F.lit(buckets))

    def fold(batch: DataFrame, epoch: int) -> None:
        candidates = P.latest_valid_search(parse_poi_documents(batch)).withColumn("bucket", bucket_of).persist()
        touched = candidates.select("bucket").distinct()
        previous = _latest_versions(spark, state_path, "bucket", epoch)
        if previous is None:
            pool = candidates
        else:
            pool = previous.join(F.broadcast(touched), "bucket", "left_semi").unionByName(candidates)
        pick = F.max_by(F.struct("file_key", "load_id", "landed_at", "features"), F.struct("landed_at", "load_id"))
        state = pool.groupBy("city").agg(pick.alias("d")).select("city", "d.*").withColumn("bucket", bucket_of)
        (
            state.withColumn("epoch", F.lit(epoch))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "epoch")
            .parquet(state_path)
        )
        candidates.unpersist()

    run_stream(spark, source, state_dir, fold, max_files_per_trigger)
    current = _latest_versions(spark, state_path, "bucket")
    if current is None:
        current = spark.createDataFrame([], _search_schema())
    return P.flatten_features(current.select("city", "file_key", "load_id", "landed_at", "features"))
