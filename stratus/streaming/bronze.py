"""A bronze table of raw objects, which grows as objects land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.object_source import RawObjects
from stratus.sources.tables import path_exists

BRONZE_OBJECTS = "file_key string, landed_at timestamp_ntz, body string"


def land_objects(spark: SparkSession, objects_root: str, dest: str) -> DataFrame:
    """Store the objects below `objects_root` that the bronze table under `dest` lacks; returns the table.

    Bodies are stored unchanged, whatever they hold. A run that stops halfway leaves the table
    as it was after its last finished batch, and the next run goes on from there. `dest` must
    not lie below `objects_root`, and one run at a time may write to it.
    """
    spark.dataSource.register(RawObjects)
    objects = spark.readStream.format("raw_objects").option("listings", f"{dest}/listings").load(objects_root)
    rows = objects.select(F.col("key").alias("file_key"), F.col("modified").alias("landed_at"), "body")
    sink = rows.writeStream.format("parquet").option("checkpointLocation", f"{dest}/checkpoint")
    sink.trigger(availableNow=True).start(f"{dest}/table").awaitTermination()
    return bronze_objects(spark, dest)


def bronze_objects(spark: SparkSession, dest: str) -> DataFrame:
    """The bronze table that `land_objects` keeps under `dest`; empty before the first object."""
    if not path_exists(spark, f"{dest}/table"):
        return spark.createDataFrame([], BRONZE_OBJECTS)
    return spark.read.schema(BRONZE_OBJECTS).parquet(f"{dest}/table")


def object_digests(bronze: DataFrame) -> DataFrame:
    """Per object: dataset and city from its key (NULL where the key is too short), length and SHA-256 of its body."""
    parts = F.split("file_key", "/")
    return bronze.select(
        "file_key",
        F.get(parts, F.lit(1)).alias("dataset"),
        F.get(parts, F.lit(2)).alias("city"),
        F.char_length("body").cast("bigint").alias("body_chars"),
        F.sha2("body", 256).alias("body_sha256"),
    )
