"""Typical ranges of the weather readings from small summaries, one per landed file.

A summary is a quantile sketch. Sketches merge, so percentiles per city and month come from
the stored ones, whatever files they are from and in whatever order those landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import HOURLY_VARIABLES
from stratus.operators import weather as W
from stratus.sources.documents import parse_weather_documents
from stratus.sources.tables import path_exists
from stratus.streaming.refresh import run_stream

# A merged sketch of this size misses ranks by 0.35 % at 99 % confidence, so 1 % is far outside.
# Up to this many readings are kept as they are.
SKETCH_SIZE = 800
SUMMARY = "file_key string, load_id bigint, city string, month int, measure string, readings bigint, sketch binary"
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def file_summaries(docs: DataFrame) -> DataFrame:
    """One sketch of the non-NULL readings per file, calendar month and measure, from parsed documents.

    Copies of a file give one summary. Files without readings give none.
    """
    hourly = W.unnest_hourly(docs).where("time IS NOT NULL")
    sketches = [F.struct(F.count(v).alias("readings"), F.kll_sketch_agg_double(v, SKETCH_SIZE).alias("sketch")).alias(v) for v in HOURLY_VARIABLES]
    months = hourly.groupBy("file_key", "load_id", "doc_id", "city", F.month("time").alias("month")).agg(*sketches)
    measures = F.array(*[F.struct(F.lit(v).alias("measure"), F.col(f"{v}.readings").alias("readings"), F.col(f"{v}.sketch").alias("sketch")) for v in HOURLY_VARIABLES])
    summaries = months.select("file_key", "load_id", "city", "month", F.inline(measures)).where("readings > 0")
    return summaries.dropDuplicates(["file_key", "load_id", "month", "measure"])


def percentiles(summaries: DataFrame) -> DataFrame:
    """(city, month, measure, readings, p10, p50, p90) from stored summaries.

    `readings` is exact. Each percentile is one of the readings, within 1 % of its rank; of up to
    `SKETCH_SIZE` readings it is the exact one.
    """
    merged = summaries.groupBy("city", "month", "measure").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    at = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in PERCENTILES.items()]
    return merged.select("city", "month", "measure", "readings", *at)


def refresh_percentiles(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Summarise newly landed weather files and return the percentiles over all that ever landed.

    `source` is as in `refresh_weather`. A micro-batch only parses files that no earlier one has
    summarised and adds their summaries under its own number, so replays and copies change nothing.
    """
    store = f"{state_dir}/summaries"

    def fold(batch: DataFrame, epoch: int) -> None:
        if path_exists(spark, store):
            before = spark.read.schema(f"{SUMMARY}, epoch bigint").parquet(store).where(F.col("epoch") < epoch)
            batch = batch.join(before.select("file_key", "load_id").distinct(), ["file_key", "load_id"], "left_anti")
        file_summaries(parse_weather_documents(batch)).write.mode("overwrite").parquet(f"{store}/epoch={epoch}")

    run_stream(spark, source, state_dir, fold, max_files_per_trigger)
    return percentiles(spark.read.schema(SUMMARY).parquet(store))
