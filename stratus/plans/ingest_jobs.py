"""Load plans, remote fetches and the bronze landing of payloads.

A load is a table of request rows, one per dimension city. Fetching runs inside tasks
with `mapInPandas` and a caller-supplied fetcher; a failing request is recorded as a
row with its error and never stops the others. Responses are landed right away, so a
later recomputation of the lineage never fetches twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.columns import HOURLY_VARIABLES, bronze_key, city_slug, previous_month_bounds
from stratus.operators.cities import top_cities
from stratus.operators.joins import geocode_lookup
from stratus.plans.weather_jobs import silver
from stratus.sources.files import land_raw_payloads
from stratus.sources.tables import read_table, scratch_dir

RUN_DATE = "2027-01-05"
BACKFILL_START = "2023-06-01"
BACKFILL_END = "2026-06-30"


def _variables() -> Column:
    return F.array(*[F.lit(v) for v in HOURLY_VARIABLES])


def monthly_load_requests(cities: DataFrame, as_of: str, n: int = 50) -> DataFrame:
    """One request per dimension city for the calendar month before `as_of`."""
    first, last = previous_month_bounds(F.lit(as_of).cast("date"))
    batch = F.date_format(first, "yyyy-MM")
    top = top_cities(cities, n)
    slug = city_slug("city")
    return top.select(
        "city_id",
        "city",
        slug.alias("slug"),
        first.alias("start_date"),
        last.alias("end_date"),
        batch.alias("batch"),
        _variables().alias("variables"),
        bronze_key("weather", slug, batch).alias("file_key"),
    )


def backfill_requests(cities: DataFrame, start: str, end: str, n: int = 50) -> DataFrame:
    """One request per dimension city for an explicit range, batch 'backfill_<start>_to_<end>'."""
    batch = F.lit(f"backfill_{start}_to_{end}")
    slug = city_slug("city")
    return top_cities(cities, n).select(
        "city_id",
        "city",
        slug.alias("slug"),
        F.lit(start).cast("date").alias("start_date"),
        F.lit(end).cast("date").alias("end_date"),
        batch.alias("batch"),
        _variables().alias("variables"),
        bronze_key("weather", slug, batch).alias("file_key"),
    )


def poi_requests(cities: DataFrame, radius: int = 10_000, limit: int = 50, rate: int = 2, lang: str = "en", n: int = 50) -> DataFrame:
    """One radius search per dimension city, centred on the table's own lat and lng."""
    slug = city_slug("city")
    return top_cities(cities, n).select(
        "city_id",
        slug.alias("slug"),
        "lat",
        F.col("lng").alias("lon"),
        F.lit(radius).cast("int").alias("radius_m"),
        F.lit(limit).cast("int").alias("max_results"),
        F.lit(rate).cast("int").alias("min_rate"),
        F.lit(lang).alias("lang"),
        bronze_key("activities", slug, F.lit("activities")).alias("file_key"),
    )


RESPONSE_SCHEMA = "file_key string, payload string, error string"


def fetch_responses(
    requests: DataFrame,
    fetcher: Callable[[dict], str],
    partitions: int | None = None,
    pause_s: float = 0.0,
) -> DataFrame:
    """Run each request row through `fetcher` inside tasks.

    `fetcher` takes the request as a dict and returns the payload text; an exception
    becomes the row's `error`. `partitions` bounds how many requests run at once
    (one task per partition), and `pause_s` paces the calls within a task.
    Output: file_key, payload, error.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                try:
                    out.append((rec["file_key"], fetcher(rec), None))
                except Exception as exc:
                    out.append((rec["file_key"], None, f"{type(exc).__name__}: {exc}"))
                if pause_s:
                    time.sleep(pause_s)
            yield pd.DataFrame(out, columns=["file_key", "payload", "error"])

    spread = requests.repartition(partitions) if partitions else requests
    return spread.mapInPandas(run, RESPONSE_SCHEMA)


def weather_monthly_load_requests(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Last month's weather request per dimension city."""
    return monthly_load_requests(read_table(spark, root, "world_cities"), as_of)


def weather_backfill_requests(spark: SparkSession, root: str) -> DataFrame:
    """The historical backfill request per dimension city."""
    return backfill_requests(read_table(spark, root, "world_cities"), BACKFILL_START, BACKFILL_END)


def poi_search_requests(spark: SparkSession, root: str) -> DataFrame:
    """The POI radius search per dimension city."""
    return poi_requests(read_table(spark, root, "world_cities"))


def weather_request_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every planned weather request with the geocoded coordinates it must be sent with.

    A request whose city the gazetteer does not know stays, marked as not located.
    """
    cities = read_table(spark, root, "world_cities")
    requests = weather_monthly_load_requests(spark, root).unionByName(weather_backfill_requests(spark, root))
    places = geocode_lookup(cities, read_table(spark, root, "gazetteer")).select("slug", "place_id", "latitude", "longitude")
    return requests.join(places, "slug", "left").select(
        "city_id", "batch", "city", "slug", "start_date", "end_date", "variables", "file_key",
        "place_id", "latitude", "longitude", F.col("place_id").isNotNull().alias("located"),
    )


def weather_repair_requests(spark: SparkSession, root: str, start: str = BACKFILL_START, as_of: str = RUN_DATE) -> DataFrame:
    """A request for every unbroken run of days that a dimension city lacks in silver.

    Covers `start` to the end of the month before `as_of`. The days next to that period
    count as present, so a gap is simply what lies between two neighbouring present days.
    """
    _, end = previous_month_bounds(F.lit(as_of).cast("date"))
    first = F.lit(start).cast("date")
    cities = top_cities(read_table(spark, root, "world_cities"), 50).select("city_id", city_slug("city").alias("slug"))
    days = silver(spark, root).select(F.col("city").alias("slug"), "date").where(F.col("date").between(first, end))
    edges = cities.withColumn("date", F.explode(F.array(F.date_sub(first, 1), F.date_add(end, 1))))
    present = edges.unionByName(cities.join(days, "slug").select("city_id", "slug", "date"))
    before = F.lag("date").over(Window.partitionBy("city_id", "slug").orderBy("date"))
    gaps = present.withColumn("before", before).where(F.datediff("date", "before") > 1)
    gaps = gaps.select("city_id", "slug", F.date_add("before", 1).alias("start_date"), F.date_sub("date", 1).alias("end_date"))
    batch = F.format_string("backfill_%s_to_%s", F.col("start_date").cast("string"), F.col("end_date").cast("string"))
    return gaps.select(
        "*",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
        batch.alias("batch"),
        bronze_key("weather", F.col("slug"), batch).alias("file_key"),
    )


def land_weather_payloads(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Append the landed weather rows to a bronze store under city, batch and load_id."""
    target = dest or scratch_dir(spark, "bronze-weather")
    landed = land_raw_payloads(read_table(spark, root, "weather_files"), target)
    return landed.select(
        "file_key", "load_id", "city", "batch", F.length("body").cast("bigint").alias("body_chars")
    )
