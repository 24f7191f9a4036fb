"""Weather: hourly readings to per-file days, the silver daily table and the gold facts.

Semantics that matter:

* Each landed file is rolled up to days on its own, and only then is one file chosen
  per (city, date). Pooling the hours of overlapping files would double the rain and
  sunshine of the overlapping days.
* The chosen file is the one with the greatest batch label (string order), then the
  greatest load_id. Labels sort so that a backfill beats a monthly file of the same
  day ('b' sorts after digits).
* A day's sums of rain and sunshine are 0 when every reading is missing; its mean,
  max and min stay NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import HOURLY_VARIABLES, calendar_parts, seconds_to_hours, years_before

# Columns of the silver daily table, in order.
DAILY_MEASURES = (
    "daily_sunshine_seconds",
    "daily_avg_temperature",
    "daily_max_temperature",
    "daily_min_temperature",
    "daily_rain",
    "daily_max_uv",
)
SILVER_DAILY_COLUMNS = ("city", "date", "month", "month_year", *DAILY_MEASURES, "daily_sunshine_hours")

# Gold fact measures, in the order the facts list them.
FACT_MEASURES = (
    "avg_daily_sunshine_hours",
    "avg_temperature_celsius",
    "max_temperature_celsius",
    "min_temperature_celsius",
    "avg_daily_rainfall_mm",
    "avg_peak_uv_index",
)

FILE_KEYS = ("file_key", "load_id", "doc_id", "city", "batch")


def unnest_hourly(docs: DataFrame) -> DataFrame:
    """One row per array position of each valid parsed document.

    Output: file_key, load_id, doc_id, city, batch, position (0-based), time and the
    four measures. Arrays are zipped by position; the parser already checked lengths.
    """
    # `times` is NULL for an invalid document, so it explodes to no rows; this avoids
    # a filter that Catalyst would inline as a second evaluation of the validity test.
    zipped = F.arrays_zip(F.col("times").alias("time"), *[F.col(v) for v in HOURLY_VARIABLES])
    return docs.select(
        *FILE_KEYS, F.posexplode(zipped).alias("position", "h")
    ).select(
        *FILE_KEYS,
        F.col("position").cast("int").alias("position"),
        F.col("h.time").alias("time"),
        *[F.col(f"h.{v}").alias(v) for v in HOURLY_VARIABLES],
    )


def daily_per_file(hourly: DataFrame) -> DataFrame:
    """Roll each file's hours up to days, before any choice between files.

    Hours with no time drop out. The document instance stays in the key, so copies of
    one file are never pooled; they yield equal rows that the later choice collapses.
    The map-side partial aggregate completes each document's days before the shuffle.
    """
    return _days(hourly.where(F.col("time").isNotNull()), FILE_KEYS)


def file_days(docs: DataFrame, *carry: str) -> DataFrame:
    """The rows of `daily_per_file` with their document's `reason` and columns `carry`, from parsed documents.

    A document without hours, such as an invalid one, has one row whose date is NULL. So one pass
    over the documents serves both silver and the quarantine, and leaves rows that are small
    enough to store.
    """
    hours = F.arrays_zip(F.col("times").alias("time"), *[F.col(v) for v in HOURLY_VARIABLES])
    # As in `unnest_hourly`, `times` is NULL for an invalid document.
    hours = F.when(F.col("times").isNotNull(), hours)
    keys = (*FILE_KEYS, "reason", *carry)
    return _days(docs.select(*keys, F.explode_outer(hours).alias("h")).select(*keys, "h.*"), keys)


def _days(hourly: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return (
        hourly.groupBy(*keys, calendar_parts("time")["date"].alias("date"))
        .agg(
            F.coalesce(F.sum("sunshine_duration"), F.lit(0.0)).alias("daily_sunshine_seconds"),
            F.avg("temperature_2m").alias("daily_avg_temperature"),
            F.max("temperature_2m").alias("daily_max_temperature"),
            F.min("temperature_2m").alias("daily_min_temperature"),
            F.coalesce(F.sum("rain"), F.lit(0.0)).alias("daily_rain"),
            F.max("uv_index").alias("daily_max_uv"),
        )
        .select(
            *keys,
            "date",
            F.month("date").alias("month"),
            F.date_format("date", "MM_yyyy").alias("month_year"),
            *DAILY_MEASURES,
        )
    )


def keep_last_per_day(daily: DataFrame, keys=("city", "date"), order=("batch", "load_id")) -> DataFrame:
    """One row per (city, date): the row of the greatest (batch, load_id).

    `max_by` is a plain aggregate, so Spark keeps only the current winner per key on
    the map side and shuffles at most one candidate per key and partition. Equal
    orders only arise between copies of one file, whose rows are equal.
    """
    carried = [c for c in daily.columns if c not in keys]
    best = F.max_by(F.struct(*carried), F.struct(*order))
    return daily.groupBy(*keys).agg(best.alias("w")).select(*keys, "w.*")


def silver_daily(docs: DataFrame, with_source: bool = False) -> DataFrame:
    """The silver daily table from parsed documents: per-file rollup, then keep-last.

    With `with_source`, the winning file's batch and load_id are kept as columns.
    """
    return silver_from_days(daily_per_file(unnest_hourly(docs)), with_source)


def silver_from_days(per_file: DataFrame, with_source: bool = False) -> DataFrame:
    """The silver daily table from the days of each file, as in `silver_daily`."""
    chosen = keep_last_per_day(per_file)
    cols = [F.col(c) for c in SILVER_DAILY_COLUMNS[:-1]]
    cols.append(seconds_to_hours("daily_sunshine_seconds").alias("daily_sunshine_hours"))
    if with_source:
        cols += [F.col("batch"), F.col("load_id")]
    return chosen.select(*cols)


def trailing_window(daily: DataFrame, as_of: dt.date | str, years: int = 3) -> DataFrame:
    """Rows with date >= as_of minus `years` calendar years; no upper bound."""
    cutoff = years_before(F.lit(str(as_of)).cast("date"), years)
    return daily.where(F.col("date") >= cutoff)


def _fact_measures() -> list[Column]:
    return [
        F.avg("daily_sunshine_hours").alias("avg_daily_sunshine_hours"),
        F.avg("daily_avg_temperature").alias("avg_temperature_celsius"),
        F.max("daily_max_temperature").alias("max_temperature_celsius"),
        F.min("daily_min_temperature").alias("min_temperature_celsius"),
        F.avg("daily_rain").alias("avg_daily_rainfall_mm"),
        F.avg("daily_max_uv").alias("avg_peak_uv_index"),
    ]


def weather_monthly_by_year(daily: DataFrame) -> DataFrame:
    """Gold fact per (city, month_year): day-weighted means and monthly extremes."""
    return daily.groupBy("city", "month_year").agg(*_fact_measures())


def weather_seasonal(daily: DataFrame) -> DataFrame:
    """Gold fact per (city, calendar month), pooling the years."""
    return daily.groupBy("city", "month").agg(*_fact_measures())


def weather_monthly_mean_extremes(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly means of daily values per city, with the city's country.

    No date filter. `dim` must already hold one row per slug (see `dim_by_slug`).
    """
    from stratus.operators.joins import enrich_with_city

    agg = daily.groupBy("city", "month_year", "month").agg(
        F.avg(F.col("daily_sunshine_seconds") / F.lit(3600.0)).alias("avg_daily_sunshine_hours"),
        F.avg("daily_avg_temperature").alias("avg_temperature"),
        F.avg("daily_max_temperature").alias("avg_max_temperature"),
        F.avg("daily_min_temperature").alias("avg_min_temperature"),
        F.avg("daily_rain").alias("avg_daily_rain"),
        F.avg("daily_max_uv").alias("avg_uv_index"),
    )
    joined = enrich_with_city(agg, dim, ["country", "country_code"])
    return joined.select(
        "city",
        "country",
        "country_code",
        "month_year",
        "month",
        "avg_daily_sunshine_hours",
        "avg_temperature",
        "avg_max_temperature",
        "avg_min_temperature",
        "avg_daily_rain",
        "avg_uv_index",
    )
