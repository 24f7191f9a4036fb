"""Weather jobs: each reads the landed tables under `root` and returns a DataFrame.

`root` is the warehouse folder holding `<table>.parquet` datasets. `as_of` is the run
date of the trailing three-year window; the window has no upper bound. Jobs with a `dest`
replace the table kept there (see `stratus.sources.releases.replace_table`); without it they write none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import HOURLY_VARIABLES, seconds_to_hours
from stratus.operators import analytics as A
from stratus.operators import audit
from stratus.operators import weather as W
from stratus.operators.cities import dim_by_slug
from stratus.operators.climate import similar_cities
from stratus.operators.locations import check_locations, location_history
from stratus.operators.profile import profile_describe
from stratus.sources.documents import parse_weather_documents
from stratus.sources.documents import weather_quarantine as quarantine_of
from stratus.sources.files import scan_json_documents
from stratus.sources.releases import replace_table
from stratus.sources.tables import drop_copies, path_exists, read_table, scratch_dir, stored
from stratus.streaming.refresh import upsert_weather

RUN_DATE = "2027-01-05"


def weather_documents(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and validated weather documents of the `weather_files` table."""
    return parse_weather_documents(read_table(spark, root, "weather_files"))


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver daily weather computed from the landed weather files."""
    return W.silver_daily(weather_documents(spark, root))


def windowed_silver(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Silver daily rows of the trailing three years before `as_of`."""
    return W.trailing_window(silver(spark, root), as_of)


def weather_silver_daily(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Silver daily weather: one row per city and date."""
    return replace_table(silver(spark, root), dest, "weather_silver_daily")


def unique_weather_documents(spark: SparkSession, root: str) -> DataFrame:
    """Parsed weather documents with copies of a landed file removed before parsing."""
    return parse_weather_documents(drop_copies(read_table(spark, root, "weather_files")))


def weather_hourly_silver(spark: SparkSession, root: str) -> DataFrame:
    """Every valid document unnested to one row per array position, copies once."""
    hourly = W.unnest_hourly(unique_weather_documents(spark, root))
    return hourly.select("file_key", "load_id", "position", "city", "batch", "time", *HOURLY_VARIABLES)


def weather_daily_all_loads(spark: SparkSession, root: str) -> DataFrame:
    """Every valid file's own daily weather: a history that keeps all versions of a day.

    Keeping the row of the greatest (batch, load_id) per city and date gives silver.
    """
    daily = W.daily_per_file(W.unnest_hourly(unique_weather_documents(spark, root)))
    hours = seconds_to_hours("daily_sunshine_seconds").alias("daily_sunshine_hours")
    return daily.select("file_key", "load_id", "batch", *W.SILVER_DAILY_COLUMNS[:-1], hours)


def silver_from_objects(spark: SparkSession, objects_root: str, dest: str | None = None) -> DataFrame:
    """Silver daily weather from raw JSON objects, whose city and batch are in their paths.

    Objects that cannot be used are skipped whole. Of several objects with the same day, the
    greatest batch counts, then the greatest path. `weather_quarantine` of
    `scan_json_documents` names the skipped ones and why.
    """
    docs = parse_weather_documents(scan_json_documents(spark, objects_root))
    days = W.keep_last_per_day(W.daily_per_file(W.unnest_hourly(docs)), order=("batch", "file_key"))
    silver = days.select(*W.SILVER_DAILY_COLUMNS[:-1], seconds_to_hours("daily_sunshine_seconds").alias("daily_sunshine_hours"))
    return replace_table(silver, dest, "weather_silver_daily")


def weather_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather files the silver build skips, with the reason."""
    return quarantine_of(read_table(spark, root, "weather_files"))


def fact_weather_monthly_by_year(spark: SparkSession, root: str, as_of: str = RUN_DATE, dest: str | None = None) -> DataFrame:
    """Gold: weather per city and month of each year over the trailing three years."""
    return replace_table(W.weather_monthly_by_year(windowed_silver(spark, root, as_of)), dest, "fact_weather_monthly_by_year")


def fact_weather_l3y_avg(spark: SparkSession, root: str, as_of: str = RUN_DATE, dest: str | None = None) -> DataFrame:
    """Gold: typical weather per city and calendar month over the trailing three years."""
    return replace_table(W.weather_seasonal(windowed_silver(spark, root, as_of)), dest, "fact_weather_l3y_avg")


def weather_silver_upsert(spark: SparkSession, root: str, split_at: str = "2026-10-01 00:00:00", dest: str | None = None) -> DataFrame:
    """Merge the files landed from `split_at` on into the silver table at `dest`, month by month.

    Where there is none yet, it is first built from the files that landed before.
    """
    store = dest or scratch_dir(spark, "silver-upsert")
    raw = read_table(spark, root, "weather_files")
    cut = F.lit(split_at).cast("timestamp_ntz")
    if not path_exists(spark, store):
        upsert_weather(spark, raw.where(F.col("landed_at") < cut), store)
    return upsert_weather(spark, raw.where(F.col("landed_at") >= cut), store)


def weather_units(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Distinct (field, unit) pairs of the landed documents' hourly units."""
    from stratus.sources.documents import hourly_units

    return replace_table(hourly_units(read_table(spark, root, "weather_files")), dest, "weather_units")


def weather_monthly_mean_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of daily values per city with its country, over all history."""
    dim = dim_by_slug(read_table(spark, root, "world_cities"))
    return W.weather_monthly_mean_extremes(silver(spark, root), dim)


def weather_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """First and last hour, readings and files per city over all valid files."""
    return audit.time_coverage(weather_documents(spark, root))


def weather_location_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed weather files against their city's location at that time, to find those of another place."""
    history = location_history(read_table(spark, root, "geocode_responses"))
    return check_locations(weather_documents(spark, root), history)


def hourly_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Hourly readings and NULL readings per measure, per city."""
    return audit.hourly_missing_values(weather_documents(spark, root))


def repeated_hours_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Valid files that list some hour more than once, with the extra entries."""
    return audit.repeated_hours_per_file(weather_documents(spark, root))


def weather_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per load run: files, valid and quarantined files, cities, first and last landing."""
    return audit.weather_load_audit(weather_documents(spark, root))


def weather_batch_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Landed '.json' files with city, batch kind and the date range the label claims."""
    return audit.weather_batch_catalog(read_table(spark, root, "weather_files"))


def weather_document_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed weather object: sorted top-level keys, coordinates and hours."""
    from stratus.operators.profile import weather_document_summary as summary

    return summary(read_table(spark, root, "weather_files"))


def overlapping_day_audit(spark: SparkSession, root: str) -> DataFrame:
    """Days covered by several files, with the winning file and the temperature spread."""
    per_file = W.daily_per_file(W.unnest_hourly(weather_documents(spark, root)))
    return audit.overlapping_days(per_file)


def weather_data_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Days present, days in the month and missing days per city and month."""
    return A.completeness(silver(spark, root))


def silver_weather_describe(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of month and the seven daily measures of silver weather."""
    cols = ["month", "daily_sunshine_seconds", "daily_avg_temperature", "daily_max_temperature",
            "daily_min_temperature", "daily_rain", "daily_max_uv", "daily_sunshine_hours"]
    return profile_describe(silver(spark, root), cols)


def gold_weather_describe(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Summary statistics of the six measures of the monthly weather fact."""
    return profile_describe(fact_weather_monthly_by_year(spark, root, as_of), list(W.FACT_MEASURES))


def city_month_temperature_anomaly(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Each city-month's mean temperature against its pooled calendar-month normal."""
    # Both sides of the comparison read the stored days; documents are parsed once.
    daily = stored(windowed_silver(spark, root, as_of), "silver")
    return A.temperature_anomaly(W.weather_monthly_by_year(daily), W.weather_seasonal(daily))


def wettest_months_top3(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Each city's three rainiest months of the trailing three years."""
    return A.wettest_months(fact_weather_monthly_by_year(spark, root, as_of), 3)


def sunniest_cities_by_month(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Per calendar month, the ten sunniest cities of the trailing three years."""
    return A.sunniest_cities(fact_weather_l3y_avg(spark, root, as_of), 10)


def similar_climate_cities(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """For each city, the five others whose typical weather over the year is most like it."""
    return similar_cities(fact_weather_l3y_avg(spark, root, as_of), 5)


def year_over_year_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per city, year and month against the same month a year earlier."""
    return A.year_over_year(stored(silver(spark, root), "silver"))


def heat_days_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Days and hot days (daily max >= 30 °C) per city and month."""
    return A.heat_days(silver(spark, root), 30.0)


def longest_dry_spell(spark: SparkSession, root: str) -> DataFrame:
    """Each city's longest run of consecutive dry days."""
    return A.longest_dry_spell(silver(spark, root))


def rolling_7day_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing mean temperature for every city and day."""
    return A.rolling_mean_temperature(silver(spark, root), 7)


def uv_risk_days_monthly(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Days with a UV peak of 8 or more per city and month, trailing three years."""
    return A.uv_risk_days(windowed_silver(spark, root, as_of), 8.0)


def diurnal_range_monthly(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Mean gap between daily highs and lows per city and month, trailing three years."""
    return A.diurnal_range(windowed_silver(spark, root, as_of))


def monthly_temperature_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per city and year with the twelve monthly mean temperatures."""
    return A.temperature_pivot(silver(spark, root))


def sunshine_rain_correlation(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Per city, the correlation of daily sunshine and daily rain, trailing three years."""
    return A.sunshine_rain_correlation(windowed_silver(spark, root, as_of))


def hottest_day_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Each city's hottest recorded day."""
    return A.hottest_day(silver(spark, root))


def weather_facts_with_city(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """The monthly weather fact with the matching city dimension attributes."""
    dim = dim_by_slug(read_table(spark, root, "world_cities"))
    return A.facts_with_city(fact_weather_monthly_by_year(spark, root, as_of), dim)


def country_weather_monthly(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Country-level monthly weather from the facts that match the city dimension."""
    dim = dim_by_slug(read_table(spark, root, "world_cities"))
    return A.country_weather(fact_weather_monthly_by_year(spark, root, as_of), dim)


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hourly temperature per city.

    `percentile_approx` merges fixed-size sketches on the map side, so a city holding
    a large share of the readings never gathers them in one task; with accuracy
    10,000 the rank error is at most 0.01% of the readings.
    """
    hourly = W.unnest_hourly(unique_weather_documents(spark, root)).select("city", "temperature_2m")
    t = hourly.where(F.col("temperature_2m").isNotNull())
    q = F.percentile_approx("temperature_2m", [0.5, 0.9], accuracy)
    return t.groupBy("city").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q")).select(
        "city", "readings", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90")
    )
