"""End-to-end runs: rebuild and publish the star schema, refresh silver incrementally.

Silver is written once and read back before the gold facts are computed, so the
per-file rollups are not recomputed for each fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import city_slug
from stratus.operators import places as P
from stratus.operators import weather as W
from stratus.operators.cities import project_dim_city, top_cities
from stratus.sources.documents import hourly_units, parse_poi_documents, parse_weather_documents, quarantined
from stratus.sources.files import land_raw_payloads
from stratus.sources.releases import Release, publish, read_release, table_changes
from stratus.sources.tables import read_table, scratch_dir, stored, table_path
from stratus.streaming.facts import refresh_facts
from stratus.streaming.percentiles import refresh_percentiles
from stratus.streaming.refresh import refresh_pois, refresh_weather

RUN_DATE = "2027-01-05"
GOLD_TABLES = (
    "dim_city",
    "fact_weather_monthly_by_year",
    "fact_weather_l3y_avg",
    "fact_city_attractions",
    "fact_city_activities_by_category",
    "fact_activity_counts",
)


def _report(spark: SparkSession, written: dict[str, int]) -> DataFrame:
    rows = [(name, int(n)) for name, n in written.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def rebuild_cities(release: Release, cities: DataFrame, n: int = 50, fmt: str = "csv") -> None:
    """Write the bronze cities copy, the silver top-n cities (all source columns) and dim_city."""
    release.write("bronze_cities", cities, "csv")
    top = release.write("cities_top", top_cities(cities, n))
    release.write("dim_city", project_dim_city(top), fmt)


def rebuild_weather(release: Release, landed: DataFrame, as_of: str = RUN_DATE, fmt: str = "csv") -> None:
    """Write the hourly units, silver daily weather with its quarantine, and both weather facts from landed rows."""
    release.write("weather_units", hourly_units(landed), fmt)
    # Parsed once for both sinks.
    days = stored(W.file_days(parse_weather_documents(landed)), "file-days")
    release.write("weather_quarantine", quarantined(days), fmt)
    daily = release.write("weather_silver_daily", W.silver_from_days(days.where("date IS NOT NULL")))
    window = W.trailing_window(daily, as_of)
    release.write("fact_weather_monthly_by_year", W.weather_monthly_by_year(window), fmt)
    release.write("fact_weather_l3y_avg", W.weather_seasonal(window), fmt)


def rebuild_attractions(release: Release, landed: DataFrame, fmt: str = "csv") -> None:
    """Write silver activities with their quarantine, and the three POI facts from landed searches."""
    docs = parse_poi_documents(landed).persist(StorageLevel.MEMORY_AND_DISK)
    release.write("poi_quarantine", quarantined(docs, ("file_key", "load_id", "city", "reason")), fmt)
    silver = release.write("activities_silver", P.activities_silver(docs))
    docs.unpersist()
    places = stored(P.attractions(silver), "attractions")
    facts = {
        "fact_city_attractions": places,
        "fact_city_activities_by_category": P.activities_by_category(places),
        "fact_activity_counts": P.activity_counts(places),
    }
    for name, fact in facts.items():
        release.write(name, P.sort_for_export(fact, name), fmt)


def publish_gold_tables(spark: SparkSession, root: str, dest: str | None = None, as_of: str = RUN_DATE) -> DataFrame:
    """Write dim_city and the five gold facts (CSV with header) with the tables they come from.

    All become current at once, in place of earlier versions; `read_release(spark, dest)` reads
    them. Returns the rows written to each gold table.
    """
    release = Release(spark, dest or scratch_dir(spark, "gold"), as_of)
    rebuild_cities(release, read_table(spark, root, "world_cities"))
    rebuild_weather(release, read_table(spark, root, "weather_files"), as_of)
    rebuild_attractions(release, read_table(spark, root, "poi_files"))
    written = release.commit()
    return _report(spark, {name: written[name] for name in GOLD_TABLES})


GOLD_KEYS = {
    "dim_city": ("slug",),
    "fact_weather_monthly_by_year": ("city", "month_year"),
    "fact_weather_l3y_avg": ("city", "month"),
    "fact_city_attractions": ("city", "name"),
    "fact_city_activities_by_category": ("city", "name", "kind"),
    "fact_activity_counts": ("city", "kind"),
}


def gold_star_schema_check(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Per gold table: rows, rows that repeat a key, rows of unknown cities, cities without rows."""
    dim = project_dim_city(top_cities(read_table(spark, root, "world_cities"), 50)).withColumn("slug", city_slug("city"))
    slugs = stored(dim.select("slug"), "slugs")
    window = stored(W.trailing_window(W.silver_daily(parse_weather_documents(read_table(spark, root, "weather_files"))), as_of), "silver")
    places = stored(P.attractions(P.activities_silver(parse_poi_documents(read_table(spark, root, "poi_files")))), "attractions")
    tables = {
        "dim_city": slugs.withColumn("city", F.col("slug")),
        "fact_weather_monthly_by_year": W.weather_monthly_by_year(window),
        "fact_weather_l3y_avg": W.weather_seasonal(window),
        "fact_city_attractions": places,
        "fact_city_activities_by_category": P.activities_by_category(places),
        "fact_activity_counts": P.activity_counts(places),
    }
    cities = slugs.distinct().select(F.col("slug").alias("known"))
    n_cities = cities.count()

    def check(name: str) -> DataFrame:
        keys = tables[name].groupBy(*sorted({"city", *GOLD_KEYS[name]})).agg(F.count(F.lit(1)).alias("rows"))
        # The dimension holds 50 cities at most.
        known = keys.join(F.broadcast(cities), F.col("city") == F.col("known"), "left")
        rows = F.coalesce(F.sum("rows"), F.lit(0))
        return known.agg(
            rows.alias("row_count"),
            (rows - F.count(F.lit(1))).alias("duplicate_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            (F.lit(n_cities) - F.count_distinct("known")).cast("bigint").alias("missing_cities"),
        ).select(F.lit(name).alias("table_name"), "*")

    return reduce(lambda a, b: a.unionByName(b), map(check, GOLD_KEYS))


def incremental_weather_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Silver daily weather kept current by streaming the landed weather rows."""
    state = state_dir or scratch_dir(spark, "weather-refresh")
    return refresh_weather(spark, table_path(root, "weather_files"), state)


def gold_tables(cities: DataFrame, days: DataFrame, searches: DataFrame, as_of: str = RUN_DATE) -> dict[str, DataFrame]:
    """The city dimension and the five facts from the cities table, the days of each weather file and landed searches."""
    window = stored(W.trailing_window(W.silver_from_days(days), as_of), "silver")
    places = stored(P.attractions(P.activities_silver(parse_poi_documents(searches))), "attractions")
    return {
        "dim_city": project_dim_city(top_cities(cities, 50)).withColumn("slug", city_slug("city")),
        "fact_weather_monthly_by_year": W.weather_monthly_by_year(window),
        "fact_weather_l3y_avg": W.weather_seasonal(window),
        "fact_city_attractions": places,
        "fact_city_activities_by_category": P.activities_by_category(places),
        "fact_activity_counts": P.activity_counts(places),
    }


def publish_gold_release(spark: SparkSession, root: str, dest: str | None = None, dates: tuple[str, ...] = ("2026-12-05", RUN_DATE)) -> DataFrame:
    """Publish all gold tables as of each date and report what changed from one release to the next.

    A release sees the files that landed up to the end of its date. Readers find its tables
    with `stratus.sources.releases.read_release`.
    """
    target = dest or scratch_dir(spark, "releases")
    # Each file is parsed once for all releases.
    days = stored(W.file_days(parse_weather_documents(read_table(spark, root, "weather_files")), "landed_at"), "file-days").where("date IS NOT NULL")
    report, before = [], {}
    for date in dates:
        landed = lambda rows: rows.where(F.col("landed_at") < F.date_add(F.lit(date).cast("date"), 1).cast("timestamp_ntz"))
        tables = gold_tables(read_table(spark, root, "world_cities"), landed(days), landed(read_table(spark, root, "poi_files")), date)
        publish(spark, target, date, tables, GOLD_KEYS)
        now = read_release(spark, target, date)
        for name in GOLD_TABLES:
            changes = table_changes(before.get(name), now[name], GOLD_KEYS[name])
            head = [F.lit(date).cast("date").alias("release"), F.lit(name).alias("table_name"), F.lit(now[name].count()).cast("bigint").alias("row_count")]
            report.append(changes.select(*head, "*"))
        before = now
    return reduce(lambda a, b: a.unionByName(b), report)


def incremental_weather_facts(spark: SparkSession, root: str, state_dir: str | None = None, as_of: str = RUN_DATE) -> DataFrame:
    """Both gold weather facts, kept current by streaming the landed weather rows, as one table."""
    facts = refresh_facts(spark, table_path(root, "weather_files"), state_dir or scratch_dir(spark, "weather-facts"), as_of)
    periods = {"fact_weather_monthly_by_year": F.col("month_year"), "fact_weather_l3y_avg": F.lpad(F.col("month").cast("string"), 2, "0")}
    rows = [fact.select(F.lit(name).alias("table_name"), "city", periods[name].alias("period"), *W.FACT_MEASURES) for name, fact in facts.items()]
    if not rows:
        return spark.createDataFrame([], "table_name string, city string, period string, " + ", ".join(f"{m} double" for m in W.FACT_MEASURES))
    return reduce(lambda a, b: a.unionByName(b), rows)


def weather_percentile_store(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Typical ranges per city, month and measure, from summaries kept of every landed file."""
    state = state_dir or scratch_dir(spark, "percentiles")
    return refresh_percentiles(spark, table_path(root, "weather_files"), state)


def incremental_poi_refresh(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Silver activities kept current by streaming the landed POI searches."""
    state = state_dir or scratch_dir(spark, "poi-refresh")
    return refresh_pois(spark, table_path(root, "poi_files"), state)


def _new_landings(responses: DataFrame, load_id: int, landed_at: str) -> DataFrame:
    """Successful responses as landed rows of one new load run."""
    return responses.where(F.col("payload").isNotNull()).select(
        "file_key",
        F.lit(load_id).cast("bigint").alias("load_id"),
        F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"),
        F.col("payload").alias("body"),
    )


def _with_failures(spark: SparkSession, written: dict[str, int], responses: DataFrame) -> DataFrame:
    failed = responses.where(F.col("error").isNotNull()).count()
    return _report(spark, {**written, "failed_requests": failed})


def monthly_weather_run(
    spark: SparkSession,
    responses: DataFrame,
    bronze_root: str,
    dest: str,
    load_id: int,
    landed_at: str,
    as_of: str = RUN_DATE,
) -> DataFrame:
    """The scheduled monthly run after the fetch: land last month's payloads under a new
    load run, then rebuild silver weather and both weather facts from all of bronze.

    `responses` holds (file_key, payload, error) from `ingest_jobs.fetch_responses`
    over `ingest_jobs.monthly_load_requests`. Failed requests are counted, not raised,
    so one failing city never stops the others. The tables become current together under
    `dest`, where those of other runs stay as they are. Returns rows written per table.
    """
    # Written once: landing the payloads and counting the errors must not fetch again.
    responses = stored(responses, "responses")
    landed = land_raw_payloads(_new_landings(responses, load_id, landed_at), bronze_root)
    release = Release(spark, dest, as_of)
    rebuild_weather(release, landed.select("file_key", "load_id", "landed_at", "body"), as_of)
    return _with_failures(spark, release.commit(), responses)


def attractions_run(
    spark: SparkSession, responses: DataFrame, bronze_root: str, dest: str, load_id: int, landed_at: str
) -> DataFrame:
    """The hand-run POI refresh after the fetch: land the searches under a new load run,
    then rebuild silver activities and the three POI facts. They become current together under
    `dest`, beside the tables of other runs. Returns rows written per table."""
    # Written once: landing the payloads and counting the errors must not fetch again.
    responses = stored(responses, "responses")
    landed = land_raw_payloads(_new_landings(responses, load_id, landed_at), bronze_root)
    release = Release(spark, dest, f"attractions-{load_id}")
    rebuild_attractions(release, landed.select("file_key", "load_id", "landed_at", "body"))
    return _with_failures(spark, release.commit(), responses)
