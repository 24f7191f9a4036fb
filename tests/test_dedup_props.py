"""Dedup and keep-last results do not depend on partitioning, and dedup is idempotent."""

from pyspark.sql import functions as F

from stratus.operators import places as P
from stratus.operators import weather as W
from stratus.plans import place_jobs, weather_jobs
from tests.conftest import data_dir


def rows(df):
    return sorted(df.collect())


def test_attraction_dedup_is_idempotent_and_partition_free(spark):
    root = str(data_dir() / "odd")
    silver = place_jobs.activities_silver(spark, root).cache()
    once = P.attractions(silver)
    assert rows(P.attractions(once)) == rows(once)
    for parts in (1, 3, 17):
        shuffled = silver.repartition(parts).orderBy(F.rand(parts))
        assert rows(P.attractions(shuffled)) == rows(once)
    silver.unpersist()


def test_keep_last_is_partition_free(spark):
    root = str(data_dir() / "odd")
    per_file = W.daily_per_file(W.unnest_hourly(weather_jobs.weather_documents(spark, root))).cache()
    base = rows(W.keep_last_per_day(per_file).drop("doc_id"))
    for parts in (1, 5):
        got = rows(W.keep_last_per_day(per_file.repartition(parts).orderBy(F.rand(parts))).drop("doc_id"))
        assert got == base
    per_file.unpersist()


def test_grains_are_unique(spark):
    root = str(data_dir() / "odd")
    silver = weather_jobs.weather_silver_daily(spark, root)
    assert silver.count() == silver.select("city", "date").distinct().count()
    attr = place_jobs.fact_city_attractions(spark, root)
    # groupBy keeps a city's NULL names together as one key, as the dedup does.
    assert attr.count() == attr.groupBy("city", "name").count().count()
    monthly = weather_jobs.fact_weather_monthly_by_year(spark, root)
    bad = monthly.where(
        (F.col("min_temperature_celsius") > F.col("avg_temperature_celsius"))
        | (F.col("avg_temperature_celsius") > F.col("max_temperature_celsius"))
    )
    assert bad.count() == 0
