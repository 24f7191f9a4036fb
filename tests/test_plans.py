"""Physical plan checks: no Python evaluation, no cartesian or nested-loop joins, pruned scans."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from stratus.plans import city_jobs, ingest_jobs, place_jobs, weather_jobs
from tests.conftest import data_dir

# Jobs that only read; the writing runs and streams are checked by their own tests.
PURE = [
    (m, n)
    for m in (weather_jobs, place_jobs, city_jobs, ingest_jobs)
    for n in dir(m)
    if not n.startswith("_")
    and callable(getattr(m, n))
    and getattr(getattr(m, n), "__module__", "") == m.__name__
    and n not in {"land_cities_bronze", "land_weather_payloads", "nearest_top_city", "poi_proximity_clusters",
                  "weather_silver_upsert", "monthly_load_requests", "backfill_requests", "poi_requests",
                  "fetch_responses", "world_cities", "weather_documents", "unique_weather_documents",
                  "poi_documents", "silver", "windowed_silver"}
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("module,name", PURE, ids=[n for _, n in PURE])
def test_plan_stays_in_the_jvm_without_pair_joins(spark, module, name):
    plan = plan_text(getattr(module, name)(spark, str(data_dir() / "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_weather_scan_reads_only_needed_columns(spark):
    plan = plan_text(weather_jobs.weather_silver_daily(spark, str(data_dir() / "sf0.01")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("landed_at" not in s for s in schemas)


def test_catalogue_rate_filter_reaches_the_scan(spark):
    plan = plan_text(place_jobs.pois_within_radius(spark, str(data_dir() / "sf0.01")))
    assert "PushedFilters: [IsNotNull(rate), GreaterThanOrEqual(rate,2)]" in plan


def test_spread_rows_only_widens_narrow_scans(spark):
    from stratus.sources.tables import spread_rows

    wide = spark.range(0, 1000, numPartitions=16)
    assert "RoundRobinPartitioning" not in plan_text(spread_rows(wide, parallelism=8))
    narrow = spark.range(0, 1000, numPartitions=1)
    spread = spread_rows(narrow, parallelism=8)
    assert "RoundRobinPartitioning(8)" in plan_text(spread) and spread.count() == 1000


def test_spread_rows_bounds_what_a_task_reads(spark):
    from stratus.sources.tables import spread_rows

    advisory = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    # 16 MB of random text, which shuffles do not compress, from 4 partitions.
    rows = spark.range(0, 16_000, numPartitions=4).select(F.randstr(F.lit(1000), F.lit(7)).alias("body"))
    before = spark.conf.get(advisory)
    spark.conf.set(advisory, "1m")
    try:
        read = spread_rows(rows, parallelism=5).select(F.spark_partition_id().alias("task"), F.length("body").alias("n"))
        sizes = [r.n for r in read.groupBy("task").agg(F.sum("n").alias("n")).collect()]
    finally:
        spark.conf.set(advisory, before)
    assert sum(sizes) == 16_000_000 and max(sizes) < 2_000_000
