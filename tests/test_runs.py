"""The publishing run writes every table, and reports from its silver equal the raw jobs."""

import os
import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stratus.operators import analytics, weather
from stratus.plans import ingest_jobs, place_jobs, runs, weather_jobs
from stratus.sources.releases import read_release
from stratus.sources.tables import read_table
from tests.conftest import data_dir


def test_publish_then_report_from_silver(spark, scratch):
    root = str(data_dir() / "sf0.01")
    report = {r.table_name: r.rows_written for r in runs.publish_gold_tables(spark, root, dest=scratch).collect()}
    assert set(report) == set(runs.GOLD_TABLES)
    tables = read_release(spark, scratch)
    assert {name: tables[name].count() for name in report} == report
    daily = tables["weather_silver_daily"]
    assert sorted(daily.collect()) == sorted(weather_jobs.weather_silver_daily(spark, root).collect())
    got = analytics.longest_dry_spell(daily)
    assert sorted(got.collect()) == sorted(weather_jobs.longest_dry_spell(spark, root).collect())
    seasonal = weather.weather_seasonal(weather.trailing_window(daily, "2027-01-05"))
    assert seasonal.count() == report["fact_weather_l3y_avg"]
    dim = tables["dim_city"]
    top = read_table(spark, root, "world_cities").orderBy(
        F.col("population").desc_nulls_last(), "city", "country", "lat", "lng"
    ).limit(50)
    assert dim.count() == 50
    # The text 'NA' survives the CSV round trip as a country code.
    assert dim.where(F.col("country_code") == "NA").count() == top.where(F.col("iso2") == "NA").count()


@pytest.mark.parametrize("parts", [1, 5])
def test_refresh_reads_a_table_of_one_file_or_of_several(spark, scratch, parts):
    """Both refreshes equal the batch jobs however the landed tables are stored."""
    given = str(data_dir() / "sf0.001")
    for name in ("weather_files", "poi_files"):
        table = read_table(spark, given, name)
        if parts > 1:
            table.repartition(parts).write.parquet(f"{scratch}/{name}.parquet")
        else:
            os.symlink(f"{given}/{name}.parquet", f"{scratch}/{name}.parquet")
    for refresh, batch in (
        (runs.incremental_weather_refresh, weather_jobs.weather_silver_daily),
        (runs.incremental_poi_refresh, place_jobs.activities_silver),
    ):
        got, want = refresh(spark, scratch), batch(spark, scratch)
        assert got.count() > 0 and sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))


def test_refresh_without_input_raises(spark, scratch):
    with pytest.raises(AnalysisException):
        runs.incremental_weather_refresh(spark, f"{scratch}/nothing")


def test_each_request_is_fetched_once(spark, scratch):
    """Made-up service that notes each call as a file; every third city fails."""
    calls = f"{scratch}/calls"
    os.makedirs(calls)

    def fetch(request):
        open(f"{calls}/{uuid.uuid4().hex}", "w").close()
        if request["city_id"] % 3 == 0:
            raise TimeoutError("service did not answer")
        return "{}"

    requests = ingest_jobs.monthly_load_requests(read_table(spark, str(data_dir() / "sf0.001"), "world_cities"), "2027-01-05")
    responses = ingest_jobs.fetch_responses(requests, fetch, partitions=2)
    report = runs.monthly_weather_run(spark, responses, f"{scratch}/bronze", f"{scratch}/out", 1, "2027-01-05 06:00:00")
    written = {r.table_name: r.rows_written for r in report.collect()}
    assert len(os.listdir(calls)) == 50
    assert written["failed_requests"] == requests.where("city_id % 3 = 0").count()


def test_runs_replace_their_own_tables_together(spark, scratch, monkeypatch):
    """One weather run stops before its last table; another one and a run of searches complete."""
    root = str(data_dir() / "sf0.001")
    answers = lambda name, load: read_table(spark, root, name).where(F.col("load_id") == load).select("file_key", F.col("body").alias("payload"), F.lit(None).cast("string").alias("error"))
    loads = [r.load_id for r in read_table(spark, root, "weather_files").select("load_id").distinct().orderBy("load_id").limit(2).collect()]
    weather_run = lambda load: runs.monthly_weather_run(spark, answers("weather_files", load), f"{scratch}/weather", f"{scratch}/out", load, "2027-01-05 06:00:00")
    weather_run(loads[0])
    days = read_release(spark, f"{scratch}/out")["weather_silver_daily"].count()
    assert days > 0
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(runs.W, "weather_seasonal", lambda window: (_ for _ in ()).throw(OSError("stopped halfway")))
        weather_run(loads[1])
    assert read_release(spark, f"{scratch}/out")["weather_silver_daily"].count() == days
    weather_run(loads[1])
    search = read_table(spark, root, "poi_files").agg(F.min("load_id")).first()[0]
    runs.attractions_run(spark, answers("poi_files", search), f"{scratch}/searches", f"{scratch}/out", search, "2027-01-05 06:00:00")
    tables = read_release(spark, f"{scratch}/out")
    assert tables["weather_silver_daily"].count() > days and tables["fact_city_attractions"].count() > 0
    assert set(runs.GOLD_TABLES) - set(tables) == {"dim_city"}
