"""Percentiles from stored summaries against the sorted readings."""

import math

import pytest
from pyspark.sql import functions as F

from stratus.functions.columns import HOURLY_VARIABLES
from stratus.plans import weather_jobs
from stratus.streaming.percentiles import PERCENTILES, refresh_percentiles
from tests.conftest import data_dir


def check(spark, got, root):
    hourly = weather_jobs.weather_hourly_silver(spark, root)
    readings = hourly.unpivot(["city", F.month("time").alias("month")], list(HOURLY_VARIABLES), "measure", "value")
    sorted_values = F.array_sort(F.collect_list("value")).alias("values")
    want = {(r.city, r.month, r.measure): r["values"] for r in readings.where("value IS NOT NULL").groupBy("city", "month", "measure").agg(sorted_values).collect()}
    assert {(r.city, r.month, r.measure) for r in got} == set(want)
    for r in got:
        values = want[r.city, r.month, r.measure]
        assert r.readings == len(values)
        for name, p in PERCENTILES.items():
            at, off = math.ceil(p * len(values)), 0.01 * len(values)
            below, through = sum(v < r[name] for v in values), sum(v <= r[name] for v in values)
            assert below < through and below + 1 - off <= at <= through + off, (r, at)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_percentiles_are_within_one_percent(spark, scratch, folder):
    root = str(data_dir() / folder)
    got = refresh_percentiles(spark, f"{root}/weather_files.parquet", scratch).collect()
    assert len(got) > 50
    check(spark, got, root)


def test_later_files_add_only_their_summaries(spark, scratch):
    """Files land in two runs, copies of earlier ones among them; small groups are exact."""
    table = f"{scratch}/root/weather_files.parquet"
    hours = [f"2026-0{m}-{d:02}T{h:02}:00" for m in (1, 2) for d in (1, 2) for h in range(24)]

    def row(city, load, values):
        body = {"time": hours, "temperature_2m": values, "rain": [None] * 96, "uv_index": [1.0] * 96, "sunshine_duration": values[::-1]}
        text = str({"hourly": body}).replace("'", '"').replace("None", "null")
        return f"bronze/weather/{city}/{city}_2026-0{load}.json", load, text

    def land(*rows):
        landed = spark.createDataFrame(rows, "file_key string, load_id long, body string")
        landed.select("file_key", "load_id", F.lit("2026-03-01").cast("timestamp_ntz").alias("landed_at"), "body").write.mode("append").parquet(table)

    first = row("rome", 1, [float(k * 7 % 96) for k in range(96)])
    land(first, first)
    refresh_percentiles(spark, table, f"{scratch}/state")
    before = spark.read.parquet(f"{scratch}/state/summaries").count()
    land(first, row("rome", 2, [k / 2 for k in range(96)]), row("oslo", 1, [0.0] * 96), ("bronze/weather/oslo/oslo_x.txt", 1, "note"))
    got = refresh_percentiles(spark, table, f"{scratch}/state").collect()
    assert spark.read.parquet(f"{scratch}/state/summaries").count() == 3 * before
    check(spark, got, f"{scratch}/root")
    assert sorted(refresh_percentiles(spark, table, f"{scratch}/state").collect()) == sorted(got)
