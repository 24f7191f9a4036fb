"""File sources and sinks: JSON folder scans, exact CSV round trips, idempotent landing."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from stratus.operators import weather as W
from stratus.sources.documents import  parse_weather_documents
from stratus.streaming.refresh import LANDED_FILE_SCHEMA


def weather_doc(day: str, temp: float) -> str:
    times = [f"{day}T{h:02d}:00" for h in range(24)]
    return json.dumps(
        {"hourly": {"time": times, "temperature_2m": [temp] * 24, "rain": [0.5] * 24,
                    "uv_index": [1.0] * 24, "sunshine_duration": [100.0] * 24}}
    )


CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("iso2", T.StringType()),
        T.StructField("population", T.DoubleType()),
    ]
)


def test_drop_copies_keeps_one_row_per_file(spark, scratch):
    from stratus.sources.tables import drop_copies

    ts = dt.datetime(2026, 1, 5, 6, 0)
    rows = [(f"bronze/weather/c{i % 7}/c{i % 7}_2025-12.json", i % 3, ts, f"body{i % 7}-{i % 3}") for i in range(60)]
    rows += [(f"bronze/weather/one/one_{i}.json", 1, ts, "only") for i in range(5)]
    path = f"{scratch}/landed.parquet"
    spark.createDataFrame(rows, LANDED_FILE_SCHEMA).repartition(4).write.parquet(path)
    assert sorted(map(tuple, drop_copies(spark.read.parquet(path)).collect())) == sorted(set(rows))


def made_up_payloads(spark, cities):
    return spark.range(0, cities * 5, numPartitions=2).selectExpr(
        f"format_string('bronze/weather/c%03d/c%03d_2025-%02d.json', id % {cities}, id % {cities}, id div {cities} + 1) AS file_key",
        "1L AS load_id", "TIMESTAMP_NTZ '2026-01-05 06:00:00' AS landed_at", "randstr(40000, 7) AS body",
    )


# Made-up damaged bodies: text after the object, two joined objects, cut text, no object.
NOT_ONE_OBJECT = ("{} trailing", "{}{}", "{},{}", "{", "[{}]", "1", "")
