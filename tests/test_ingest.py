"""Load plans and the task-side fetch: one failing request never stops the others."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.columns import json_payload, to_payload
from stratus.plans import ingest_jobs
from tests.conftest import data_dir


def make_fetcher():
    # Made-up remote service: answers with a tiny document, fails every third city.
    def fetch(request):
        if request["city_id"] % 3 == 0:
            raise TimeoutError("service did not answer")
        return '{"request": "%s"}' % request["file_key"]

    return fetch


def test_fetch_records_each_payload_or_error(spark):
    cities = spark.read.parquet(str(data_dir() / "sf0.01" / "world_cities.parquet"))
    requests = ingest_jobs.monthly_load_requests(cities, "2027-01-05")
    got = ingest_jobs.fetch_responses(requests, make_fetcher(), partitions=4).collect()
    by_key = {}
    for r in requests.select("city_id", "file_key").collect():
        by_key.setdefault(r.file_key, []).append(r.city_id)
    assert len(got) == 50
    for r in got:
        failing = any(cid % 3 == 0 for cid in by_key[r.file_key])
        if r.error is not None:
            assert failing and r.payload is None and r.error.startswith("TimeoutError")
        else:
            assert r.payload == '{"request": "%s"}' % r.file_key
    assert any(r.error for r in got) and any(r.payload for r in got)


def test_month_before_the_run_date(spark):
    cities = spark.read.parquet(str(data_dir() / "sf0.01" / "world_cities.parquet"))
    row = ingest_jobs.monthly_load_requests(cities, "2024-03-31").first()
    assert (str(row.start_date), str(row.end_date), row.batch) == ("2024-02-01", "2024-02-29", "2024-02")
    assert row.file_key == f"bronze/weather/{row.slug}/{row.slug}_2024-02.json"


def test_json_payload_round_trip(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.ArrayType(T.DoubleType()))])
    df = spark.createDataFrame([('{"a":1,"b":[1.5,null]}',), ("{broken",)], "p string")
    rows = df.select(json_payload("p", schema).alias("s")).select(to_payload("s").alias("t"), F.col("s.a")).collect()
    assert rows[0].t == '{"a":1,"b":[1.5,null]}' and rows[0].a == 1
    assert rows[1].a is None
