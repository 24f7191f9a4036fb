"""Releases of several tables, facts kept current, and landed rows with odd content."""

import os
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stratus.operators import places
from stratus.plans import city_jobs, place_jobs, runs, weather_jobs
from stratus.sources import releases
from stratus.sources.documents import parse_poi_documents
from stratus.sources.tables import read_table
from stratus.streaming.refresh import LANDED_FILE_SCHEMA
from tests.compare import norm
from tests.conftest import data_dir


def table(spark, rows):
    return spark.createDataFrame(rows, "k string, v double, n int")


def changes(old, new):
    return tuple(releases.table_changes(old, new, ("k",)).first())


def test_changes_between_tables(spark):
    old = table(spark, [("a", 1.0, 1), ("b", 2.0, 1), ("b", 3.0, 2), (None, 4.0, 1), ("c", None, 1), ("d", 5.0, 1)])
    same = table(spark, [("b", 3.0 + 1e-12, 2), ("b", 2.0 - 1e-12, 1), (None, 4.0, 1), ("c", None, 1), ("a", 1.0, 1), ("d", 5.0, 1)])
    new = table(spark, [("a", 1.1, 1), ("b", 2.0, 1), (None, 4.0, 1), (None, 4.0, 1), ("c", 0.0, 1), ("e", 1.0, 1)])
    assert (changes(None, old), changes(old, same), changes(old, new)) == ((5, 0, 0), (0, 0, 0), (1, 1, 4))


def test_a_release_is_seen_whole_or_not_at_all(spark, scratch, monkeypatch):
    keys = {"x": ("k",), "y": ("k",)}
    first, second = ({name: table(spark, [(name, v, 1)]) for name in keys} for v in (1.0, 2.0))
    read = lambda release=None: {name: t.first().v for name, t in releases.read_release(spark, scratch, release).items()}
    assert read() == {}
    assert releases.publish(spark, scratch, "r1", first, keys) and not releases.publish(spark, scratch, "r1", first, keys)
    write = releases.write_snapshot

    def stop(df, path, fmt):
        if path.endswith("/y"):
            raise OSError("stopped halfway")
        return write(df, path, fmt)

    monkeypatch.setattr(releases, "write_snapshot", stop)
    with pytest.raises(OSError):
        releases.publish(spark, scratch, "r2", second, keys)
    assert read() == {"x": 1.0, "y": 1.0}
    monkeypatch.setattr(releases, "write_snapshot", write)
    releases.publish(spark, scratch, "r2", second, keys)
    assert (read(), read("r1")) == ({"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 1.0})


def test_a_replaced_table_leaves_others_as_they_are(spark, scratch):
    """Tables of one place are replaced one by one, as Parquet or CSV; nothing that lies there is removed."""
    with open(f"{scratch}/note.txt", "w") as note:
        note.write("not ours")
    odd = table(spark, [("\n, \"x\" ", 0.1, None), ("", None, 2), (None, -0.0, 3)])
    releases.replace_table(odd, scratch, "x", "csv")
    releases.replace_table(table(spark, [("a", 1.0, 1)]), scratch, "y")
    assert releases.land_reference_table(table(spark, []), scratch, "z") == 0
    releases.replace_table(table(spark, [("b", 2.0, 2)]), scratch, "y")
    now = releases.read_release(spark, scratch)
    assert {name: t.schema for name, t in now.items()} == dict.fromkeys("xyz", odd.schema)
    assert Counter(now["x"].collect()) == Counter(odd.collect())
    assert (now["y"].first().k, now["z"].count()) == ("b", 0)
    assert open(f"{scratch}/note.txt").read() == "not ours"


def test_gold_releases_report_their_differences(spark, scratch):
    root = str(data_dir() / "sf0.001")
    got = {(r.release, r.table_name): tuple(r)[2:] for r in runs.publish_gold_release(spark, root, scratch).collect()}
    first, last = date(2026, 12, 5), date(2027, 1, 5)
    assert {k[0] for k in got} == {first, last} and len(got) == 12
    for name in runs.GOLD_TABLES:
        rows, added, removed, changed = got[first, name]
        assert added <= rows and (removed, changed) == (0, 0)
    assert got[last, "dim_city"] == (50, 0, 0, 0)
    assert got[last, "fact_weather_monthly_by_year"][0] == weather_jobs.fact_weather_monthly_by_year(spark, root).count()


def test_releases_share_one_parse_of_the_weather_files(spark, scratch, monkeypatch):
    """Made-up files: the second lands between the two releases."""
    body = '{"hourly": {"time": ["2026-%s-01T00:00"], "temperature_2m": [1], "rain": [0], "uv_index": [0], "sunshine_duration": [0]}}'
    files = [(f"bronze/weather/rome/rome_2026-{m}.json", 1, datetime(2026, landed, 9), body % m) for m, landed in (("10", 11), ("11", 12))]
    tables = {
        "world_cities": spark.createDataFrame([(1, "Rome", 41.9, 12.5, "Italy", "IT", 1.0)], "city_id long, city string, lat double, lng double, country string, iso2 string, population double"),
        "weather_files": spark.createDataFrame(files, LANDED_FILE_SCHEMA),
        "poi_files": spark.createDataFrame([], LANDED_FILE_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/root/{name}.parquet")
    parsed, seen, parse = [], [], runs.parse_weather_documents
    monkeypatch.setattr(runs, "parse_weather_documents", lambda raw: parsed.append(raw) or parse(raw))
    # What a release is made of is enough here; its tables are tested above.
    monkeypatch.setattr(runs, "gold_tables", lambda cities, days, searches, as_of: seen.append(days.count()) or {})
    monkeypatch.setattr(runs, "publish", lambda *release: True)
    monkeypatch.setattr(runs, "read_release", lambda *release: dict.fromkeys(runs.GOLD_TABLES, spark.range(0)))
    monkeypatch.setattr(runs, "table_changes", lambda *versions: spark.range(1))
    runs.publish_gold_release(spark, f"{scratch}/root", f"{scratch}/dest")
    assert (len(parsed), seen) == (1, [1, 2])


def same_facts(spark, got, root, as_of):
    rows = {tuple(norm(v) for v in r) for r in got.collect()}
    monthly = weather_jobs.fact_weather_monthly_by_year(spark, root, as_of).collect()
    seasonal = weather_jobs.fact_weather_l3y_avg(spark, root, as_of).collect()
    want = {("fact_weather_monthly_by_year", *(norm(v) for v in r)) for r in monthly}
    want |= {("fact_weather_l3y_avg", r.city, f"{r.month:02}", *(norm(v) for v in tuple(r)[2:])) for r in seasonal}
    assert rows == want and rows


def test_facts_follow_landed_files(spark, scratch):
    """Files land in two runs, the latest first; later dates move the window's edge."""
    given = read_table(spark, str(data_dir() / "sf0.001"), "weather_files")
    half = F.pmod(F.xxhash64("file_key"), F.lit(2)) == 0
    root = f"{scratch}/root"
    for landed in (given.where(half), given.where(~half)):
        landed.write.mode("append").parquet(f"{root}/weather_files.parquet")
        same_facts(spark, runs.incremental_weather_facts(spark, root, f"{scratch}/state"), root, runs.RUN_DATE)
    versions = lambda: {(d, e) for d, _, files in os.walk(f"{scratch}/state/month_parts") for e in files}
    before = versions()
    for as_of in (runs.RUN_DATE, "2027-03-01", "2027-03-17"):
        same_facts(spark, runs.incremental_weather_facts(spark, root, f"{scratch}/state", as_of), root, as_of)
    assert versions() == before


def test_search_with_an_odd_feature_keeps_the_others(spark):
    feature = '{"type":"Feature","geometry":{"coordinates":[2.0,1.0]},"properties":{"xid":"%s","name":"A","rate":3}}'
    bodies = [f'{{"features":[{feature % "a"},5,{feature % "b"}]}}', '{"features":[1,"x",null]}', '{"features":7}', '{"features":null}', '{"x":1}']
    rows = [(f"bronze/activities/c{k}/c{k}_activities.json", 1, b) for k, b in enumerate(bodies)]
    docs = parse_poi_documents(spark.createDataFrame(rows, "file_key string, load_id long, body string").withColumn("landed_at", F.lit("2026-01-01").cast("timestamp_ntz")))
    assert {r.city: r.reason for r in docs.collect()} == {"c0": None, "c1": None, "c2": "no_features", "c3": "no_features", "c4": "no_features"}
    assert sorted((r.id, r.lat, r.rate) for r in places.activities_silver(docs).collect()) == [("a", 1.0, 3), ("b", 1.0, 3)]


TABLE_JOBS = [
    weather_jobs.weather_silver_daily,
    weather_jobs.weather_units,
    weather_jobs.fact_weather_monthly_by_year,
    weather_jobs.fact_weather_l3y_avg,
    city_jobs.build_dim_city,
    place_jobs.activities_silver,
    place_jobs.fact_city_attractions,
    place_jobs.fact_city_activities_by_category,
    place_jobs.fact_activity_counts,
]


@pytest.mark.parametrize("job", TABLE_JOBS, ids=lambda job: job.__name__)
def test_jobs_replace_the_table_at_their_destination(spark, scratch, job):
    root = str(data_dir() / "sf0.001")
    other = f"{scratch}/notes.txt"
    with open(other, "w") as out:
        out.write("someone else's file")
    rows = lambda df: sorted(str([norm(v) for v in r]) for r in df.collect())
    want = rows(job(spark, root))
    first = job(spark, root, dest=scratch)
    assert rows(job(spark, root, dest=scratch)) == rows(first) == want and want
    assert [rows(t) for t in releases.read_release(spark, scratch).values()] == [want]
    assert os.path.exists(other)


def test_upserts_rewrite_only_the_months_that_new_files_touch(spark, scratch):
    root, store = str(data_dir() / "sf0.001"), f"{scratch}/silver"
    rows = lambda df: sorted(str([norm(v) for v in r]) for r in df.collect())
    once = rows(weather_jobs.weather_silver_upsert(spark, root, dest=store))
    versions = {month: sorted(os.listdir(f"{store}/{month}")) for month in os.listdir(store) if month.startswith("month_key=")}
    assert ["epoch=0"] in versions.values() and any("epoch=1" in v for v in versions.values())
    assert rows(weather_jobs.weather_silver_upsert(spark, root, dest=store)) == once
