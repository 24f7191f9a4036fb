"""Small hand-computed cases for the POI operators and the city helpers."""

import json

from pyspark.sql import functions as F

from stratus.functions.columns import geo_cell
from stratus.operators import places as P

ROWS = [
    ("A", "tokyo", "Castle", 7, 100.0, 35.6881, 139.7541, "historic,architecture,castles"),
    ("B", "tokyo", "Castle Keep", 3, 110.0, 35.6883, 139.7543, "historic"),
    ("C", "tokyo", "Castle", 6, 900.0, 35.7000, 139.7600, "cultural"),
    ("D", "tokyo", "Castle Keep", 2, 950.0, 35.7100, 139.7700, "historic, cultural,historic"),
    ("E", "tokyo", "Gate", 3, 500.0, 35.6904, 139.7500, "religion"),
    ("F", "tokyo", "Gate East", 3, 510.0, 35.6906, 139.7500, "accomodations"),
    ("G", "tokyo", "Pond", 2, 700.0, 35.7201, 139.7801, "interesting_places"),
    ("H", "tokyo", "Pond Bridge", 2, 710.0, 35.7202, 139.7802, "architecture"),
    ("I", "lima", "Castle", 2, 50.0, -12.0601, -77.0371, "historic"),
]
SCHEMA = "id string, city string, name string, rate int, dist double, lat double, lon double, kinds string"


def silver(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.select("id", "city", "name", F.lit("Feature").alias("feature"), "dist", "rate", "kinds", "lat", "lon")


def test_two_pass_dedup(spark):
    kept = {r.id for r in P.attractions(silver(spark)).collect()}
    assert kept == {"A", "D", "E", "F", "G", "I"}


def test_categories_and_counts(spark):
    attr = P.attractions(silver(spark))
    assert P.activities_by_category(attr).count() == 8
    counts = {(r.city, r.kind): r.attraction_count for r in P.activity_counts(attr).collect()}
    assert counts == {
        ("tokyo", "historic"): 2,
        ("tokyo", "architecture"): 1,
        ("tokyo", "cultural"): 1,
        ("tokyo", "religion"): 1,
        ("tokyo", "accomodations"): 1,
        ("lima", "historic"): 1,
    }
    assert {r.id for r in P.without_category(attr).collect()} == {"G"}


def test_removed_audit_names_pass_and_winner(spark):
    removed = {r.id: (r["pass"], r.kept_id) for r in P.dedup_removed(silver(spark)).collect()}
    assert removed == {"B": ("cell", "A"), "H": ("cell", "G"), "C": ("name", "A")}


def test_latest_valid_search_and_empty_names(spark):
    from stratus.sources.documents import parse_poi_documents
    from stratus.streaming.refresh import LANDED_FILE_SCHEMA
    import datetime as dt

    def body(features):
        return json.dumps({"type": "FeatureCollection", "features": features})

    feat = {"type": "Feature", "geometry": {"coordinates": [139.7, 35.6]},
            "properties": {"xid": "N1", "name": "", "dist": 5.0, "rate": 3, "kinds": "sport"}}
    key = "bronze/activities/tokyo/tokyo_activities.json"
    rows = [
        (key, 1, dt.datetime(2026, 1, 1), body([feat])),
        (key, 2, dt.datetime(2026, 2, 1), body([])),
        # Made-up failed search: an error object landed later than the others.
        (key, 3, dt.datetime(2026, 3, 1), '{"error": "quota"}'),
    ]
    docs = parse_poi_documents(spark.createDataFrame(rows, LANDED_FILE_SCHEMA))
    assert P.activities_silver(docs).count() == 0
    older = parse_poi_documents(spark.createDataFrame(rows[:1], LANDED_FILE_SCHEMA))
    (row,) = P.activities_silver(older).collect()
    assert row.name is None and (row.lat, row.lon, row.rate) == (35.6, 139.7, 3)


def test_slugs(spark):
    from stratus.functions.columns import city_slug

    names = ["São Paulo", "Xi’an", "New York", " Trailing "]
    got = [r.s for r in spark.createDataFrame([(n,) for n in names], "c string").select(city_slug("c").alias("s")).collect()]
    assert got == ["são_paulo", "xi’an", "new_york", "_trailing_"]


def test_incremental_poi_refresh_keeps_latest_load_across_restarts(spark, scratch):
    import datetime as dt

    from stratus.sources.documents import parse_poi_documents
    from stratus.streaming.refresh import LANDED_FILE_SCHEMA, refresh_pois

    def search(xid, name):
        feat = {"type": "Feature", "geometry": {"coordinates": [139.7, 35.6]},
                "properties": {"xid": xid, "name": name, "dist": 5.0, "rate": 3, "kinds": "sport"}}
        return json.dumps({"type": "FeatureCollection", "features": [feat]})

    key = "bronze/activities/tokyo/tokyo_activities.json"
    newer = (key, 7, dt.datetime(2026, 5, 1), search("N2", "New Hall"))
    older = (key, 9, dt.datetime(2026, 1, 1), search("N1", "Old Hall"))
    broken = ("bronze/activities/lima/lima_activities.json", 8, dt.datetime(2026, 6, 1), '{"type":"Feat')
    source, state = f"{scratch}/landing", f"{scratch}/state"
    spark.createDataFrame([newer, broken], LANDED_FILE_SCHEMA).write.mode("append").parquet(source)
    first = refresh_pois(spark, source, state)
    assert [r.id for r in first.collect()] == ["N2"]
    # The older load lands last, after a restart; it must not replace the newer one.
    spark.createDataFrame([older], LANDED_FILE_SCHEMA).write.mode("append").parquet(source)
    second = refresh_pois(spark, source, state)
    full = P.activities_silver(parse_poi_documents(spark.createDataFrame([newer, broken, older], LANDED_FILE_SCHEMA)))
    assert sorted(second.collect()) == sorted(full.collect())
    assert sorted(refresh_pois(spark, source, state).collect()) == sorted(full.collect())


def test_numbers_written_as_text_still_parse(spark):
    import datetime as dt

    from stratus.sources.documents import parse_poi_documents
    from stratus.streaming.refresh import LANDED_FILE_SCHEMA

    feat = {"type": "Feature", "geometry": {"coordinates": [1.0, 2.0]},
            "properties": {"xid": "W9", "name": "Quay", "dist": "12.5", "rate": "4", "kinds": "other"}}
    body = json.dumps({"type": "FeatureCollection", "features": [feat]})
    rows = [("bronze/activities/oslo/oslo_activities.json", 1, dt.datetime(2026, 1, 1), body)]
    (row,) = P.activities_silver(parse_poi_documents(spark.createDataFrame(rows, LANDED_FILE_SCHEMA))).collect()
    assert (row.dist, row.rate, row.lat, row.lon) == (12.5, 4, 2.0, 1.0)


def test_attraction_without_tags_has_no_category(spark):
    rows = [("a", "rome", "A", None), ("b", "rome", "B", ""), ("c", "rome", "C", "sport"), ("d", "rome", "D", "parks")]
    got = P.without_category(spark.createDataFrame(rows, "id string, city string, name string, kinds string"))
    assert sorted(r.id for r in got.collect()) == ["a", "b", "d"]


def test_map_cell_is_rounded_once(spark):
    """2.00349999999 would round up if it were first rounded to fewer digits."""
    values = [2.00349999999, 2.0035, -2.0035, 179.9995, 1e-20]
    cell = geo_cell("x", "x")[0].cast("double")
    got = spark.createDataFrame([(v,) for v in values], "x double").select(cell.alias("c")).collect()
    assert [r.c for r in got] == [2.003, 2.004, -2.004, 180.0, 0.0]
