"""Approximate reports against exact answers, and clusters against a union-find."""

import math
import random

import pytest
from pyspark.sql import functions as F

from stratus.functions.columns import TOP_LEVEL_KINDS
from stratus.operators import clusters
from stratus.operators.clusters import landmarks
from stratus.plans import place_jobs, weather_jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    root = str(data_dir() / scale)
    got = {r.kind: r.approx_places for r in place_jobs.approx_distinct_pois_by_kind(spark, root).collect()}
    cat = spark.read.parquet(f"{root}/poi_catalog.parquet").collect()
    exact = {}
    for r in cat:
        for tag in {t.strip() for t in (r.kinds or "").split(",")}:
            if tag in TOP_LEVEL_KINDS:
                exact.setdefault(tag, set()).add(r.xid)
    assert set(got) == set(exact)
    for kind, ids in exact.items():
        assert abs(got[kind] - len(ids)) <= 0.05 * len(ids)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_within_one_percent(spark, scale):
    root = str(data_dir() / scale)
    got = {r.city: r for r in weather_jobs.approx_temperature_quantiles(spark, root).collect()}
    hourly = weather_jobs.weather_hourly_silver(spark, root).where(F.col("temperature_2m").isNotNull())
    values = {}
    for r in hourly.select("city", "temperature_2m").collect():
        values.setdefault(r.city, []).append(r.temperature_2m)
    assert set(got) == set(values)
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[city].readings == n
        for p, q in ((0.5, got[city].p50), (0.9, got[city].p90)):
            target = math.ceil(p * n)
            lo = sum(1 for v in vals if v < q) + 1
            hi = sum(1 for v in vals if v <= q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_landmarks_match_union_find(spark):
    """All pairs of one name, checked one by one."""
    root = str(data_dir() / "odd")
    places = spark.read.parquet(f"{root}/poi_catalog.parquet").dropDuplicates(["xid"]).orderBy("xid").limit(4000)
    rows = places.collect()
    parent, by_name = {r.xid: r.xid for r in rows}, {}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in rows:
        if r.name and r.name.strip(" "):
            by_name.setdefault(r.name.strip(" ").lower(), []).append(r)
    for same in by_name.values():
        for k, a in enumerate(same):
            for b in same[:k]:
                h = math.sin(math.radians(a.lat - b.lat) / 2) ** 2 + math.cos(math.radians(a.lat)) * math.cos(math.radians(b.lat)) * math.sin(math.radians(a.lon - b.lon) / 2) ** 2
                if 2 * 6_371_008.8 * math.asin(math.sqrt(h)) <= 111:
                    low, high = sorted((find(a.xid), find(b.xid)))
                    parent[high] = low
    want = {}
    for r in rows:
        want.setdefault(find(r.xid), []).append(r)
    got = {r.landmark_id: r for r in landmarks(places).collect()}
    assert set(got) == set(want) and any(len(m) > 1 for m in want.values())
    for key, members in want.items():
        best = min(members, key=lambda r: (r.rate is None, -(r.rate or 0), r.xid))
        tags = {t.strip(" ") for r in members for t in (r.kinds or "").split(",")} - {""}
        assert (got[key].members, got[key].name, got[key].rate, got[key].kinds) == (sorted(r.xid for r in members), best.name, best.rate, sorted(tags))


def clusters_of(spark, points, link_m):
    places = spark.createDataFrame([("x", i, *p) for i, p in points.items()], "city string, id string, lat double, lon double")
    return {r.id: r.cluster_id for r in clusters.proximity_clusters(spark, places, link_m).collect()}


def test_many_places_of_one_name_in_one_spot(spark):
    """100,000 places within a few metres give one link each, not billions of pairs."""
    columns = ["concat('p', id) AS xid", "'Kiosk' AS name", "50 + (id % 317) * 1e-7 AS lat", "8 + (id % 331) * 1e-7 AS lon", "1 AS rate", "'a,b' AS kinds"]
    found = clusters.landmarks(spark.range(100_000).selectExpr(*columns)).collect()
    assert len(found) == 1 and len(found[0].members) == 100_000 and found[0].kinds == ["a", "b"]


def test_place_without_id_keeps_its_row(spark):
    places = spark.createDataFrame([("x", None, 1.0, 1.0), ("x", None, 1.0, 1.0), ("x", "a", 1.0, 1.0), ("x", "b", None, 1.0)], "city string, id string, lat double, lon double")
    got = sorted(map(tuple, clusters.proximity_clusters(spark, places).collect()), key=str)
    assert got == [("x", "a", "a", 1), ("x", "b", "b", 1), ("x", None, None, 1), ("x", None, None, 1)]


def test_castle_and_gate_are_one_landmark(spark):
    rows = [
        ("a", "Old Castle", 7, 50.0, 48.0, 8.0, "historic, ,x"), ("b", "castle", 3, 9.0, 48.0005, 8.0, "y"), ("c", "Castle Gate", None, 1.0, 48.001, 8.0, None),
        ("d", "Gate", 7, None, 48.0, 8.0, "x"), ("e", " ", 7, 1.0, 48.0, 8.0, "x"), ("f", None, 1, 1.0, 48.0, 8.0, "z,z"), ("g", "CASTLE old", 7, 40.0, 48.0, 8.0, "w"),
    ]
    places = spark.createDataFrame([("x", *r) for r in rows], "city string, id string, name string, rate int, dist double, lat double, lon double, kinds string")
    got = {r.landmark_id: (r.members, r.name, r.dist, r.kinds) for r in clusters.resolved_attractions(places).collect()}
    assert got["a"] == (["a", "b", "c", "g"], "CASTLE old", 40.0, ["historic", "w", "x", "y"])
    assert set(got) == {"a", "d", "e", "f"} and got["f"][3] == ["z"]


def test_neighbours_are_never_broadcast(spark, monkeypatch):
    """27 cubes per place go into the join, of which the planner sees one place."""
    plans, components = [], clusters.connected_components
    monkeypatch.setattr(clusters, "connected_components", lambda links: plans.append(links._jdf.queryExecution().executedPlan().toString()) or components(links))
    places = spark.createDataFrame([("x", k, "Fort", 1, 1.0, 1.0, 1.0, None) for k in "ab"], "city string, id string, name string, rate int, dist double, lat double, lon double, kinds string")
    assert [r.members for r in clusters.resolved_attractions(places).collect()] == [["a", "b"]]
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
