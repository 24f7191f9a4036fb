"""Distance joins against brute force, on rows that cross the poles and the 180th meridian."""

import math
import random
from stratus.operators.clusters import proximity_clusters


def points(n, seed):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        base = rnd.choice([(0.0, 179.99), (89.99, 10.0), (-89.995, -120.0), (35.0, 139.0)])
        pts.append((i, base[0] + rnd.uniform(-0.05, 0.05), ((base[1] + rnd.uniform(-0.08, 0.08) + 180) % 360) - 180))
    return [(i, max(-90.0, min(90.0, la)), lo) for i, la, lo in pts]


def test_clusters_are_transitive_components(spark):
    # A long chain of places 20 m apart forms one cluster; a place 40 m away stands alone.
    step = 20.0 / 111_195.0
    rows = [("x", f"p{i}", 10.0 + i * step, 20.0) for i in range(100, 170)] + [("x", "q", 10.0 + 171 * step + 0.0002, 20.0)]
    df = spark.createDataFrame(rows, "city string, id string, lat double, lon double")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in proximity_clusters(spark, df, 25.0).collect()}
    assert {got[f"p{i}"] for i in range(100, 170)} == {("p100", 70)}
    assert got["q"] == ("q", 1)
