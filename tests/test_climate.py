"""Similar climates against all pairs in SQL, for one block and for many."""

import random

import duckdb
import pytest

from stratus.operators.climate import MEASURES, similar_cities
from stratus.plans.reference_sql import similar_cities_sql
from tests.compare import norm

SEASONAL = "city string, month int, " + ", ".join(f"{m} double" for m in MEASURES)


def seasonal_rows(cities, seed=5):
    """Made-up climates: a few zones, some equal cities, one constant measure, gaps."""
    rng = random.Random(seed)
    rows = []
    for i in range(cities):
        zone = rng.randrange(6)
        shift = 0.0 if i % 7 == 0 else rng.random()
        for month in range(1, 13):
            rows.append((f"city {i}", month, 10.0 * zone + month + shift, 5.0 + zone * shift, float(month % 3) + zone, 4.0))
    rows += [("eleven months", m, 1.0, 1.0, 1.0, 4.0) for m in range(1, 12)]
    rows += [("a gap", m, 1.0, None if m == 3 else 1.0, 1.0, 4.0) for m in range(1, 13)]
    return rows


def expected(rows, n):
    con = duckdb.connect()
    con.execute("CREATE TABLE seasonal (city VARCHAR, month INTEGER, " + ", ".join(f"{m} DOUBLE" for m in MEASURES) + ")")
    con.executemany("INSERT INTO seasonal VALUES (?, ?, ?, ?, ?, ?)", rows)
    return con.sql(similar_cities_sql("SELECT * FROM seasonal", n)).fetchall()


@pytest.mark.parametrize("cities, block", [(150, 1000), (150, 12), (4, 1000), (1, 1000)])
def test_same_neighbours_as_comparing_all_pairs(spark, cities, block):
    rows = seasonal_rows(cities)
    got = similar_cities(spark.createDataFrame(rows, SEASONAL), 5, block).collect()
    assert sorted(tuple(norm(v) for v in r) for r in got) == sorted(tuple(norm(v) for v in r) for r in expected(rows, 5))
    assert len(got) == cities * min(5, cities - 1)


def test_no_complete_city_gives_no_rows(spark):
    assert similar_cities(spark.createDataFrame([], SEASONAL)).count() == 0
    assert similar_cities(spark.createDataFrame(seasonal_rows(0), SEASONAL)).count() == 0


def test_cities_without_any_difference_tie(spark):
    rows = [(city, month, 1.0, 2.0, 3.0, 4.0) for city in ("b", "é", "a") for month in range(1, 13)]
    got = sorted(tuple(r) for r in similar_cities(spark.createDataFrame(rows, SEASONAL), 1).collect())
    assert got == [("a", 1, "b", 0.0), ("b", 1, "a", 0.0), ("é", 1, "a", 0.0)]
