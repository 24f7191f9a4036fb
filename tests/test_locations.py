"""Location versions, files of other places and name suggestions against plain Python."""

import json
from itertools import groupby
from stratus.plans import city_jobs
from tests.conftest import data_dir


def answer(place, **changes):
    values = {"id": place, "name": "x", "latitude": 1.0, "longitude": 2.0, "country": "C", "country_code": None} | changes
    return json.dumps({"results": [{k: v for k, v in values.items() if v is not None}]})


def test_history_of_landed_responses(spark):
    for folder in ("sf0.01", "odd"):
        root = str(data_dir() / folder)
        versions = city_jobs.city_location_history(spark, root).orderBy("slug", "valid_from").collect()
        assert versions
        for _, rows in groupby(versions, lambda r: r.slug):
            rows = list(rows)
            assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
            assert all(a[3:8] != b[3:8] for a, b in zip(rows, rows[1:]))
