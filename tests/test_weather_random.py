"""Silver daily weather against a plain-Python computation on random landed files."""

import datetime as dt
import json
import random

import pytest

from stratus.operators import weather as W
from stratus.sources.documents import parse_weather_documents
from stratus.streaming.refresh import LANDED_FILE_SCHEMA


def random_files(seed: int):
    rnd = random.Random(seed)
    rows, seen = [], set()
    for _ in range(12):
        city = rnd.choice(["rome", "oslo", "são_paulo"])
        start = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 20))
        hours = [start + dt.timedelta(hours=h) for h in range(rnd.randrange(1, 60))]
        if hours and rnd.random() < 0.3:
            hours.insert(rnd.randrange(len(hours)), rnd.choice(hours))  # a repeated hour

        def vals():
            return [None if rnd.random() < 0.15 else round(rnd.uniform(-5, 30), 2) for _ in hours]

        batch = rnd.choice(["2024-01", "2024-02", "backfill_2023-12-01_to_2024-02-29"])
        body = json.dumps({"hourly": {"time": [h.strftime("%Y-%m-%dT%H:%M") for h in hours],
                                      "temperature_2m": vals(), "rain": vals(), "uv_index": vals(),
                                      "sunshine_duration": vals()}})
        key = (f"bronze/weather/{city}/{city}_{batch}.json", rnd.randrange(1, 4))
        if key in seen:
            continue  # rows equal in file_key and load_id must be copies
        seen.add(key)
        row = (*key, dt.datetime(2024, 3, 1), body)
        rows.append(row)
        if rnd.random() < 0.2:
            rows.append(row)  # a landed copy
    return rows


def brute_force(rows):
    files = {}
    for key, load_id, _, body in rows:
        files[(key, load_id)] = body
    per_day = {}
    for (key, load_id), body in files.items():
        city = key.split("/")[2]
        batch = key.split("/")[-1][len(city) + 1 : -len(".json")]
        h = json.loads(body)["hourly"]
        days = {}
        for i, t in enumerate(h["time"]):
            days.setdefault(t[:10], []).append(i)
        for day, idx in days.items():
            def pick(name):
                return [h[name][i] for i in idx if h[name][i] is not None]
            temp, rain, uv, sun = pick("temperature_2m"), pick("rain"), pick("uv_index"), pick("sunshine_duration")
            row = (
                float(sum(sun)), sum(temp) / len(temp) if temp else None, max(temp) if temp else None,
                min(temp) if temp else None, float(sum(rain)), max(uv) if uv else None,
            )
            best = per_day.get((city, day))
            if best is None or (batch, load_id) > best[0]:
                per_day[(city, day)] = ((batch, load_id), row)
    return {k: v[1] for k, v in per_day.items()}


def close(a, b):
    if a is None or b is None:
        return a is b
    return a == pytest.approx(b, abs=1e-9)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_silver_matches_brute_force(spark, seed):
    rows = random_files(seed)
    got = W.silver_daily(parse_weather_documents(spark.createDataFrame(rows, LANDED_FILE_SCHEMA))).collect()
    want = brute_force(rows)
    assert {(r.city, r.date.isoformat()) for r in got} == set(want)
    for r in got:
        exp = want[(r.city, r.date.isoformat())]
        vals = (r.daily_sunshine_seconds, r.daily_avg_temperature, r.daily_max_temperature,
                r.daily_min_temperature, r.daily_rain, r.daily_max_uv)
        assert all(close(a, b) for a, b in zip(vals, exp)), (r, exp)
        assert close(r.daily_sunshine_hours, exp[0] / 3600)
