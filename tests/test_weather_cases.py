"""Small hand-computed cases for the weather operators."""

import datetime as dt
import json

import pytest

from stratus.operators import weather as W
from stratus.sources.documents import parse_weather_documents, weather_quarantine
from stratus.streaming.refresh import LANDED_FILE_SCHEMA

TS = dt.datetime(2024, 3, 1)


def doc(times, temp, rain, uv, sun):
    return json.dumps(
        {"hourly": {"time": times, "temperature_2m": temp, "rain": rain, "uv_index": uv, "sunshine_duration": sun}}
    )


MONTHLY = doc(
    ["2024-01-30T00:00", "2024-01-30T12:00", "2024-01-31T00:00", "2024-01-31T12:00"],
    [2, 10, 4, 8], [0.5, 1, 1, 1], [0, 3, 0, 4], [0, 3600, 0, 1800],
)
BACKFILL = doc(
    ["2024-01-31T00:00", "2024-01-31T12:00", "2024-02-01T00:00", "2024-02-01T12:00"],
    [0, 6, None, 5], [0, 0.25, None, None], [0, 2, None, None], [0, 900, None, None],
)
# Made-up broken documents for the quarantine checks.
BROKEN = [
    ("bronze/weather/tokyo/tokyo_2024-03.json", '{"hourly": {"time": ["2024-03-01T00:00"'),
    ("bronze/weather/tokyo/tokyo_2024-04.json", '{"error": true, "reason": "bad request"}'),
    ("bronze/weather/tokyo/tokyo_2024-05.json", doc(["2024-05-01T00:00"], [1, 2], [0], [0], [0])),
    ("bronze/weather/tokyo/tokyo_2024-06.json", doc(["2024-06-31T00:00"], [1], [0], [0], [0])),
    ("bronze/weather/tokyo/notes.txt", "landed by hand"),
]


def landed(spark, extra=()):
    rows = [
        ("bronze/weather/tokyo/tokyo_2024-01.json", 1, TS, MONTHLY),
        ("bronze/weather/tokyo/tokyo_backfill_2024-01-31_to_2024-02-01.json", 1, TS, BACKFILL),
        # A repeated landing row: a copy that must count once.
        ("bronze/weather/tokyo/tokyo_2024-01.json", 1, TS, MONTHLY),
    ]
    rows += [(k, 2, TS, b) for k, b in extra]
    return spark.createDataFrame(rows, LANDED_FILE_SCHEMA)


def by_date(df):
    return {r["date"].isoformat(): r for r in df.collect()}


def test_backfill_wins_and_files_are_not_pooled(spark):
    daily = by_date(W.silver_daily(parse_weather_documents(landed(spark, BROKEN))))
    assert set(daily) == {"2024-01-30", "2024-01-31", "2024-02-01"}
    d30, d31, d01 = daily["2024-01-30"], daily["2024-01-31"], daily["2024-02-01"]
    assert (d30.daily_sunshine_hours, d30.daily_avg_temperature, d30.daily_rain, d30.daily_max_uv) == (1.0, 6.0, 1.5, 3.0)
    assert (d31.daily_sunshine_hours, d31.daily_avg_temperature, d31.daily_rain, d31.daily_max_uv) == (0.25, 3.0, 0.25, 2.0)
    assert (d31.daily_max_temperature, d31.daily_min_temperature) == (6.0, 0.0)
    assert d01.daily_sunshine_seconds == 0.0 and d01.daily_rain == 0.0 and d01.daily_max_uv is None
    assert d01.daily_avg_temperature == 5.0
    assert d30.month == 1 and d30.month_year == "01_2024"


def test_monthly_fact_and_cutoff_day(spark):
    daily = W.silver_daily(parse_weather_documents(landed(spark)))
    facts = {r.month_year: r for r in W.weather_monthly_by_year(W.trailing_window(daily, "2027-01-30")).collect()}
    jan = facts["01_2024"]
    assert jan.avg_daily_sunshine_hours == pytest.approx(0.625)
    assert jan.avg_temperature_celsius == pytest.approx(4.5)
    assert (jan.max_temperature_celsius, jan.min_temperature_celsius) == (10.0, 0.0)
    assert jan.avg_daily_rainfall_mm == pytest.approx(0.875) and jan.avg_peak_uv_index == pytest.approx(2.5)
    assert facts["02_2024"].avg_peak_uv_index is None
    later = W.trailing_window(daily, "2027-01-31").select("date").collect()
    assert dt.date(2024, 1, 30) not in {r.date for r in later}


def test_quarantine_reasons(spark):
    q = {r.file_key.split("/")[-1]: r.reason for r in weather_quarantine(landed(spark, BROKEN)).collect()}
    assert q == {
        "tokyo_2024-03.json": "unparsable",
        "tokyo_2024-04.json": "missing_hourly",
        "tokyo_2024-05.json": "unequal_lengths",
        "tokyo_2024-06.json": "bad_time",
        "notes.txt": "not_json_key",
    }


def test_leap_day_cutoff(spark):
    from pyspark.sql import functions as F

    from stratus.functions.columns import previous_month_bounds, years_before

    row = spark.range(1).select(
        years_before(F.lit("2024-02-29").cast("date"), 3).alias("y"),
        *[c.alias(n) for c, n in zip(previous_month_bounds(F.lit("2024-03-31").cast("date")), ("a", "b"))],
    ).first()
    assert (row.y, row.a, row.b) == (dt.date(2021, 2, 28), dt.date(2024, 2, 1), dt.date(2024, 2, 29))


def test_incremental_refresh_equals_rebuild_across_restarts(spark, scratch):
    from stratus.streaming.refresh import refresh_weather

    source = f"{scratch}/landing"
    state = f"{scratch}/state"
    full = landed(spark, BROKEN)
    rows = full.collect()
    # Land the rows in three arrival files, the backfill last, with a restart between.
    spark.createDataFrame(rows[:1], LANDED_FILE_SCHEMA).write.mode("append").parquet(source)
    first = refresh_weather(spark, source, state)
    assert first.count() == 2
    spark.createDataFrame(rows[2:], LANDED_FILE_SCHEMA).write.mode("append").parquet(source)
    spark.createDataFrame(rows[1:2], LANDED_FILE_SCHEMA).write.mode("append").parquet(source)
    second = refresh_weather(spark, source, state)
    expected = W.silver_daily(parse_weather_documents(full))
    assert sorted(second.collect()) == sorted(expected.collect())
    third = refresh_weather(spark, source, state)
    assert sorted(third.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("refresh", ["weather", "facts"])
def test_refresh_holds_no_parsed_hours_in_memory(spark, scratch, monkeypatch, refresh):
    from stratus.streaming.facts import refresh_facts
    from stratus.streaming.refresh import refresh_weather

    held = []
    monkeypatch.setattr(type(spark.range(1)), "persist", lambda df, *level: held.append(df.columns) or df)
    landed(spark, BROKEN).write.parquet(f"{scratch}/landing")
    if refresh == "weather":
        refresh_weather(spark, f"{scratch}/landing", f"{scratch}/state")
    else:
        refresh_facts(spark, f"{scratch}/landing", f"{scratch}/state", "2027-01-05")
    assert not [columns for columns in held if "times" in columns]
    assert spark.read.parquet(f"{scratch}/state/quarantine").count() == weather_quarantine(landed(spark, BROKEN)).count() > 0


def test_upsert_is_idempotent(spark):
    from stratus.streaming.refresh import upsert_daily

    docs = parse_weather_documents(landed(spark))
    existing = W.silver_daily(parse_weather_documents(landed(spark).limit(1)), with_source=True)
    new_days = W.daily_per_file(W.unnest_hourly(docs))
    once = upsert_daily(existing, new_days)
    twice = upsert_daily(once, new_days)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(once.drop("batch", "load_id").collect()) == sorted(W.silver_daily(docs).collect())
