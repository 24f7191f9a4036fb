"""Gold weather facts kept current as files land, month by month.

Both facts come from sums, counts and extremes per city and month. When a file adds or replaces
days, only the months of those days are summed up again, from silver, so a replaced extreme is
corrected. The month in which the trailing window starts is summed up from its last days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import years_before
from stratus.operators import weather as W
from stratus.sources.releases import publish, read_release
from stratus.sources.tables import path_exists
from stratus.streaming.refresh import refresh_weather

# Fact measure: the daily measure it comes from, and how.
MEANS = {
    "avg_daily_sunshine_hours": "daily_sunshine_hours",
    "avg_temperature_celsius": "daily_avg_temperature",
    "avg_daily_rainfall_mm": "daily_rain",
    "avg_peak_uv_index": "daily_max_uv",
}
EXTREMES = {"max_temperature_celsius": (F.max, "daily_max_temperature"), "min_temperature_celsius": (F.min, "daily_min_temperature")}


def month_parts(daily: DataFrame) -> DataFrame:
    """Per city and month: the sum and number of each averaged measure, and the extremes."""
    sums = [c for name, m in MEANS.items() for c in (F.sum(m).alias(f"{name}_sum"), F.count(m).alias(f"{name}_n"))]
    return daily.groupBy("city", "month_key", "month", "month_year").agg(*sums, *[f(m).alias(name) for name, (f, m) in EXTREMES.items()])


def fact_of(parts: DataFrame, period: str) -> DataFrame:
    """The fact per city and `period` from the parts of its months."""
    means = {name: F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")) for name in MEANS}
    measures = means | {name: f(name) for name, (f, _) in EXTREMES.items()}
    return parts.groupBy("city", period).agg(*[measures[name].alias(name) for name in W.FACT_MEASURES])


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    """(month_key, epoch): each month's current version in a versioned store."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], "month_key date, epoch long")
    return spark.read.parquet(folder).groupBy("month_key").agg(F.max("epoch").cast("long").alias("epoch"))


def _current(spark: SparkSession, folder: str, months: DataFrame) -> DataFrame:
    # Calendar months: a few hundred rows.
    return spark.read.parquet(folder).join(F.broadcast(months), ["month_key", "epoch"], "left_semi")


def refresh_facts(spark: SparkSession, source: str, state_dir: str, as_of: str, max_files_per_trigger: int | None = None) -> dict[str, DataFrame]:
    """Fold newly landed files in and publish both weather facts, as of a run date, under `state_dir`/gold.

    `source` is as in `refresh_weather`, which keeps silver and the quarantine there. A stop at
    any point loses nothing: months whose parts are older than their days are summed up next time.
    """
    silver, kept = f"{state_dir}/silver", f"{state_dir}/month_parts"
    refresh_weather(spark, source, state_dir, max_files_per_trigger)
    months = _versions(spark, silver)
    stale = months.join(_versions(spark, kept), ["month_key", "epoch"], "left_anti")
    if not stale.isEmpty():
        parts = month_parts(_current(spark, silver, stale)).join(F.broadcast(stale), "month_key")
        parts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_key", "epoch").parquet(kept)
    if months.isEmpty():
        return {}
    start = years_before(F.lit(as_of).cast("date"))
    whole = _current(spark, kept, months.where(F.col("month_key") >= start)).drop("epoch")
    # The window starts within this month, unless it starts with it.
    edge = months.where((F.col("month_key") < start) & (F.col("month_key") == F.trunc(start, "MM")))
    rest = month_parts(_current(spark, silver, edge).where(F.col("date") >= start))
    window = whole.unionByName(rest)
    facts = {"fact_weather_monthly_by_year": fact_of(window, "month_year"), "fact_weather_l3y_avg": fact_of(window, "month")}
    gold = f"{state_dir}/gold"
    publish(spark, gold, as_of, facts, {"fact_weather_monthly_by_year": ("city", "month_year"), "fact_weather_l3y_avg": ("city", "month")})
    return read_release(spark, gold, as_of)
