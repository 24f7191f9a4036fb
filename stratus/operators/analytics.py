"""Reports over the silver and gold weather tables.

Per-city windows here order a city's silver rows, which hold at most one row per
calendar day, so a window partition is bounded by the date span, not by the data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.operators.joins import enrich_with_city


def month_of_label(label) -> F.Column:
    """Month number of an 'MM_yyyy' label."""
    return F.substring(label, 1, 2).cast("int")


def first_day_of_label(label) -> F.Column:
    """First day of the month an 'MM_yyyy' label names, for chronological order."""
    return F.make_date(F.substring(label, 4, 4).cast("int"), month_of_label(label), F.lit(1))


def temperature_anomaly(monthly: DataFrame, seasonal: DataFrame) -> DataFrame:
    """Each city-month against the city's pooled normal for that calendar month."""
    m = monthly.select("city", "month_year", month_of_label("month_year").alias("month"), "avg_temperature_celsius")
    n = seasonal.select("city", "month", F.col("avg_temperature_celsius").alias("normal"))
    return m.join(n, ["city", "month"], "left").select(
        "city",
        "month_year",
        "month",
        "avg_temperature_celsius",
        "normal",
        (F.col("avg_temperature_celsius") - F.col("normal")).alias("anomaly"),
    )


def wettest_months(monthly: DataFrame, k: int = 3) -> DataFrame:
    """Each city's k rainiest months, ties to the earlier month."""
    w = Window.partitionBy("city").orderBy(F.col("avg_daily_rainfall_mm").desc(), first_day_of_label("month_year"))
    ranked = monthly.where(F.col("avg_daily_rainfall_mm").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "city", F.col("rank").cast("int").alias("rank"), "month_year", "avg_daily_rainfall_mm"
    )


def sunniest_cities(seasonal: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar month, the k cities with the most daily sunshine, ties by city."""
    w = Window.partitionBy("month").orderBy(F.col("avg_daily_sunshine_hours").desc(), F.col("city"))
    ranked = seasonal.where(F.col("avg_daily_sunshine_hours").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "month", F.col("rank").cast("int").alias("rank"), "city", "avg_daily_sunshine_hours"
    )


def year_over_year(daily: DataFrame) -> DataFrame:
    """Mean temperature per (city, year, month) against the same month a year earlier."""
    per = daily.groupBy("city", F.year("date").alias("year"), F.col("month")).agg(
        F.avg("daily_avg_temperature").alias("mean_temperature")
    )
    prev = per.select(
        "city", (F.col("year") + 1).alias("year"), "month", F.col("mean_temperature").alias("previous_mean")
    )
    return per.join(prev, ["city", "year", "month"]).select(
        "city",
        "year",
        "month",
        "mean_temperature",
        "previous_mean",
        (F.col("mean_temperature") - F.col("previous_mean")).alias("change"),
    )


def heat_days(daily: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Days and hot days (daily max >= threshold) per city and month."""
    return daily.groupBy("city", "month_year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("daily_max_temperature") >= threshold).alias("hot_days"),
    )


def longest_dry_spell(daily: DataFrame) -> DataFrame:
    """Each city's longest run of consecutive dry calendar days, ties to the earliest.

    Gaps and islands: among dry days, date minus the day's rank is constant within a
    run of consecutive dates, and a missing or wet date starts a new run.
    """
    dry = daily.where(F.col("daily_rain") == 0).select("city", "date")
    w = Window.partitionBy("city").orderBy("date")
    runs = dry.withColumn("_grp", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    spans = runs.groupBy("city", "_grp").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).cast("int").alias("days")
    )
    best = Window.partitionBy("city").orderBy(F.col("days").desc(), F.col("start_date"))
    return (
        spans.withColumn("_rn", F.row_number().over(best))
        .where(F.col("_rn") == 1)
        .select("city", "start_date", "end_date", "days")
    )


def rolling_mean_temperature(daily: DataFrame, days: int = 7) -> DataFrame:
    """Trailing mean over a calendar range of `days` days ending on each date."""
    w = Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "city",
        "date",
        F.avg("daily_avg_temperature").over(w).alias("rolling_mean"),
        F.count("daily_avg_temperature").over(w).cast("int").alias("values_used"),
    )


def uv_risk_days(daily: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Days, days with a UV peak >= threshold, and the highest peak, per city and month."""
    return daily.groupBy("city", "month_year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("daily_max_uv") >= threshold).alias("high_uv_days"),
        F.max("daily_max_uv").alias("max_uv"),
    )


def diurnal_range(daily: DataFrame) -> DataFrame:
    """Mean daily max-minus-min per city and month, over days with both values."""
    rng = F.col("daily_max_temperature") - F.col("daily_min_temperature")
    return daily.groupBy("city", "month_year").agg(
        F.avg(rng).alias("mean_range"), F.count(rng).alias("days_used")
    )


def temperature_pivot(daily: DataFrame) -> DataFrame:
    """One row per (city, year) with monthly mean temperatures m01..m12.

    The pivot values are listed, so Spark needs no extra job to discover them.
    """
    p = (
        daily.groupBy("city", F.year("date").alias("year"))
        .pivot("month", list(range(1, 13)))
        .agg(F.avg("daily_avg_temperature"))
    )
    return p.select("city", "year", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


def completeness(daily: DataFrame) -> DataFrame:
    """Days present, days in the month, missing days and days without a temperature."""
    agg = daily.groupBy("city", "month_year").agg(
        F.count(F.lit(1)).alias("days_present"),
        F.dayofmonth(F.last_day(F.min("date"))).alias("days_in_month"),
        F.count_if(F.col("daily_avg_temperature").isNull()).alias("days_without_temperature"),
    )
    return agg.select(
        "city",
        "month_year",
        "days_present",
        F.col("days_in_month").cast("int").alias("days_in_month"),
        (F.col("days_in_month") - F.col("days_present")).cast("bigint").alias("missing_days"),
        "days_without_temperature",
    )


def sunshine_rain_correlation(daily: DataFrame) -> DataFrame:
    """Pearson correlation of daily sunshine hours and rain per city.

    NULL with fewer than two days or when either series is constant.
    """
    both = daily.where(F.col("daily_sunshine_hours").isNotNull() & F.col("daily_rain").isNotNull())
    agg = both.groupBy("city").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("daily_sunshine_hours", "daily_rain").alias("_r"),
        F.var_pop("daily_sunshine_hours").alias("_vx"),
        F.var_pop("daily_rain").alias("_vy"),
    )
    ok = (F.col("days") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return agg.select("city", "days", F.when(ok, F.col("_r")).alias("correlation"))


def hottest_day(daily: DataFrame) -> DataFrame:
    """Each city's day with the highest daily max, ties to the earliest date."""
    w = Window.partitionBy("city").orderBy(F.col("daily_max_temperature").desc(), F.col("date"))
    return (
        daily.where(F.col("daily_max_temperature").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("city", "date", F.col("daily_max_temperature").alias("max_temperature"))
    )


def facts_with_city(monthly: DataFrame, dim_slug: DataFrame) -> DataFrame:
    """The monthly fact with dimension attributes, one dimension row per slug."""
    return enrich_with_city(monthly, dim_slug, ["country", "country_code", "lat", "lon", "population"])


def country_weather(monthly: DataFrame, dim_slug: DataFrame) -> DataFrame:
    """Country-level monthly weather from the facts whose city matches the dimension."""
    d = dim_slug.select(F.col("slug").alias("city"), "country")
    j = monthly.join(F.broadcast(d), "city")
    return j.groupBy("country", "month_year").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("avg_temperature_celsius").alias("mean_temperature"),
        F.max("max_temperature_celsius").alias("max_temperature"),
        F.min("min_temperature_celsius").alias("min_temperature"),
        F.avg("avg_daily_rainfall_mm").alias("mean_rainfall"),
    )


def travel_profile(seasonal: DataFrame, attr: DataFrame, counts: DataFrame, dim_slug: DataFrame) -> DataFrame:
    """Typical weather per city and month with the city's country and attraction supply."""
    a = attr.groupBy("city").agg(F.count(F.lit(1)).alias("attractions"))
    c = counts.groupBy("city").agg(F.count(F.lit(1)).alias("categories"))
    base = enrich_with_city(seasonal, dim_slug, ["country"])
    return (
        base.join(a, "city", "left")
        .join(c, "city", "left")
        .select(
            "city",
            "month",
            "country",
            "avg_temperature_celsius",
            "avg_daily_sunshine_hours",
            "avg_daily_rainfall_mm",
            F.coalesce("attractions", F.lit(0)).cast("bigint").alias("attractions"),
            F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
        )
    )
