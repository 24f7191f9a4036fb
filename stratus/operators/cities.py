"""Cities: the top-n cut, the city dimension and the slug view that facts join on.

Facts carry the city slug while the dimension keeps the display name, and names
repeat in the source, so the dimension is reduced to one row per slug, first by the
top-n order, before any fact joins it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import city_slug

DIM_CITY_COLUMNS = ("city", "lat", "lon", "country", "country_code", "population")


def population_order() -> list[Column]:
    """Total order of the top-n cut: population desc (NULL last), city, country, lat, lng."""
    return [
        F.col("population").desc_nulls_last(),
        F.col("city").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("lat").asc_nulls_last(),
        F.col("lng").asc_nulls_last(),
    ]


def top_cities(cities: DataFrame, n: int = 50) -> DataFrame:
    """The n most populous rows, all columns kept. Plans as a top-k, not a sort."""
    return cities.orderBy(*population_order()).limit(n)


def project_dim_city(top: DataFrame) -> DataFrame:
    """dim_city: display name, lat, lon (= lng), country, country_code (= iso2),
    population as BIGINT. The text 'NA' stays a country code."""
    return top.select(
        "city",
        "lat",
        F.col("lng").alias("lon"),
        "country",
        F.col("iso2").alias("country_code"),
        F.col("population").cast("bigint").alias("population"),
    )


def dim_city(cities: DataFrame, n: int = 50) -> DataFrame:
    """The city dimension from the raw cities table."""
    return project_dim_city(top_cities(cities, n))


def dim_by_slug(cities: DataFrame, n: int = 50) -> DataFrame:
    """dim_city with a `slug` column, reduced to one row per slug by the top-n order."""
    top = top_cities(cities, n).withColumn("slug", city_slug("city"))
    w = Window.partitionBy("slug").orderBy(*population_order())
    first = top.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return project_dim_city(first.drop("_rn")).withColumn("slug", city_slug("city"))


def most_populous_country(cities: DataFrame) -> DataFrame:
    """One-row frame holding the country of the most populous row (ties by city_id)."""
    return (
        cities.orderBy(F.col("population").desc_nulls_last(), F.col("city_id").asc_nulls_last())
        .limit(1)
        .select(F.col("country").alias("_country"))
    )


def cities_in_country(cities: DataFrame) -> DataFrame:
    """Every row of the most populous row's country (a one-row broadcast join)."""
    target = most_populous_country(cities)
    return cities.join(F.broadcast(target), F.col("country") == F.col("_country"), "left_semi")


def top_cities_per_country(cities: DataFrame, k: int = 3) -> DataFrame:
    """The k most populous rows per country (NULL country is a group), ties by city_id."""
    w = Window.partitionBy("country").orderBy(F.col("population").desc_nulls_last(), F.col("city_id"))
    ranked = cities.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("country", F.col("rank").cast("int").alias("rank"), "city_id", "city", "population")


def slug_collisions(cities: DataFrame, n: int = 50) -> DataFrame:
    """Slugs held by two or more rows, with their countries and how many are in the top n."""
    top_ids = top_cities(cities, n).select("city_id", F.lit(1).alias("_top"))
    tagged = cities.join(F.broadcast(top_ids), "city_id", "left")
    return (
        tagged.groupBy(city_slug("city").alias("slug"))
        .agg(
            F.count(F.lit(1)).alias("cities"),
            F.countDistinct("country").alias("countries"),
            F.coalesce(F.sum("_top"), F.lit(0)).cast("bigint").alias("in_top50"),
        )
        .where(F.col("cities") >= 2)
    )
