"""City, gazetteer and geocoding jobs, and the profiles of the cities table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import city_slug
from stratus.operators import cities as C
from stratus.operators import joins as J
from stratus.operators import profile as Q
from stratus.operators.locations import location_history, suggest_places
from stratus.sources.releases import land_reference_table, read_release, replace_table
from stratus.sources.tables import read_table, scratch_dir


def world_cities(spark: SparkSession, root: str) -> DataFrame:
    """The cities table."""
    return read_table(spark, root, "world_cities")


def land_cities_bronze(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Copy the cities table to bronze as CSV unchanged, and read the copy back.

    Without `dest`, the copy goes to a fresh folder under the checkpoint root.
    """
    target = dest or scratch_dir(spark, "bronze-cities")
    land_reference_table(world_cities(spark, root), target, "bronze_cities")
    return read_release(spark, target)["bronze_cities"]


def build_dim_city(spark: SparkSession, root: str, n: int = 50, dest: str | None = None) -> DataFrame:
    """dim_city: the n most populous cities, projected for the star schema; replaces the table at `dest`, if given."""
    return replace_table(C.dim_city(world_cities(spark, root), n), dest, "dim_city")


def cities_profile_shape(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns, and each column's type and non-null count of the cities table."""
    return Q.profile_shape(world_cities(spark, root))


def cities_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, or NaN in doubles) per column of the cities table."""
    return Q.null_counts(world_cities(spark, root))


def duplicate_city_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct names and rows that repeat a name in the cities table."""
    return Q.duplicate_count(world_cities(spark, root), "city")


def distinct_country_count(spark: SparkSession, root: str) -> DataFrame:
    """Distinct countries and country codes of the cities table."""
    return Q.distinct_counts(world_cities(spark, root), {"countries": "country", "country_codes": "iso2"})


def country_values(spark: SparkSession, root: str) -> DataFrame:
    """The distinct countries of the cities table with their row counts."""
    return Q.value_counts(world_cities(spark, root), "country", "cities")


def cities_in_country(spark: SparkSession, root: str) -> DataFrame:
    """Every city of the country of the most populous row."""
    return C.cities_in_country(world_cities(spark, root))


def dim_city_slug_collisions(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Slugs shared by several cities, and how many of them are in the top 50."""
    return C.slug_collisions(world_cities(spark, root), n)


def top_cities_per_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three most populous cities of each country."""
    return C.top_cities_per_country(world_cities(spark, root), k)


def nearest_top_city(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """For each dimension city, the nearest other dimension city."""
    top = C.top_cities(world_cities(spark, root), n)
    return J.nearest_neighbours(spark, top, "city_id", "lat", "lng")


def geocode_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each city slug resolved to one gazetteer location."""
    return J.geocode_lookup(world_cities(spark, root), read_table(spark, root, "gazetteer"))


def geocode_misses(spark: SparkSession, root: str) -> DataFrame:
    """City slugs with no gazetteer location, with their row counts."""
    return J.geocode_misses(world_cities(spark, root), read_table(spark, root, "gazetteer"))


def geocode_first_result(spark: SparkSession, root: str) -> DataFrame:
    """The first result of each geocoding response, or why there is none."""
    return J.geocode_first_result(read_table(spark, root, "geocode_responses"))


def geocode_drift(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each geocoded location to the city rows of the same name."""
    first = geocode_first_result(spark, root)
    return J.geocode_drift(first, world_cities(spark, root))


def city_location_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each city's geocoded location, with the time it was valid."""
    return location_history(read_table(spark, root, "geocode_responses"))


def geocode_miss_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """For each city that geocoding by name misses, the gazetteer places with the most similar names."""
    return suggest_places(world_cities(spark, root), read_table(spark, root, "gazetteer"))


def gazetteer_ambiguity(spark: SparkSession, root: str) -> DataFrame:
    """Gazetteer slugs held by several entries: where geocoding by name is ambiguous."""
    g = read_table(spark, root, "gazetteer")
    return (
        g.groupBy(city_slug("name").alias("slug"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.countDistinct("country").alias("countries"),
            F.max("population").alias("max_population"),
        )
        .where(F.col("entries") >= 2)
    )


def silver_cities_describe(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Summary statistics of the numeric columns of the silver top-n cities table."""
    top = C.top_cities(world_cities(spark, root), n)
    return Q.profile_describe(top, ["city_id", "lat", "lng", "population"])
