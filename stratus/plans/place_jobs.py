"""Points-of-interest jobs over the landed POI searches and the place catalogue.

Jobs with a `dest` replace the table kept there; without it they write none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.columns import top_level_tags
from stratus.operators import audit
from stratus.operators import places as P
from stratus.operators.analytics import travel_profile
from stratus.operators.cities import dim_by_slug, top_cities
from stratus.operators.clusters import landmarks, proximity_clusters, resolved_attractions
from stratus.operators.joins import enrich_with_city, places_within, pois_within_radius as radius_search
from stratus.operators.profile import key_uniqueness, poi_document_summary as summary_of, ranked_value_counts
from stratus.plans.weather_jobs import RUN_DATE, fact_weather_l3y_avg
from stratus.sources.documents import parse_poi_documents, poi_quarantine as quarantine_of
from stratus.sources.releases import replace_table
from stratus.sources.tables import drop_copies, read_table, stored


def poi_documents(spark: SparkSession, root: str) -> DataFrame:
    """Parsed and validated POI searches of the `poi_files` table."""
    return parse_poi_documents(read_table(spark, root, "poi_files"))


def activities_silver(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Silver activities: the features of each city's latest valid search."""
    return replace_table(P.activities_silver(poi_documents(spark, root)), dest, "activities_silver")


def fact_city_attractions(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Gold: attractions after the map-cell pass and then the name pass."""
    return replace_table(P.attractions(activities_silver(spark, root)), dest, "fact_city_attractions")


def fact_city_activities_by_category(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Gold: each surviving attraction once per top-level category tag."""
    return replace_table(P.activities_by_category(fact_city_attractions(spark, root)), dest, "fact_city_activities_by_category")


def fact_activity_counts(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Gold: distinct attractions per city and top-level category."""
    return replace_table(P.activity_counts(fact_city_attractions(spark, root)), dest, "fact_activity_counts")


def poi_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed POI files that cannot be flattened, with the reason."""
    return quarantine_of(read_table(spark, root, "poi_files"))


def poi_dedup_removed(spark: SparkSession, root: str) -> DataFrame:
    """Places removed by the cell pass or the name pass, with the winning place."""
    return P.dedup_removed(activities_silver(spark, root))


def attractions_without_category(spark: SparkSession, root: str) -> DataFrame:
    """Attractions with none of the twelve top-level categories."""
    return P.without_category(fact_city_attractions(spark, root))


def uncategorized_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Tags outside the category list, with the distinct attractions carrying each."""
    return P.uncategorized_kinds(fact_city_attractions(spark, root))


def preview_top_attractions(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """The first n attractions by city desc, rate desc (NULL last), dist, id."""
    order = [F.col("city").desc_nulls_last(), *P.place_order()]
    return P.preview_rows(fact_city_attractions(spark, root), order, n)


def attractions_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Row count against distinct (city, name) pairs of the attractions fact."""
    return key_uniqueness(fact_city_attractions(spark, root), ["city", "name"])


def kind_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per category of the activities-by-category fact, ranked."""
    return ranked_value_counts(fact_city_activities_by_category(spark, root), "kind").select("kind", "rows", "rank")


def poi_document_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed POI object: city, sorted top-level keys and feature count."""
    return summary_of(read_table(spark, root, "poi_files"))


def poi_load_history(spark: SparkSession, root: str) -> DataFrame:
    """Per city: loads, usable loads and the load the silver table follows."""
    return audit.poi_load_history(poi_documents(spark, root))


def resolve_city_attractions(spark: SparkSession, root: str) -> DataFrame:
    """Each city's near-duplicate places merged into one landmark, where neither map cell nor name is equal."""
    places = P.flatten_features(P.latest_valid_search(poi_documents(spark, root)), "position").where("id IS NOT NULL")
    first = F.min_by(F.struct("name", "rate", "dist", "kinds", "lat", "lon"), "position")
    # Landmarks need the places several times.
    return resolved_attractions(stored(places.groupBy("city", "id").agg(first.alias("p")).select("city", "id", "p.*"), "places"))


def catalog_landmarks(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with the separate map objects of one landmark merged into one record."""
    return landmarks(read_table(spark, root, "poi_catalog"))


def poi_load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Places that appeared, vanished or changed between successive searches of a city."""
    docs = parse_poi_documents(drop_copies(read_table(spark, root, "poi_files")))
    return P.load_changes(docs.where(F.col("reason").isNull()))


def category_share_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of a city's category counts."""
    counts = fact_activity_counts(spark, root)
    total = F.sum("attraction_count").over(Window.partitionBy("city"))
    return counts.select("city", "kind", "attraction_count", (F.col("attraction_count") / total).alias("share"))


def top_rated_attraction_per_city(spark: SparkSession, root: str) -> DataFrame:
    """The best attraction of each city by rate, then distance, then id."""
    w = Window.partitionBy("city").orderBy(*P.place_order())
    best = fact_city_attractions(spark, root).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    return best.select("city", "id", "name", "rate", "dist", "kinds")


def kind_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How many attractions hold each pair of top-level categories."""
    return P.kind_cooccurrence(fact_city_attractions(spark, root))


def attractions_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Attraction totals per country through the city dimension."""
    dim = dim_by_slug(read_table(spark, root, "world_cities"))
    a = enrich_with_city(fact_city_attractions(spark, root), dim, ["country"])
    return a.groupBy("country").agg(
        F.count(F.lit(1)).alias("attractions"),
        F.countDistinct("city").alias("cities"),
        F.avg("rate").alias("mean_rate"),
    )


def city_travel_profile(spark: SparkSession, root: str, as_of: str = RUN_DATE) -> DataFrame:
    """Typical weather per city and month with its country and attraction supply."""
    dim = dim_by_slug(read_table(spark, root, "world_cities"))
    attr = fact_city_attractions(spark, root)
    return travel_profile(fact_weather_l3y_avg(spark, root, as_of), attr, P.activity_counts(attr), dim)


def approx_distinct_pois_by_kind(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct places per top-level category (HyperLogLog++ sketches)."""
    cat = read_table(spark, root, "poi_catalog")
    tagged = cat.select("xid", F.explode(F.array_distinct(top_level_tags("kinds"))).alias("kind"))
    return tagged.groupBy("kind").agg(F.approx_count_distinct("xid", rsd).alias("approx_places"))


def _dimension_centres(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return top_cities(read_table(spark, root, "world_cities"), n).select("city_id", "lat", "lng")


def pois_within_radius(spark: SparkSession, root: str, radius_m: float = 10_000.0, limit: int = 50) -> DataFrame:
    """Up to 50 catalogue places rated >= 2 within 10 km of each dimension city."""
    cat = read_table(spark, root, "poi_catalog")
    return radius_search(_dimension_centres(spark, root), cat, radius_m, 2, limit, broadcast_centres=True)


def catalog_category_counts_within_radius(spark: SparkSession, root: str, radius_m: float = 10_000.0) -> DataFrame:
    """Distinct catalogue places per dimension city and category within the radius."""
    cat = read_table(spark, root, "poi_catalog").select("xid", "lat", "lon", "kinds")
    near = places_within(_dimension_centres(spark, root), cat, radius_m, broadcast_centres=True)
    tagged = near.select("city_id", "xid", F.explode(F.array_distinct(top_level_tags("kinds"))).alias("kind"))
    return tagged.groupBy("city_id", "kind").agg(F.countDistinct("xid").alias("places"))


def poi_proximity_clusters(spark: SparkSession, root: str, link_m: float = 25.0) -> DataFrame:
    """Each silver place's cluster of places linked by chains of 25 m or less."""
    return proximity_clusters(spark, activities_silver(spark, root), link_m)



def silver_activities_describe(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of distance, rating and coordinates of the silver activities."""
    from stratus.operators.profile import profile_describe

    return profile_describe(activities_silver(spark, root), ["dist", "rate", "lat", "lon"])


def silver_activities_duplicate_names(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the silver activities that repeat a (city, name) already seen: the
    near-duplicates the name pass removes. A city's NULL names count as one name."""
    per_key = activities_silver(spark, root).groupBy("city", "name").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_names"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"),
    )


def poi_search_catalog_agreement(spark: SparkSession, root: str, radius_m: float = 10_000.0, limit: int = 50) -> DataFrame:
    """How far each dimension city's landed search agrees with the catalogue.

    Per dimension city: catalog_places = the catalogue's nearest places within the
    search radius (rate >= 2, at most `limit`), search_places = the silver rows of the
    city's slug, shared = places in both by id, and jaccard = shared over the union
    (NULL when both are empty). Searches and catalogue are fetched at different times,
    so they need not agree.
    """
    from stratus.functions.columns import city_slug

    centres = top_cities(read_table(spark, root, "world_cities")).select("city_id", city_slug("city").alias("slug"))
    near = pois_within_radius(spark, root, radius_m, limit).select("city_id", F.col("xid").alias("id"))
    silver = activities_silver(spark, root).select(F.col("city").alias("slug"), "id").distinct()
    cat = centres.join(near, "city_id", "left").groupBy("city_id", "slug").agg(F.count("id").alias("catalog_places"))
    srch = centres.join(silver, "slug", "left").groupBy("city_id").agg(F.count("id").alias("search_places"))
    both = (
        centres.join(near, "city_id")
        .join(silver, ["slug", "id"])
        .groupBy("city_id")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    out = cat.join(srch, "city_id").join(both, "city_id", "left").fillna(0, ["shared"])
    union = F.col("catalog_places") + F.col("search_places") - F.col("shared")
    return out.select(
        "city_id",
        "slug",
        "catalog_places",
        "search_places",
        F.col("shared").cast("bigint").alias("shared"),
        F.when(union > 0, F.col("shared") / union).alias("jaccard"),
    )


def attraction_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Attractions per city and rating (NULL rating as its own value)."""
    return fact_city_attractions(spark, root).groupBy("city", "rate").agg(F.count(F.lit(1)).alias("attractions"))
