"""Points of interest: latest search per city, flattening, two-pass dedup and categories.

Dedup semantics: pass 1 keeps one place per (city, lat, lon rounded to 3 decimals),
pass 2 keeps one place per (city, name) among the pass-1 survivors. "Proximity" is a
fixed grid, so neighbours across a cell edge both survive, and the passes do not
commute. Within a group the first place by (rate desc NULLS LAST, dist, id) wins, and
the losers' tags are discarded. Empty or absent names are NULL, and a city's NULL
names form one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import TOP_LEVEL_KINDS, geo_cell, split_tags, top_level_tags

SILVER_ACTIVITY_COLUMNS = ("id", "city", "name", "feature", "dist", "rate", "kinds", "lat", "lon")


def place_order() -> list[Column]:
    """Total order within a dedup group: best rate first, then nearest, then id."""
    return [F.col("rate").desc_nulls_last(), F.col("dist").asc_nulls_last(), F.col("id").asc_nulls_last()]


def latest_valid_search(docs: DataFrame) -> DataFrame:
    """Per city, the valid search with the latest landed_at, then greatest load_id.

    `max_by` keeps one candidate per city on the map side, so a city loaded many
    times never gathers all its documents in one task.
    """
    valid = docs.where(F.col("reason").isNull())
    pick = F.max_by(F.struct("file_key", "load_id", "landed_at", "features"), F.struct("landed_at", "load_id"))
    return valid.groupBy("city").agg(pick.alias("d")).select("city", "d.*")


def flatten_features(searches: DataFrame, *carry: str) -> DataFrame:
    """One silver row per GeoJSON feature; an empty list gives no rows.

    `carry` names columns to keep in front; `position` is the feature's place in its list.
    id = properties.xid, feature = the feature's type, lat = coordinates[1] and
    lon = coordinates[0]; an empty or absent name becomes NULL; rate is an integer.
    """
    f = F.col("f")
    p = f["properties"]
    coords = f["geometry"]["coordinates"]
    name = p["name"]
    kept = [c for c in carry if c != "position"]
    return searches.select(*kept, "city", F.posexplode("features").alias("position", "f")).select(
        *carry,
        p["xid"].alias("id"),
        "city",
        F.when(name != "", name).alias("name"),
        f["type"].alias("feature"),
        p["dist"].try_cast("double").alias("dist"),
        p["rate"].try_cast("double").try_cast("int").alias("rate"),
        p["kinds"].alias("kinds"),
        F.get(coords, 1).alias("lat"),
        F.get(coords, 0).alias("lon"),
    )


def load_changes(searches: DataFrame) -> DataFrame:
    """Places that differ between each search of a file and the one before it.

    `searches` are valid ones, each landed row once. A place is 'added', 'removed' or
    'changed' (name, rate, kinds or coordinates; distance is ignored). Every place is sent
    to its own search and to the next one, where a single aggregation lays both side by side.
    """
    in_order = Window.partitionBy("file_key").orderBy("landed_at", "load_id")
    loads = searches.select("file_key", "load_id", "landed_at").select(
        "file_key", "load_id", F.lag("load_id").over(in_order).alias("previous_load_id"), F.lead("load_id").over(in_order).alias("next_load_id")
    )
    compared = F.struct("name", "rate", "kinds", "lat", "lon")
    places = flatten_features(searches, "file_key", "load_id", "position").where(F.col("id").isNotNull())
    places = places.groupBy("file_key", "load_id", "id").agg(F.min_by(F.struct("city", compared.alias("v")), "position").alias("p"))
    known = places.join(loads, ["file_key", "load_id"])
    later = known.where(F.col("previous_load_id").isNotNull()).select(
        "file_key", "load_id", "id", "previous_load_id", F.col("p").alias("new"), F.lit(None).cast(known.schema["p"].dataType).alias("old")
    )
    earlier = known.where(F.col("next_load_id").isNotNull()).select(
        "file_key", F.col("next_load_id").alias("load_id"), "id", F.col("load_id").alias("previous_load_id"),
        F.lit(None).cast(known.schema["p"].dataType).alias("new"), F.col("p").alias("old"),
    )
    sides = later.unionByName(earlier).groupBy("file_key", "load_id", "id", "previous_load_id")
    both = sides.agg(F.max("new").alias("new"), F.max("old").alias("old"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~F.col("new.v").eqNullSafe(F.col("old.v")), "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "file_key", "load_id", "id", "previous_load_id", F.coalesce("new.city", "old.city").alias("city"), "change",
        F.col("old.v.rate").alias("old_rate"), F.col("new.v.rate").alias("new_rate"),
    )


def activities_silver(docs: DataFrame) -> DataFrame:
    """Silver activities from parsed POI documents: each city's latest valid search."""
    return flatten_features(latest_valid_search(docs))


def _first_per(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*place_order())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_by_geo_cell(pois: DataFrame, decimals: int = 3) -> DataFrame:
    """Keep the first place per (city, rounded lat, rounded lon).

    Output keeps the unrounded coordinates. `row_number() = 1` plans a group limit on
    both sides of the shuffle, so a crowded cell ships one candidate per task.
    """
    rlat, rlon = geo_cell("lat", "lon", decimals)
    cells = pois.withColumn("_clat", rlat).withColumn("_clon", rlon)
    return _first_per(cells, ["city", "_clat", "_clon"]).drop("_clat", "_clon")


def dedup_by_name(pois: DataFrame) -> DataFrame:
    """Keep the first place per (city, name), exact and case-sensitive."""
    return _first_per(pois, ["city", "name"])


def attractions(silver: DataFrame, decimals: int = 3) -> DataFrame:
    """fact_city_attractions: the cell pass, then the name pass."""
    return dedup_by_name(dedup_by_geo_cell(silver, decimals)).select(*SILVER_ACTIVITY_COLUMNS)


def _order_key() -> Column:
    """A struct whose ascending order is `place_order`, for min-based winners."""
    return F.struct(
        F.col("rate").isNull().alias("_r0"),
        (-F.col("rate")).alias("_r1"),
        F.col("dist").isNull().alias("_d0"),
        F.col("dist").alias("_d1"),
        F.col("id").isNull().alias("_i0"),
        F.col("id").alias("_i1"),
    )


def _losers(df: DataFrame, keys: list[str], pass_name: str) -> tuple[DataFrame, DataFrame]:
    """Split a dedup pass into (survivors, removed rows with the winning id).

    The winner of each group is a partially aggregated minimum of the order key, so a
    crowded group (such as a city's unnamed places) is reduced on the map side; rows
    are then matched to their group's winner by an equi-join on the group keys.
    """
    ranked = df.withColumn("_k", _order_key())
    winners = ranked.groupBy(*keys).agg(F.min(F.struct("_k", "id")).alias("_w")).select(
        *keys, F.col("_w._k").alias("_wk"), F.col("_w.id").alias("kept_id")
    )
    matched = ranked.join(winners, [ranked[k].eqNullSafe(winners[k]) for k in keys]).drop(*[winners[k] for k in keys])
    survivors = matched.where(F.col("_k") == F.col("_wk")).drop("_k", "_wk", "kept_id")
    removed = matched.where(F.col("_k") != F.col("_wk")).select(
        "id", "city", "name", "rate", F.lit(pass_name).alias("pass"), "kept_id"
    )
    return survivors, removed


def dedup_removed(silver: DataFrame, decimals: int = 3) -> DataFrame:
    """Audit of the places the two passes remove, with the pass and the winning id."""
    rlat, rlon = geo_cell("lat", "lon", decimals)
    cells = silver.withColumn("_clat", rlat).withColumn("_clon", rlon)
    survivors, lost_cell = _losers(cells, ["city", "_clat", "_clon"], "cell")
    _, lost_name = _losers(survivors.drop("_clat", "_clon"), ["city", "name"], "name")
    return lost_cell.unionByName(lost_name)


def explode_kinds(pois: DataFrame) -> DataFrame:
    """One row per comma-separated tag, trimmed; repeats stay repeated."""
    return pois.withColumn("kind", F.explode(split_tags("kinds")))


def tag_top_level(pois: DataFrame, kinds=TOP_LEVEL_KINDS) -> DataFrame:
    """One row per top-level category tag occurrence, repeats kept."""
    return pois.withColumn("kind", F.explode(top_level_tags("kinds", kinds)))


def activities_by_category(attr: DataFrame, kinds=TOP_LEVEL_KINDS) -> DataFrame:
    """fact_city_activities_by_category: one row per kept tag occurrence."""
    return tag_top_level(attr, kinds).select("city", "name", "kind", "rate", "dist", "lat", "lon")


def activity_counts(attr: DataFrame, kinds=TOP_LEVEL_KINDS) -> DataFrame:
    """fact_activity_counts: distinct attraction ids per (city, kind)."""
    return tag_top_level(attr, kinds).groupBy("city", "kind").agg(
        F.countDistinct("id").alias("attraction_count")
    )


def without_category(attr: DataFrame, kinds=TOP_LEVEL_KINDS) -> DataFrame:
    """Attractions with none of the top-level categories among their tags, or no tags at all."""
    return attr.where(F.coalesce(F.size(top_level_tags("kinds", kinds)), F.lit(0)) <= 0).select("id", "city", "name", "kinds")


def uncategorized_kinds(attr: DataFrame, kinds=TOP_LEVEL_KINDS) -> DataFrame:
    """Tags outside the category list, with the distinct attractions carrying each."""
    tags = explode_kinds(attr).where(~F.col("kind").isin(*kinds))
    return tags.groupBy("kind").agg(F.count_distinct("city", "id").alias("attraction_count"))


def kind_cooccurrence(attr: DataFrame, kinds=TOP_LEVEL_KINDS) -> DataFrame:
    """Pairs of categories on one attraction (kind_a < kind_b), distinct attractions each.

    An attraction holds at most len(kinds) categories, so it yields at most
    C(12, 2) = 66 pairs: the pair list is bounded per row.
    """
    cats = F.array_sort(F.array_distinct(top_level_tags("kinds", kinds)))
    with_cats = attr.select("city", "id", cats.alias("c"))
    pairs = F.flatten(
        F.transform(
            F.col("c"),
            lambda a, i: F.transform(
                F.slice(F.col("c"), i + 2, F.greatest(F.size(F.col("c")) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("kind_a"), b.alias("kind_b")),
            ),
        )
    )
    exploded = with_cats.select("city", "id", F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.kind_a").alias("kind_a"), F.col("p.kind_b").alias("kind_b")).agg(
        F.count_distinct("city", "id").alias("attractions")
    )


# Export order of each published table as (column, descending), applied once just
# before the write.
EXPORT_ORDER = {
    "fact_city_attractions": (("city", False), ("rate", True)),
    "fact_city_activities_by_category": (("city", False), ("name", False), ("kind", False), ("rate", True)),
    "fact_activity_counts": (("city", False), ("attraction_count", True)),
}


def sort_for_export(df: DataFrame, table: str) -> DataFrame:
    """Order a POI fact for export by its table's export order (a range-partitioned sort)."""
    return df.orderBy(*[F.col(c).desc() if desc else F.col(c) for c, desc in EXPORT_ORDER[table]])


def preview_rows(df: DataFrame, order: list[Column], n: int = 30) -> DataFrame:
    """The first n rows in a required total order, with their 1-based rank.

    Plans as a top-k (`TakeOrderedAndProject`); the rank window then sees n rows only.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)
