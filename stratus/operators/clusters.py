"""Connected components of places linked by short great-circle distances.

Places meet on a grid of cubes so small that all places of one cube are within the link
distance: they belong together without being compared. Only neighbouring cubes are, and
only until one close pair of places is found.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import split_tags
from stratus.functions.geo import chord_for_distance, cube_of, haversine_m, neighbour_cubes
from stratus.operators.components import connected_components
from stratus.operators.groups import with_group_values
from stratus.sources.tables import stored

# Two cubes with at most so many pairs of places between them are compared place by place;
# fuller ones are first cut into smaller cubes.
PAIRS_COMPARED = 1024
# Room for rounding where a distance is judged by cubes alone.
EXACTNESS = 1e-9


def _cubes(places: DataFrame, side: float) -> DataFrame:
    """(city, cube, first, n): the cubes that hold places, each with its smallest id."""
    return places.groupBy("city", cube_of(F.col("lat"), F.col("lon"), side).alias("cube")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))


def _sides(cubes: DataFrame, name: str) -> DataFrame:
    return cubes.select("city", *[F.col(c).alias(f"{name}_{c}") for c in cubes.columns if c != "city"])


def _distance_in_cubes(grow: int) -> Column:
    """Least (grow = -1) or greatest (grow = 1) distance between points of cubes a and b, in sides."""
    steps = [F.greatest(F.abs(F.col(f"a_cube.{c}") - F.col(f"b_cube.{c}")) + grow, F.lit(0)) for c in ("cx", "cy", "cz")]
    return F.sqrt(sum((s * s for s in steps[1:]), steps[0] * steps[0]))


def proximity_links(places: DataFrame, link_m: float) -> DataFrame:
    """Links (city, id, nid) that join all places of a city which chains of steps up to link_m join.

    There is one link per place and per pair of neighbouring cubes at most, not one per close
    pair, so a crowded spot costs no more than its places. Two full cubes are cut in halves
    again and again, as long as neither a close pair nor a gap between them is certain.
    Places without an id or a coordinate have no links.
    """
    chord = chord_for_distance(link_m)
    side = chord * (1 - EXACTNESS) / math.sqrt(3)
    located = places.select("city", "id", "lat", "lon").dropna()
    located = stored(located.withColumn("cube", cube_of(F.col("lat"), F.col("lon"), side)), "located")
    within = with_group_values(located, ["city", "cube"], "id", first=F.min("id")).where("id <> first")
    found = [within.select("city", "id", F.col("first").alias("nid"))]

    # From here on, places at the very same coordinates count as one.
    spots = stored(located.groupBy("city", "lat", "lon").agg(F.min("id").alias("id")), "spots")
    cubes = with_group_values(_cubes(spots, side), ["city"], "first", having=F.col("cubes") > 1, cubes=F.count(F.lit(1))).drop("cubes")
    cubes = stored(cubes, "cubes")
    # One direction of each pair of neighbours; further cubes are out of reach.
    steps = [s for s in product(range(-2, 3), repeat=3) if s > (0, 0, 0)]
    moved = F.array(*[F.struct(*[(F.col(f"a_cube.{c}") + d).alias(c) for c, d in zip(("cx", "cy", "cz"), s)]) for s in steps])
    # Never a broadcast: the planner does not know how many rows the neighbours make.
    pairs = _sides(cubes, "a").withColumn("b_cube", F.explode(moved)).join(_sides(cubes, "b").hint("merge"), ["city", "b_cube"])
    pairs = stored(pairs.withColumns({"id": F.col("a_first"), "nid": F.col("b_first")}), "cube-pairs")
    while True:
        at = spots.select("city", "lat", "lon", cube_of(F.col("lat"), F.col("lon"), side).alias("cube"))
        few = pairs.where(F.col("a_n") * F.col("b_n") <= PAIRS_COMPARED).select("city", "a_cube", "b_cube", "id", "nid")
        met = few.join(_sides(at, "a"), ["city", "a_cube"]).join(_sides(at, "b"), ["city", "b_cube"])
        close = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(float(link_m))
        found.append(stored(met.where(close).select("city", "id", "nid").distinct(), "links"))
        many = pairs.where(F.col("a_n") * F.col("b_n") > PAIRS_COMPARED).join(found[-1], ["city", "id", "nid"], "left_anti")
        if many.isEmpty():
            break
        side /= 2
        whole = F.struct(*[F.shiftright(f"cube.{c}", 1).alias(c) for c in ("cx", "cy", "cz")])
        halves = _cubes(spots, side).withColumn("whole", whole)
        a, b = _sides(halves, "a"), _sides(halves, "b")
        cut = many.select("city", "id", "nid", F.col("a_cube").alias("a_whole"), F.col("b_cube").alias("b_whole"))
        cut = cut.join(a, ["city", "a_whole"]).join(b, ["city", "b_whole"]).where(_distance_in_cubes(-1) * side <= chord * (1 + EXACTNESS))
        cut = stored(cut.withColumn("sure", _distance_in_cubes(1) * side <= chord * (1 - EXACTNESS)), "cut-pairs")
        found.append(stored(cut.where("sure").select("city", "id", "nid").distinct(), "links"))
        pairs = stored(cut.join(found[-1], ["city", "id", "nid"], "left_anti"), "cube-pairs")
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links


def proximity_clusters(spark: SparkSession, places: DataFrame, link_m: float = 25.0) -> DataFrame:
    """Each place's cluster (smallest id in its component) and the cluster's size.

    A place without an id or a coordinate is a cluster of its own.
    """
    links = proximity_links(places, link_m).select(F.struct("city", "id").alias("a"), F.struct("city", F.col("nid").alias("id")).alias("b"))
    linked = stored(connected_components(links).select("node.city", "node.id", F.col("component.id").alias("cluster_id")), "clusters")
    sizes = linked.groupBy("city", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    known = places.select("city", "id")
    each = known.dropna(subset=["id"]).distinct().unionByName(known.where("id IS NULL"))
    return each.join(linked.join(sizes, ["city", "cluster_id"]), ["city", "id"], "left").select(
        "city", "id", F.coalesce("cluster_id", "id").alias("cluster_id"), F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size")
    )


def _merged(members: DataFrame, by: list[str], id_col: str, details: list[str], order: list[str]) -> DataFrame:
    """One record per group: ids of its members, details of the first by `order`, the tags of all.

    The best rated member comes first, then the least by `order`; NULLs are last.
    """
    keys = [F.struct(F.isnull("rate"), -F.col("rate")), *[F.struct(F.isnull(c), c) for c in order]]
    best = F.min_by(F.struct(*details), F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)]))
    tags = F.array_distinct(F.flatten(F.collect_list(F.coalesce(split_tags("kinds"), F.array().cast("array<string>")))))
    merged = members.groupBy(*by).agg(F.array_sort(F.collect_list(id_col)).alias("members"), best.alias("best"), tags.alias("tags"))
    return merged.select(*by, "members", "best.*", F.array_sort(F.filter("tags", lambda t: t != "")).alias("kinds"))


def landmarks(catalog: DataFrame, link_m: float = 111.0) -> DataFrame:
    """One record per real landmark, of which the catalogue may hold several map objects.

    Places of the same name (outer spaces and case aside) within `link_m` belong together,
    over chains of any length; a place without a name stands alone. The record is named by
    its smallest xid, takes its details from the best rated member, then the smallest xid,
    and keeps the tags of all.
    """
    name = F.lower(F.trim("name"))
    named = catalog.where(name != "").select(name.alias("city"), F.col("xid").alias("id"), "lat", "lon")
    linked = connected_components(proximity_links(named, link_m), "id", "nid")
    placed = catalog.join(linked.withColumnRenamed("node", "xid"), "xid", "left").withColumn("landmark_id", F.coalesce("component", "xid"))
    return _merged(placed, ["landmark_id"], "xid", ["name", "lat", "lon", "rate"], ["xid"])


def resolved_attractions(places: DataFrame, link_m: float = 111.0) -> DataFrame:
    """One record per landmark of a city whose search lists it several times, such as a castle and its gate.

    Two places belong together if they are at most `link_m` apart and all words of one name are
    in the other's, over chains of any length. Records are made as in `landmarks`, of equally
    rated members from the nearest. `places` has one row per city and id. All places of a city
    come from one landed search, which bounds the pairs compared.
    """
    side = chord_for_distance(link_m) * (1 + EXACTNESS)
    words = F.array_distinct(F.filter(F.split(F.lower("name"), " "), lambda w: w != ""))
    named = places.select("city", "id", "lat", "lon", words.alias("words")).dropna().where(F.size("words") > 0)
    around = _sides(named, "a").withColumn("cube", F.explode(neighbour_cubes(F.col("a_lat"), F.col("a_lon"), side)))
    others = _sides(named, "b").withColumn("cube", cube_of(F.col("b_lat"), F.col("b_lon"), side))
    close = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(float(link_m))
    # The shorter name comes first, so one direction is enough.
    alike = F.size(F.array_except("a_words", "b_words")) == 0
    # Never a broadcast: the planner does not know how many rows the neighbours make.
    pairs = around.join(others.hint("merge"), ["city", "cube"]).where((F.col("a_id") != F.col("b_id")) & close & alike)
    nodes = pairs.select(F.struct("city", F.col("a_id").alias("id")).alias("a"), F.struct("city", F.col("b_id").alias("id")).alias("b"))
    linked = connected_components(nodes).select("node.city", "node.id", F.col("component.id").alias("landmark_id"))
    placed = places.join(linked, ["city", "id"], "left").withColumn("landmark_id", F.coalesce("landmark_id", "id"))
    return _merged(placed, ["city", "landmark_id"], "id", ["name", "rate", "dist", "lat", "lon"], ["dist", "id"])
