"""Cities with the most similar weather over the year.

Each city is a point of twelve months by four measures. A few cities serve as centres, and
every city belongs to its nearest one. Distances to the centres bound the distance between any
two cities, so a city is compared only with those groups that can hold one of its nearest, in
blocks of bounded size. The result is that of comparing all cities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.sources.tables import stored

MEASURES = ("avg_temperature_celsius", "avg_daily_sunshine_hours", "avg_daily_rainfall_mm", "avg_peak_uv_index")
# A measure that varies less than this says nothing about a city.
CONSTANT = 1e-9
# Distances equal to this many decimals are ties.
DECIMALS = 9
# Cities per block, about; and the most centres, whose distances to a city are held at once.
BLOCK = 1000
MAX_CENTRES = 256

POINT = "city string, point array<double>"
SIMILAR = "city string, similar_city string, distance double, tie double"


def climate_points(seasonal: DataFrame) -> DataFrame:
    """One point per city that has all twelve months without gaps, each measure in standard deviations."""
    whole = F.count_if(F.greatest(*[F.col(m).isNull().cast("int") for m in MEASURES]) == 0) == 12
    months = F.array_sort(F.collect_list(F.struct("month", *MEASURES))).alias("months")
    cities = stored(seasonal.groupBy("city").agg(months, whole.alias("whole")).where("whole").drop("whole"), "climates")
    spread = cities.select(F.inline("months")).agg(*[F.stddev_pop(m).alias(m) for m in MEASURES]).first()
    telling = [m for m in MEASURES if (spread[m] or 0.0) >= CONSTANT]
    scaled = F.transform("months", lambda m: F.array(*[m[name] / F.lit(spread[name]) for name in telling]).cast("array<double>"))
    return cities.select("city", F.flatten(scaled).alias("point"))


def _gaps(points: pd.Series, centres: np.ndarray) -> np.ndarray:
    """Distances of each point to each centre."""
    return np.stack([np.sqrt(((centres - p) ** 2).sum(axis=1)) for p in points])


def similar_cities(seasonal: DataFrame, n: int = 5, block: int = BLOCK) -> DataFrame:
    """(city, rank, similar_city, distance): the `n` nearest other cities of each, from one row per city and month.

    Equal distances rank by name. Cities with a missing month or measure take no part; with
    fewer than `n` others, all are listed.
    """
    cities = stored(climate_points(seasonal), "points")
    total = cities.count()
    if total == 0:
        return seasonal.sparkSession.createDataFrame([], "city string, rank int, similar_city string, distance double")
    # At most MAX_CENTRES rows reach the driver, here and in `groups`.
    chosen = cities.orderBy(F.xxhash64("city"), "city").limit(min(MAX_CENTRES, total // block + 1)).collect()
    centres = np.stack([r.point for r in chosen])

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            gaps = _gaps(batch.point, centres)
            yield batch.assign(home=gaps.argmin(axis=1), gap=gaps.min(axis=1))

    settled = stored(cities.mapInPandas(settle, f"{POINT}, home int, gap double"), "settled")
    groups = settled.groupBy("home").agg(F.max("gap").alias("radius"), F.count(F.lit(1)).alias("size")).collect()
    radius, parts = np.full(len(chosen), -np.inf), [0] * len(chosen)
    for g in groups:
        radius[g.home], parts[g.home] = g.radius, g.size // block + 1

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            gaps = _gaps(batch.point, centres)
            # Of the n + 1 nearest centres, n at least are other cities, and no farther than this.
            reach = np.sort(gaps, axis=1)[:, n] if len(chosen) > n else np.full(len(batch), np.inf)
            near = gaps - radius <= reach[:, None] + 10.0**-DECIMALS
            yield batch[["city", "point", "home"]].assign(visits=[np.flatnonzero(row).tolist() for row in near])

    counts = F.array(*[F.lit(p) for p in parts])
    own = F.struct(F.col("home").alias("group"), F.pmod(F.xxhash64("city"), F.get(counts, F.col("home"))).cast("int").alias("part"))
    blocks = settled.select("city", "point", own.alias("held"))
    calls = settled.mapInPandas(call, f"{POINT}, home int, visits array<int>").select("city", "point", own.alias("caller"), F.explode("visits").alias("group"))
    part = F.explode(F.sequence(F.lit(0), F.get(counts, F.col("group")) - 1)).alias("part")
    callers = stored(calls.select("city", "point", "caller", "group", part).select("city", "point", "caller", F.struct("group", "part").alias("block")), "calls")
    members = callers.select(F.col("caller").alias("wanted_by"), F.col("block").alias("held")).distinct().join(blocks, "held")

    def compare(callers: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        members = members.sort_values("city")
        names, points = members.city.to_numpy(), np.stack(members.point)
        found = []
        for city, point in zip(callers.city, callers.point):
            distance = np.sqrt(((points - point) ** 2).sum(axis=1))
            tie = distance.round(DECIMALS)
            best = [i for i in np.argsort(tie, kind="stable")[: n + 1] if names[i] != city][:n]
            found += [(city, names[i], distance[i], tie[i]) for i in best]
        return pd.DataFrame(found, columns=["city", "similar_city", "distance", "tie"])

    pairs = callers.groupBy("caller", "block").cogroup(members.groupBy("wanted_by", "held")).applyInPandas(compare, SIMILAR)
    rank = F.row_number().over(Window.partitionBy("city").orderBy("tie", "similar_city")).alias("rank")
    return pairs.select("city", rank, "similar_city", "distance").where(F.col("rank") <= n)
