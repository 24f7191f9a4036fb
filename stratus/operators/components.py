"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.operators.groups import with_group_values
from stratus.sources.tables import checkpoint_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    Alternates two steps until the links no longer change. First every node ties its larger
    neighbours to the smallest node it knows; then it ties itself and its smaller neighbours
    there. Paths shorten with each round, so the number of rounds grows with the logarithm
    of a component's size even for a long chain. What is left are stars around the smallest
    nodes. Links are checkpointed each round and never leave the executors. Nodes may be of
    any type that can be ordered.
    """
    checkpoint_root(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v")
    links = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("hash")).first()
        if state == before:
            break
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = with_group_values(both, ["u"], "v", low=F.min("v")).where("v > u")
        links = larger.select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct().checkpoint()
        smaller = with_group_values(links, ["u"], "v", low=F.min("v"))
        tied = smaller.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = tied.where("u <> v").distinct().checkpoint()
    roots = links.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
