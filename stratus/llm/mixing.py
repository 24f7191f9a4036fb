"""Mix sources to target weights by temperature, then schedule the mix as block permutations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.frames import BLANKS
from stratus.sources.tables import read_table, stored

# Each source is cut into this many blocks; a pass over a source is a permutation of them.
BLOCKS = 64


def token_estimate(text: str) -> Column:
    """Words of a text plus one for its end, so that even an empty text weighs something."""
    return (F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(f"[^{BLANKS}]+")) + 1).cast("long")


def solve_exponent(sources: DataFrame, target_entropy: float | None = None, max_repetition: float | None = None) -> float:
    """The exponent in [0, 1] that meets one target when source shares are raised to it.

    An exponent of 1 keeps the shares of `sources` (column `tokens`), 0 makes them equal. On
    the way down, the mix's entropy and the passes over its smallest source both grow.
    `target_entropy` is a part of the greatest entropy possible, `max_repetition` the most
    passes over any source while the largest has one. An unreachable target gives 0 or 1.

    The interval is narrowed by bisection, with fifteen inner points evaluated per pass
    over the sources, so only sums reach the driver, however many sources there are.
    """
    if (target_entropy is None) == (max_repetition is None):
        raise ValueError("give either target_entropy or max_repetition")
    size = sources.agg(
        F.sum("tokens").alias("all"), F.min("tokens").alias("least"), F.max("tokens").alias("most"), F.count(F.lit(1)).alias("n")
    ).first()
    if not size.n or size.least == size.most:
        return 1.0
    share = F.col("tokens") / F.lit(size["all"])

    def too_even(points: list[float]) -> list[bool]:
        if max_repetition is not None:
            return [(size.most / size.least) ** (1 - e) > max_repetition for e in points]
        sums = sources.agg(*[c for e in points for c in (F.sum(share**e), F.sum(share**e * F.log(share)))]).first()
        entropies = [math.log(z) - e * s / z for e, z, s in zip(points, sums[::2], sums[1::2])]
        return [h > target_entropy * math.log(size.n) for h in entropies]

    low, high = 0.0, 1.0
    for _ in range(6):
        points = [low + (high - low) * k / 16 for k in range(17)]
        above = sum(too_even(points))
        if above in (0, 17):
            return points[min(above, 16)]
        low, high = points[above - 1], points[above]
    return high if max_repetition is not None else low


def block_schedule(blocks: DataFrame, exponent: float) -> DataFrame:
    """When each block of each source is read: source_key, block, reads (epoch, begins, span).

    `blocks` has source_key, block and tokens. The largest source is read once; another gets
    as many passes as its weight asks for. Each pass goes through the blocks in an order of
    its own, and the last one ends where the source's token budget does, to half a block.
    """
    source = Window.partitionBy("source_key")
    in_pass = Window.partitionBy("source_key", "epoch").orderBy(F.xxhash64("source_key", "epoch", "block"), "block")
    totals = blocks.groupBy("source_key").agg(F.sum("tokens").alias("total"))
    most = totals.agg(F.max("total")).first()[0] or 1
    passes = F.pow(F.col("total") / most, F.lit(exponent - 1))
    planned = (
        blocks.withColumn("total", F.sum("tokens").over(source))
        .withColumn("passes", passes)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.col("passes") - 1e-9).cast("int") - 1)))
        .withColumn("through", F.sum("tokens").over(in_pass.rowsBetween(Window.unboundedPreceding, 0)))
    )
    full = F.col("epoch") + 1 <= F.col("passes") + 1e-9
    in_budget = full | (F.col("through") - F.col("tokens") / 2 <= (F.col("passes") - F.col("epoch")) * F.col("total"))
    # Where in its source's part of the mix a read begins and ends, from 0 to 1.
    begins = (F.col("epoch") + (F.col("through") - F.col("tokens")) / F.col("total")) / F.col("passes")
    read = F.struct("epoch", begins.alias("begins"), (F.col("tokens") / F.col("total") / F.col("passes")).alias("span"))
    return planned.where(in_budget).groupBy("source_key", "block").agg(F.sort_array(F.collect_list(read)).alias("reads"))


def schedule_documents(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text", **target: float) -> DataFrame:
    """Every document as struct `row`, once for each time that the mix reads it.

    Adds epoch (passes over its source before this one) and position from 0 to about 1: read
    in that order, any stretch of the mix has the target weights. Every document is read at least
    once. A NULL source mixes as the source "". Repeated rows are documents of their own.
    `target` is max_repetition or target_entropy.
    """
    placed = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_key"),
        F.pmod(F.xxhash64(F.col(id_col), F.lit("block")), F.lit(BLOCKS)).cast("int").alias("block"),
    )
    tokens = placed.select("source_key", "block", token_estimate(f"row.{text_col}").alias("tokens"))
    blocks = stored(tokens.groupBy("source_key", "block").agg(F.sum("tokens").alias("tokens")), "blocks")
    exponent = solve_exponent(blocks.groupBy("source_key").agg(F.sum("tokens").alias("tokens")), **target)
    # Stored, so that Spark knows its size: it broadcasts a small schedule and shuffles otherwise.
    schedule = stored(block_schedule(blocks, exponent), "schedule")
    within = F.pmod(F.xxhash64(F.col(f"row.{id_col}"), F.col("read.epoch")), F.lit(1 << 20)) / (1 << 20)
    return (
        placed.join(schedule, ["source_key", "block"])
        .withColumn("read", F.explode("reads"))
        .select("row", F.col("read.epoch").alias("epoch"), (F.col("read.begins") + within * F.col("read.span")).alias("position"))
    )


def mix_documents(docs: DataFrame, source_col: str = "source", **target: float) -> DataFrame:
    """The documents as the mix reads them: columns unchanged, rows of small sources repeated."""
    return schedule_documents(docs, source_col, **target).select("row.*")


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """The whole `documents` table as a mix in which no source is read more than four times."""
    mixed = schedule_documents(read_table(spark, root, "documents"), max_repetition=4.0)
    return mixed.select("row.doc_id", "row.source", "epoch", "position")
