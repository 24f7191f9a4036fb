"""Cut a corpus into shards of near equal size without splitting groups of equal texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table, stored

NUMBERED = "id long, size long, text_crc32 long, key binary, part int, nth long, before long"


def _number_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number a sorted partition's rows and add the bytes that lie before each."""
    part, rows, size = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ends = size + batch["size"].cumsum()
        yield batch.assign(part=part, nth=range(rows, rows + len(batch)), before=ends - batch["size"])
        if len(batch):
            rows, size = rows + len(batch), int(ends.iloc[-1])


def ordered_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents in one global order: equal texts side by side, then by id.

    Adds `row_no`, the row's place in that order, and `start`, the bytes before it. The
    order is by ranges of (text digest, id), so even one text's copies spread over tasks.
    The driver only sees one pair of sums per partition.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("key"),
        ),
        "sizes",
    )
    in_order = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    numbered = stored(in_order.mapInPandas(_number_rows, NUMBERED), "numbered")
    sums = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).orderBy("part").collect()
    offsets, row_no, start = [], 0, 0
    for part in sums:
        offsets.append((part["part"], row_no, start))
        row_no, start = row_no + part["rows"], start + part["bytes"]
    by_part = docs.sparkSession.createDataFrame(offsets, "part int, rows_before long, bytes_before long")
    return numbered.join(F.broadcast(by_part), "part").select(
        "id",
        "size",
        "text_crc32",
        "key",
        (F.col("rows_before") + F.col("nth")).alias("row_no"),
        (F.col("bytes_before") + F.col("before")).alias("start"),
    )


class Boundaries:
    """Where a shard may end: the byte offsets at which a group starts, and the total.

    Holds runs of neighbouring offsets as (first, last, count). Questions that fall inside
    a run of more than two are answered as if any offset were allowed there, and the run
    is noted in `open`; `refine` then splits the noted runs with one Spark job. So a few
    hundred runs stand in for all groups of the corpus.
    """

    def __init__(self, starts: DataFrame, total: int, fan_out: int = 1024):
        self.starts, self.total, self.fan_out, self.open = starts, total, fan_out, set()
        self.runs = sorted([*self._split([(0, total - 1)]), (total, total, 1)])

    def _split(self, spans: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        cell = F.lit(None).cast("long")
        for k, (first, last) in enumerate(spans):
            width = (last - first) // self.fan_out + 1
            inside = F.col("start").between(first, last)
            cell = F.when(inside, F.lit(k * self.fan_out) + F.floor((F.col("start") - first) / width)).otherwise(cell)
        cells = self.starts.select("start", cell.alias("cell")).where("cell IS NOT NULL").groupBy("cell")
        runs = cells.agg(F.min("start").alias("first"), F.max("start").alias("last"), F.count(F.lit(1)).alias("n"))
        return [(r["first"], r["last"], r["n"]) for r in runs.collect()]

    def at_most(self, x: int) -> int:
        """The largest boundary that is no greater than x (0 <= x)."""
        first, last, n = run = self.runs[bisect_right(self.runs, x, key=lambda r: r[0]) - 1]
        if x >= last:
            return last
        if n == 2 or x == first:
            return first
        self.open.add(run)
        return x

    def at_least(self, x: int) -> int:
        """The smallest boundary that is no less than x (x <= total)."""
        first, last, n = run = self.runs[bisect_left(self.runs, x, key=lambda r: r[1])]
        if x <= first:
            return first
        if n == 2 or x == last:
            return last
        self.open.add(run)
        return x

    def refine(self) -> None:
        spans = sorted(self.open)
        self.runs = sorted([r for r in self.runs if r not in self.open] + self._split([(first, last) for first, last, _ in spans]))
        self.open = set()


def _fits(bounds: Boundaries, capacity: int, n_shards: int) -> bool:
    """Greedy check: fill each shard up to `capacity`; does everything fit?"""
    at = 0
    for _ in range(n_shards):
        at = bounds.at_most(min(at + capacity, bounds.total))
    return at == bounds.total


def minimax_cuts(bounds: Boundaries, n_shards: int) -> list[int]:
    """The n_shards - 1 inner cuts of a partition whose largest shard is as small as possible.

    The smallest capacity is found by binary search. Many partitions meet it; this one
    cuts nearest to an even share of what is left, as far as the rest still fits.
    """
    while True:
        low, high = -(-bounds.total // n_shards), bounds.total
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if _fits(bounds, middle, n_shards) else (middle + 1, high)
        bounds.open.clear()
        _fits(bounds, low, n_shards)
        if not bounds.open:
            earliest = [bounds.total]
            for _ in range(n_shards - 1):
                earliest.append(bounds.at_least(max(earliest[-1] - low, 0)))
            cuts = [0]
            for left in range(n_shards, 1, -1):
                even = cuts[-1] + (bounds.total - cuts[-1]) // left
                below, above = bounds.at_most(even), bounds.at_least(even)
                nearest = below if even - below <= above - even else above
                cuts.append(max(min(nearest, bounds.at_most(min(cuts[-1] + low, bounds.total))), earliest[left - 1]))
            if not bounds.open:
                return cuts[1:]
        bounds.refine()


def assign_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its size, checksum, shard (0 to n_shards - 1) and slot in it.

    A size is the text's UTF-8 bytes plus 1; a NULL text has none and groups with the
    empty one. Equal texts share a shard, so a text whose copies outweigh an even share
    makes its shard as large as the copies are. Slots count from 0 without gaps. A NULL id
    sorts first, and repeated rows keep a slot each. An empty table gives no rows.
    """
    rows = ordered_rows(docs, id_col, text_col)
    starts = stored(rows.groupBy("key").agg(F.min("start").alias("start"), F.sum("size").alias("size")).drop("key"), "groups")
    total = starts.agg(F.sum("size")).first()[0] or 0
    cuts = minimax_cuts(Boundaries(starts, total), n_shards) if total else []
    shard = sum((F.when(F.col("start") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    placed = rows.withColumn("shard", shard)
    first = {r.shard: r.row_no for r in placed.groupBy("shard").agg(F.min("row_no").alias("row_no")).collect()}
    first_row = F.element_at(F.array(*[F.lit(first.get(k, 0)).cast("long") for k in range(n_shards)]), F.col("shard") + 1)
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row_no") - first_row).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents, whose ids must be unique, as Parquet folders `shard=0` and so on under `path`."""
    shards = assign_shards(docs, n_shards, id_col, text_col).select(id_col, "shard", "slot")
    ordered = docs.join(shards, id_col).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """The whole `documents` table in eight shards of near equal bytes."""
    shards = assign_shards(read_table(spark, root, "documents"), 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
