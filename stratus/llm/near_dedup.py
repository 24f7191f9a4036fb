"""Near-duplicate texts by compressed MinHash registers, each link confirmed on full sets.

1. Every text becomes a set of word shingles and a sketch of 16-bit registers.
2. Texts that agree on a band of registers share a bucket. In each bucket all are compared
   with one of them: by the sketches first, then by their sets. Most groups of near copies
   are joined by these few comparisons.
3. Buckets that still hold texts of different groups are compared in full, in blocks.
4. Links of both steps give the connected groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.shingles import in_slices, shingle_sets
from stratus.operators.components import connected_components
from stratus.operators.groups import each_salt, salt_bits, salt_of, with_group_values
from stratus.sources.tables import read_table, stored

# With 48 bands of 6 registers, a pair at similarity 0.8 shares no band in 5 of ten million
# cases, one at 0.5 shares one in half of them.
BANDS = 48
BAND_REGISTERS = 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10

# Texts of a bucket that one task compares with each other, and their shingles together, about.
BLOCK = 512
BLOCK_SHINGLES = 1 << 20
# Shingles whose presence is held at a time while a block is compared.
COLUMNS = 4096

# For each register, all registers in an order of its own: where an empty one looks for a value.
LENDERS = np.random.default_rng(20).random((REGISTERS, REGISTERS)).argsort(axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty sorted set of hashes.

    A hash's leading part names its register, the rest is a fraction of which each register
    keeps the smallest: as the number of leading zeros and the ten bits after the first one.
    An empty register takes the value of the first non-empty one in its own order, so that
    short texts, too, agree on a register with the probability of their similarity.
    """
    scaled = (shingles >> np.uint64(32)) * np.uint64(REGISTERS)
    at = (scaled >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    fraction, exponent = np.frexp((scaled[first] & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5)
    mantissa = ((fraction - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64)
    sketch = np.zeros(REGISTERS, np.uint16)
    filled = np.zeros(REGISTERS, bool)
    sketch[at[first]] = ((32 - exponent) << MANTISSA_BITS) + mantissa
    filled[at[first]] = True
    empty = np.flatnonzero(~filled)
    for tried in (16, REGISTERS):
        lends = filled[LENDERS[empty, :tried]]
        found = lends.any(axis=1)
        sketch[empty[found]] = sketch[LENDERS[empty[found], lends[found].argmax(axis=1)]]
        empty = empty[~found]
    return sketch


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sketch rows, less the agreement that compression causes.

    Two different smallest hashes look equal if their leading zeros and mantissas are. The
    zeros' distribution follows from the number of shingles per register.
    """
    zeros = np.arange(33)
    halves = 2.0**-zeros

    def chance(n: np.ndarray) -> np.ndarray:
        load = np.maximum(n / REGISTERS, 1.0)[:, None]
        return np.exp(-load * halves / 2) - np.exp(-load * halves)

    collisions = (chance(n_a) * chance(n_b)).sum(axis=1) / (1 << MANTISSA_BITS)
    return ((a == b).mean(axis=1) - collisions) / (1 - collisions)


def _similar(common, n_a, n_b, percent: int):
    return 100 * common >= percent * (n_a + n_b - common)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace text by its set's fingerprint (node), size and registers."""
    for batch in in_slices(batches):
        sets = shingle_sets(batch["text"])
        made = {
            "node": pa.array([_fingerprint(s) for s in sets], pa.int64()),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "registers": pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary()),
        }
        kept = {c: batch[c] for c in batch.schema.names if c != "text"}
        yield pa.RecordBatch.from_pydict(kept | made)


def _fingerprint(shingles: np.ndarray) -> int | None:
    if not len(shingles):
        return None
    places = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int(((shingles ^ (shingles >> np.uint64(31))) * places).sum(dtype=np.uint64).astype(np.int64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace text by its set, as bytes."""
    for batch in in_slices(batches):
        kept = {c: batch[c] for c in batch.schema.names if c != "text"}
        yield pa.RecordBatch.from_pydict(kept | {"shingles": pa.array([s.tobytes() for s in shingle_sets(batch["text"])], pa.binary())})


def _confirm(percent: int):
    """Keep the pairs whose sketches look alike enough and whose sets are."""
    target = percent / 100

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = [np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, REGISTERS) for c in ("a_registers", "b_registers")]
            n_a, n_b = batch["a_n"].to_numpy(), batch["b_n"].to_numpy()
            # Five standard deviations below the target: fewer than one link in a million is lost.
            slack = 5 * np.sqrt(target * (1 - target) / np.minimum(np.maximum(n_a, n_b), REGISTERS))
            near = batch[estimated_similarity(*sketches, n_a, n_b) >= target - slack]
            common = [
                len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
                for a, b in zip(near["a_shingles"], near["b_shingles"])
            ]
            yield near.loc[_similar(np.array(common, np.int64), near["a_n"], near["b_n"], percent), ["a", "b"]]

    return confirm


def _link_block(percent: int):
    """Compare the texts of a block exactly; report links that join different groups."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # A shingle of one text adds nothing to an intersection. The rest is counted by
        # multiplying 0/1 matrices, a slice of shingles at a time.
        shared = np.flatnonzero(seen > 1)
        place = np.full(len(seen), -1)
        place[shared] = np.arange(len(shared))
        column = place[column]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, len(shared), COLUMNS):
            here = (column >= start) & (column < start + COLUMNS)
            present = np.zeros((len(sets), COLUMNS), np.float32)
            present[owner[here], column[here] - start] = 1
            common += present @ present.T
        _, group = np.unique(block["group"].to_numpy(), return_inverse=True)
        rows, cols = np.nonzero(np.triu(_similar(common, sizes[:, None], sizes[None, :], percent) & (group[:, None] != group[None, :])))
        _, first = np.unique(group[rows] * len(sets) + group[cols], return_index=True)
        node = block["node"].to_numpy()
        return pd.DataFrame({"a": node[rows[first]], "b": node[cols[first]]})

    return link


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def similar_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, row_key, n_shingles, component_id and keeper.

    Documents are linked when their sets of five-word shingles have a Jaccard similarity of
    at least `percent` / 100; component_id is the smallest id that links lead to. `keeper` is
    the row_key (a hash of id and text) of the document that stands for the group. Case A-Z
    is ignored. A text of fewer than five words is one shingle. A text without words is
    linked with nothing and is its own component. NULL ids never name a group that has
    another id. Repeated rows get the same answer. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), _row_key(id_col, text_col).alias("row_key"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketched = stored(rows.mapInArrow(_sketch, f"id {id_type}, row_key long, node long, n_shingles long, registers binary"), "sketches")

    # Texts with equal sets are one node of the graph, named by a 64-bit fingerprint.
    first = F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row_key"))
    nodes = stored(
        sketched.where("node IS NOT NULL")
        .withColumn("salt", salt_of(F.col("row_key")))
        .groupBy("node")
        .agg(first.alias("first"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"), salt_bits("salt").alias("salts")),
        "nodes",
    )
    band = lambda k: F.xxhash64(F.lit(k), F.substring("registers", 2 * BAND_REGISTERS * k + 1, 2 * BAND_REGISTERS))
    members = nodes.select("node", "n", F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("bucket"))
    # The text that a bucket's others are compared with: another one in each bucket.
    centre = F.min(F.col("node").bitwiseXOR(F.col("bucket")))
    shared = stored(with_group_values(members, ["bucket"], "node", F.col("members") > 1, members=F.count(F.lit(1)), centre=centre), "buckets")

    wanted = stored(
        shared.select("node").distinct().join(nodes, "node").select("node", "n", "registers", F.col("first.row_key").alias("row_key")), "wanted"
    )
    texts = rows.select("row_key", "text").join(wanted, "row_key").dropDuplicates(["node"])
    sets = stored(texts.drop("row_key").mapInArrow(_sets, "node long, n long, registers binary, shingles binary"), "sets")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("n", "registers", "shingles")])

    pairs = shared.select(F.col("node").alias("a"), F.col("centre").bitwiseXOR(F.col("bucket")).alias("b")).where("a <> b").distinct()
    near_centre = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(_confirm(percent), "a long, b long"), "links")

    # Two members have been compared already. More are settled once they are in one group.
    grouped = shared.where("members > 2").join(connected_components(near_centre), "node", "left")
    grouped = stored(grouped.select("bucket", "node", "n", F.coalesce("component", "node").alias("group")), "grouped")
    ends = {"low": F.min("group"), "high": F.max("group"), "members": F.count(F.lit(1)), "shingles": F.sum("n")}
    unsettled = with_group_values(grouped, ["bucket"], "node", F.col("low") != F.col("high"), **ends)
    # Long texts make for blocks of fewer texts, so that a block fits in a task's memory.
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.col("shingles") / BLOCK_SHINGLES))
    mine = F.pmod(F.xxhash64("node"), blocks)
    meetings = unsettled.select("bucket", "node", "group", mine.alias("mine"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    meetings = meetings.select("bucket", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "node", "group")
    rest = meetings.join(sets.select("node", "shingles"), "node").groupBy("bucket", "i", "j").applyInPandas(_link_block(percent), "a long, b long")

    components = connected_components(near_centre.unionByName(stored(rest, "more-links")))
    named = nodes.select("node", "first", "salts").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    answers = with_group_values(named, ["component"], "node", least=F.min("first")).select("node", "least", each_salt("salts").alias("salt"))
    light = sketched.select("id", "row_key", "node", "n_shingles", salt_of(F.col("row_key")).alias("salt"))
    return light.join(answers, ["node", "salt"], "left").select(
        F.col("id").alias(id_col),
        "row_key",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("component_id"),
        F.coalesce("least.row_key", "row_key").alias("keeper"),
    )


def drop_near_copies(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each group of near copies, columns unchanged.

    The one with the smallest id stays, once if its row is repeated. Texts without words all stay.
    """
    groups = similar_groups(docs, percent, id_col, text_col)
    kept = stored(groups.where("row_key = keeper").select("row_key", "n_shingles").distinct(), "kept")
    rows = docs.select(F.struct("*").alias("row"), _row_key(id_col, text_col).alias("row_key")).join(kept, "row_key")
    nth = F.row_number().over(Window.partitionBy("row_key").orderBy(F.xxhash64("row")))
    return rows.withColumn("nth", nth).where("nth = 1 OR n_shingles = 0").select("row.*")


def corpus_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of texts in the whole `documents` table that are at least 85 percent alike."""
    groups = similar_groups(read_table(spark, root, "documents"), 85)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
