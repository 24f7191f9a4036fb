"""Exact deduplication of texts that stays even when one text holds much of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.frames import ascii_lower
from stratus.operators.groups import each_salt, salt_bits, salt_of
from stratus.sources.tables import read_table


def _group_table(rows: DataFrame) -> DataFrame:
    """Per text: its digest, largest id, group size and the salts of its rows.

    `rows` has id, text, digest and salt. Equal texts are combined three times: within
    each task before the shuffle, within a salted share of their digest, and across the
    shares. The text itself is part of the key each time, so full content is compared,
    and no task receives more than one row per share or map task for one text.
    """
    shares = rows.groupBy("digest", "salt", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return (
        shares.groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), salt_bits("salt").alias("salts"))
        .drop("text")
    )


def _keyed(docs: DataFrame, id_col: str, text_col: str, normalize, *carry: Column) -> DataFrame:
    text = F.coalesce(normalize(F.col(text_col)), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("id"), text.alias("text"), *carry)
    return keyed.withColumns({"digest": F.sha2("text", 256), "salt": salt_of(F.col("id"))})


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalize=ascii_lower) -> DataFrame:
    """One row per document with the copy of its text that stays.

    Returns id, keep_id (the largest id among equal normalized texts), group_size, kept
    and text_sha256. A NULL text equals an empty one. A NULL id never wins over another
    id; if all ids of a group are NULL, keep_id is NULL and every row is marked as kept.
    Rows that repeat an id and its text get the same answer. An empty table gives no rows.
    """
    keyed = _keyed(docs, id_col, text_col, normalize)
    groups = _group_table(keyed).select("digest", "keep_id", "group_size", each_salt("salts").alias("salt"))
    found = keyed.select("id", "digest", "salt").join(groups, ["digest", "salt"])
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", normalize=ascii_lower) -> DataFrame:
    """The documents with one row left of each normalized text, all columns unchanged.

    The row with the largest id stays. Where several rows carry that id, or no row has
    one, a single row of them stays. Extra columns may have any name.
    """
    hashed = lambda name: F.xxhash64(name).alias("id_hash")
    winners = _group_table(_keyed(docs, id_col, text_col, normalize)).select("digest", hashed("keep_id"))
    rows = _keyed(docs, id_col, text_col, normalize, F.struct("*").alias("row")).select("digest", hashed("id"), "row")
    # Rows of one text and id lie together after the join, so this needs no further shuffle.
    first = F.row_number().over(Window.partitionBy("digest", "id_hash").orderBy(F.xxhash64("row")))
    return rows.join(winners, ["digest", "id_hash"]).withColumn("nth", first).where("nth = 1").select("row.*")


def corpus_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies in the whole `documents` table, letter case A-Z ignored."""
    return exact_copies(read_table(spark, root, "documents"))


# The same result as a plain window query.
EXACT_COPIES_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY norm) AS keep_id,
       count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY norm) AS kept,
       sha256(norm) AS text_sha256
FROM t
"""
