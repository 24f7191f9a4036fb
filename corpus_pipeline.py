"""From raw documents to a tokenized training mix.

Each stage takes (spark, docs, root), where `docs` is what the stage before kept, and
returns a DataFrame. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus.llm.bpe import RANK_FILE, encode_documents
from stratus.llm.exact_dedup import drop_exact_copies
from stratus.llm.mixing import mix_documents
from stratus.llm.near_dedup import drop_near_copies
from stratus.llm.quality_rules import drop_low_quality
from stratus.sources.tables import read_table, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that repeat themselves or are full of symbols, by tighter limits where a host holds little else."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of texts that are at least 80 percent alike."""
    return drop_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Even the sources out: all documents stay, and small sources are read up to twice."""
    return mix_documents(docs, max_repetition=2.0)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document of the mix, with the vocabulary in TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the `documents` table under `root`, storing each one's result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
