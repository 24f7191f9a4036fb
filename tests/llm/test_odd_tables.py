"""Corpus operators on empty tables and on tables whose columns have the names of results."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm import bpe, chat_format, exact_dedup, lm_scoring, mixing, near_dedup, quality_classifier, quality_rules, sharding

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
PER_DOCUMENT = {
    "tokens": lambda docs: bpe.encode_documents(docs, RANKS),
    "shards": lambda docs: sharding.assign_shards(docs, 2),
    "classifier": lambda docs: quality_classifier.classify_documents(docs, np.zeros(quality_classifier.FEATURES + 2)),
    "likelihood": lambda docs: lm_scoring.score_documents(docs, lm_scoring.train_network(docs)),
    "mix": lambda docs: mixing.mix_documents(docs, max_repetition=1.0),
    "exact copies": exact_dedup.drop_exact_copies,
    "near copies": lambda docs: near_dedup.drop_near_copies(docs, percent=80),
    "quality rules": quality_rules.drop_low_quality,
}
# Names that the operators use for their own columns.
CLASHING = ("id", "ids", "n_tokens", "row", "read", "reads", "block", "epoch", "position", "source_key", "key", "start", "size", "shard", "slot", "quality", "kept", "host", "digest", "keep_id")


def documents(spark):
    texts = [(k, f"the {word} walks along a quiet river in the {word} morning light") for k, word in enumerate(("cat", "dog", "old man", "child"))]
    return spark.createDataFrame(texts, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})


@pytest.mark.parametrize("name", PER_DOCUMENT)
def test_clashing_columns_and_empty_tables(spark, name):
    apply, docs = PER_DOCUMENT[name], documents(spark)
    clashing = docs.withColumns({c: F.lit("x") for c in CLASHING})
    got = apply(clashing)
    assert sorted(r.doc_id for r in got.collect()) == [0, 1, 2, 3]
    if name in ("mix", "exact copies", "near copies", "quality rules"):
        assert got.columns == clashing.columns and {r.kept for r in got.collect()} == {"x"}
    assert apply(docs.limit(0)).count() == 0


def test_no_conversations_and_a_very_long_one(spark):
    turns = spark.range(20_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.lit("</s> ok").alias("text"), F.lit("x").alias("segments"))
    assert chat_format.format_conversations(turns.limit(0)).count() == 0
    made = chat_format.format_conversations(turns)
    got = made.select("valid_order", F.size(chat_format.read_turns(made.formatted)).alias("turns"), F.length(chat_format.loss_text(made.segments)).alias("loss")).first()
    assert tuple(got) == (True, 20_000, 10_000 * len("</s> ok"))
