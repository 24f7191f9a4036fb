"""A quality classifier without hand labels: rules vote, EM weighs them, a linear model learns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.frames import words_of
from stratus.llm.models import train_by_partition, with_scores
from stratus.sources.tables import read_table

# Three neighbouring bytes hash into so many features.
FEATURES = 1 << 13
BATCH_TEXTS = 32
LEARNING_RATE = 0.1
ABSTAIN = 2


def _votes(value: Column, bad: Column, good: Column) -> Column:
    return F.when(value.isNull(), ABSTAIN).when(bad, 0).when(good, 1).otherwise(ABSTAIN)


def labeller_votes(text: Column, words: Column) -> dict[str, Column]:
    """What each rule says of a text: 0 poor, 1 good, 2 nothing. Rules overlap and may err.

    `words` must be a column of its own: rules look back into it for every word.
    """
    n_words, n_chars = F.size(words), F.length(text)
    per_word = lambda pattern: F.try_divide(F.regexp_count(text, F.lit(pattern)), n_words)
    symbols, stops = per_word(r"[#*$%&|<>{}=\\^~]"), per_word(r"[.!?]")
    bare = F.try_divide(F.size(F.filter(words, lambda w: ~F.rlike(w, F.lit(r"[\p{L}\p{N}]")))), n_words)
    echoes = F.try_divide(F.size(F.filter(words, lambda w, k: w == F.get(words, k - 1))), n_words)
    variety = F.try_divide(F.size(F.array_distinct(words)), n_words)
    capitals = F.try_divide(F.regexp_count(text, F.lit("[A-Z]")), n_chars)
    length = F.try_divide(n_chars, n_words)
    return {
        "symbols": _votes(symbols, symbols > 0.2, symbols < 0.02),
        "bare_marks": _votes(bare, bare > 0.2, bare < 0.05),
        "variety": _votes(variety, variety < 0.25, variety > 0.45),
        "echoes": _votes(echoes, echoes > 0.1, echoes < 0.02),
        "capitals": _votes(capitals, capitals > 0.3, capitals < 0.1),
        "word_length": _votes(length, (length > 9) | (length < 3.5), length.between(4.5, 7.5)),
        "sentences": _votes(stops, (stops > 0.5) | (stops < 0.01), stops.between(0.03, 0.2)),
    }


def fit_labellers(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """EM over distinct vote patterns: (posterior of "good" per pattern, accuracy table).

    `votes` is patterns x labellers. The table holds the probability of each vote of each
    labeller given a poor and a good text. Labellers are taken as independent given the truth.
    Rules speak against a text only for a clear defect, so the start takes every text with
    such a vote as poor; this also fixes which class is the good one.
    """
    good = np.where((votes == 0).any(axis=1), 0.1, 0.9)
    one_hot = votes[:, :, None] == np.arange(3)
    for _ in range(rounds):
        weights = np.stack([1 - good, good]) * counts
        table = (np.einsum("cp,plv->clv", weights, one_hot) + 1) / (weights.sum(axis=1)[:, None, None] + 3)
        prior = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.einsum("clv,plv->cp", np.log(table), one_hot)
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return good, table


def weak_labels(docs: DataFrame, text_col: str = "text") -> tuple[DataFrame, dict]:
    """(text, label) with the probability that a text is good, and each labeller's accuracy.

    All documents count. Only the vote patterns (at most three to the number of labellers)
    and how often each occurs reach the driver.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    split = docs.select(text.alias("text"), words_of(text).alias("words"))
    votes = labeller_votes(F.col("text"), F.col("words"))
    pattern = sum((v * 3**k for k, v in enumerate(votes.values())), F.lit(0)).cast("int")
    marked = split.select("text", pattern.alias("pattern"))
    seen = marked.groupBy("pattern").count().toPandas()
    patterns = seen["pattern"].to_numpy()[:, None] // 3 ** np.arange(len(votes)) % 3
    good, table = fit_labellers(patterns, seen["count"].to_numpy(float))
    by_pattern = np.full(3 ** len(votes), 0.5)
    by_pattern[seen["pattern"].to_numpy()] = good
    label = F.element_at(F.lit(by_pattern.tolist()), F.col("pattern") + 1)
    accuracy = {name: {"poor": table[0, k].tolist(), "good": table[1, k].tolist()} for k, name in enumerate(votes)}
    return marked.select("text", label.alias("label")), accuracy


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The feature of every byte triple of all texts, and where each text's begin.

    The triples at a text's last two bytes end in zeros, not in the text that follows it.
    """
    data = pa.array(pc.fill_null(texts, "").to_pylist(), pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[: len(data) + 1]
    code = np.frombuffer(data.buffers()[2] or b"", np.uint8)[: offsets[-1]].astype(np.uint32)
    triple = np.zeros(len(code), np.uint32)
    triple[:-2] = code[:-2] | code[1:-1] << 8 | code[2:] << 16
    sizes, ends = np.diff(offsets), offsets[1:]
    last, before = ends[sizes > 0] - 1, ends[sizes > 1] - 2
    triple[last] = code[last]
    triple[before] = code[before] | code[before + 1] << 8
    return (triple * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1), offsets


def _shares(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts x features: the square root of each feature's share of the text.

    One more column tells how often two triples drawn from the text are alike, as they are in
    a repetitive one.
    """
    sizes = np.diff(offsets)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    counts = np.bincount(rows * FEATURES + features[offsets[0] : offsets[-1]], minlength=len(sizes) * FEATURES)
    counts, n = counts.reshape(len(sizes), FEATURES), np.maximum(sizes, 2)[:, None].astype(float)
    alike = (counts * (counts - 1)).sum(axis=1, keepdims=True) / (n * (n - 1))
    return np.hstack((np.sqrt(counts / n), 2 * np.sqrt(alike))).astype(np.float32)


def _probability(shares: np.ndarray, model: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(shares @ model[:-1] + model[-1], -50, 50)))


def _fit(model: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
    squares, seen = np.full_like(model, 1e-6), 0
    for batch in batches:
        features, offsets = _features(batch["text"])
        labels = batch["label"].to_numpy()
        for start in range(0, len(labels), BATCH_TEXTS):
            here = slice(start, start + BATCH_TEXTS)
            shares = _shares(features, offsets[start : start + BATCH_TEXTS + 1])
            error = (_probability(shares, model) - labels[here]).astype(np.float32) / len(shares)
            gradient = np.append(error @ shares, error.sum())
            squares += gradient**2
            model -= LEARNING_RATE * gradient / np.sqrt(squares)
            seen += len(shares)
    return seen


def train_classifier(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of all features and a constant, learned from all documents."""
    return train_by_partition(weak_labels(docs, text_col)[0], np.zeros(FEATURES + 2), _fit)


def classify_documents(docs: DataFrame, model: np.ndarray, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: quality (0 to 1) and kept (quality is at least `threshold`).

    A NULL or empty text has quality 0. Repeated rows get equal answers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        features, offsets = _features(texts)
        parts = [_probability(_shares(features, offsets[k : k + BATCH_TEXTS + 1]), shared.value) for k in range(0, len(texts), BATCH_TEXTS)]
        return {"quality": pa.array(np.where(np.diff(offsets) > 0, np.concatenate(parts), 0).astype(np.float64))}

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    return with_scores(rows, "quality double", score).withColumn("kept", F.col("quality") >= threshold)


def corpus_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Learn from the whole `documents` table what good text looks like, then judge all of it."""
    docs = read_table(spark, root, "documents")
    return classify_documents(docs, train_classifier(docs))
