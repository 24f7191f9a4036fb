"""Score texts by how well each word follows from the words on both sides of it."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.models import train_by_partition, with_scores
from stratus.llm.shingles import in_slices, word_hashes
from stratus.sources.tables import read_table, stored

# A word's class is predicted digit by digit, which takes two small softmaxes in place of one
# over all DIGITS * DIGITS classes. The most frequent words have a class each. All others share
# the rest; which of its class a word is follows from the counts of all words.
DIGITS = 64
CLASSES = DIGITS * DIGITS
OWN_CLASS = 3072
# The shared class of a word is what its 64-bit hash has above these bits.
CLASS_SHIFT = 54
# Words counted at a time in a task.
COUNTED = 1 << 22
# The network sees the corpus in so many parts, and is averaged over all tasks after each.
ROUNDS = 4
# At most so many of the most frequent words are looked up in memory; all others are joined.
FREQUENT = 1 << 18
# The lookup starts from the bits of a hash above these.
SLOT_SHIFT = 44
# Words seen on each side, and the size of a word's vector.
WINDOW = 3
WIDTH = 16
# Words whose predictions are held at a time.
STEP = 8192
LEARNING_RATE = 0.05


class WindowNetwork:
    """Predicts a word's class from the vectors of its neighbours, all in one flat vector.

    hidden = tanh(sum of neighbours' vectors, each scaled by a gate of its place); the first
    digit follows from hidden, the second from hidden and the first digit.
    """

    SHAPES = {
        "words": (CLASSES + 1, WIDTH),
        "gates": (2 * WINDOW, WIDTH),
        "first": (WIDTH, DIGITS),
        "second": (WIDTH, DIGITS),
        "base": (1, DIGITS),
        "after": (DIGITS, DIGITS),
    }

    def __init__(self, flat: np.ndarray):
        self.flat, at = flat, 0
        for name, shape in self.SHAPES.items():
            setattr(self, name, flat[at : at + shape[0] * shape[1]].reshape(shape))
            at += shape[0] * shape[1]

    @classmethod
    def initial(cls) -> np.ndarray:
        flat = np.random.default_rng(1).normal(0, 0.1, sum(a * b for a, b in cls.SHAPES.values())).astype(np.float32)
        cls(flat).gates[:] = 1
        return flat

    @staticmethod
    def _softmax(x: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-probability of each row's chosen column; all columns' shares, and their sum by row."""
        x -= x.max(axis=1, keepdims=True)
        picked = x[np.arange(len(x)), chosen]
        shares = np.exp(x, out=x)
        total = shares @ np.ones(x.shape[1], x.dtype)
        return picked - np.log(total), shares, total[:, None]

    def predict(self, ids: np.ndarray, real: np.ndarray):
        """Log-probabilities of the classes at `real`; `ids` has WINDOW more on either side."""
        vectors, n = self.words[ids], len(ids) - 2 * WINDOW
        places = [k for k in range(2 * WINDOW + 1) if k != WINDOW]
        hidden = np.tanh(sum(vectors[k : k + n] * gate for k, gate in zip(places, self.gates)))[real]
        high, low = np.divmod(ids[WINDOW : WINDOW + n][real], DIGITS)
        log_first, *first = self._softmax(hidden @ self.first + self.base, high)
        log_second, *second = self._softmax(hidden @ self.second + self.after[high], low)
        return log_first + log_second, (vectors, places, hidden, high, low, first, second)

    def gradient(self, ids: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Mean gradient of the negative log-probability, laid out like `flat`."""
        _, (vectors, places, hidden, high, low, first, second) = self.predict(ids, real)
        made, at, n = WindowNetwork(np.zeros_like(self.flat)), np.arange(len(high)), len(ids) - 2 * WINDOW
        d_first, d_second = np.divide(*first), np.divide(*second)
        d_first[at, high] -= 1
        d_second[at, low] -= 1
        made.first[:], made.second[:], made.base[:] = hidden.T @ d_first, hidden.T @ d_second, d_first.sum(axis=0)
        chosen = np.zeros((len(at), DIGITS), np.float32)
        chosen[at, high] = 1
        made.after[:] = chosen.T @ d_second
        d_sum = np.zeros((n, WIDTH), np.float32)
        d_sum[real] = (d_first @ self.first.T + d_second @ self.second.T) * (1 - hidden**2)
        d_vectors = np.zeros_like(vectors)
        for k, gate, d_gate in zip(places, self.gates, made.gates):
            d_vectors[k : k + n] += d_sum * gate
            d_gate[:] = (d_sum * vectors[k : k + n]).sum(axis=0)
        for column in range(WIDTH):
            made.words[:, column] = np.bincount(ids, d_vectors[:, column], CLASSES + 1)
        return made.flat / max(len(at), 1)


class WordClasses:
    """The class of each word, given the hashes of those with a class of their own, most frequent first."""

    def __init__(self, own: np.ndarray):
        order = np.argsort(own)
        # The last entry ends every search.
        self.own, self.ranks = np.append(own[order], np.uint64(2**64 - 1)), np.append(order, 0)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes, and which of them are the word's own."""
        at = np.searchsorted(self.own, words)
        is_own = (self.own[at] == words) & (at < len(self.own) - 1)
        return np.where(is_own, self.ranks[at], OWN_CLASS + (words >> np.uint64(CLASS_SHIFT)).astype(np.int64)), is_own


class LanguageModel(NamedTuple):
    """The network's parameters, words with a class of their own, and how often the corpus has each word (word, n)."""

    parameters: np.ndarray
    own: np.ndarray
    words: DataFrame


class WordLookup:
    """Log-counts of the most frequent words, and the log-size of every shared class."""

    def __init__(self, model: LanguageModel):
        words = model.words
        # Counts in steps of an eighth of a power of two: few groups, however large the corpus.
        step = F.floor(8 * F.log2("n"))
        steps = words.groupBy(step.alias("step")).count().toPandas().sort_values("step", ascending=False)
        fitting = steps["step"][steps["count"].cumsum() <= FREQUENT]
        frequent = words.where(step >= F.lit(float(fitting.min()) if len(fitting) else math.inf)).toArrow()
        hashes = frequent["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        # The last entry ends every search.
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.log_counts = np.append(np.log(frequent["n"].to_numpy()[order]), 0.0)
        slots = np.arange(1 << (64 - SLOT_SHIFT), dtype=np.uint64) << np.uint64(SLOT_SHIFT)
        self.starts = np.searchsorted(self.hashes, slots)
        own = words.sparkSession.createDataFrame([(int(w),) for w in model.own.view(np.int64)], "word long")
        shared = words.join(F.broadcast(own), "word", "left_anti").groupBy(F.shiftrightunsigned("word", CLASS_SHIFT).alias("class"))
        sizes = shared.agg(F.sum("n").alias("n")).toPandas()
        # One more than was counted: the share of words that the corpus lacks.
        self.log_sizes = np.zeros(CLASSES)
        self.log_sizes[OWN_CLASS + sizes["class"].to_numpy(np.int64)] = np.log(sizes["n"].to_numpy(np.float64) + 1)

    def find(self, words: np.ndarray, classes: np.ndarray, is_own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each word within its class, less the log-count of those that are not here; which are."""
        at = self.starts[words >> np.uint64(SLOT_SHIFT)]
        while len(before := np.flatnonzero(self.hashes[at] < words)):
            at[before] += 1
        found = (self.hashes[at] == words) & (at < len(self.hashes) - 1)
        within = np.where(found, self.log_counts[at], 0.0) - self.log_sizes[classes]
        return np.where(is_own, 0.0, within), found | is_own


def _windows(classes: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of all texts' word classes with their neighbours, and which text each word is of.

    `begins` is as `word_hashes` returns it. Texts are kept apart by WINDOW blanks, a class of their
    own that is never predicted.
    """
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    ids = np.full(len(classes) + WINDOW * len(begins), CLASSES)
    places = np.arange(len(classes)) + WINDOW * (text + 1)
    ids[places] = classes
    owner = np.full(len(ids), -1)
    owner[places] = text
    for start in range(WINDOW, len(ids) - WINDOW, STEP):
        stop = min(start + STEP, len(ids) - WINDOW)
        real = np.flatnonzero(owner[start:stop] >= 0)
        if len(real):
            yield ids[start - WINDOW : stop + WINDOW], real, owner[start:stop][real]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) for all words of the column text, told apart by 64-bit hashes, as a stored table."""

    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(n.astype(np.int64))})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for batch in in_slices(batches):
            held.append(word_hashes(batch["text"])[0])
            n_held += len(held[-1])
            if n_held >= COUNTED:
                yield counts(held)
                held, n_held = [], 0
        if n_held:
            yield counts(held)

    return stored(texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def train_network(docs: DataFrame, text_col: str = "text", own_class: int = OWN_CLASS) -> LanguageModel:
    """Count all words, then train on every word of every document.

    The `own_class` most frequent words (at most OWN_CLASS) are predicted as such, all others as
    one of their class. Counts stay in a stored table, which grows with the vocabulary.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    words = count_words(texts)
    own = words.orderBy(F.col("n").desc(), "word").limit(own_class).toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(WordClasses(own))

    def fit(flat: np.ndarray, batches: Iterator[pa.RecordBatch]) -> int:
        network, squares, seen = WindowNetwork(flat), np.full_like(flat, 1e-8), 0
        for batch in batches:
            hashes, begins = word_hashes(batch["text"])
            for ids, real, _ in _windows(shared.value.of(hashes)[0], begins):
                gradient = network.gradient(ids, real)
                squares += gradient**2
                flat -= LEARNING_RATE * gradient / np.sqrt(squares)
            seen += len(hashes)
        return seen

    parameters = WindowNetwork.initial()
    for part in range(ROUNDS):
        parameters = train_by_partition(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part), parameters, fit)
    return LanguageModel(parameters, own, words)


def score_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: n_words, log_likelihood (summed over its words) and its mean.

    The sum is the text's pseudo-likelihood: each word is predicted with itself masked, as
    P(class | neighbours) * P(word | class). Frequent words are a class each. For others the latter
    is the word's share of its class; words that the corpus lacks count as one that it has once. A text without words, or
    a NULL one, has a sum of 0 and a NULL mean. Repeated rows score alike.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((model.parameters, WordClasses(model.own), WordLookup(model)))

    def score(texts: pa.Array) -> dict[str, pa.Array]:
        parameters, by_word, lookup = shared.value
        network = WindowNetwork(parameters)
        words, begins = word_hashes(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(begins))
        classes, is_own = by_word.of(words)
        within, found = lookup.find(words, classes, is_own)
        total = np.bincount(text, within, len(texts))
        for ids, real, owner in _windows(classes, begins):
            total += np.bincount(owner, network.predict(ids, real)[0], len(texts))
        ends = np.cumsum(np.bincount(text[~found], minlength=len(texts)))
        rare = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(words[~found].view(np.int64)))
        return {"n_words": pa.array(np.diff(begins)), "log_likelihood": pa.array(total), "rare": rare}

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    scored = with_scores(rows, "n_words long, log_likelihood double, rare array<long>", score)
    partial = stored(scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    # Words found once, or never, would add log(1). The frequent ones are in the sum already,
    # so no word of the corpus has many rows here.
    rare = partial.select("row", F.explode("rare").alias("word")).join(model.words.where("n > 1"), "word")
    missing = rare.groupBy("row").agg(F.sum(F.log("n")).alias("missing"))
    total = F.col("log_likelihood") + F.coalesce("missing", F.lit(0.0))
    whole = partial.join(missing, "row", "left").select(id_col, "n_words", total.alias("log_likelihood"))
    return whole.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))


def corpus_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Train on the whole `documents` table, then score all of it."""
    docs = read_table(spark, root, "documents")
    return score_documents(docs, train_network(docs))
