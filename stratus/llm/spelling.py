"""Group spelling variants: words one edit apart, found by rare pairs of letters that they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.frames import lower_each
from stratus.sources.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
# Letter pairs hash into slots numbered by so many bits; a slot's frequency tells how rare its pairs are.
SLOT_BITS = 12
# An odd number whose bits are well spread.
MIX = np.uint64(0x9E3779B97F4A7C15)
# Heavier than any two letter pairs.
NEVER = 1 << 61
# An edit is looked for in windows of so many characters, outside of which both words are equal.
WINDOW = 2
# Shorter words don't have two letter pairs without a common letter among any three.
SHORTEST = 4


def letter_runs(docs: DataFrame, min_length: int, text_col: str = "text", *carry: str) -> DataFrame:
    """(carry, word) for every maximal run of at least `min_length` letters, A-Z lower-cased.

    Equal runs of a text each give a row. A NULL text has none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_length},}}"), 0)
    return docs.select(*carry, F.explode(runs).alias("word")).withColumn("word", lower_each(F.col("word")))


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the distinct words that are long and frequent enough, as a stored table."""
    long_enough = words.where(F.length("word") >= min_length)
    return stored(long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "vocabulary")


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of word: which words have it, and their characters as a table of code points."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths >= SHORTEST]):
        rows = np.flatnonzero(lengths == length)
        text = "".join(words.take(pa.array(rows)).to_pylist())
        yield rows, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(rows), -1).astype(np.uint64)


def _pair_slots(codes: np.ndarray) -> np.ndarray:
    """The slot of every two neighbouring characters."""
    return ((codes[:, :-1] * MIX + codes[:, 1:]) * MIX >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def pair_weights(words: DataFrame) -> np.ndarray:
    """How often the words have the pairs of each slot, made unique by the slot's number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for _, codes in _by_length(batch["word"]):
                seen += np.bincount(_pair_slots(codes).ravel(), minlength=len(seen))
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.arange(len(seen))), "n": pa.array(seen)})

    counts = words.select("word").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    weights = np.arange(1 << SLOT_BITS)
    weights[counts["slot"]] += counts["n"].to_numpy() << SLOT_BITS
    return weights


def choose_pairs(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which letter pairs are in each word's prefix, and which are its two pivots.

    The prefix has the three rarest pairs and others as rare as the third. Pivots are the two of
    them with the least weight together that have no letter in common: the cheapest pair that
    ends before a place, plus the one at that place, least over all places.
    """
    prefix = weights <= np.partition(weights, 2, axis=1)[:, 2:3]
    cost = np.where(prefix, weights, NEVER)
    before = np.minimum.accumulate(cost[:, :-2], axis=1)
    second = np.argmin(before + cost[:, 2:], axis=1) + 2
    rows, pivots = np.arange(len(weights)), np.zeros_like(prefix)
    first = np.argmax(cost == before[rows, second - 2][:, None], axis=1)
    pivots[rows, first] = pivots[rows, second] = True
    return prefix, pivots


def _running_hash(codes: np.ndarray) -> np.ndarray:
    """Hashes of the first 0, 1, 2, ... characters of each row."""
    powers = np.cumprod(np.full(codes.shape[1], MIX), dtype=np.uint64)
    return np.hstack((np.zeros((len(codes), 1), np.uint64), np.cumsum(codes * powers, axis=1, dtype=np.uint64)))


def match_keys(codes: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(word, key, longer) for all that a match may share with a word of which a chosen letter pair is left whole.

    In terms of the shorter word of a match: if the edit comes after the pair, the pair has the
    same place from the start in both words; if it comes before, the same place from the end. The
    edit lies in a window of at most WINDOW characters on that side of the pair, and all text
    outside the window is equal. A key stands for the window's limits and that text. Windows lie
    on a fixed grid, cut off where they would reach the pair, so most serve several pairs.
    `longer` tells that the word is taken as the longer one, which needs a shorter one to match.
    """
    n, length = codes.shape
    heads, tails = _running_hash(codes), _running_hash(codes[:, ::-1])
    words, at = np.nonzero(chosen)
    first, last = chosen.argmax(axis=1), length - 2 - chosen[:, ::-1].argmax(axis=1)
    for short in (length, length - 1):
        start = np.arange(0, short, WINDOW)
        end = np.minimum(start + WINDOW, short)
        whole, nth = np.nonzero((start >= first[:, None] + 2) | (end <= last[:, None] + short - length))
        after, before = at + 2, at + short - length
        cut_after = (after <= short) & ((after % WINDOW != 0) | (after == short))
        cut_before = (before >= 0) & ((before % WINDOW != 0) | (before == 0))
        a = np.concatenate((start[nth], after[cut_after], (before[cut_before] - 1).clip(0) // WINDOW * WINDOW))
        b = np.concatenate((end[nth], np.minimum((after[cut_after] // WINDOW + 1) * WINDOW, short), before[cut_before]))
        rows = np.concatenate((whole, words[cut_after], words[cut_before]))
        limits = ((short * (short + 1) + a) * (short + 1) + b).astype(np.uint64)
        yield rows, ((heads[rows, a] * MIX + tails[rows, short - b]) * MIX + limits) * MIX, short < length


def _keyed(words: DataFrame, weights: Broadcast, use_pivots: bool) -> DataFrame:
    """(key, longer, word, n) for the pivots or the prefixes of all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, codes in _by_length(batch["word"]):
                chosen = choose_pairs(weights.value[_pair_slots(codes)])[use_pivots]
                for which, keys, longer in match_keys(codes, chosen):
                    taken = batch.take(pa.array(rows[which]))
                    columns = {"key": pa.array(keys.view(np.int64)), "longer": pa.repeat(longer, len(keys))}
                    yield pa.RecordBatch.from_pydict(columns | {"word": taken["word"], "n": taken["n"]})

    return words.select("word", "n").mapInArrow(run, "key long, longer boolean, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs exactly one inserted, deleted or replaced character apart.

    `words` has distinct words and their counts; words of fewer than four characters are near
    none. One edit spoils at most one of two letter pairs without a common letter. So of any
    match, the word whose rarest pairs are rarer has such a pivot that is left whole and is among
    the rarest of the other. Pivots therefore meet those prefixes, by place and by the text
    around the edit: words that meet differ in three or four characters at most, so no group
    grows with the vocabulary. A comparison of the words confirms each match.
    """
    weights = words.sparkSession.sparkContext.broadcast(pair_weights(words))
    others = _keyed(words, weights, use_pivots=False).withColumnsRenamed({"word": "near", "n": "near_n", "longer": "near_longer"})
    met = _keyed(words, weights, use_pivots=True).join(others, "key").where("NOT (longer AND near_longer) AND word <> near")
    close = met.where(F.levenshtein("word", "near", 1) == 1)
    turned = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # A match may be found several times. Rows of one word lie together from here on.
    return close.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), turned))).repartition("word").dropDuplicates(["word", "near"])


def follow_forms(links: DataFrame) -> DataFrame:
    """(word, root): where each word of `links` (word, form) leads in the end.

    Links must not run in circles. Each round doubles the steps taken at once.
    """
    roots = stored(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Each word with the usual form that it is probably a variant of.

    `words` has distinct words and their counts n. A word's form is its most frequent near word
    (of equally frequent ones the first in code-point order) if that is at least `ratio` times as
    frequent, else NULL. `root` follows forms to the last, and is the word itself without one.
    Returns word, form, root, n, n_near (how many words are near) and form_n. Words that are
    NULL are left out; an empty table gives no rows.
    """
    words = words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    around = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    likely = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(around, "word", "left").select(
        "word",
        F.when(likely, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(likely, -F.col("best.less")).alias("form_n"),
    )
    judged = stored(judged, "forms")
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
