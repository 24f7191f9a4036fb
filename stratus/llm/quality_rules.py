"""Quality rules for texts, and verdicts on the hosts whose texts keep failing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.frames import BLANKS, words_of
from stratus.sources.tables import read_table, stored

SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


# Windows of three words as (hash, position), sorted so that equal windows are neighbours.
PLACED_WINDOWS = "array_sort(transform(windows, (h, i) -> struct(h, i)))"

# Words covered by windows with an equal neighbour: three each, less where they overlap.
COVERED_WORDS = """
aggregate(
  sort_array(transform(
    filter(placed, (w, k) -> w.h <=> get(placed, k - 1).h OR w.h <=> get(placed, k + 1).h),
    w -> w.i)),
  named_struct('covered', 0L, 'until', 0),
  (acc, i) -> named_struct('covered', acc.covered + i + 3 - greatest(i, acc.until), 'until', i + 3),
  acc -> acc.covered)
"""


def rule_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every document as struct `row`, with what the rules look at.

    n_words, word_chars (characters within words), n_symbols (characters that match `SYMBOLS`),
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words (words
    inside three-word windows that the text contains more than once). A NULL text counts
    as one without words. Case matters in all comparisons.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.select(F.struct("*").alias("row"), text.alias("text"), words_of(text).alias("words"))
    windows = F.expr(
        """slice(transform(words, (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))),
                 1, greatest(size(words) - 2, 0))"""
    )
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    hashed = split.select(
        "row",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        windows.alias("windows"),
        lines.alias("lines"),
    )
    # Only a text with equal windows pays for sorting them.
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = hashed.withColumn("placed", F.when(has_repeats, F.expr(PLACED_WINDOWS)))
    counts = F.struct(
        "n_words",
        "word_chars",
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.expr(COVERED_WORDS), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
    # As a generator's output, the counts are final: a later filter on them is not moved
    # below, where it would split the text again for every word.
    return placed.select("row", F.inline(F.array(counts)))


def fails_base_rules(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too short, or mostly made of repeated three-word windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def looks_broken(max_repeat_percent: int = 50, max_symbol_percent: int = 10) -> Column:
    """No words, mostly repeated three-word windows, or over one symbol to ten words; length doesn't matter."""
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    return (F.col("n_words") == 0) | repeats | (100 * F.col("n_symbols") > max_symbol_percent * F.col("n_words"))


def host_failure_rates(judged: DataFrame, host_col: str = "host") -> DataFrame:
    """Per host: texts, failures, and the failure rate shrunk towards the corpus.

    The rates of all hosts fit a beta prior by their mean and spread (less the spread that
    chance alone gives). A host with few texts stays near the mean; one with many speaks
    for itself. Rows without a host are left out: nothing speaks for or against them.
    """
    hosts = stored(
        judged.where(F.col(host_col).isNotNull())
        .groupBy(host_col)
        .agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("base_failed").alias("n_failed")),
        "hosts",
    )
    total = hosts.agg(F.sum("n_docs").alias("n"), F.sum("n_failed").alias("f"), F.count(F.lit(1)).alias("hosts")).first()
    mean = (total.f + 0.5) / (total.n + 1) if total.n else 0.5
    rate = F.col("n_failed") / F.col("n_docs")
    spread = hosts.agg(F.sum(F.col("n_docs") * (rate - mean) ** 2).alias("s")).first().s or 0.0
    by_chance = mean * (1 - mean)
    between = (spread - total.hosts * by_chance) / total.n if total.n else 0.0
    # Hosts that differ no more than by chance share one rate: a very strong prior.
    strength = min(max(by_chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", shrunk)


def rejected_hosts(judged: DataFrame, host_col: str = "host", max_failure_rate: float = 0.5) -> DataFrame:
    """The hosts that are mostly junk, as a stored table."""
    rates = host_failure_rates(judged, host_col).where(F.col("failure_rate") > max_failure_rate)
    return stored(rates.select(host_col, F.lit(True).alias("host_rejected")), "rejected-hosts")


def apply_host_rules(judged: DataFrame, rejected: DataFrame, host_col: str = "host", spared: str = "false") -> DataFrame:
    """Add `kept`: the text passes the base rules and its host is not mostly junk.

    Texts for which the SQL condition `spared` holds need not care about their host.
    Only rejected hosts are joined back. They come from a stored table, so Spark knows
    their size: it broadcasts a small list and otherwise shuffles, splitting hot hosts.
    """
    joined = judged.join(rejected, host_col, "left")
    return joined.withColumn("kept", ~F.col("base_failed") & (F.col("host_rejected").isNull() | F.expr(spared))).drop("host_rejected")


def judge_documents(docs: DataFrame, host_col: str = "source", *carry: str) -> DataFrame:
    """Rule counts, base_failed and kept for every document, with the columns `carry`."""
    counted = rule_counts(docs).withColumn("base_failed", fails_base_rules())
    from_row = {**{c: c for c in carry}, "host": host_col}
    columns = [F.col(f"row.`{c}`").alias(name) for name, c in from_row.items()]
    judged = stored(counted.select(*columns, *COUNTS, "base_failed"), "judged")
    return apply_host_rules(judged, rejected_hosts(judged))


def drop_low_quality(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """The documents that don't look broken, short ones too, columns unchanged.

    Those of a rejected host must pass limits half as high. So a clearly clean text stays,
    whatever else its host holds. NULL and blank texts go; repeated rows get equal verdicts.

    Texts are counted twice, once for the hosts and once for themselves, which is cheaper
    than to store the whole corpus in between.
    """
    clean = ~looks_broken(max_repeat_percent=25, max_symbol_percent=5)
    host = F.col(f"row.`{host_col}`").alias("host")
    counted = rule_counts(docs).select("row", looks_broken().alias("base_failed"), clean.alias("clean"), host)
    return apply_host_rules(counted, rejected_hosts(counted), spared="clean").where("kept").select("row.*")


def corpus_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rule counts and verdicts for the whole `documents` table; a document's host is its source."""
    judged = judge_documents(read_table(spark, root, "documents"), "source", "doc_id")
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")
