"""Quality rules, exact and near deduplication against plain Python, odd rows included."""

import hashlib
import random
import re
from collections import Counter

import duckdb
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from stratus.llm import exact_dedup, near_dedup, quality_rules
from stratus.llm.frames import ascii_lower

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Extra columns are named like columns that the operators make.
SCHEMA = "doc_id long, text string, source string, kept string, digest string, row string, words string, text_sha256 string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "x", "x", "x", "x") for i, t, s in rows], SCHEMA)


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Made-up texts: missing, blank, repeated, very long, and differing by case or white space."""
    base = sentence(1, 80)
    changed = base.replace(base.split()[40], "other")
    return [
        (1, None, "a"), (2, "", "a"), (3, " \t\n\x0b", None), (4, base, "a"), (5, base.upper(), "b"), (6, "ÄB c", "b"), (7, "äb c", "b"), (8, "Äb C", None),
        (9, changed, "a"), (10, sentence(2, 30_000), "a"), (11, "one two three", "a"), (12, "one two three", "a"), (12, "one two three", "a"),
        (13, "\n".join(["same line", "same line", "", "", "#|"]), "c"), (14, "x y z " * 40, "c"), (None, sentence(3, 60), "c"),
    ]


def test_exact_copies_equal_sql(spark):
    for folder in ("sf0.001", "odd"):
        root = str(data_dir() / folder)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
        want = Counter(con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())
        assert Counter(map(tuple, exact_dedup.corpus_exact_copies(spark, root).collect())) == want


def test_only_a_to_z_are_lowered(spark):
    """Every code point, alone and after an ASCII capital."""
    points = spark.range(1, 0x110000).where("id NOT BETWEEN 55296 AND 57343")
    texts = points.select("id", F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("c")).select("id", F.concat(F.lit("Z"), "c").alias("text"))
    changed = F.when(F.col("id").between(65, 90), F.col("id") + 32).otherwise(F.col("id"))
    want = F.concat(F.lit("z"), F.decode(F.unhex(F.lpad(F.hex(changed), 8, "0")), "UTF-32"))
    assert texts.where(ascii_lower(F.col("text")) != want).count() == 0
    assert texts.where(F.length("text") == 2).count() > 1_100_000


def test_exact_copies_of_odd_rows(spark, odd_rows):
    docs = table(spark, odd_rows)
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 2, False), (5, 5, 2, True)} <= got
    assert {(6, 8, 2, False), (8, 8, 2, True), (7, 7, 1, True), (11, 12, 3, False), (12, 12, 3, True)} <= got
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([2, 3, 5, 8, 7, 9, 10, 12, 13, 14, None])


def test_one_text_in_most_rows(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, concat('t', id), 'hot') AS text").repartition(16)
    groups = exact_dedup.exact_copies(docs).groupBy("group_size", "keep_id").count().where("group_size > 1").collect()
    assert [tuple(g) for g in groups] == [(2000, 2999, 2000)]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts_equal_plain_python(spark, odd_rows):
    judged = quality_rules.judge_documents(table(spark, odd_rows), "source", "doc_id").collect()
    want = Counter((i, *plain_counts(t)) for i, t, _ in odd_rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in judged) == want
    for r in judged:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def test_host_verdicts(spark):
    good, bad = sentence(4, 60), "too short"
    rows = [(i, bad if i % 20 else good, "junk") for i in range(200)] + [(1000 + i, good if i % 10 else bad, f"h{i % 7}") for i in range(700)]
    rows += [(5000, bad, "new"), (5001, good, "new"), (5002, good, None)]
    docs = table(spark, rows)
    left = Counter(r.host for r in quality_rules.judge_documents(docs, "source", "doc_id").collect() if r.kept)
    # A host of almost only failures goes as a whole; one failure of two says little of a host.
    assert "junk" not in left and left["new"] == 1 and left[None] == 1
    assert sum(left[f"h{k}"] for k in range(7)) == 630


def test_clean_texts_of_a_poor_host_stay(spark):
    """A made-up host with a third of all texts, more than half of them full of symbols."""
    broken, short, doubtful = "buy | now | here |", "A short note.", sentence(5, 56) + " | # % &"
    rows = [(i, broken if i % 20 < 11 else short if i % 20 < 16 else doubtful, "hot") for i in range(400)]
    rows += [(1000 + i, (sentence(i, 60), short, doubtful, "")[i % 4], f"h{i % 8}") for i in range(800)]
    left = Counter((r.source == "hot", r.text) for r in quality_rules.drop_low_quality(table(spark, rows)).collect() if r.text in (broken, short, doubtful, ""))
    # What is in doubt only stays where its host is sound.
    assert left == {(True, short): 100, (False, short): 200, (False, doubtful): 200}


def test_filters_on_empty_tables(spark):
    empty = table(spark, [])
    for keep in (quality_rules.drop_low_quality, exact_dedup.drop_exact_copies, near_dedup.drop_near_copies):
        assert keep(empty).columns == empty.columns and keep(empty).count() == 0


def plain_groups(rows, percent):
    """Smallest id reachable over links, from all pairs."""
    sets, parent = {}, {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
        parent[i] = i

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def near_copies(seed, n):
    """A chain of made-up texts, each a small change of an earlier one."""
    draw = random.Random(seed)
    texts = [sentence(seed, 150)]
    while len(texts) < n:
        words = draw.choice(texts).split()
        for _ in range(draw.randint(1, 3)):
            words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("percent, block_shingles", [(80, near_dedup.BLOCK_SHINGLES), (85, 2000)])
def test_near_copies_equal_all_pairs(spark, odd_rows, monkeypatch, percent, block_shingles):
    """Groups that are compared as a whole, and groups cut into blocks of a dozen texts."""
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    passage = sentence(9, 55)
    texts = [t for seed in range(20, 24) for t in near_copies(seed, 40)]
    texts += [f"{sentence(100 + k, 60)} {passage} {sentence(300 + k, 40)}" for k in range(60)]
    rows = [(i, t, None) for i, t, _ in odd_rows if i not in (None, 12)] + [(100 + k, t, None) for k, t in enumerate(texts)]
    want = plain_groups([(i, t) for i, t, _ in rows], percent)
    docs = table(spark, rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.similar_groups(docs, percent).collect()}
    assert got == want
    left = near_dedup.drop_near_copies(docs, percent)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, (_, group) in want.items() if i == group)


def test_near_copies_of_repeated_and_unnamed_rows(spark):
    text = sentence(5, 90)
    rows = [(1, text, "a"), (1, text, "a"), (None, text + " end", "a"), (2, "", "a"), (3, None, "a"), (None, "alone here", "a")]
    got = Counter((r.doc_id, r.component_id) for r in near_dedup.similar_groups(table(spark, rows)).collect())
    assert got == Counter({(1, 1): 2, (None, 1): 1, (2, 2): 1, (3, 3): 1, (None, None): 1})
    assert Counter(r.doc_id for r in near_dedup.drop_near_copies(table(spark, rows)).collect()) == Counter([1, 2, 3, None])


def test_exact_block_comparison_matches_sets():
    """Blocks, too, find a link between every two groups that have one."""
    import numpy as np
    import pandas as pd

    draw = np.random.default_rng(0)
    base = draw.integers(0, 2**63, 40).astype(np.uint64)
    sets = [np.unique(np.concatenate((base[draw.random(40) > 0.08], draw.integers(0, 2**63, 2).astype(np.uint64)))) for _ in range(30)]
    block = pd.DataFrame({"node": range(30), "group": range(30), "shingles": [s.tobytes() for s in sets]})
    want = {(a, b) for a in range(30) for b in range(a + 1, 30) if 100 * len(set(sets[a]) & set(sets[b])) >= 80 * len(set(sets[a]) | set(sets[b]))}
    assert set(near_dedup._link_block(80)(block).itertuples(index=False, name=None)) == want and want


def test_digest_is_sha256_of_folded_text(spark):
    row = exact_dedup.exact_copies(table(spark, [(1, "AbÄ", "a")])).first()
    assert row.text_sha256 == hashlib.sha256("abÄ".encode()).hexdigest()
