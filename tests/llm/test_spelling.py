"""Spelling variants against a comparison of all words with all."""

import random

import numpy as np

from stratus.llm import spelling


def one_edit_apart(a, b):
    """Exactly one character inserted, deleted or replaced."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts, ratio=10):
    found = {}
    for w, n in counts.items():
        near = [(-counts[v], v) for v in counts if min(len(w), len(v)) >= 4 and one_edit_apart(w, v)]
        form = min(near)[1] if near and -min(near)[0] >= ratio * n else None
        found[w] = [form, w, n, len(near), counts.get(form)]
    for w in found:
        while found[found[w][1]][0]:
            found[w][1] = found[found[w][1]][0]
    return {(w, *row) for w, row in found.items()}


def variants(spark, counts):
    # The extra columns are named like columns that the operator makes.
    table = spark.createDataFrame([(w, n, "x", "x", 1) for w, n in counts.items()], "word string, n long, form string, near string, key int")
    return {tuple(r) for r in spelling.spelling_variants(table).collect()}


def test_random_words_of_few_letters(spark):
    """Made-up words so alike that many are near each other, with frequencies that chain forms."""
    draw = random.Random(3)
    words = {"".join(draw.choices("abÿ", k=draw.randint(3, 9))) for _ in range(700)}
    counts = {w: 10 ** draw.randint(0, 4) * draw.randint(1, 3) for w in sorted(words)}
    assert variants(spark, counts) == expected(counts)


def test_odd_words(spark):
    """One letter only, very long ones, characters beyond 16 bits, ties and chains of forms."""
    long = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    counts = {"aaaaaaa": 1, "aaaaaaaa": 10, "aaaaaaaaa": 100, "a" * 5000: 2, "a" * 5001: 30, long: 1, long[:9000] + long[9001:]: 50, "x" + long: 50}
    counts |= {"😀😀bcdef": 1, "😀bcdef": 10, "😀xbcdef": 10, "abc": 5, "abcd": 60, "": 1}
    assert variants(spark, counts) == expected(counts)
    assert variants(spark, {}) == set()


def test_pivots_are_the_cheapest_two_without_a_common_letter():
    weights = np.random.default_rng(2).permuted(np.tile(np.arange(9), (300, 1)), axis=1)
    prefix, pivots = spelling.choose_pairs(weights)
    for row, rare, chosen in zip(weights, prefix, pivots):
        assert sorted(row[rare]) == [0, 1, 2]
        cost = min(row[a] + row[b] for a in range(9) for b in range(a + 2, 9) if rare[a] and rare[b])
        first, second = np.flatnonzero(chosen)
        assert second - first >= 2 and row[first] + row[second] == cost


def test_runs_and_vocabulary(spark):
    texts = [(1, "Straße, STRASSE straÉe_x"), (2, None), (3, ""), (4, "strasse strasse Strasse-strassen"), (None, "abc")]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"), 6, "text", "doc_id")
    assert sorted((r.doc_id, r.word) for r in runs.collect()) == [(1, "strasse"), (1, "straÉe"), (1, "straße"), (4, "strasse"), (4, "strasse"), (4, "strasse"), (4, "strassen")]
    assert [tuple(r) for r in spelling.vocabulary(runs).collect()] == [("strasse", 4)]
