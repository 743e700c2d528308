"""Spelling variants against a brute-force comparison of all words."""

import collections
import random

import pyarrow as pa
from pyspark.sql import functions as F

from trendwatch.llm.spelling import neighbourhoods, reduced_hashes, spelling_variants, word_runs


def one_edit(a, b):
    """Whether two different strings differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def brute_variants(words):
    """Expected rows for a list of words."""
    counts = {word: n for word, n in collections.Counter(words).items() if word and len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def misspelt(seed=4):
    """Made-up words, each with frequent and rare misspellings, chains of them, and a very long word."""
    rng, words = random.Random(seed), []
    for _ in range(60):
        word = "".join(rng.choice("aeiounrstéß") for _ in range(rng.randint(6, 11)))
        n = 700
        while n:
            words += [word] * n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "y" + word[at]]) + word[at + 1 :]
            n //= rng.choice([2, 5, 6])
    return words + ["z" * 20_000] * 30 + ["z" * 19_999] * 6 + ["z" * 20_001] * 4 + ["short"] * 9 + [None] * 9


def test_variants_match_brute_force(spark):
    words = misspelt()
    table = spark.createDataFrame([(word, 1) for word in words], "word string, near int").repartition(5)
    key = lambda row: row[0]
    got = sorted((tuple(row) for row in spelling_variants(table).collect()), key=key)
    assert got == sorted(brute_variants(words), key=key)
    assert any(row[1] != row[2] for row in got if row[1])
    assert spelling_variants(table.limit(0)).count() == 0


def test_neighbourhoods_hold_every_edit():
    rng = random.Random(1)
    for word in ("abcdef", "ééßabc", "aaaaaaaa"):
        rows, hashes = map(lambda parts: [x for part in parts for x in part.tolist()], zip(*neighbourhoods(pa.array([word]))))
        edits = [word] + [word[:i] + c + word[i + j :] for i in range(len(word) + 1) for j in (0, 1) for c in ("", rng.choice("aßxyz"))]
        assert set(reduced_hashes(pa.array(edits)).tolist()) <= set(hashes)
        assert set(rows) == {0} and len(set(hashes)) == len(hashes)


def test_runs_of_letters(spark):
    texts = [("Straße-ÉCOLES über_alles abc DEFGHI×jkl 12345678",), (None,), ("",)]
    rows = spark.createDataFrame(texts, "text string").select(word_runs(F.col("text"))).collect()
    assert [row[0] for row in rows] == [["straße", "Écoles", "defghi×jkl"], [], []]
