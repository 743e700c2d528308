"""A small corpus, made up for the tests, with the odd rows that operators must stand."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component long, size string"


def documents(spark, texts, partitions=3, **columns):
    """``texts`` (doc_id -> text) as a documents table with two extra columns whose names may clash."""
    rows = [(i, text, columns.get("lang", "en"), f"s{(i or 0) % 4}" if (i or 0) % 7 else None,
             None if text is None else len(text), 1, "x") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def prose(count, seed=5, words=120, vocabulary=400):
    """Random texts of several lines."""
    rng = random.Random(seed)
    names = ["".join(rng.choice("abcdefgéñ") for _ in range(rng.randint(1, 9))) for _ in range(vocabulary)]
    return [" ".join(rng.choice(names) + rng.choice(["", "", "", ".\n", ","]) for _ in range(rng.randint(1, words)))
            for _ in range(count)]


def corpus(seed=5):
    """Prose, exact and near copies, and odd rows, as (doc_id, text)."""
    rng = random.Random(seed)
    texts = prose(60, seed)
    for text in texts[:12]:
        words = text.split(" ")
        texts.append(text)
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    odd = [None, "", " \n\t ", "One", "one two", "A B c\x0bd\x1ce", "a b c\x0bD\x1cE", "x" * 30_000, "same line\n" * 400,
           "naïve 😀 text with   and   spaces", " lead and trail \n", "1 " * 500]
    return list(enumerate(texts + odd + odd[:4], start=3))
