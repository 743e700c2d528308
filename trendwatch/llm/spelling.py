"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Comparing every word with every other is out of the question, and so is writing
out all strings one edit away over a full alphabet. Letters are therefore
hashed to a few symbols. The one-edit neighbourhood of a reduced word is small
and can be written out in full; joined with the reduced vocabulary, it meets
every true neighbour and some false ones, which the original spellings rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.hashing import BASE, INVERSE, VALUES, mix
from trendwatch.llm.storage import stored

#: Letters of a word: Latin letters with and without accents.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A neighbour must be so many times as frequent as a word to be its form.
FORM_RATIO = 5
SYMBOLS = 8
#: Hashes of neighbourhoods that are held at a time.
BLOCK_HASHES = 1 << 21


def word_runs(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """The longest runs of at least ``min_length`` letters of a text, A-Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.when(F.octet_length(run) == F.length(run), F.lower(run))
                       .otherwise(F.translate(run, UPPER, LOWER)))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Each word of the column ``word`` that is long and frequent enough, with its occurrences ``n``."""
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of words of one length, and their letters reduced to symbols (from 1), in blocks."""
    texts = words.to_pylist()
    lengths = np.array([len(text) for text in texts])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, BLOCK_HASHES // (2 * SYMBOLS * int(length)))
        for start in range(0, len(rows), step):
            part = rows[start : start + step]
            points = np.frombuffer("".join(texts[i] for i in part).encode("utf-32-le"), np.uint32)
            yield part, (VALUES[points % 256] >> np.uint64(17)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, BASE, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def reduced_hashes(words: pa.Array) -> np.ndarray:
    """A hash of each word's reduced form."""
    result = np.zeros(len(words), np.uint64)
    for rows, symbols in _by_length(words):
        symbols = symbols.reshape(len(rows), -1)
        result[rows] = mix((symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64))
    return result


def neighbourhoods(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all reduced words at most one edit from each word's reduced form: row numbers and hashes."""
    alphabet = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
    for rows, symbols in _by_length(words):
        symbols = symbols.reshape(len(rows), -1)
        count, length = symbols.shape
        powers = _powers(length + 1)
        terms = symbols * powers[:length]
        before = np.zeros((count, length + 1), np.uint64)
        np.cumsum(terms, axis=1, dtype=np.uint64, out=before[:, 1:])
        after = before[:, -1:] - before
        replaced = (before[:, -1:] - terms)[:, :, None] + powers[:length, None] * alphabet
        deleted = before[:, :-1] + after[:, 1:] * INVERSE
        inserted = (before + after * BASE)[:, :, None] + powers[:, None] * alphabet
        hashes = np.sort(np.concatenate([part.reshape(count, -1) for part in (replaced, deleted, inserted)], axis=1), axis=1)
        new = np.ones(hashes.shape, bool)
        new[:, 1:] = hashes[:, 1:] != hashes[:, :-1]
        yield np.repeat(rows, new.sum(axis=1)), mix(hashes[new])


def near_words(known: DataFrame) -> DataFrame:
    """All pairs of words (``word``, ``near``) that differ by one inserted, deleted or replaced letter.

    ``known`` holds distinct words with their occurrences ``n`` and an ``id``;
    pairs come in both orders, with the neighbour's occurrences as ``near_n``.
    Neighbourhoods travel with ids, not words: a long word has a large one.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for rows, hashes in neighbourhoods(batch.column("word")):
                for at in range(0, len(rows), 1 << 16):
                    part = slice(at, at + (1 << 16))
                    yield pa.RecordBatch.from_arrays([pa.array(hashes[part].view(np.int64)), pa.array(ids[rows[part]])],
                                                     names=["key", "id"])

    reduce = F.arrow_udf(lambda words: pa.array(reduced_hashes(words).view(np.int64)), "long")
    targets = known.select(reduce("word").alias("key"), F.col("id").alias("near_id"))
    candidates = (known.select("id", "word").mapInArrow(expand, "key long, id long").join(targets, "key")
                  .where("id <> near_id").select("id", "near_id"))
    near = known.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return (candidates.join(known.select("id", "word"), "id").join(near, "near_id")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to. Every round doubles the steps taken; forms only grow in frequency."""
    links = stored(forms, "forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = stored(links.join(onward, "root", "left"), "forms")
        if longer.where("onward is not null").isEmpty():
            return links
        links = longer.select("word", F.coalesce("onward", "root").alias("root"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """Group the words of the column ``word`` (one row per occurrence) by their likely spelling.

    Null, short and rare words are left out. A word's ``form`` is its most
    frequent near word (the smallest on ties) if that is at least ``ratio``
    times as frequent as the word; ``root`` is where following forms ends, the
    word itself without a form. Returns word, form, root, n, n_near and form_n.
    """
    known = stored(vocabulary(words, min_length, min_count).withColumn("id", F.monotonically_increasing_id()), "vocabulary")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    found = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    takes = F.col("best.near_n") >= ratio * F.col("n")
    report = stored(known.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(takes, F.col("best.near")).alias("form"), F.when(takes, F.col("best.near_n")).alias("form_n")), "variants")
    roots = _roots(report.where("form is not null").select("word", F.col("form").alias("root")))
    return report.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
