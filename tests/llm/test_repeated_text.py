"""Removal of repeated text against a dictionary of all 100-byte strings."""

import hashlib
import random
from collections import Counter

from tests.llm.corpus import corpus, documents, prose
from trendwatch.llm import repeated_text
from trendwatch.llm.repeated_text import remove_repeated_text


def expected(rows):
    seen, result = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        result[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def check(spark, rows, partitions=3):
    result = remove_repeated_text(documents(spark, rows, partitions), with_text=False).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in result} == expected(rows)


def test_corpus_with_copies_and_odd_rows(spark):
    check(spark, corpus())


def test_shared_passages_of_every_length_around_the_limit(spark):
    """Passages from 90 to 130 bytes, cut anywhere from a few texts, between unlike words."""
    rng = random.Random(8)
    sources = [text for text in prose(6, 3, 200) if len(text) > 400]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(rng.randint(0, 4)):
            source = rng.choice(sources)
            at = rng.randrange(len(source) - 140)
            parts += [source[at : at + rng.randint(60, 130)], str(rng.random())]
        rows.append((i * 3, "".join(parts)))
    check(spark, rows, 5)


def test_contexts_with_many_phrases_are_not_sorted_in_one_task(spark, monkeypatch):
    """A passage that follows a different text in each document."""
    sort = repeated_text._sort_suffixes

    def bounded(batches):
        seen = Counter()

        def counted():
            for batch in batches:
                seen.update(batch.column("context").to_pylist())
                assert not seen or max(seen.values()) <= 5
                yield batch

        yield from sort(counted())

    monkeypatch.setattr(repeated_text, "_sort_suffixes", bounded)
    monkeypatch.setattr(repeated_text, "SORTED_PHRASES", 5)
    rng = random.Random(4)
    passage = " ".join(str(rng.random()) for _ in range(12))
    rows = [(i, f"{rng.random()} {rng.random()} {passage[rng.randrange(9):]} {rng.random()}") for i in range(60)]
    check(spark, rows + [(100 + i, text) for i, text in corpus()])


def test_periodic_text(spark):
    check(spark, [(1, "ab" * 300), (2, "b" + "ab" * 60), (5, "xyz" * 50 + "ab" * 60), (9, "ab" * 49), (10, "ab" * 50)])


def test_empty_table_and_repeated_rows(spark):
    assert remove_repeated_text(documents(spark, [])).count() == 0
    text = " ".join(map(str, range(80)))
    result = remove_repeated_text(documents(spark, [(1, text), (1, text), (None, text)])).collect()
    assert sorted(r.n_removed for r in result) == [0, len(text), len(text)]
