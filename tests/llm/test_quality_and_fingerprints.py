"""Quality measures and fingerprints against plain Python."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpus import corpus, documents, prose
from tests.llm.test_near_duplicates import shingles
from trendwatch.llm.fingerprints import fingerprints_in_order
from trendwatch.llm.quality import RULES, first_failed_rule, passing, quality_report, text_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), text.count("!"), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_python(spark):
    rows = corpus() + [(900, "a b a b a b c d"), (901, "a b c a b c"), (902, "x! #y\n\nz\nx! #y\n x! #y")]
    names = ["n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines", "n_repeat_words"]
    report = quality_report(documents(spark, rows)).collect()
    assert {r.doc_id: tuple(r[name] for name in names) for r in report} == {i: measures(text) for i, text in rows}


def test_rule_order_changes_no_verdict(spark):
    docs = documents(spark, corpus())
    kept = {r.doc_id for r in passing(docs).collect()}
    assert kept == {r.doc_id for r in quality_report(docs).where("failed_rule is null").collect()}
    backwards = first_failed_rule(RULES[::-1], text_measures(F.col("text")))
    assert kept == {r.doc_id for r in docs.where(backwards.isNull()).collect()}
    assert passing(documents(spark, [])).count() == 0


def test_fingerprints_follow_the_next_document(spark):
    rows = corpus()
    result = {r.doc_id: r for r in fingerprints_in_order(documents(spark, rows)).collect()}
    assert set(result) == {i for i, _ in rows}
    by_text = {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        row = result[i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        for other, estimate in ((changed, row.near_edited), (after, row.near_next)):
            a, b = shingles(text), shingles(other)
            true = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(true - estimate) < 0.2


def test_estimates_are_unbiased_on_average(spark):
    rows = list(enumerate(prose(300, seed=9, words=400)))
    errors = []
    texts = dict(rows)
    for r in fingerprints_in_order(documents(spark, rows)).collect():
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % 300]
        half = len(text) // 2
        a, b = shingles(text), shingles(text[: len(text) - half] + after[:half])
        errors.append(r.near_edited - len(a & b) / len(a | b))
    assert abs(sum(errors) / len(errors)) < 0.01


def test_one_and_no_documents(spark):
    assert fingerprints_in_order(documents(spark, [])).count() == 0
    row = fingerprints_in_order(documents(spark, [(4, "alone here")])).first()
    assert (row.doc_id, row.near_next) == (4, 1.0)
