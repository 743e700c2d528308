"""Shards and source mixes against their stated laws."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import corpus, documents
from trendwatch.llm.mixing import mix_sources, schedule, source_targets
from trendwatch.llm.sharding import contiguous_shards
from trendwatch.llm.text import word_count


def filled_targets(sizes, budget=1.5, most=2.0):
    """Share by weight, cut at the limit, share the excess again until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    full, left = {}, sum(sizes.values()) * budget
    while True:
        open_ = [s for s in names if s not in full]
        if not open_:
            return full
        level = (left - sum(full.values())) / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] >= most * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in open_}
        full |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("block", [4, 64])
def test_mix_meets_targets(spark, block):
    rows = documents(spark, corpus())
    docs, mix = mix_sources(rows, word_count(F.col("text")), block)
    sources = {r.doc_id: r.source for r in rows.collect()}
    taken = {r.doc_id: r.words for r in mix.groupBy("doc_id").agg(F.sum("words").alias("words")).collect()}
    sizes, by_source, targets = defaultdict(int), defaultdict(int), {}
    result = docs.collect()
    assert len(result) == len(sources)
    for r in result:
        sizes[sources[r.doc_id]] += r.size
        by_source[sources[r.doc_id]] += taken.get(r.doc_id, 0)
        targets[sources[r.doc_id]] = r.target
        assert taken.get(r.doc_id, 0) <= 2 * r.size
    expected = filled_targets(dict(sizes))
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert abs(by_source[source] - target) <= 1
    again = mix_sources(rows.repartition(5), word_count(F.col("text")), block)[1]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mix.collect()))


def test_schedule_stays_close_to_the_shares_throughout(spark):
    sizes = spark.createDataFrame([("a", 5000), ("b", 40000), ("c", 9000)], "source string, size long")
    targets = source_targets(sizes).cache()
    slots = sorted((r.slot, r.source_no, r.block) for r in schedule(targets, 16).collect())
    assert [s for s, _, _ in slots] == sorted({s for s, _, _ in slots})
    total = sum(r.target for r in targets.collect())
    share = {r.source_no: r.target / total for r in targets.collect()}
    seen = defaultdict(int)
    for n, (_, source, block) in enumerate(slots[:-20], start=1):
        assert block == seen[source]
        seen[source] += 1
        assert abs(seen[source] - n * share[source]) < 8


def test_mix_of_nothing(spark):
    docs, mix = mix_sources(documents(spark, []), word_count(F.col("text")))
    assert (docs.count(), mix.count()) == (0, 0)
    docs, mix = mix_sources(documents(spark, [(1, None), (2, "")]), word_count(F.col("text")))
    assert (docs.count(), mix.count()) == (2, 0)


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shards_are_contiguous_and_even(spark, shards):
    rows = [(i, text) for i, text in corpus() if len(text or "") < 5000]
    docs = documents(spark, rows).select("doc_id", "text", "size").withColumnRenamed("size", "other")
    result = sorted(contiguous_shards(docs, F.octet_length(F.coalesce("text", F.lit(""))) + 16, shards).collect())
    assert [r.doc_id for r in result] == [i for i, _ in rows]
    total, largest = sum(r["size"] for r in result), max(r["size"] for r in result)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in result:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        assert r["size"] == len((r.text or "").encode()) + 16
    assert [r.shard for r in result] == sorted(r.shard for r in result) and max(slots) < shards
    assert all(s == list(range(len(s))) for s in slots.values())
    assert all(abs(sizes[s] - total / shards) <= largest for s in range(shards))


def test_shards_of_an_empty_table(spark):
    assert contiguous_shards(documents(spark, []).drop("size"), F.lit(1), 3).count() == 0


def test_word_count(spark):
    texts = dict(corpus())
    counts = documents(spark, list(texts.items())).select("doc_id", word_count(F.col("text")).alias("n")).collect()
    import re
    assert {r.doc_id: r.n for r in counts} == {
        i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts.items()}
    assert zlib.crc32(b"") == 0


def test_mixing_stage_stands_odd_rows(spark):
    texts = [(None if i % 10 == 0 else i // 2, f"text{i // 2} " * (20 + i % 2 * 5)) for i in range(400)]
    texts += [(7, "the same row " * 9)] * 6 + [(None, None), (3, ""), (4, " \n")]
    docs = documents(spark, texts).withColumnRenamed("component", "copies").withColumnRenamed("size", "key")
    columns = docs.columns
    result = corpus_pipeline.mix(spark, docs, "")
    assert result.columns == columns
    rows = [tuple(row) for row in result.collect()]
    before, after = Counter(tuple(row) for row in docs.collect()), Counter(rows)
    assert all(after[row] <= 2 * before[row] for row in after)
    assert all(row[1] and row[1].strip() for row in rows)
    assert any(row[0] is None for row in rows)
    # The mix takes one and a half times all words.
    words = [sum(len((row[1] or "").split()) * n for row, n in counts.items()) for counts in (before, after)]
    assert 1.3 < words[1] / words[0] < 1.7
    assert corpus_pipeline.mix(spark, documents(spark, []), "").count() == 0
