"""Near-duplicate groups against a comparison of all pairs."""

import re

import numpy as np
import pyarrow as pa
from corpus_pipeline import drop_near_duplicates
from tests.llm.corpus import corpus, documents
from trendwatch.llm.components import connected_components
from trendwatch.llm.near_duplicates import (
    KEYS_AT_ONCE,
    Likeness,
    _across,
    _sets_of_pairs,
    _table_keys,
    _texts_of,
    near_duplicate_groups,
)
from trendwatch.llm.storage import stored

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def all_pairs(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_groups_match_all_pairs(spark):
    rows = corpus()
    result = near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result} == all_pairs(rows)
    assert len(result) == len(rows)


def test_chain_of_edits_is_one_group(spark):
    """Neighbours in the chain are alike while its ends are not."""
    words = [f"w{i}" for i in range(300)]
    rows = []
    for step in range(40):
        rows.append((100 - step, " ".join(words)))
        words[7 * step] = f"new{step}"
    result = near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result} == all_pairs(rows)


def test_single_partners_among_many_texts_of_one_template(spark):
    """Each text has one partner just above the threshold; all others come close to it."""
    template = [f"w{i}" for i in range(400)]
    rows = []
    for pair in range(1000):
        shared = list(template)
        for k in range(6):
            shared[60 * k + 10] = f"p{pair}-{k}"
        for side in range(2):
            words = list(shared)
            for k in range(6):
                words[60 * k + 40] = f"s{pair}-{side}-{k}"
            rows.append((pair + 1000 * side, " ".join(words)))
    result = near_duplicate_groups(documents(spark, rows)).collect()
    assert {r.doc_id: r.component_id for r in result} == {i: i % 1000 for i, _ in rows}


def test_training_data_keeps_no_copy_with_six_edits(spark):
    """Six scattered words of 300 leave a similarity of 0.82."""
    words = [f"w{i}" for i in range(300)]
    edited = [f"new{i}" if i % 50 == 20 else word for i, word in enumerate(words)]
    docs = documents(spark, [(1, " ".join(words)), (2, " ".join(edited)), (3, "something else")])
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [1, 3]
    assert [(Likeness(p).groups, Likeness(p).least_agreement) for p in (85, 80)] == [(9, 0.65), (12, 0.61)]


def test_few_pairs_do_not_shuffle_the_table_of_sets(spark):
    """The pairs are sent to the sets, also when they were filtered by joins."""
    sets = stored(spark.range(4000).selectExpr("id as doc_id", "cast(repeat(sha2(string(id), 256), 5) as binary) as shingles"), "sets")
    pairs = stored(spark.createDataFrame([(1, 2), (3, 4), (5, 6)], "a long, b long"), "pairs")
    components = stored(spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, component long"), "components")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        compared = _sets_of_pairs(sets, _across(pairs, components))
        plan = compared._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted((r.a, r.b, len(r.sets)) for r in compared.collect()) == [(3, 4, 2), (5, 6, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_texts_are_picked_without_a_shuffle(spark):
    """Sixty thousand wanted ids are too many to be sent to the texts; their bits are not."""
    texts = stored(spark.range(600_000).selectExpr("if(id = 5, null, id) as doc_id", "sha2(string(id), 256) as text"), "texts")
    members = stored(spark.range(0, 600_000, 10).selectExpr("id as doc_id", "repeat(sha2(string(id), 256), 4) as sketch"), "members")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "400k")
    try:
        picked = _texts_of(texts, members)
        assert "SortMergeJoin" not in picked._jdf.queryExecution().executedPlan().toString()
        ids = [r.doc_id for r in picked.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) < 120_000 and {i for i in ids if i % 10 == 0} == set(range(0, 600_000, 10))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_empty_table_and_null_ids(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    rows = near_duplicate_groups(documents(spark, [(None, "a b c"), (1, "a b c"), (2, "a b c")])).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in rows if r.doc_id) == [(1, 1, True), (2, 1, False)]
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_table_keys_are_made_a_bounded_number_at_a_time():
    likeness = Likeness(80)
    ids = np.arange(2000)
    sketches = np.random.default_rng(3).integers(0, 1 << 32, (len(ids), likeness.hashes), dtype=np.uint32)
    batch = pa.RecordBatch.from_arrays([*[pa.array(ids)] * 3, pa.array([row.tobytes() for row in sketches], pa.binary())],
                                       names=["doc_id", "n_shingles", "component", "sketch"])
    made = list(_table_keys(likeness, iter([batch])))
    assert max(map(len, made)) <= KEYS_AT_ONCE < sum(map(len, made)) == len(ids) * likeness.groups**2
