"""The prefix trie against a brute-force version, with few and with many shards."""

import hashlib
import random

import pytest

from trendwatch.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, path string, turns int"


def brute_trie(conversations):
    """All nodes of ``conversations`` (id -> list of (role, text)), by comparing every opening."""
    members = {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(number)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    for node, numbers in members.items():
        children = [other for other in below[node] if len(other) == len(node) + 1]
        ends = sorted(number for number in numbers if len(conversations[number]) == len(node))
        yield (min(numbers), len(node), min(members[node[:-1]]) if node else None, len(numbers), len(children),
               sum(len(below[other]) == 1 for other in below[node]),
               sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below[node] if other),
               hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())


def talk(seed=2):
    """Made-up chats: many share openings, one is held by a third of all, and one is very long."""
    rng = random.Random(seed)
    chats = {}
    for number in range(120):
        if number % 3 == 0:
            turns = [("user", "hello"), ("assistant", "hello")]
        else:
            turns = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "nö", "", "why?"])) for _ in range(rng.randint(1, 5))]
        chats[number * 7 - 50] = turns
    chats[5000] = [("user", "again")] * 300
    return chats


def key(row):
    return tuple((value is None, value) for value in row)


@pytest.mark.parametrize("shards", ["1", "4", "60"])
def test_trie_matches_brute_force(spark, shards):
    chats = talk()
    rows = [(number, turn, role, text, "x", 1) for number, turns in chats.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        got = [tuple(row) for row in C.prefix_trie(C.digest_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(got, key=key) == sorted(brute_trie(chats), key=key)


def test_ids_that_end_at_the_skeleton_come_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(C, "PIECE_BYTES", 20)
    skeleton = C.Skeleton([(b"a" * 16, 5), (b"a" * 16, 40)])
    rows = []
    for number, ids in enumerate((range(5), range(5, 40), range(40, 60))):
        shard = C.Shard(skeleton, number)
        rows += [*shard.read((b"a" * 16, i, [3]) for i in ids), *shard.finish()]
    assert ",".join(row[3] for row in rows if row[0] == "ends") == ",".join(map(str, range(60)))
    assert sum(row[8] for row in rows if row[0] == "sums" and row[1] == 1) == 60


def test_odd_conversations(spark):
    # Nulls count as empty and come first, repeated turns stay, and turns without a conversation are left out.
    rows = [(1, 1, "user", "b"), (1, None, None, None), (1, 1, "user", "b"), (None, 1, "user", "c"), (2, 5, "", "")]
    table = C.digest_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    want = brute_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")]})
    assert sorted(map(tuple, C.prefix_trie(table).collect()), key=key) == sorted(want, key=key)
    assert C.prefix_trie(table.limit(0)).count() == 0
    turnless = table.selectExpr("conv_id", "slice(turns, 1, 0) as turns")
    assert [tuple(row)[:7] for row in C.prefix_trie(turnless).collect()] == [(1, 0, None, 2, 0, 1, 0)]
