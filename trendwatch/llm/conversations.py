"""The prefix trie of many conversations: which openings they share, and what sharing them saves.

Sorted by their turns, the conversations below a node lie next to each other.
They are cut into ranges, one per shard. The splitter paths between the ranges
form a small trie, the skeleton, which every task gets. Only its nodes can
reach over a shard's edge; a shard finishes all others on its own in one pass
over its sorted conversations. What the shards know of the skeleton's nodes is
added up at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.storage import stored
from trendwatch.session import shuffle_partitions

#: Bytes of a turn's digest.
KEY = 16
SAMPLES_PER_SHARD = 20
#: Digests of the skeleton sent to every task, at most; fewer and larger shards keep it below.
SKELETON_BYTES = 8 << 20
#: Ids of conversations that end at one place, joined, are passed on in pieces of about this size.
PIECE_BYTES = 1 << 20
BATCH = 1 << 14

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: What a shard returns: finished nodes ('node', with the skeleton's node that they hang off, if so), its share of
#: a skeleton node ('sums'), and conversations that end at one ('ends', in pieces).
SHARD_ROW = f"kind string, skeleton long, part long, ids string, size long, {NODE}"


def digest_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its ``turns`` as digests of role and text with the text's bytes.

    Turns are ordered by number, null first; equal numbers by role and digest.
    Null roles and texts count as empty; turns of no conversation are left out.
    Texts themselves are not shuffled. A conversation is held as a whole, with
    some 40 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", role.alias("role"), key.alias("key"), F.octet_length(text).cast("long").alias("size"))
    return (conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda turn: F.struct(turn.key.alias("key"), turn["size"].alias("size"))).alias("turns")))


@dataclass
class Skeleton:
    """Splitters in order, and the trie of their paths: a number for each node by splitter and depth."""

    splitters: list[tuple[bytes, int]]
    nodes: list[list[int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self) -> None:
        before, numbers = b"", [0]
        for path, _ in self.splitters:
            numbers = numbers[: shared_turns(before, path) + 1]
            for depth in range(len(numbers), len(path) // KEY + 1):
                self.parents.append(numbers[-1])
                self.depths.append(depth)
                numbers.append(len(self.parents) - 1)
            self.nodes.append(numbers)
            before = path

    def shard(self, path: bytes, conversation: int) -> int:
        return bisect_right(self.splitters, (path, conversation))

    def inside(self, shard: int, path: bytes) -> list[int]:
        """Nodes of the skeleton on a path of the shard, from the root down."""
        best = [0]
        for edge in (shard - 1, shard):
            if 0 <= edge < len(self.splitters):
                shared = shared_turns(self.splitters[edge][0], path)
                if shared + 1 > len(best):
                    best = self.nodes[edge][: shared + 1]
        return best


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // KEY
    if a[: high * KEY] == b[: high * KEY]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[: middle * KEY] == b[: middle * KEY] else (low, middle)
    return low


def choose_skeleton(paths: DataFrame, shards: int) -> Skeleton:
    """Splitters that cut ``paths`` into ranges of similar size, from a sample of bounded size."""
    count, longest = paths.agg(F.count("*"), F.max(F.length("path"))).first()
    shards = min(shards, 1 + SKELETON_BYTES // max(KEY, longest or 0))
    every = max(1, count // (SAMPLES_PER_SHARD * shards))
    # Ids only at first; paths are fetched for the splitters alone.
    ranked = (paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(every)) == 0).orderBy("path", "conv_id")
              .select("conv_id").toArrow().column(0).to_pylist())
    chosen = sorted({ranked[len(ranked) * k // shards] for k in range(1, shards)}) if ranked else []
    ids = paths.sparkSession.createDataFrame([(i,) for i in chosen], "conv_id long")
    rows = paths.join(F.broadcast(ids), "conv_id").select("path", "conv_id").collect()
    return Skeleton(sorted((bytes(row.path), row.conv_id) for row in rows))


class Node:
    """Sums over the conversations below a node, while they pass by."""

    __slots__ = ("children", "count", "ends", "leaves", "lowest", "saved", "size", "waiting")

    def __init__(self, size: int) -> None:
        self.size, self.count, self.lowest, self.children, self.leaves, self.saved = size, 0, None, 0, 0, 0
        self.ends = None
        self.waiting: list[tuple] = []

    def add(self, count: int, lowest: int) -> None:
        self.count += count
        self.lowest = lowest if self.lowest is None else min(self.lowest, lowest)


class Shard:
    """One pass over a shard's conversations in order; every method yields ``SHARD_ROW`` tuples.

    ``top`` holds the skeleton's nodes on the current path, ``stack`` the open
    nodes below them. A finished node waits until its parent is finished,
    because it names the parent's smallest conversation.
    """

    def __init__(self, skeleton: Skeleton, number: int) -> None:
        self.skeleton, self.number = skeleton, number
        self.top: list[int] = []
        self.stack: list[Node] = []
        self.sums: dict[int, Node] = {}
        self.ending: list[str] = []
        self.length = self.part = 0
        self.before: bytes | None = None

    def close(self, depth: int) -> Iterator[tuple]:
        """Finish the open nodes deeper than ``depth``."""
        while self.stack and len(self.top) - 1 + len(self.stack) > depth:
            at = len(self.top) - 1 + len(self.stack)
            node = self.stack.pop()
            node.leaves += not node.children
            node.saved += (node.count - 1) * node.size
            for first, last in node.waiting:
                yield (*first, node.lowest, *last)
            digest = (node.ends or hashlib.sha256()).hexdigest()
            last = (node.count, node.children, node.leaves, node.saved, digest)
            if self.stack:
                parent = self.stack[-1]
                parent.add(node.count, node.lowest)
                parent.waiting.append((("node", None, None, None, None, node.lowest, at), last))
            else:
                parent = self.sums[self.top[-1]]
                yield ("node", self.top[-1], None, None, None, node.lowest, at, None, *last)
            parent.children += 1
            for above in [parent] if self.stack else [self.sums[number] for number in self.top]:
                above.leaves += node.leaves
                above.saved += node.saved

    def flush(self) -> Iterator[tuple]:
        """Pass on the conversations that end at the current node of the skeleton."""
        if self.ending:
            part = self.number << 32 | self.part
            yield ("ends", self.top[-1], part, ",".join(self.ending), *[None] * 9)
            self.ending.clear()
            self.length, self.part = 0, self.part + 1

    def read(self, rows: Iterable[tuple[bytes, int, list[int]]]) -> Iterator[tuple]:
        """Take in conversations: path, id and the sizes of their turns."""
        for path, conversation, sizes in rows:
            if path != self.before:
                yield from self.flush()
                yield from self.close(shared_turns(self.before or b"", path))
                if not self.stack:
                    self.top = self.skeleton.inside(self.number, path)
                    for depth, number in enumerate(self.top):
                        self.sums.setdefault(number, Node(sizes[depth - 1] if depth else 0))
                self.stack += [Node(size) for size in sizes[len(self.top) - 1 + len(self.stack) :]]
                self.before = path
            for number in self.top:
                self.sums[number].add(1, conversation)
            if self.stack:
                node = self.stack[-1]
                node.add(1, conversation)
                written = b"%d" % conversation if node.ends is None else b",%d" % conversation
                node.ends = node.ends or hashlib.sha256()
                node.ends.update(written)
            else:
                self.ending.append(str(conversation))
                self.length += len(self.ending[-1]) + 1
                if self.length > PIECE_BYTES:
                    yield from self.flush()

    def finish(self) -> Iterator[tuple]:
        """Finish what is open, and report on the skeleton's nodes."""
        yield from self.flush()
        yield from self.close(-1)
        for number, node in self.sums.items():
            yield ("sums", number, None, None, node.size, node.lowest, None, None, node.count, node.children, node.leaves,
                   node.saved, None)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*part, strict=True), schema.types, strict=True)], schema=schema)


def _skeleton_rows(skeleton: Skeleton, sums: list) -> list[tuple]:
    """Nodes of the skeleton from the shards' sums, which lack only what the skeleton itself adds."""
    found = {row.skeleton: row for row in sums}
    children = {number: row.n_children for number, row in found.items()}
    for number in found:
        if number:
            children[skeleton.parents[number]] += 1
    leaves = {number: row.n_leaves for number, row in found.items()}
    saved = {number: row.saved_tokens for number, row in found.items()}
    own = {number: [int(not children[number]), (row.n_convs - 1) * row.size] for number, row in found.items()}
    # A node's number is higher than its parent's.
    for number in sorted(found, reverse=True):
        leaves[number] += own[number][0]
        saved[number] += own[number][1]
        if number:
            above = own[skeleton.parents[number]]
            above[0] += own[number][0]
            above[1] += own[number][1]
    return [(number, row.conv_id, skeleton.depths[number], found[skeleton.parents[number]].conv_id if number else None,
             row.n_convs, children[number], leaves[number], saved[number]) for number, row in found.items()]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id and turns, see :func:`digest_turns`).

    A node is a sequence of turns with which at least one conversation starts;
    the root has none. Returns its smallest conversation ``conv_id``, its
    ``depth``, the parent's smallest conversation, the conversations below it,
    its children, the childless nodes below it, the bytes saved by keeping each
    text below it once instead of once a conversation, and a digest of the
    conversations that end there. No conversations give no nodes.
    """
    spark = conversations.sparkSession
    path = F.unhex(F.array_join(F.transform("turns", lambda turn: F.hex(turn.key)), ""))
    paths = stored(conversations.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes")), "paths")
    skeleton = choose_skeleton(paths, shuffle_partitions(spark))
    shared = spark.sparkContext.broadcast(skeleton)

    def place(paths: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(map(shared.value.shard, paths.to_pylist(), ids.to_pylist()), pa.int32())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            shard = None
            for batch in batches:
                columns = {name: batch.column(name).to_pylist() for name in ("shard", "path", "conv_id", "sizes")}
                start = 0
                while start < len(batch):
                    number = columns["shard"][start]
                    end = bisect_right(columns["shard"], number, start)
                    if shard is None or shard.number != number:
                        if shard:
                            yield from shard.finish()
                        shard = Shard(shared.value, number)
                    yield from shard.read(zip(*(columns[name][start:end] for name in ("path", "conv_id", "sizes")), strict=True))
                    start = end
            if shard:
                yield from shard.finish()

        yield from _batches(rows(), schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            node, digest = None, None
            for batch in batches:
                for number, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                    if number != node:
                        if digest:
                            yield node, digest.hexdigest()
                        node, digest = number, hashlib.sha256(ids.encode())
                    else:
                        digest.update(b"," + ids.encode())
            if digest:
                yield node, digest.hexdigest()

        yield from _batches(rows(), pa.schema([("skeleton", pa.int64()), ("ends_sha256", pa.string())]))

    text = {"kind", "ids", "ends_sha256"}
    schema = pa.schema([(name, pa.string() if name in text else pa.int64())
                        for name in (part.split()[0] for part in SHARD_ROW.split(", "))])
    result = stored(paths.withColumn("shard", F.arrow_udf(place, "int")("path", "conv_id"))
                    .repartitionById(len(skeleton.splitters) + 1, "shard").sortWithinPartitions("shard", "path", "conv_id")
                    .mapInArrow(finish, SHARD_ROW), "shards")

    sums = result.where("kind = 'sums'").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), F.max("size").alias("size"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).collect()
    names = [part.split()[0] for part in NODE.split(", ")]
    top = spark.createDataFrame(_skeleton_rows(skeleton, sums), "skeleton long, " + NODE.rsplit(", ", 1)[0])
    ends = (result.where("kind = 'ends'").select("skeleton", "part", "ids").repartition("skeleton")
            .sortWithinPartitions("skeleton", "part").mapInArrow(digest, "skeleton long, ends_sha256 string"))
    nothing = F.lit(hashlib.sha256().hexdigest())
    above = top.select("skeleton", F.col("conv_id").alias("above"))
    # The skeleton's size is bounded by SKELETON_BYTES.
    local = (result.where("kind = 'node'").join(F.broadcast(above), "skeleton", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return local.select(*names).union(top.join(ends, "skeleton", "left")
                                      .withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)).select(*names))
