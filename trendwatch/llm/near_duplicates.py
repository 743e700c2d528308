"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least a threshold, 0.85 by default. Table keys for candidate search are formed from
pairs: each document gets two small collections of MinHash groups, and every
group of the first combined with every group of the second is one key. The
``groups ** 2`` tables so need ``2 * groups`` groups of hashes, not
``groups ** 2``. Two documents at the threshold similarity share no key with
a probability of about 0.0004; every candidate is confirmed on its full set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch.llm.components import connected_components
from trendwatch.llm.hashing import mix, text_shingles
from trendwatch.llm.storage import stored

SHINGLE_WORDS = 5
GROUP_HASHES = 3
#: Largest chance that two documents at the threshold share no table key.
MISSED = 0.0004
SALTS = 16
#: Bytes kept of each hash in a full set: a million shingles are expected to hold half a collision.
SET_BYTES = 5
KEY_COLUMNS = "key long, place long, doc_id long, n_shingles long, component long"
#: Table keys made at a time, which bounds a task's memory however many tables there are.
KEYS_AT_ONCE = 1 << 17
#: Members up to which all pairs of a bucket meet in every round.
ALL_MEET = 2
#: Bits for each wanted id in the filter that texts pass; one text in seventeen passes it by chance.
FILTER_BITS = 16
#: Cells in which shingles are counted to tell rare from common ones.
CELLS = 1 << 20


@dataclass(frozen=True)
class Likeness:
    """The least similarity of a link in percent, and what the search for candidates needs for it."""

    percent: int = 85

    @property
    def groups(self) -> int:
        """Groups of hashes in each collection."""
        unequal = 1 - (self.percent / 100) ** GROUP_HASHES
        return max(math.ceil(math.log(MISSED / 2) / math.log(unequal)), 2) if unequal else 2

    @property
    def hashes(self) -> int:
        return 2 * self.groups * GROUP_HASHES

    @property
    def multipliers(self) -> np.ndarray:
        return np.random.default_rng(11).integers(1, 1 << 63, (self.hashes, 2), dtype=np.uint64) | np.uint64(1)

    @property
    def least_agreement(self) -> float:
        """Share of equal MinHash values below which a pair is not compared in full: four deviations under the threshold."""
        share = self.percent / 100
        return math.floor(100 * (share - 4 * math.sqrt(share * (1 - share) / self.hashes))) / 100


def _signatures(likeness: Likeness, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, 128-bit set fingerprint and MinHash values of each text."""
    multipliers = likeness.multipliers
    for batch in batches:
        for first, hashes, bounds in text_shingles(batch.column("text"), SHINGLE_WORDS):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sketch = np.zeros((len(sizes), len(multipliers)), np.uint32)
            prints = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                starts = bounds[full]
                for k, (factor, flip) in enumerate(multipliers):
                    sketch[full, k] = np.minimum.reduceat(((hashes ^ flip) * factor) >> np.uint64(32), starts)
                prints[0, full] = np.add.reduceat(hashes, starts)
                prints[1, full] = np.add.reduceat(mix(hashes), starts)
            rows = [sketch[k].tobytes() if size else None for k, size in enumerate(sizes)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes, pa.int64()),
                 pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)), pa.array(rows, pa.binary())],
                names=["doc_id", "n_shingles", "print_a", "print_b", "sketch"])


def _table_keys(likeness: Likeness, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and table: a key, which combines a group of each collection, and a place.

    The place packs further MinHash values, so that in its order the most similar documents of a key are neighbours.
    """
    count = likeness.groups
    size = max(KEYS_AT_ONCE // count**2, 1)
    for batch in batches:
        for start in range(0, len(batch), size):
            part = batch.slice(start, size)
            values = np.frombuffer(b"".join(part.column("sketch").to_pylist()), np.uint32).astype(np.uint64)
            groups = np.zeros((len(part), 2 * count), np.uint64)
            for k in range(GROUP_HASHES):
                groups = mix(groups + values.reshape(len(part), 2 * count, GROUP_HASHES)[:, :, k])
            table = np.arange(count * count, dtype=np.uint64).reshape(1, count, count)
            keys = mix(groups[:, :count, None] * np.uint64(3) + groups[:, None, count:] + table)
            # Low halves of four hashes that are in neither group of the key, the next groups' ones.
            low = (values & np.uint64(0xFFFF)).reshape(len(part), 2 * count, GROUP_HASHES)
            three = low[:, :, 0] << np.uint64(48) | low[:, :, 1] << np.uint64(32) | low[:, :, 2] << np.uint64(16)
            place = np.roll(three[:, :count], 1, 1)[:, :, None] | np.roll(low[:, count:, 0], 1, 1)[:, None, :]
            repeat = pa.array(np.repeat(np.arange(len(part)), count * count))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.reshape(-1).view(np.int64)), pa.array(place.reshape(-1).view(np.int64)),
                 *[part.column(name).take(repeat) for name in ("doc_id", "n_shingles", "component")]],
                names=["key", "place", "doc_id", "n_shingles", "component"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full shingle set of each text, as the sorted upper ``SET_BYTES`` bytes of the hashes."""
    for batch in batches:
        for first, hashes, bounds in text_shingles(batch.column("text"), SHINGLE_WORDS):
            short = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES]
            rows = [short[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(rows)),
                                              pa.array(rows, pa.binary())], names=["doc_id", "shingles"])


def _set_of(packed: bytes) -> np.ndarray:
    values = np.zeros((len(packed) // SET_BYTES, 8), np.uint8)
    values[:, :SET_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SET_BYTES)
    return values.view(">u8").reshape(-1).astype(np.uint64)


def _alike(likeness: Likeness, left: np.ndarray, right: np.ndarray) -> bool:
    both = np.sort(np.concatenate([left, right]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= likeness.percent * (len(both) - shared)


def _similar(likeness: Likeness, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the threshold; an id that several texts share has several sets."""
    for batch in batches:
        keep = []
        for a, sets in zip(batch.column("a").to_pylist(), batch.column("sets"), strict=True):
            left, right = [], []
            for end in sets.as_py():
                (left if end["doc_id"] == a else right).append(_set_of(end["shingles"]))
            keep.append(any(_alike(likeness, one, other) for one in left for other in right))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _promising(likeness: Likeness, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose MinHash values agree often enough to be worth the full comparison, with their agreement."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint32).reshape(-1, likeness.hashes)
                       for side in ("left", "right"))
        agreement = (left == right).mean(axis=1)
        pairs = pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(agreement)],
                                           names=["a", "b", "agreement"])
        yield pairs.filter(pa.array(agreement >= likeness.least_agreement))


def _likely(likeness: Likeness, members: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b, agreement) that are worth a full comparison."""
    left = members.select(F.col("doc_id").alias("a"), F.col("sketch").alias("left"))
    right = members.select(F.col("doc_id").alias("b"), F.col("sketch").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                  .mapInArrow(partial(_promising, likeness), "a long, b long, agreement double"), "pairs")


def _sets_of_pairs(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The full shingle sets of both ends of each pair (a, b).

    ``pairs`` should be stored: their size is then known, and while they are few
    they go to the sets, which stay where they are.
    """
    # One pass over the sets serves both ends of the pairs; only sets of these pairs travel on.
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id"))
    return ends.join(sets, "doc_id").groupBy("a", "b").agg(F.collect_set(F.struct("doc_id", "shingles")).alias("sets"))


def _linked(likeness: Likeness, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar enough on their full shingle sets."""
    return stored(_sets_of_pairs(sets, pairs).mapInArrow(partial(_similar, likeness), "a long, b long"), "similar")


def _best_pairs(likely: DataFrame) -> DataFrame:
    """For each document the pair whose MinHash values agree most; equal ones by the smaller ids."""
    ends = likely.select("a", "b", "agreement", F.explode(F.array("a", "b")).alias("end"))
    best = F.min_by(F.struct("a", "b"), F.struct(-F.col("agreement"), "a", "b"))
    return ends.groupBy("end").agg(best.alias("pair")).select("pair.*").distinct()


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs (a, b) whose ends are not in one component yet."""
    left = components.select(F.col("id").alias("a"), F.col("component").alias("left"))
    right = components.select(F.col("id").alias("b"), F.col("component").alias("right"))
    return stored(pairs.join(left, "a", "left").join(right, "b", "left")
                  .where("coalesce(left, a) <> coalesce(right, b)").select("a", "b"), "across")


def _in_company(likeness: Likeness, classes: DataFrame) -> DataFrame:
    """The representatives (doc_id, n_shingles, sketch) that share a table key with another one."""
    sketches = classes.select(F.col("class_id").alias("doc_id"), "n_shingles", "sketch")
    keys = sketches.withColumn("component", F.col("doc_id")).mapInArrow(partial(_table_keys, likeness), KEY_COLUMNS).select("key", "doc_id")
    bucket = Window.partitionBy("key").orderBy("doc_id")
    company = F.coalesce(F.lag("doc_id").over(bucket), F.lead("doc_id").over(bucket))
    some = keys.withColumn("company", company).where("company is not null").select("doc_id").distinct()
    return stored(sketches.join(some, "doc_id", "left_semi"), "in-company")


def _texts_of(documents: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``documents`` with an id of ``members``, and a few others.

    Ids are looked up by a hash in a table of bits, which takes four bytes a
    member. So it can be sent to the texts long after the ids themselves have
    become too many, and the texts need not be shuffled.
    """
    words = max(members.count() * FILTER_BITS // 64, 1)
    word, bit = F.pmod(F.xxhash64("doc_id"), F.lit(words)), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(64)).cast("int")
    bits = stored(members.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("mark"))
                  .groupBy("word").agg(F.bit_or("mark").alias("bits")), "wanted-bits")
    return (documents.where("doc_id is not null").withColumns({"word": word, "bit": bit})
            .join(bits, "word").where("getbit(bits, bit) = 1").select(*documents.columns))


def _candidates(likeness: Likeness, members: DataFrame, turn: int) -> DataFrame:
    """Pairs (a, b) of one bucket but different components, a fixed number for each member of a bucket.

    A member meets the bucket's smallest id and its neighbours in four orders,
    each led by other MinHash values. ``turn`` changes which unequal values are
    neighbours.
    """
    # Dealt out before the windows add their order columns, which then need not be shuffled.
    keys = members.mapInArrow(partial(_table_keys, likeness), KEY_COLUMNS).repartition("key")
    fields = F.struct(F.col("doc_id").alias("other"), "n_shingles", "component")
    meets = {"smallest": F.first(fields).over(Window.partitionBy("key").orderBy("doc_id"))}
    for shift in (0, 16, 32, 48):
        turned = F.shiftleft("place", shift).bitwiseOR(F.shiftrightunsigned("place", 64 - shift)) if shift else F.col("place")
        order = [turned.bitwiseXOR(F.xxhash64(F.lit(turn))), F.xxhash64("doc_id", F.lit(turn))]
        meets[f"neighbour_{shift}"] = F.lag(fields).over(Window.partitionBy("key").orderBy(*order))
    return (keys.select("doc_id", "n_shingles", "component", F.array(*meets.values()).alias("meets"))
            .withColumn("near", F.explode("meets")).where("component <> near.component")
            .where(_sizes_fit(likeness, "n_shingles", "near.n_shingles"))
            .select(F.least("doc_id", "near.other").alias("a"), F.greatest("doc_id", "near.other").alias("b"))
            .distinct())


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the sets' shingles fall into each cell."""
    counts = np.zeros(CELLS, np.int64)
    for batch in batches:
        for packed in batch.column("shingles").to_pylist():
            np.add.at(counts, _cells(_set_of(packed)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles) % np.uint64(CELLS)).astype(np.int64)


def _rarest_shingles(likeness: Likeness, counts: np.ndarray):
    """Rows for the rarest shingles of each set, as many as a similar set cannot all lack.

    ``rest`` is the number of shingles from this one on in the order from rare to common.
    """
    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                found, rests, sizes = [], [], []
                for packed in part.column("shingles").to_pylist():
                    shingles = _set_of(packed)
                    # Two shingles may share their short hash; a set holds it once.
                    shingles = np.unique(shingles)
                    size = len(shingles)
                    first = size - -(-likeness.percent * size // 100) + 1
                    found.append(shingles[np.lexsort((shingles, counts[_cells(shingles)]))[:first]])
                    rests.append(size - np.arange(len(found[-1])))
                    sizes.append(size)
                taken = [len(one) for one in found]
                repeat = pa.array(np.repeat(np.arange(len(part)), taken))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(rests)),
                     pa.array(np.repeat(np.array(sizes, np.int64), taken)),
                     *[part.column(name).take(repeat) for name in ("doc_id", "component")]],
                    names=["shingle", "rest", "size", "doc_id", "component"])
    return rarest


def _remaining_candidates(likeness: Likeness, sets: DataFrame, labelled: DataFrame) -> DataFrame:
    """All pairs (a, b) of different components that can be similar, among members of buckets where not all have met.

    Take the shingles of all sets in one order, from rare to common. The first
    one that two similar sets share then stands so early in both that enough
    others can follow it. Pairs without such a shingle are not similar, so none
    is missed, and texts that differ in rare shingles do not meet, however
    many come from one template.
    """
    keys = labelled.mapInArrow(partial(_table_keys, likeness), KEY_COLUMNS).select("key", "doc_id", "component")
    crowded = (keys.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where(f"n > {ALL_MEET} and low <> high").select("key"))
    some = stored(keys.join(crowded, "key", "left_semi").select("doc_id", "component").distinct(), "crowded")
    chosen = stored(sets.join(some, "doc_id"), "crowded-sets")
    cells = chosen.mapInArrow(_shingle_counts, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[cells.column("cell").to_numpy()] = cells.column("n").to_numpy()
    rare = stored(chosen.mapInArrow(_rarest_shingles(likeness, counts), "shingle long, rest long, size long, doc_id long, component long"),
                  "rare-shingles")
    # Pairs inside the component that holds most of a shingle's sets need not be formed.
    shared = (rare.groupBy("shingle", "component").agg(F.count("*").alias("n"))
              .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("home"), F.count("*").alias("parts"))
              .where("parts > 1").select("shingle", "home"))
    guests = rare.join(shared, "shingle").where("component <> home").drop("home").alias("guest")
    enough = f"least(guest.rest, other.rest) * {100 + likeness.percent} >= {likeness.percent} * (guest.size + other.size)"
    return (guests.join(rare.alias("other"), F.expr(
                f"guest.shingle = other.shingle and guest.component <> other.component and {enough}"))
            .select(F.least("guest.doc_id", "other.doc_id").alias("a"), F.greatest("guest.doc_id", "other.doc_id").alias("b"))
            .distinct())


def _merged(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components (id, component) after adding links."""
    if components is None:
        return connected_components(links)
    return connected_components(components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(links))


def _links(likeness: Likeness, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Components of the representatives' links: (id, component) of every linked one.

    Candidates are compared round after round, skipping those that are already
    in one component or were compared before, until a round finds no new link. However large a bucket
    is, a round makes at most five pairs per member, and similar documents meet
    in some thirty buckets. That joins most of what belongs together; the pairs
    of large buckets that have not met by then are compared at the end.

    Full sets are costly to move, so a round first compares the most promising
    pair of each document. That joins large groups with about one comparison a
    member; of the other pairs only those between components are left.
    """
    members = _in_company(likeness, classes)
    # The rounds only read the sets of documents that have company; the few others among them are never asked for.
    sets = stored(_texts_of(documents, members)
                  .mapInArrow(_shingle_sets, "doc_id long, shingles binary"), "shingle-sets")
    components, labelled, compared, turn = None, members.withColumn("component", F.col("doc_id")), None, 0
    while True:
        fresh = _candidates(likeness, labelled, turn)
        fresh = stored(fresh if compared is None else fresh.join(compared, ["a", "b"], "left_anti"), "candidates")
        compared = fresh if compared is None else compared.union(fresh)
        likely = _likely(likeness, members, fresh)
        best = stored(_best_pairs(likely), "best-pairs")
        found = _linked(likeness, sets, best)
        news = not found.isEmpty()
        if news or components is None:
            components = _merged(components, found)
        found = _linked(likeness, sets, _across(likely.join(best, ["a", "b"], "left_anti"), components))
        if not found.isEmpty():
            news, components = True, _merged(components, found)
        labelled = (members.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
                    .withColumn("component", F.coalesce("component", "doc_id")))
        turn += 1
        if not news:
            rest = stored(_remaining_candidates(likeness, sets, labelled).join(compared, ["a", "b"], "left_anti"), "remaining")
            found = _linked(likeness, sets, rest)
            return components if found.isEmpty() else _merged(components, found)


def _sizes_fit(likeness: Likeness, a: str, b: str) -> str:
    return f"100 * least({a}, {b}) >= {likeness.percent} * greatest({a}, {b})"


def near_duplicate_groups(documents: DataFrame, text: str = "text", percent: int = 85) -> DataFrame:
    """Group near-duplicate documents: one row per row of ``documents``.

    Two documents are linked from a similarity of ``percent`` on. Returns doc_id, n_shingles (size of the shingle set), component_id (the
    smallest doc_id reachable over links, itself included) and kept (true for
    that smallest one). Words are runs of characters other than ASCII white
    space, with A-Z in lower case; a text of fewer than five words is one
    shingle. Texts without words (null and empty ones) link with nothing. Rows
    that share a doc_id count as one document; a row without doc_id links with
    nothing and is kept. Other columns are ignored.

    Equal sets are reduced to one representative first, however many copies
    there are; only representatives are compared, see ``_links``.
    """
    likeness = Likeness(percent)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    signatures = stored(documents.mapInArrow(
        partial(_signatures, likeness), "doc_id long, n_shingles long, print_a long, print_b long, sketch binary"), "signatures")
    classes = stored(signatures.where("n_shingles > 0 and doc_id is not null")
                     .groupBy("print_a", "print_b", "n_shingles")
                     .agg(F.min("doc_id").alias("class_id"), F.count("*").alias("copies"),
                          F.first("sketch").alias("sketch")), "classes")
    labels = _links(likeness, documents, classes)
    moved = (classes.join(labels, classes["class_id"] == labels["id"], "left")
             .select("print_a", "print_b", "n_shingles", F.coalesce("component", "class_id").alias("component"),
                     "class_id", "copies")
             .where("copies > 1 or component <> class_id").drop("class_id", "copies")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = signatures.drop("sketch").withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    return (salted.join(moved, ["print_a", "print_b", "n_shingles", "salt"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
