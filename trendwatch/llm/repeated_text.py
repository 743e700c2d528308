"""Removal of repeated passages by prefix-free parsing and suffix sorting.

Every string of ``LENGTH`` bytes is anchored at the trigger in it: the place with
the smallest rolling hash among its first ``REACH`` places. Strings in a row with
the same trigger form a phrase, which holds them whole, so that phrases cut a
text the same way wherever it occurs. Most phrases are settled in the dictionary:
one seen before is removed, one whose trigger context is unique is kept. The rest, where
repeated passages begin and end, are sorted by suffix, in corpus order among
equal ones, and every suffix that agrees with an earlier one in its first ``LENGTH``
bytes is removed. Contexts with too many phrases to sort in one task are settled
string by string instead: all strings are removed but the first of each kind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.hashing import mix, prefix_sums, substring_hashes, text_blocks
from trendwatch.llm.storage import stored

LENGTH = 100
REACH = 80
GRAM = 8
SORTED_PHRASES = 20_000
TAG_BITS = 24
RUN_BITS = 8


def phrases(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First start, last start and trigger of each phrase of a block of texts."""
    starts = np.arange(len(data) - LENGTH + 1)
    ends = offsets[1:][np.searchsorted(offsets[1:], starts, "right")] if len(starts) else starts
    starts = starts[starts + LENGTH <= ends]
    if not len(starts):
        return starts, starts, starts
    grams = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = grams << np.uint64(8) | data[k : k + len(grams)]
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    ranked = mix(grams) & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
    padded = np.full(-(-len(ranked) // REACH) * REACH + REACH, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, REACH)
    ahead = np.minimum.accumulate(rows, axis=1).reshape(-1)
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    triggers = (np.minimum(behind[starts], ahead[starts + REACH - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (triggers[1:] != triggers[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return starts[first], starts[last], triggers[first]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per phrase: hash of its trigger context, its own hash, document and place."""
    for batch in batches:
        ids, tags = batch.column("id").to_numpy(), batch.column("tag").to_numpy()
        for first_text, offsets, data in text_blocks(batch.column("text")):
            first, last, trigger = phrases(offsets, data)
            sums = prefix_sums(data)
            text = np.searchsorted(offsets, first, "right") - 1
            place = (((first - offsets[text]) << RUN_BITS | (last - first + 1)) << TAG_BITS) | tags[first_text + text]
            yield pa.RecordBatch.from_arrays([
                pa.array(substring_hashes(sums, trigger, trigger + LENGTH - REACH + 1).view(np.int64)),
                pa.array(substring_hashes(sums, first, last + LENGTH).view(np.int64)),
                pa.array(ids[first_text + text]), pa.array(place)], names=["context", "phrase", "id", "place"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order: phrases seen before (``open`` false) and first ones that share their context (true).

    Keeps one row from batch to batch: the first phrase of a context, until
    another phrase shows that the context is shared.
    """
    names = ["id", "place", "context", "open"]
    before = None
    waiting: list[tuple] = []
    for batch in batches:
        if not len(batch):
            continue
        context, phrase, ids, place = (batch.column(k).to_numpy() for k in range(4))
        last = before or (context[0] ^ 1, 0, 0, 0)
        same_context = np.append(last[0], context[:-1]) == context
        same_phrase = same_context & (np.append(last[1], phrase[:-1]) == phrase)
        same_row = same_phrase & (np.append(last[2], ids[:-1]) == ids) & (np.append(last[3], place[:-1]) == place)
        opened = ~same_phrase
        group = np.cumsum(~same_context)
        # A context is shared if a second phrase starts in it.
        second = opened & same_context
        shared = np.zeros(group[-1] + 1, bool)
        shared[group[second]] = True
        if waiting and shared[0]:
            yield pa.RecordBatch.from_arrays([pa.array([waiting[0][k]], pa.int64()) for k in range(3)]
                                             + [pa.array([True])], names=names)
        if shared[0] or group[-1] > 0 or not same_context[0]:
            waiting = []
        keep = (same_phrase & ~same_row) | (opened & (shared[group] | second))
        yield pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(place[keep]), pa.array(context[keep]),
                                          pa.array(opened[keep])], names=names)
        tail = np.flatnonzero(group == group[-1])
        if not shared[group[-1]] and opened[tail[0]] and not same_context[tail[0]]:
            waiting = [(ids[tail[0]], place[tail[0]], context[tail[0]])]
        before = (context[-1], phrase[-1], ids[-1], place[-1])


def _read_place(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First start of a phrase and the number of its starts."""
    return place >> (RUN_BITS + TAG_BITS), place >> TAG_BITS & (1 << RUN_BITS) - 1


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each open phrase of a document."""
    for batch in batches:
        for row in range(len(batch)):
            data = batch.column("text")[row].as_buffer().to_pybytes()
            found = batch.column("found")[row].values
            place, context = found.field("place"), found.field("context")
            first, run = _read_place(place.to_numpy())
            yield pa.RecordBatch.from_arrays([
                context, pa.array(np.full(len(place), batch.column("id")[row].as_py())), place,
                pa.array([data[a : a + n + LENGTH - 1] for a, n in zip(first, run, strict=True)], pa.binary())],
                names=["context", "id", "place", "bytes"])


def _phrase_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Context, hash and place of each string in the open phrases of a document; a run of 0 marks the place as kept."""
    for batch in batches:
        for row in range(len(batch)):
            sums = prefix_sums(np.frombuffer(batch.column("text")[row].as_buffer(), np.uint8))
            found = batch.column("found")[row].values
            place = found.field("place").to_numpy()
            first, run = _read_place(place)
            owner = np.repeat(np.arange(len(place)), run)
            start = np.arange(len(owner)) - np.repeat(np.cumsum(run) - run, run) + first[owner]
            yield pa.RecordBatch.from_arrays([
                found.field("context").take(pa.array(owner)),
                pa.array(substring_hashes(sums, start, start + LENGTH).view(np.int64)),
                pa.array(np.full(len(owner), batch.column("id")[row].as_py())),
                pa.array(start << (RUN_BITS + TAG_BITS) | place[owner] & (1 << TAG_BITS) - 1)],
                names=["context", "string", "id", "place"])


def repeated_suffixes(texts: list[bytes]) -> np.ndarray:
    """For each start of a full-length suffix, text by text, whether an earlier one agrees in ``LENGTH`` bytes."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    counts = sizes - LENGTH + 1
    begin = np.repeat(np.cumsum(sizes) - sizes - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    suffixes = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begin]
    order = np.ascontiguousarray(suffixes).view(f"V{LENGTH}").reshape(-1).argsort(kind="stable")
    ordered = suffixes[order]
    repeated = np.zeros(len(order), bool)
    repeated[order[1:]] = (ordered[1:] == ordered[:-1]).all(axis=1)
    return repeated


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches in open phrases, which come ordered by context and corpus order."""
    rest = None

    def settle(table: pa.Table) -> pa.RecordBatch:
        first, run = _read_place(table.column("place").to_numpy())
        repeated = repeated_suffixes(table.column("bytes").to_pylist())
        owner = np.repeat(np.arange(len(first)), run)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(run) - run, run) + first[owner]
        owner, start = owner[repeated], start[repeated]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)
        at = np.flatnonzero(new)
        count = np.diff(np.append(at, len(owner)))
        place = table.column("place").to_numpy()[owner[at]] & (1 << TAG_BITS) - 1
        return pa.RecordBatch.from_arrays([
            pa.array(table.column("id").to_numpy()[owner[at]]),
            pa.array((start[at] << RUN_BITS | count) << TAG_BITS | place)], names=["id", "place"])

    for batch in batches:
        rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        while len(rest) > SORTED_PHRASES:
            context = rest.column("context").to_numpy()
            # Cut where a context ends; one with more phrases than that is sorted as a whole.
            edges = np.flatnonzero(context[1:] != context[:-1]) + 1
            if not len(edges):
                break
            cut = int(edges[max(np.searchsorted(edges, SORTED_PHRASES, "right") - 1, 0)])
            yield settle(rest.slice(0, cut))
            rest = rest.slice(cut).combine_chunks()
    if rest is not None and len(rest):
        yield settle(rest)


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"


def _remove(with_text: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(len(batch)):
                data = batch.column("text")[k].as_buffer().to_pybytes()
                found = batch.column("places")[k].values
                removed = spans = 0
                if found is not None and len(found):
                    first, run = _read_place(np.unique(found.to_numpy()))
                    steps = np.zeros(len(data) + 1, np.int64)
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + run, -1)
                    repeated = np.cumsum(steps) > 0
                    repeated[first[run == 0]] = False
                    starts = np.flatnonzero(repeated)
                    steps = np.zeros(len(data) + 1, np.int64)
                    steps[starts] += 1
                    steps[starts + LENGTH] -= 1
                    gone = np.cumsum(steps[:-1]) > 0
                    removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                else:
                    kept = data
                rows.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if with_text else None))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(column, kind) for column, kind in zip(
                    columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)]],
                names=[field.split()[0] for field in RESULT.split(", ")])
    return remove


def remove_repeated_text(documents: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """Remove every byte covered by a string of 100 bytes that also starts earlier in the corpus.

    Earlier is a smaller doc_id, or an earlier start in the same document.
    Texts are UTF-8 bytes; strings never cross documents and are judged on the input.
    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches), kept_sha256
    and kept_text (what is left, without characters that were cut in two; null
    if not ``with_text``). Null texts count as empty, a null doc_id as the
    smallest. Rows that repeat both id and text count as one document.
    """
    smallest = F.lit(-(1 << 62))
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select("doc_id", F.coalesce("doc_id", smallest).cast("long").alias("id"), content.alias("text"),
                            F.pmod(F.xxhash64(content), F.lit(1 << TAG_BITS)).alias("tag"))
    parsed = rows.select("id", "tag", "text").mapInArrow(_parse, "context long, phrase long, id long, place long")
    settled = stored(parsed.repartition("context").sortWithinPartitions("context", "phrase", "id", "place")
                     .mapInArrow(_settle, "id long, place long, context long, open boolean"), "phrases")
    tag = F.col("place").bitwiseAND((1 << TAG_BITS) - 1).alias("tag")
    large = stored(settled.where("open").groupBy("context").count().where(F.col("count") > SORTED_PHRASES)
                   .select("context"), "large-contexts")

    def with_texts(phrases: DataFrame) -> DataFrame:
        found = phrases.groupBy("id", tag).agg(F.collect_list(F.struct("place", "context")).alias("found"))
        return rows.join(found, ["id", "tag"]).select("id", "text", "found")

    edges = (with_texts(settled.where("open").join(large, "context", "left_anti"))
             .mapInArrow(_phrase_texts, "context long, id long, place long, bytes binary")
             .repartition("context").sortWithinPartitions("context", "id", "place")
             .mapInArrow(_sort_suffixes, "id long, place long"))
    if not large.isEmpty():
        spread = settled.where("open").join(large, "context", "left_semi")
        # Equal strings are combined before the shuffle, and different ones of a context go to different tasks.
        kept = (with_texts(spread).mapInArrow(_phrase_strings, "context long, string long, id long, place long")
                .groupBy("context", "string").agg(F.min(F.struct("id", "place")).alias("first")).select("first.*"))
        edges = edges.union(spread.select("id", "place")).union(kept)
    places = (settled.where("not open").select("id", "place").union(edges)
              .groupBy("id", tag).agg(F.collect_list("place").alias("places")))
    return rows.join(places, ["id", "tag"], "left").select("doc_id", "text", "places").mapInArrow(_remove(with_text), RESULT)
