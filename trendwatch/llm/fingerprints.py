"""Compact document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once. The hash's high bits choose one of
``BINS`` bins, each bin keeps its smallest hash, empty bins borrow from full
ones by optimal densification, and ``BITS`` low bits per bin are packed into the
fingerprint. The share of equal bins, corrected for chance agreement of the
stored bits, estimates the Jaccard similarity of two shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwatch.llm.hashing import mix, text_shingles
from trendwatch.llm.storage import stored
from trendwatch.session import shuffle_partitions

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
BATCH_TEXTS = 256
EMPTY = np.iinfo(np.uint64).max


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill each empty bin from a full one; which one depends only on the bin and the attempt.

    Two texts so borrow from the same bins as far as the same bins are full,
    which keeps the estimate unbiased. Rows without a full bin stay empty.
    """
    bins = bins.copy()
    full = bins != EMPTY
    row, column = np.nonzero(~full & full.any(axis=1)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix(column.astype(np.uint64) * np.uint64(0x10001) + np.uint64(attempt)) % np.uint64(BINS)).astype(int)
        found = full[row, donor]
        bins[row[found], column[found]] = bins[row[found], donor[found]]
        row, column = row[~found], column[~found]
    return bins


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` values below ``2**BITS`` per text; a text without words has -1 throughout."""
    result = np.full((len(texts), BINS), -1, np.int8)
    for first, hashes, bounds in text_shingles(texts, SHINGLE_WORDS):
        count = len(bounds) - 1
        bins = np.full(count * BINS, EMPTY, np.uint64)
        owner = np.repeat(np.arange(count), np.diff(bounds))
        # Hashes ascend within a text, so the first one of each bin is its smallest.
        place = owner * BINS + (hashes >> np.uint64(64 - int(np.log2(BINS)))).astype(np.int64)
        start = np.ones(len(place), bool)
        start[1:] = place[1:] != place[:-1]
        bins[place[start]] = hashes[start]
        bins = densify(bins.reshape(count, BINS))
        # A hash borrowed by several bins gives each of them bits of its own.
        low = (mix(bins + np.arange(BINS, dtype=np.uint64)) & np.uint64(2**BITS - 1)).astype(np.int8)
        result[first : first + count] = np.where(bins == EMPTY, np.int8(-1), low)
    return result


def packed(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, two bins a byte; empty text for a text without words."""
    pairs = prints.astype(np.uint8).reshape(len(prints), -1, 2)
    joined = (pairs[:, :, 0] & 15) << 4 | (pairs[:, :, 1] & 15)
    return [row.tobytes().hex() if filled else "" for row, filled in zip(joined, prints[:, 0] >= 0, strict=True)]


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity (0 to 1) of fingerprints row by row.

    Unequal bins still agree in their stored bits with a chance of
    ``2**-BITS``, which is taken out. Texts without words are alike (1) and
    unlike any other text (0).
    """
    chance = 2.0**-BITS
    estimate = np.clip(((left == right).mean(axis=1) - chance) / (1 - chance), 0, 1)
    return np.where((left[:, 0] < 0) != (right[:, 0] < 0), 0.0, estimate)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_with_next(ids: list[int | None], texts: list[str]) -> pa.RecordBatch:
    """Results for every text but the last, each against the text that follows it."""
    changed = [edited(text, following) for text, following in zip(texts[:-1], texts[1:], strict=True)]
    own, other = fingerprints(pa.array(texts, pa.string())), fingerprints(pa.array(changed, pa.string()))
    return pa.RecordBatch.from_arrays([
        pa.array(ids[:-1], pa.int64()), pa.array([len(text) for text in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in changed]),
        pa.array(packed(own[:-1])), pa.array(packed(other)),
        pa.array(likeness(own[:-1], other)), pa.array(likeness(own[:-1], own[1:]))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the ordered texts of one partition; its first and last text go out whole for the neighbours."""
    ids: list[int | None] = []
    texts: list[str] = []
    place, ends = None, []

    def edge(ids: list, texts: list) -> pa.RecordBatch:
        empty = pa.array([None] * len(ids), pa.string())
        none = pa.array([None] * len(ids), pa.float64())
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([None] * len(ids), pa.int64()), empty, empty, empty, none, none,
             pa.array(texts, pa.string()), pa.array([place] * len(ids), pa.int32()),
             pa.array(range(len(ids)), pa.int32())], names=EDGE_NAMES)

    for batch in batches:
        for start in range(0, len(batch), BATCH_TEXTS):
            part = batch.slice(start, BATCH_TEXTS)
            ids += part.column("doc_id").to_pylist()
            texts += [text or "" for text in part.column("text").to_pylist()]
            if place is None:
                place = part.column("range")[0].as_py()
                ends = [(ids[0], texts[0])]
            if len(texts) > 1:
                done = compare_with_next(ids, texts)
                blank = len(done)
                yield pa.RecordBatch.from_arrays(
                    [*done.columns, pa.array([None] * blank, pa.string()), pa.array([None] * blank, pa.int32()),
                     pa.array([None] * blank, pa.int32())], names=EDGE_NAMES)
                ids, texts = ids[-1:], texts[-1:]
    if ends:
        yield edge([ends[0][0], ids[0]], [ends[0][1], texts[0]])


EDGE = f"{RESULT}, edge_text string, range int, edge int"
EDGE_NAMES = [field.split()[0] for field in EDGE.split(", ")]


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield compare_with_next([row["doc_id"], None], [row["edge_text"], row["next_text"]])


def fingerprints_in_order(documents: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprint every document and compare it with its edited text and its successor.

    The successor of a document is the next one by ascending doc_id, that of
    the last the first. The edited text has the last half of a text's code
    points replaced by the successor's first ones. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next.
    Null texts count as empty; documents with equal texts have equal
    fingerprints; null ids come first, and rows that share an id follow each
    other in the order of their texts' hashes.

    Documents are sorted in ranges, one task each, which hold a few hundred
    texts at a time; only the first and last text of each range meet their
    neighbours in a join of their own.
    """
    tie = F.xxhash64("text")
    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    ranged = (columns.repartitionByRange(shuffle_partitions(documents.sparkSession), "doc_id", tie)
              .sortWithinPartitions("doc_id", tie).withColumn("range", F.spark_partition_id()))
    rows = stored(ranged.mapInArrow(_in_order, EDGE), "fingerprints")
    edges = rows.where("edge is not null")
    order = Window.orderBy("range")
    first = F.first("range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    following = edges.where("edge = 0").select("range").withColumn("next", F.coalesce(F.lead("range").over(order), first))
    joined = (edges.where("edge = 1").select("doc_id", "edge_text", "range").join(following, "range")
              .join(edges.where("edge = 0").select(F.col("range").alias("next"), F.col("edge_text").alias("next_text")),
                    "next").select("doc_id", "edge_text", "next_text"))
    return rows.where("edge is null").select(*EDGE_NAMES[:7]).union(joined.mapInArrow(_across, RESULT))
