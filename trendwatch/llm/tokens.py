"""SentencePiece encoding and decoding, with very long documents split into chunks.

A vocabulary file gives the pieces; the best segmentation of a text is the path
of highest total score through its lattice of pieces. A document longer than
``CHUNK_CHARS`` is cut anywhere. Each chunk yields a matrix of best scores from
every state at its left edge to every state at its right edge, where a state is
the number of characters by which a piece reaches over the edge. Max-plus
products of the matrices give the best state at every edge, and with both
edges known each chunk is encoded on its own, to the same total score as in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec, TrainerSpec

from trendwatch.llm.storage import stored

CHUNK_CHARS = 1 << 15
KNOWN_WORDS = 300_000
#: Texts are split into words in groups of about so many characters, which bounds the memory for the words.
GROUP_CHARS = 1 << 20
SPACE = "▁"
#: Stands for a U+2581 of the text itself; a lone surrogate occurs in no valid text.
LITERAL = "\ud800"
IMPOSSIBLE = -(1 << 60)
SCALE = 1 << 20
UNKNOWN_PENALTY = 10
#: Spaces before a word belong to it; no piece reaches past these units.
UNIT = re.compile(f"{SPACE}*[^{SPACE}\n{LITERAL}]+|{SPACE}+|[\n{LITERAL}]")


def escape(text: str) -> str:
    """Write spaces as the vocabulary does."""
    return text.replace(SPACE, LITERAL).replace(" ", SPACE)


@dataclass
class Vocabulary:
    """Pieces of a SentencePiece model with whole-number scores, so that sums do not depend on their order."""

    pieces: list[bytes]
    #: By piece; ``IMPOSSIBLE`` for a string that only begins some piece.
    scores: dict[str, int]
    byte_ids: list[int]
    longest: int
    unknown: int
    library: SentencePieceProcessor = field(repr=False)
    known: dict[str, bytes] = field(default_factory=dict, repr=False)
    pool: np.ndarray | None = None

    def paths(self, text: str, start: int, stop: int) -> list[int]:
        """Best score from ``start`` to every position, by pieces that begin before ``stop``."""
        size = len(text)
        best = [IMPOSSIBLE] * (size + 1)
        best[start] = 0
        get = self.scores.get
        for i in range(start, stop):
            here = best[i]
            if here == IMPOSSIBLE:
                continue
            j = i + 1
            found = get(text[i:j])
            if found is None or found == IMPOSSIBLE:
                best[j] = max(best[j], here + self.unknown)
            while found is not None:
                best[j] = max(best[j], here + found)
                j += 1
                if j > size:
                    break
                found = get(text[i:j])
        return best

    def encode(self, escaped: str) -> np.ndarray:
        """Ids of one text whose spaces are escaped."""
        return self.encode_all([escaped])[0]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of texts whose spaces are escaped. Words not seen before are segmented by the library.

        Each call of the library is costly, so it gets the new words of many texts at once.
        """
        result: list[np.ndarray] = []
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(UNIT.findall(text))
            size += len(text)
            if size >= GROUP_CHARS:
                result += self._encode_units(group)
                group, size = [], 0
        return result + self._encode_units(group)

    def _encode_units(self, group: list[list[str]]) -> list[np.ndarray]:
        known = self.known
        if len(known) > KNOWN_WORDS:
            known.clear()
        if LITERAL not in known:
            known[LITERAL] = array("i", [self.byte_ids[value] for value in SPACE.encode()]).tobytes()
        new = list(set().union(*group).difference(known))
        if new:
            known.update(zip(new, (array("i", ids).tobytes() for ids in self.library.encode(new, num_threads=1)), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, units)), np.int32) for units in group]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text behind a document's ids, without the space put before it."""
        if self.pool is None:
            self.sizes = np.array([len(piece) for piece in self.pieces])
            self.pool = np.frombuffer(b"".join(self.pieces), np.uint8)
            self.starts = np.cumsum(self.sizes) - self.sizes
        ids = np.asarray(ids, np.int64)
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.pool[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")[1:]


def load_vocabulary(model: bytes) -> Vocabulary:
    """Read a SentencePiece model with byte pieces, no piece of which reaches across words.

    Scores of a unigram model are used as they are. A merge-based model stores
    ranks; these are turned into log probabilities by Zipf's law.
    """
    processor = SentencePieceProcessor(model_proto=model)
    count = processor.vocab_size()
    normal = [i for i in range(count) if not (processor.is_control(i) or processor.is_unknown(i)
                                              or processor.is_byte(i) or processor.is_unused(i))]
    ranks = all(float(processor.get_score(i)).is_integer() for i in normal)
    total = log(log(count) + 0.5772)
    # The same pieces as a model that takes the best path and leaves spaces and characters as they are.
    unigram = ModelProto.FromString(model)
    unigram.trainer_spec.model_type = TrainerSpec.UNIGRAM
    unigram.normalizer_spec.CopyFrom(NormalizerSpec(
        name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
    scores: dict[str, int] = {}
    pieces, byte_ids, longest = [b""] * count, [0] * 256, 1
    for i in range(count):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            byte_ids[int(piece[1:-1], 16)] = i
            pieces[i] = bytes([int(piece[1:-1], 16)])
    for i in normal:
        piece, score = processor.id_to_piece(i), processor.get_score(i)
        if SPACE in piece.lstrip(SPACE) or "\n" in piece[1:] or len(piece) > 1 and piece[0] == "\n":
            raise ValueError(f"piece {i} reaches across words or lines")
        pieces[i] = piece.replace(SPACE, " ").encode()
        value = -log(1 - score) - total if ranks else score
        scores[piece] = round(value * SCALE)
        unigram.pieces[i].score = value
        longest = max(longest, len(piece))
        for end in range(1, len(piece)):
            scores.setdefault(piece[:end], IMPOSSIBLE)
    lowest = min(score for score in scores.values() if score > IMPOSSIBLE)
    return Vocabulary(pieces, scores, byte_ids, longest, lowest - UNKNOWN_PENALTY * SCALE,
                      SentencePieceProcessor(model_proto=unigram.SerializeToString()))


@cache
def _vocabulary(model: bytes) -> Vocabulary:
    return load_vocabulary(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the one in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


def transfer_matrix(vocabulary: Vocabulary, chunk: str, ahead: str) -> np.ndarray:
    """Best scores from each overhang at the chunk's start to each at its end, up to a common constant.

    ``ahead`` holds the next characters of the document. No piece reaches past
    the units of ``UNIT``, so only the first and the last unit of the chunk need
    paths of their own; what lies between is the same for all states.
    """
    size = vocabulary.longest
    matrix = np.full((size, size), IMPOSSIBLE, np.int64)
    text = chunk + ahead
    units = [match.end() for match in UNIT.finditer(chunk)]
    head, tail = (units[0], units[-2]) if len(units) > 2 else (len(chunk), 0)
    if tail:
        end = vocabulary.paths(text[tail:], 0, len(chunk) - tail)
        ends = end[len(chunk) - tail :]
    for entry in range(size):
        if entry >= len(chunk):
            if entry - len(chunk) <= len(ahead):
                matrix[entry, entry - len(chunk)] = 0
            continue
        if tail:
            start = vocabulary.paths(text[:head], entry, head)[head] if entry <= head else IMPOSSIBLE
            scores = [start + value if min(start, value) > IMPOSSIBLE else IMPOSSIBLE for value in ends]
        else:
            scores = vocabulary.paths(text, entry, len(chunk))[len(chunk) :]
        scores = scores[:size]
        matrix[entry, : len(scores)] = scores
    return matrix


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: best scores over two neighbouring stretches."""
    return np.maximum((left[:, :, None] + right[None]).max(axis=1), IMPOSSIBLE)


def edge_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every edge of a document's chunks on its best path."""
    reached = [np.full((1, len(matrices[0])), IMPOSSIBLE, np.int64)]
    reached[0][0, 0] = 0
    for matrix in matrices:
        reached.append(combine(reached[-1], matrix))
    states = [0]
    for before, matrix in zip(reached[-2::-1], reversed(matrices), strict=True):
        states.append(int((before[0] + matrix[:, states[-1]]).argmax()))
    return states[::-1]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def encode_documents(documents: DataFrame, model: bytes, text: str = "text", chunk: int = CHUNK_CHARS) -> DataFrame:
    """``documents`` with ``token_ids`` (array<int>) in place of the text column.

    Null and empty texts have no tokens. Characters outside the vocabulary are
    written as their UTF-8 bytes, so ``decode_tokens`` gives back every text
    exactly. Documents over ``chunk`` characters are encoded in chunks, spread
    over the cluster. Rows may repeat; other columns are kept.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rest = [name for name in documents.columns if name != text]
    texts = documents.select(F.struct(*rest).alias("row"), F.coalesce(text, F.lit("")).alias("text"))

    def encode(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        return _lists(vocabulary.encode_all([SPACE + escape(text) if text else "" for text in texts.to_pylist()]))

    short = texts.where(F.length("text") <= chunk).select("row", F.arrow_udf(encode, "array<int>")("text").alias("token_ids"))

    reach = _vocabulary(model).longest - 1
    long = stored(texts.where(F.length("text") > chunk).withColumn("number", F.monotonically_increasing_id()), "long-texts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, text in zip(*(batch.column(name) for name in ("number", "text")), strict=True):
                number, text = number.as_py(), text.as_py()
                starts = range(0, len(text), chunk)
                yield pa.RecordBatch.from_arrays([
                    pa.array([number] * len(starts), pa.int64()), pa.array(range(len(starts)), pa.int32()),
                    pa.array([text[at : at + chunk] for at in starts]),
                    pa.array([text[at + chunk : at + chunk + reach] for at in starts])],
                    names=["number", "part", "text", "ahead"])

    def escaped(row: dict) -> str:
        return SPACE * (row["part"] == 0) + escape(row["text"])

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            rows = [transfer_matrix(vocabulary, escaped(row), escape(row["ahead"])).tobytes()
                    for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("part"), pa.array(rows, pa.binary())],
                                             names=["number", "part", "matrix"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, matrices = None, []

        def states() -> pa.RecordBatch:
            edges = edge_states(matrices)
            return pa.RecordBatch.from_arrays(
                [pa.array([number] * len(matrices), pa.int64()), pa.array(range(len(matrices)), pa.int32()),
                 pa.array(edges[:-1], pa.int32()), pa.array(edges[1:], pa.int32())],
                names=["number", "part", "enter", "leave"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["number"] != number and matrices:
                    yield states()
                    matrices = []
                number = row["number"]
                matrices.append(np.frombuffer(row["matrix"], np.int64).reshape(reach + 1, reach + 1))
        if matrices:
            yield states()

    def backtrace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            ids = vocabulary.encode_all([(escaped(row) + escape(row["ahead"][: row["leave"]]))[row["enter"] :]
                                         for row in batch.to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("part"), _lists(ids)],
                                             names=["number", "part", "ids"])

    chunks = stored(long.mapInArrow(cut, "number long, part int, text string, ahead string")
                    .repartition("number", "part"), "chunks")
    edges = (chunks.mapInArrow(transfer, "number long, part int, matrix binary")
             .repartition("number").sortWithinPartitions("number", "part")
             .mapInArrow(scan, "number long, part int, enter int, leave int"))
    whole = (chunks.join(edges, ["number", "part"]).mapInArrow(backtrace, "number long, part int, ids array<int>")
             .groupBy("number").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts"))
             .select("number", F.flatten(F.col("parts.ids")).alias("token_ids")))
    return short.union(long.join(whole, "number").select("row", "token_ids")).select("row.*", "token_ids")


def decode_tokens(spark, model: bytes, ids: Column) -> Column:
    """The text behind each array of token ids; null for null."""
    shared = spark.sparkContext.broadcast(model)

    def decode(ids: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(shared.value)
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array([vocabulary.decode(values[a:b]) if valid else None for a, b, valid in zip(
            offsets[:-1], offsets[1:], ids.is_valid().to_pylist(), strict=True)], pa.string())

    return F.arrow_udf(decode, "string")(ids)
