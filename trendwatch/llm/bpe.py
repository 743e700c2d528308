"""Byte-pair encoding of texts of any length in constant memory, and decoding.

A merge can only reach a place in a word if a chain of earlier merges leads
there from the right. The merge list alone therefore bounds how many bytes after
a token can still change it. A word is read through a window; tokens that end
farther than that bound before the window's end are final and leave at once.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trendwatch.llm.hashing import BASE

#: Characters of a text that are normalised and split at a time (more only where no space allows a cut).
STRETCH_CHARS = 1 << 16
#: Bytes of a word that are merged at a time beyond the lookahead.
WINDOW_BYTES = 256
#: Characters whose new words are merged together.
BLOCK_CHARS = 1 << 20
KNOWN_UNITS = 400_000
DECODED_TOKENS = 1 << 16
NO_MERGE = 1 << 62
WORD_END = "</w>"


def _classes(*groups: str) -> list[str]:
    """A regular-expression class for each group of Unicode categories, named by their first letter."""
    runs: dict[str, list[str]] = {group: [] for group in groups}
    last, start = "", 0
    for point in range(sys.maxunicode + 2):
        kind = unicodedata.category(chr(point))[0] if point <= sys.maxunicode else ""
        if kind != last:
            if last in runs:
                runs[last].append(f"\\U{start:08x}-\\U{point - 1:08x}")
            last, start = kind, point
    return ["".join(runs[group]) for group in groups]


#: White space in Unicode's sense. str.split also splits at the control characters 1C to 1F.
SPACES = "\t-\r \x85\xa0  -     　"
EXTRA_SPACES = re.compile("[\x1c-\x1f]")
UNIT = re.compile(f"[^{SPACES}]+")


@cache
def word_pattern() -> re.Pattern:
    """Words of a text without white space: contractions, runs of letters, single digits, runs of other characters."""
    letters, numbers = _classes("L", "N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{SPACES}{letters}{numbers}]+")


def byte_letters() -> list[str]:
    """How a vocabulary writes each byte: printable Latin-1 characters as they are, the others from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], size=len) -> int:
    """Bytes after a token's end that decide whether it ends there, at most, for a list of merges in order.

    A token loses its end to a merge with the token to its right, which must
    itself have kept its own end until then. So the reach of a merge is its
    right part's size plus that part's reach over earlier merges.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        behind = reach.get(right, 0)
        reach[left] = max(reach.get(left, 0), size(right) + behind)
        if left + right in reach:
            raise ValueError(f"{left + right!r} is made by two merges or used before it is made")
        reach[left + right] = behind
    return max(reach.values(), default=0)


class MergeTable:
    """Merges of neighbouring tokens, looked up for many pairs at once in an open hash table."""

    def __init__(self, merges: dict[int, int]) -> None:
        self.shift = np.uint64(64 - (4 * len(merges)).bit_length())
        self.size = 1 << int(64 - self.shift)
        self.keys = np.full(self.size, -1, np.int64)
        self.found = np.full(self.size, NO_MERGE, np.int64)
        keys, values = np.array(list(merges)), np.array(list(merges.values()))
        places = self.places(keys)
        while len(keys):
            free = self.keys[places] == -1
            self.keys[places[free]] = keys[free]
            placed = self.keys[places] == keys
            self.found[places[placed]] = values[placed]
            keys, values, places = keys[~placed], values[~placed], (places[~placed] + 1) % self.size

    def places(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * BASE) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and result of each merge in one number, NO_MERGE where there is none."""
        keys = left << 32 | right
        places = self.places(keys)
        result = np.full(len(keys), NO_MERGE)
        open_ = np.arange(len(keys))
        while len(open_):
            there = self.keys[places]
            hit = there == keys[open_]
            result[open_[hit]] = self.found[places[hit]]
            more = ~hit & (there != -1)
            open_, places = open_[more], (places[more] + 1) % self.size
        return result


@dataclass
class Encoder:
    """A word-end BPE vocabulary, with the ids of words already seen."""

    pieces: list[str]
    inside: np.ndarray
    last: np.ndarray
    merges: dict[int, int]
    lookahead: int
    added: dict[str, bytes]
    words: dict[str, bytes] = field(default_factory=dict, repr=False)
    units: dict[str, bytes] = field(default_factory=dict, repr=False)

    @cached_property
    def table(self) -> MergeTable:
        return MergeTable(self.merges)

    @cached_property
    def sizes(self) -> list[int]:
        """Bytes of each piece."""
        return [len(piece.removesuffix(WORD_END)) for piece in self.pieces]

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges in order, the leftmost first, until none fits."""
        get = self.merges.get
        ranks = [get(a << 32 | b, NO_MERGE) for a, b in zip(symbols, symbols[1:])]
        while ranks:
            low = min(ranks)
            if low == NO_MERGE:
                break
            at = ranks.index(low)
            symbols[at] = low & 0xFFFFFFFF
            del symbols[at + 1], ranks[at]
            if at:
                ranks[at - 1] = get(symbols[at - 1] << 32 | symbols[at], NO_MERGE)
            if at < len(ranks):
                ranks[at] = get(symbols[at] << 32 | symbols[at + 1], NO_MERGE)
        return symbols

    def stream(self, word: bytes, window: int = WINDOW_BYTES) -> Iterator[list[int]]:
        """Ids of a word, each as soon as no later byte can change it."""
        start, window = 0, window + self.lookahead
        while len(word) - start > window:
            tokens = self.merge(self.inside[list(word[start : start + window])].tolist())
            end, final = start, 0
            for token in tokens:
                after = end + self.sizes[token]
                if after > start + window - self.lookahead:
                    break
                end, final = after, final + 1
            yield tokens[:final]
            start = end
        yield self.merge([*self.inside[list(word[start:-1])].tolist(), int(self.last[word[-1]])])

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Ids (int32 bytes) of many words that fit a window, one merge of every word at a time."""
        lengths = np.array([len(word) for word in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        tokens, ends = self.inside[data], np.cumsum(lengths) - 1
        tokens[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        ranks = np.full(len(tokens), NO_MERGE)
        ranks[:-1] = self.table(tokens[:-1], tokens[1:])
        ranks[ends] = NO_MERGE
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(tokens):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            low = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            active = low < NO_MERGE
            if not active.all():
                done.append((owner[~active], tokens[~active]))
                tokens, owner, ranks, low = tokens[active], owner[active], ranks[active], low[active]
            at = np.flatnonzero(ranks == low)
            at = at[np.diff(owner[at], prepend=-1) > 0]
            tokens[at] = low[at] & 0xFFFFFFFF
            ranks[at] = ranks[at + 1]
            keep = np.ones(len(tokens), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
            # The merged token has new neighbours on both sides, within its word.
            changed = np.concatenate([at - 1, at])
            changed = changed[(changed >= 0) & (changed < len(tokens) - 1)]
            same = owner[changed] == owner[changed + 1]
            ranks[changed[same]] = self.table(tokens[changed[same]], tokens[changed[same] + 1])
            if len(at):
                last = at[at == len(tokens) - 1]
                ranks[last] = NO_MERGE
                ranks[changed[~same]] = NO_MERGE
        owner, tokens = (np.concatenate(column) for column in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        ids = tokens[order].astype(np.int32).tobytes()
        bounds = 4 * np.searchsorted(owner[order], np.arange(len(words) + 1))
        return [ids[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def learn(self, units: set[str]) -> None:
        """Find the ids of stretches without white space that have not been seen."""
        split = {unit: word_pattern().findall(unit) for unit in units}
        new = {word: word.encode() for word in set(chain.from_iterable(split.values())).difference(self.words)}
        short = {word: data for word, data in new.items() if len(data) <= WINDOW_BYTES}
        ids = dict(zip(short, self.merge_words(list(short.values())), strict=True)) if short else {}
        for word, data in new.items():
            if word not in short:
                ids[word] = b"".join(np.array(part, np.int32).tobytes() for part in self.stream(data))
        self.words.update(ids)
        self.units.update({unit: b"".join(map(self.words.__getitem__, words)) for unit, words in split.items()})

    def split(self, text: str) -> list[str]:
        """Stretches without white space of a text in lower case; added tokens get a space in front."""
        if any(token in text for token in self.added):
            parts = re.split("(" + "|".join(map(re.escape, self.added)) + ")", text)
            return [unit for part in parts for unit in ([" " + part] if part in self.added else _split(part))]
        return _split(text)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text. Texts are read stretch by stretch, and new words are merged a block at a time."""
        parts: list[list[bytes]] = []
        block: list[tuple[int, list[str]]] = []
        size = 0

        def finish() -> None:
            self.learn(set().union(*(units for _, units in block)).difference(self.units))
            for number, units in block:
                parts[number].append(b"".join(map(self.units.__getitem__, units)))
            block.clear()
            for known in (self.words, self.units):
                # Words met early are the frequent ones.
                for unit in list(islice(reversed(known), max(0, len(known) - KNOWN_UNITS))):
                    del known[unit]
            self.units.update({" " + token: ids for token, ids in self.added.items()})

        self.units.update({" " + token: ids for token, ids in self.added.items()})
        for number, text in enumerate(texts):
            parts.append([])
            for stretch in stretches(text):
                block.append((number, self.split(stretch)))
                size += len(stretch)
                if size > BLOCK_CHARS:
                    finish()
                    size = 0
        finish()
        return [np.frombuffer(b"".join(part), np.int32) for part in parts]


def _split(text: str) -> list[str]:
    # Lower case by character: str.lower alone would write a final sigma by its place in the word.
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return UNIT.findall(text) if EXTRA_SPACES.search(text) else text.split()


def stretches(text: str, size: int = STRETCH_CHARS) -> Iterator[str]:
    """Cut a text before spaces, where neither normalisation nor a word reaches across."""
    start = 0
    while len(text) - start > size:
        cut = text.rfind(" ", start + 1, start + size)
        if cut < 0:
            cut = text.find(" ", start + size)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class Decoder:
    """Turns token ids into text: a table gives each token's bytes, a state machine reads them as UTF-8."""

    def __init__(self, pieces: list[bytes], before: bytes) -> None:
        self.before = len(before)
        pieces = [before + piece for piece in pieces]
        self.sizes = np.array([len(piece) for piece in pieces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pool = np.frombuffer(b"".join(pieces), np.uint8)

    def stream(self, ids: np.ndarray, block: int = DECODED_TOKENS) -> Iterator[str]:
        """Text as it becomes complete; a character may spread over several tokens and blocks."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), block):
            part = ids[at : at + block]
            sizes = self.sizes[part]
            shift = self.starts[part] - (np.cumsum(sizes) - sizes)
            data = self.pool[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()
            yield machine.decode(data if at else data[self.before :])
        yield machine.decode(b"", final=True)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the one in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _pieces(content: dict) -> list[str]:
    vocabulary = content["model"]["vocab"] | {token["content"]: token["id"] for token in content["added_tokens"]}
    pieces = [""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    return pieces


@cache
def load_encoder(tokenizer: str) -> Encoder:
    """The encoder of a tokenizer file: BPE over bytes with a word-end mark, on text in lower case."""
    content = json.loads(tokenizer)
    model = content["model"]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
        raise ValueError("not a BPE vocabulary with word ends")
    ids = model["vocab"]
    merges = [tuple(pair) for pair in model["merges"]]
    table = {ids[a] << 32 | ids[b]: rank << 32 | ids[a + b] for rank, (a, b) in enumerate(merges)}
    letters = byte_letters()
    return Encoder(_pieces(content), np.array([ids[letter] for letter in letters]),
                   np.array([ids[letter + WORD_END] for letter in letters]), table,
                   sufficient_lookahead(merges, lambda piece: len(piece.removesuffix(WORD_END))),
                   {token["content"]: np.array([token["id"]], np.int32).tobytes() for token in content["added_tokens"]})


@cache
def load_decoder(tokenizer: str, readable: bool) -> Decoder:
    """The decoder of a tokenizer file, see :func:`decode_bpe`."""
    content = json.loads(tokenizer)
    pieces = _pieces(content)
    if not readable:
        return Decoder([piece.encode() for piece in pieces], b" ")
    value = {letter: byte for byte, letter in enumerate(byte_letters())}
    added = {token["id"] for token in content["added_tokens"]}
    return Decoder([piece.encode() if number in added else bytes(value[letter] for letter in piece.removesuffix(WORD_END))
                    + b" " * piece.endswith(WORD_END) for number, piece in enumerate(pieces)], b"")


def encode_bpe(spark: SparkSession, tokenizer: str, text: Column) -> Column:
    """Token ids (array<int>) of a text, without special tokens of its own; null and empty texts have none.

    Strings of the file's added tokens become these tokens. Case and white space are lost.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    def encode(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(shared.value)
        parts = encoder.encode(text or "" for text in texts.to_pylist())
        offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))

    return F.arrow_udf(encode, "array<int>")(text)


def decode_bpe(spark: SparkSession, tokenizer: str, ids: Column, readable: bool = False) -> Column:
    """The text behind each array of token ids; null for null.

    By default tokens come as the vocabulary writes them, with spaces between.
    ``readable`` gives their actual text, with a space after each word.
    """
    shared = spark.sparkContext.broadcast(tokenizer)

    def decode(ids: pa.Array) -> pa.Array:
        decoder = load_decoder(shared.value, readable)
        values, offsets = ids.values.to_numpy(), ids.offsets.to_numpy()
        return pa.array(["".join(decoder.stream(values[a:b])) if valid else None for a, b, valid in zip(
            offsets[:-1], offsets[1:], ids.is_valid().to_pylist(), strict=True)], pa.string())

    return F.arrow_udf(decode, "string")(ids)
