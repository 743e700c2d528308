"""Vectorised hashing of the words and byte windows of many texts at once.

Every function works on plain NumPy arrays that hold the UTF-8 bytes of a
block of texts, so a task's memory is bounded by the block size, never by the
partition. A substring's hash is a difference of prefix sums of
``value[byte] * BASE**i`` modulo 2**64, brought to a common power and mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective finaliser on 64-bit values, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of BASE and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", BASE), ("down", INVERSE)):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers, dtype=np.uint64))


POWERS = Powers()


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums (one longer than the data) from which substring hashes are taken."""
    POWERS.reach(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * POWERS.up[: len(data)], dtype=np.uint64, out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair; equal bytes give equal hashes in every block."""
    return mix((sums[ends] - sums[starts]) * POWERS.down[starts] + (ends - starts).astype(np.uint64))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts.

    Yields the index of the first text, the offsets of the block's texts
    (one more than texts) and the block's bytes. Null texts count as empty. A
    text longer than ``block_bytes`` makes a block of its own.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def word_bounds(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (bytes that are not ASCII white space) and the words before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    # A word also ends where its text ends.
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cuts))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cuts))
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``size``-word shingles of each text, sorted by text and hash.

    ``first_word`` holds the words before each text. A text with fewer words
    has its whole sequence as one shingle; one without words has none.
    Returns the hashes and the shingles before each text.
    """
    counts = np.diff(first_word)
    texts = len(counts)
    n = len(words)
    length = max(n - size + 1, 0)
    rolled = np.zeros(length, np.uint64)
    for k in range(size):
        rolled = rolled * BASE + words[k : k + length]
    owner = np.repeat(np.arange(texts), counts)
    whole = np.arange(length) + size <= first_word[1:][owner[:length]]
    hashes, owners = [mix(rolled[whole])], [owner[:length][whole]]
    for k in range(1, size):
        short = np.flatnonzero(counts == k)
        if len(short):
            value = np.full(len(short), k, np.uint64)
            for j in range(k):
                value = value * BASE + words[first_word[short] + j]
            hashes.append(mix(value))
            owners.append(short)
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    order = np.argsort(hashes)
    order = order[np.argsort(owners[order], kind="stable")]
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    hashes, owners = hashes[new], owners[new]
    return hashes, np.searchsorted(owners, np.arange(texts + 1))


def text_shingles(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct word shingles of each text (A-Z in lower case), block by block: first text, hashes, bounds."""
    for first, offsets, data in text_blocks(column):
        data = LOWER[data]
        starts, ends, first_word = word_bounds(offsets, data)
        words = substring_hashes(prefix_sums(data), starts, ends)
        yield (first, *shingle_hashes(words, first_word, size))
