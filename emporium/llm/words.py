"""Hashes of words and word windows, computed over whole batches of texts.

Texts are handled as UTF-8 bytes: words are runs of bytes other than ASCII
white space.  A block of texts is one byte array, so one NumPy call serves all
its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about so many bytes; a longer text is one block.
BLOCK_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C17)  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def scramble(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit value for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = scramble(np.arange(1, 257, dtype=np.uint64) * BASE)
#: The same codes with A-Z taken as a-z.
FOLDED_CODES = CODES.copy()
FOLDED_CODES[65:91] = CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True

_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 2 * BLOCK_BYTES)
        made = []
        for base in (BASE, BASE_INVERSE):
            factors = np.full(size, base)
            factors[0] = 1
            made.append(np.multiply.accumulate(factors))
        _powers = (made[0], made[1])
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Block:
    """Some consecutive texts: their bytes and where each text starts (with one
    more entry for the end)."""

    first_row: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def size(self) -> int:
        return len(self.starts) - 1


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a column of texts into blocks; null texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Block(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a block: byte ranges, the text of each, and each text's
    first word (with one more entry for the end)."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray


def find_words(block: Block, separators: np.ndarray = IS_SPACE) -> Words:
    """The runs of bytes that are no separators, which are given by byte value."""
    inside = ~separators[block.data]
    n = len(inside)
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    borders = block.starts[1:-1]
    borders = borders[(borders > 0) & (borders < n)]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, block.starts)
    return Words(starts, ends, np.repeat(np.arange(block.size), np.diff(first)), first)


def word_hashes(block: Block, words: Words, codes: np.ndarray = CODES) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    up, down = powers(len(block.data) + 1)
    sums = np.zeros(len(block.data) + 1, np.uint64)
    np.cumsum(codes[block.data] * up[:-1], out=sums[1:])
    return scramble((sums[words.ends] - sums[words.starts]) * down[words.starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on; the last ones, for which
    words are lacking, are left out."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, width):
        out = out * BASE + hashes[i : i + n]
    return scramble(out)


def windows_within(words: Words, width: int) -> np.ndarray:
    """The indexes of words from which ``width`` words lie in one text."""
    n = len(words.text) - width + 1
    return np.flatnonzero(words.text[:n] == words.text[width - 1 :]) if n > 0 else np.zeros(0, np.int64)
