"""Word hashes over Arrow text columns, computed a few megabytes at a time with numpy.

Word rules here are sets of bytes. Both rules treat every byte of a non-ASCII
character as part of a word, so UTF-8 text splits the same way by bytes as by
characters, and A-Z is lower-cased by the same table lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_000_000  # text handled at once; a longer document is a chunk of its own
_RNG = np.random.default_rng(20_11)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _word_bytes(separators: Iterator[int]) -> np.ndarray:
    """For each byte: 0 if it separates words, else the lower-cased byte."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 0
    return table


# Letters, digits and every non-ASCII character make up words.
ALPHANUMERIC = _word_bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
# Anything between ASCII white space is a word.
NON_SPACE = _word_bytes([0x20, *range(0x09, 0x0E)])
NON_SPACE[0] = 1  # NUL is no white space; byte 1 stands in for it


@dataclass
class Words:
    """The words of some documents: hashes, byte positions and where each document's words begin."""

    first_row: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # document i has words offsets[i]:offsets[i + 1]
    data: np.ndarray  # the bytes that starts and ends point into


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each row and the UTF-8 bytes of a text column; null is empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return bounds, np.frombuffer(data or b"", np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others, in place."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (32, 0xD6E8FEB86659FD93)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(32)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Splits text columns into hashed words by one rule; keeps its power tables between batches."""

    def __init__(self, rule: np.ndarray):
        self.rule = rule
        self.values = np.where(rule > 0, _BYTE_VALUES[rule], 0).astype(np.uint64)
        self._grow(CHUNK_BYTES)

    def _grow(self, n: int) -> None:
        self.powers = _powers(_BASE, n + 1)
        self.inverse = _powers(pow(_BASE, -1, 2**64), n + 1)

    def chunks(self, column: pa.Array) -> Iterator[Words]:
        """The words of every row, in runs of rows of about ``CHUNK_BYTES``."""
        bounds, data = text_buffers(column)
        row = 0
        while row < len(column):
            to = max(row + 1, int(np.searchsorted(bounds, bounds[row] + CHUNK_BYTES, "right")) - 1)
            yield self._hash(row, bounds[row:to + 1] - bounds[row], data[bounds[row]:bounds[to]])
            row = to

    def _hash(self, row: int, bounds: np.ndarray, data: np.ndarray) -> Words:
        n = len(data)
        if n >= len(self.powers):
            self._grow(n)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.rule[data] > 0
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < n)]  # a word never runs on into the next document
        begins[cuts] = inside[1:-1][cuts]
        stops[cuts - 1] = inside[1:-1][cuts - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:n], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.inverse[starts])
        return Words(row, hashes, starts, ends, np.searchsorted(starts, bounds), data)


def join_hashes(hashes: np.ndarray, k: int) -> np.ndarray:
    """One hash for every k words in a row; ``len(hashes) - k + 1`` of them."""
    n = max(0, len(hashes) - k + 1)
    out = hashes[:n].copy()
    for i in range(1, k):
        out *= _STEP
        out += hashes[i:i + n]
    return mix(out)


def shingles(hashes: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct k-word shingles of one document; fewer words make one shingle, none make none."""
    return np.unique(join_hashes(hashes, min(k, len(hashes)))) if len(hashes) else hashes
