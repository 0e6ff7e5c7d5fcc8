"""Hashes of words and word shingles for whole Arrow columns of text.

Words are runs of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A-Z lower-cased.  All words of
a slice of texts are hashed in one go with numpy: a word's hash is a polynomial
of random byte codes, read off a running sum, so no Python loop sees a word.
Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SHINGLE = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 5
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    codes[65:91] = codes[97:123]
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    return codes, space


_CODES, _SPACE = _byte_tables()


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, _U)
    down = np.ones(1, _U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
            steps = np.full(size, _BASE, _U)
            steps[0] = 1
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            cls.down = np.multiply.accumulate(steps)
        return cls.up[:n], cls.down[:n]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string column; a null is an empty text."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return offsets, data


def word_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of a text column, about a megabyte of text at a time.

    Yields (first row, word offsets per row, hashes): row ``first + i`` has the
    words ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    if not len(column):
        return
    offsets, data = text_buffers(column)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        bounds = offsets[row : end + 1] - offsets[row]
        part = data[offsets[row] : offsets[end]]
        yield row, *_hash_words(part, bounds)
        row = end


def _hash_words(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(part)
    if not n:
        return np.zeros(len(bounds), np.int64), np.zeros(0, _U)
    word = ~_SPACE[part]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    before = np.empty(n, bool)
    before[0] = True
    np.logical_not(word[:-1], out=before[1:])
    starts = np.flatnonzero(word & (before | cut[:-1]))
    after = np.empty(n, bool)
    after[-1] = True
    np.logical_not(word[1:], out=after[:-1])
    ends = np.flatnonzero(word & (after | cut[1:])) + 1
    up, down = _Powers.upto(n)
    running = np.zeros(n + 1, _U)
    np.cumsum(_CODES[part] * up, out=running[1:])
    hashes = mix((running[ends] - running[starts]) * down[starts])
    return np.searchsorted(starts, bounds), hashes


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive items; empty if there are fewer."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count] + _U(width)
    for j in range(1, width):
        total = total * _U(_BASE) + hashes[j : j + count]
    return mix(total)


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, one array per row.

    A text of fewer words than ``width`` has its whole sequence as one shingle;
    one without words has none.
    """
    for _, offsets, hashes in word_slices(column):
        runs = combine(hashes, width)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            else:
                yield combine(hashes[a:b], b - a) if b > a else hashes[:0]
