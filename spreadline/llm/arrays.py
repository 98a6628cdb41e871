"""Vectorised hashing of words inside Arrow batches.

Spark hands texts to Python in Arrow batches. These helpers split and hash all
words of many texts with a few numpy passes instead of one Python call a word.
Work proceeds in slices of about ``SLICE_BYTES`` of text, so memory follows
the slice (or one text, when that is longer) and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for n positions at least."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = pow(_BASE, -1, 1 << 64)
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def hash_ranges(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of codes[start:end] for each range; equal ranges hash alike wherever they lie."""
    powers, inverses = _tables(max(len(codes), 1))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers[: len(codes)], out=sums[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    body = (sums[ends] - sums[starts]) * inverses[starts]
    return mix64(body + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes sum to the limit at most, or single rows beyond it."""
    total = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield start, end
        start = end


class WordPattern:
    """Which bytes belong to words. A-Z always count as a-z; bytes of non-ASCII characters may only be all in or all out."""

    def __init__(self, is_word: np.ndarray):
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[ord("A"):ord("Z") + 1] += 32
        self.is_word = is_word[self.lower]


def _bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Runs of anything but blanks and control white space (0x09-0x0D, 0x20).
BLANK_SEPARATED = WordPattern(~_bytes_in((0x09, 0x0D), (0x20, 0x20)))
#: Runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = WordPattern(_bytes_in((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)))


def word_spans(column: pa.Array, pattern: WordPattern) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a string column.

    Yields (first row, end row, bytes, bounds, starts, ends, pointers) by
    slices: row first + i has the bytes between bounds i and i + 1, and the
    words from pointers[i] to pointers[i + 1]; word k is bytes[starts[k]:ends[k]].
    A null text has no words.
    """
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)[column.offset:]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for first, end in slices(np.diff(offsets)):
        bounds = offsets[first:end + 1] - offsets[first]
        codes = data[offsets[first]:offsets[end]]
        inside = pattern.is_word[codes]
        before = np.zeros(len(codes) + 1, bool)
        before[1:] = inside
        before[bounds] = False  # a word never runs on from the text before
        after = np.zeros(len(codes) + 1, bool)
        after[:-1] = inside
        after[bounds] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        yield first, end, codes, bounds, starts, ends, np.searchsorted(starts, bounds)


def word_slices(column: pa.Array, pattern: WordPattern) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of the words as (first row, end row, hashes, pointers), A-Z as a-z."""
    for first, end, codes, _, starts, ends, at in word_spans(column, pattern):
        yield first, end, hash_ranges(pattern.lower[codes], starts, ends), at


def row_numbers(pointers: np.ndarray) -> np.ndarray:
    """The row of each element of a ragged array."""
    return np.repeat(np.arange(len(pointers) - 1), np.diff(pointers))


def list_array(values: np.ndarray, pointers: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(pointers.astype(np.int32)), pa.array(values))
