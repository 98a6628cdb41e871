"""Byte-level BPE pre-tokens of many texts at once.

Byte-level tokenizers first cut a text into words: contractions, runs of
letters, numbers or other characters with the blank before them, and white
space. ``cut`` finds these cuts for a whole slice of texts with numpy, and
``WordTable`` remembers what was worked out for a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from spreadline.llm.arrays import hash_ranges, slices

OTHER, LETTER, NUMBER, SPACE, BORDER = range(5)
#: Endings that form a word of their own after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every Unicode character."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            kinds[ord(run[0][0]):ord(run[0][-1]) + 1] = kind
    return kinds


def cut(codes: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words. ``codes`` are characters; at ``border`` positions a text ends."""
    kind = np.full(len(codes) + 2, BORDER, np.uint8)
    kind[1:-1] = _kinds()[codes]
    kind[border + 1] = BORDER
    blank = np.zeros(len(codes) + 1, bool)
    blank[1:] = codes == 32
    before, here, after = kind[:-2], kind[1:-1], kind[2:]
    starts = before != here
    starts &= ~(blank[:-1] & (here < SPACE))
    starts |= (here == SPACE) & (after < SPACE)  # the last of several blanks goes with the next word or stands alone
    quotes = np.flatnonzero((codes == 39) & starts)
    padded = np.append(codes, np.zeros(3, codes.dtype))
    starts = np.append(starts, [True] * 3)
    for ending in CONTRACTIONS:
        size = len(ending)
        found = quotes[np.all([padded[quotes + 1 + k] == ord(c) for k, c in enumerate(ending)], axis=0)]
        starts[found + 1] = False
        starts[found + 1 + size] = True
    starts = np.flatnonzero(starts[:len(codes)])
    ends = np.append(starts[1:], len(codes))
    words = kind[starts + 1] != BORDER
    return starts[words], ends[words]


class WordTable:
    """A value per word hash, for the words met last. Each hash has one place, so a new word may push out another."""

    def __init__(self, places: int = 1 << 21):
        self.hashes = np.zeros(places, np.uint64)
        self.values = np.zeros(places, np.int64)

    def clear(self) -> None:
        self.hashes[:] = 0

    def get(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of each hash. ``work_out`` gets the first positions of unknown ones and returns their values."""
        place = (hashes & np.uint64(len(self.hashes) - 1)).astype(np.int64)
        values = self.values[place]
        unknown = np.flatnonzero(self.hashes[place] != hashes)
        if len(unknown):
            new, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            found = work_out(unknown[first])
            place = (new & np.uint64(len(self.hashes) - 1)).astype(np.int64)
            self.hashes[place], self.values[place] = new, found
            values[unknown] = found[which]
        return values


class WordIds:
    """Token ids of the words met last, each distinct word being encoded once."""

    #: Ids held before all words are forgotten and learned anew.
    LIMIT = 1 << 24

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode, self.table = encode, WordTable()
        self.known, self.filled = np.zeros(1 << 20, np.uint32), 0

    def _learn(self, words: list[str]) -> np.ndarray:
        ids, sizes = self.encode(words)
        if self.filled + len(ids) > len(self.known):
            self.known = np.concatenate([self.known, np.zeros(max(len(self.known), len(ids)), np.uint32)])
        self.known[self.filled:self.filled + len(ids)] = ids
        starts = self.filled + np.cumsum(sizes) - sizes
        self.filled += len(ids)
        return starts << 32 | sizes

    def get(self, joined: str, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start and end there."""
        if self.filled > self.LIMIT:
            self.table.clear()
            self.filled = 0
        where = self.table.get(hashes, lambda new: self._learn([joined[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]))
        start, size = where >> 32, where & 0xFFFFFFFF
        at = np.concatenate([[0], np.cumsum(size)])
        return self.known[np.repeat(start - at[:-1], size) + np.arange(at[-1])], at


def word_batches(texts: pa.Array, cut: Callable = cut) -> Iterator[tuple[int, int, str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a string column as (first row, end row, joined text, starts, ends, hashes, pointers).

    Word k of the slice is joined[starts[k]:ends[k]]; those of row first + i
    have k from pointers[i] to pointers[i + 1]. A null text has no words.
    """
    texts = texts.fill_null("")
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1 + texts.offset)[texts.offset:])
    for first, end in slices(sizes):
        own = texts.slice(first, end - first).to_pylist()
        joined = "\n".join(own) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        border = np.cumsum([len(t) + 1 for t in own]) - 1
        starts, ends = cut(codes, border)
        yield first, end, joined, starts, ends, hash_ranges(codes, starts, ends), np.searchsorted(starts, np.append(0, border + 1))
