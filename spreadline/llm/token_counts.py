"""Count byte-pair tokens by merging many words at once.

The words of a batch lie end to end in one array of symbols. In each round
every word merges its adjacent pair of lowest rank, all words together, until
no word has a pair left to merge; the symbols left over are its tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.llm.pretokens import WordTable, word_batches

_NONE = np.iinfo(np.int64).max


class MergeRules:
    """The vocabulary and merges of a byte-level BPE tokenizer file (.json of the tokenizers library)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        if spec["model"]["type"] != "BPE" or (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer is supported")
        ids = spec["model"]["vocab"]
        # Bytes without a printable character of their own are written as those from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        written = {b: chr(b) for b in plain} | {b: chr(0x100 + k) for k, b in enumerate(sorted({*range(256)} - {*plain}))}
        self.byte_ids = np.array([ids[written[b]] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.specials = [t["content"] for t in spec["added_tokens"]]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NONE)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        counts = sizes.copy()
        ranks = np.full(len(symbols), _NONE)
        joined = np.flatnonzero(word[1:] == word[:-1])
        ranks[joined] = self._ranks(symbols[joined], symbols[joined + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            at = np.flatnonzero((ranks == lowest) & (lowest != _NONE))
            if not len(at):
                break
            # In a run such as "aaaa" hits overlap; from the left, every other one merges.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            np.subtract.at(counts, word[at], 1)
            symbols[at] = self.merged[ranks[at]]
            keep = lowest != _NONE  # words without a pair to merge are done
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], changed[keep]
            again = np.flatnonzero(changed | np.append(changed[1:], False))
            inner = again[again < len(word) - 1]
            inner = inner[word[inner] == word[inner + 1]]
            ranks[again] = _NONE
            ranks[inner] = self._ranks(symbols[inner], symbols[inner + 1])
        return counts


@lru_cache(maxsize=1)
def _rules(tokenizer_json: str) -> tuple[MergeRules, WordTable]:
    """Shared by all tasks of a Python worker, so that words stay counted."""
    return MergeRules(tokenizer_json), WordTable()


def count_tokens(documents: DataFrame, tokenizer_json: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text as the tokenizers library does.

    ``tokenizer_json`` is the content of the tokenizer's file. No begin or end
    tokens are added; a special token's string inside a text counts as one.
    Returns per text its id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``). A null text counts as empty.
    Repeated rows stay; other columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules, table = _rules(tokenizer_json)
        special = regex.compile("|".join(map(regex.escape, sorted(rules.specials, key=len, reverse=True))) or r"(?!)")
        for batch in batches:
            texts = batch.column("text").fill_null("")
            found = np.zeros(len(texts), np.int64)
            row = np.arange(len(texts))
            # A text with special tokens is counted by the pieces between them.
            cut = [k for k in row if any(s in texts[int(k)].as_py() for s in rules.specials)] if _any_inside(texts, rules.specials) else []
            if cut:
                pieces = {k: special.split(texts[int(k)].as_py()) for k in cut}
                row = np.concatenate([np.setdiff1d(row, cut), *([k] * len(p) for k, p in pieces.items())]).astype(np.int64)
                found[cut] = [len(p) - 1 for p in pieces.values()]
                texts = pa.concat_arrays([texts.take(pa.array(np.setdiff1d(np.arange(len(texts)), cut))), pa.array([x for p in pieces.values() for x in p], pa.string())])
            for first, end, joined, starts, ends, hashes, at in word_batches(texts):
                tokens = table.get(hashes, lambda new: rules.count([joined[a:b].encode() for a, b in zip(starts[new], ends[new])]))
                sums = np.concatenate([[0], np.cumsum(tokens)])
                np.add.at(found, row[first:end], sums[at[1:]] - sums[at[:-1]])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("n_bytes"), pa.array(found)], ["id", "n_bytes", "n_tokens"])

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def _any_inside(texts: pa.Array, strings: list[str]) -> bool:
    return any(pc.any(pc.match_substring(texts, s)).as_py() for s in strings)
