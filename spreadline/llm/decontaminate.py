"""Find benchmark passages in training texts by winnowing.

Of every seven successive 7-word hashes, the smallest is kept as fingerprint.
Any 13 shared words hold seven such hashes, so both texts keep a common one.
Fingerprints of texts and benchmark are joined, and each hit is extended word
by word to either side. Only spans of 13 words or more count; a benchmark item
of fewer words counts when all of it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadline.llm.arrays import ALPHANUMERIC, hash_ranges, list_array, word_slices
from spreadline.llm.bit_table import bit_table, may_hold
from spreadline.session import checkpoint_dir

SPAN_WORDS = 13
GRAM_WORDS = 7
#: Words beyond a 7-word hit, on either side, that may belong to a 13-word span.
MARGIN = SPAN_WORDS - GRAM_WORDS

_FINGERPRINTS = "print long, length int, at long, before array<long>, after array<long>"


def _running(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """best(values[i:i + width]) for each i, in about log2(width) passes."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _winnowed(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of texts of 13 words or more."""
    if len(words) < SPAN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.arange(len(words) - GRAM_WORDS + 1)
    grams = hash_ranges(words, start, start + GRAM_WORDS)
    windows = SPAN_WORDS - GRAM_WORDS + 1
    lowest = _running(np.minimum, grams, windows)
    end = np.repeat(at[1:], np.diff(at))[:len(lowest)]
    lowest[np.arange(len(lowest)) + SPAN_WORDS > end] = 0  # it would run into the next text
    edge = np.zeros(windows - 1, np.uint64)
    # A hash is the least of some window if it equals the greatest least among the windows it is in.
    chosen = np.flatnonzero(_running(np.maximum, np.concatenate([edge, lowest, edge]), windows) == grams)
    chosen = chosen[grams[chosen] != 0]
    return chosen, grams[chosen]


def _of_length(words: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of so many words."""
    start = np.arange(len(words))
    start = start[start + length <= np.repeat(at[1:], np.diff(at))]
    return start, hash_ranges(words, start, start + length)


def _batch(words: np.ndarray, at: np.ndarray, position: np.ndarray, prints: np.ndarray, length: int) -> tuple[np.ndarray, list[pa.Array]]:
    """Rows of _FINGERPRINTS, with the text that each is of."""
    row = np.searchsorted(at, position, side="right") - 1
    padded = np.concatenate([words, np.zeros(1, np.uint64)]).view(np.int64)
    reach = np.arange(1, MARGIN + 1)
    before, after = position[:, None] - reach, position[:, None] + length - 1 + reach
    before = np.where(before >= at[row][:, None], before, len(words))
    after = np.where(after < at[row + 1][:, None], after, len(words))
    pointers = np.arange(len(position) + 1) * MARGIN
    return row, [pa.array(prints.view(np.int64)), pa.array(np.full(len(position), length, np.int32)), pa.array(position - at[row]),
                 list_array(padded[before].ravel(), pointers), list_array(padded[after].ravel(), pointers)]


def _item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["item", "span", "print", "length", "at", "before", "after"]
    for batch in batches:
        for first, _, words, at in word_slices(batch.column("text"), ALPHANUMERIC):
            count = np.diff(at)
            found = [(GRAM_WORDS, *_winnowed(words, at))]
            for length in np.unique(count[(count > 0) & (count < SPAN_WORDS)]).tolist():
                whole = at[:-1][count == length]
                found.append((length, whole, hash_ranges(words, whole, whole + length)))
            for length, position, prints in found:
                row, columns = _batch(words, at, position, prints, length)
                item = batch.column("item").take(pa.array(first + row))
                yield pa.RecordBatch.from_arrays([item, pa.array(np.minimum(count[row], SPAN_WORDS).astype(np.int32)), *columns], names)


def _equal_run(a: str, b: str) -> Column:
    """How many words from the hit outwards are equal; 0 stands for no word."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: (x == y) & (x != 0)), False)
    return F.when(differs == 0, MARGIN).otherwise(differs - 1)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text", share: int = 20) -> DataFrame:
    """Count the words of each text that lie in passages shared with a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as
    a-z. Ids of texts are unique. Returns per text its id, ``n_words``,
    ``n_hit`` (words inside shared passages), ``n_items`` and
    ``items_sha256`` (number of items met, and the digest of their sorted,
    comma-joined ids), ``contaminated`` (some words are hit, and one in
    ``share`` at least) and ``spans`` (the passages as word positions, ends
    excluded; they may overlap). Null and empty texts have no words and are
    clean, as is everything when the benchmark is empty. Repeated items count
    once by id, and items without id only mark words. Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).mapInArrow(
        _item_fingerprints, f"item string, span int, {_FINGERPRINTS}").drop("at").distinct().checkpoint()
    wanted = bit_table(items.select("print"))
    short = sorted(r.length for r in items.where(F.col("span") < SPAN_WORDS).select("length").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_words", "print", "length", "at", "before", "after"]
        types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for first, end, words, at in word_slices(batch.column("text"), ALPHANUMERIC):
                ids, count = batch.column("id").slice(first, end - first), np.diff(at)
                # A row for the text itself; length 0 matches no fingerprint, and the key spreads these rows.
                yield pa.RecordBatch.from_arrays([ids, pa.array(count), ids, *(pa.nulls(len(ids), t).fill_null(0) if t == pa.int32() else pa.nulls(len(ids), t) for t in types)], names)
                found = [(GRAM_WORDS, *_winnowed(words, at)), *((n, *_of_length(words, at, n)) for n in short)]
                for length, position, prints in found:
                    here = may_hold(wanted, prints.view(np.int64))
                    if here.any():
                        row, columns = _batch(words, at, position[here], prints[here], length)
                        yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.nulls(len(row), pa.int64()), *columns], names)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scanned = texts.mapInArrow(scan, f"id long, n_words long, {_FINGERPRINTS}")
    met = scanned.join(items.withColumnsRenamed({"before": "item_before", "after": "item_after"}), ["print", "length"], "left")
    left, right = _equal_run("before", "item_before"), _equal_run("after", "item_after")
    span = F.when(F.col("length") + left + right >= F.col("span"), F.struct(
        (F.col("at") - left).alias("start"), (F.col("at") + F.col("length") + right).alias("end")))
    found = met.select("id", "n_words", "item", span.alias("span")).groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("span").isNotNull(), F.col("item")))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, x: F.struct(F.greatest(done.end, x.end).alias("end"),
                                 (done.words + F.greatest(x.end - F.greatest(done.end, x.start), F.lit(0))).alias("words")), lambda done: done.words)
    return found.withColumn("n_hit", covered).select(
        F.col("id").alias(id_column), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.lit(share) * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "spans")
