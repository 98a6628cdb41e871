"""Store token ids compactly: byte planes of fixed-size blocks, compressed one by one.

A store is a Parquet table that Spark writes and commits. Each row is a chunk
of whole texts in ascending id order. The chunk's ids are cut into blocks of
``BLOCK_IDS``. A block's 32-bit ids are transposed into four planes (all first
bytes, all second bytes, ...), each compressed with zstandard. The other
columns are the index: where the chunk starts, and its texts with their sizes.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadline.llm.pretokens import WordIds, word_batches
from spreadline.session import workspace_path

BLOCK_IDS = 1 << 16
#: A chunk ends with the text that brings it to so many ids.
CHUNK_IDS = 1 << 19
END_ID = 0

_CHUNK = "shard long, chunk long, skipped long, n_ids long, ids array<long>, sizes array<long>, planes array<binary>"


def pack(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of ids, four for each block."""
    press = zstandard.ZstdCompressor(level=1)
    blocks = (ids[k:k + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4) for k in range(0, len(ids), BLOCK_IDS))
    return [press.compress(np.ascontiguousarray(plane)) for block in blocks for plane in block.T]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids that ``pack`` was given."""
    plain = zstandard.ZstdDecompressor()
    planes = [np.frombuffer(plain.decompress(p), np.uint8) for p in planes]
    blocks = [np.stack(planes[k:k + 4], axis=1).reshape(-1).view("<u4") for k in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


class Encoder:
    """Ids as the tokenizers library gives them. Each distinct word is encoded once and its ids are looked up from then on."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.break_id, = self._ids("\n")
        self.words = WordIds(self._encode_words)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Lines of one text each: a line break always is a token of its own next to other characters than blanks.
        alone = [k for k, w in enumerate(words) if w.isspace() or "\n" in w]
        ids = np.array(self._ids("\n".join(["x", *("x" if w.isspace() else w for w in words), "x"])), np.uint32)
        breaks = np.flatnonzero(ids == self.break_id)
        starts, sizes = breaks[:-1] + 1, np.diff(breaks) - 1
        if alone:
            own = dict(zip(alone, (e.ids for e in self.tokenizer.encode_batch_fast([words[k] for k in alone], add_special_tokens=False))))
            parts = [own[k] if k in own else ids[a:a + n] for k, (a, n) in enumerate(zip(starts, sizes))]
            return np.concatenate(parts).astype(np.uint32), np.array([len(p) for p in parts], np.int64)
        ids = np.delete(ids, breaks)
        return ids[len(self._ids("x")):len(ids) - len(self._ids("x"))], sizes

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Slices of texts as (first row, end row, ids, ids per text), each text closed by the end id."""
        for first, end, joined, starts, ends, hashes, at in word_batches(texts):
            if any(s in joined for s in self.specials):
                own = [[*e.ids, END_ID] for e in self.tokenizer.encode_batch_fast(texts.slice(first, end - first).fill_null("").to_pylist(), add_special_tokens=False)]
                yield first, end, np.array([i for x in own for i in x], np.uint32), np.array([len(x) for x in own], np.int64)
                continue
            found, done = self.words.get(joined, starts, ends, hashes)
            sizes = done[at[1:]] - done[at[:-1]] + 1
            ids = np.full(sizes.sum(), END_ID, np.uint32)
            inside = np.ones(len(ids), bool)
            inside[np.cumsum(sizes) - 1] = False
            ids[inside] = found
            yield first, end, ids, sizes


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks of a Python worker, so that words stay known."""
    return Encoder(tokenizer_json)


def write_token_ids(documents: DataFrame, tokenizer_json: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write a new store at ``path``, in ascending id order.

    Each text ends with id 0; a null text is only that. Texts are dealt by id
    ranges, so no task sees more than its share, and a lost task is written
    again by Spark. Other columns are ignored.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number, skipped = _encoder(tokenizer_json), None, 0, 0
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def closed() -> pa.RecordBatch:
            names, sizes, ids = (np.concatenate(x) for x in zip(*held))
            row = {"shard": shard, "chunk": number, "skipped": skipped, "n_ids": len(ids), "ids": names, "sizes": sizes, "planes": pack(ids)}
            types = [pa.int64()] * 4 + [pa.list_(pa.int64())] * 2 + [pa.list_(pa.binary())]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            names = batch.column("id").to_numpy()
            for first, end, ids, sizes in encoder.encode(batch.column("text")):
                shard = int(names[0]) if shard is None else shard
                held.append((names[first:end], sizes, ids))
                if sum(len(x[2]) for x in held) >= CHUNK_IDS:
                    yield closed()
                    number, skipped, held = number + 1, skipped + sum(len(x[2]) for x in held), []
        if held:
            yield closed()

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(chunks, _CHUNK).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str, id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """The texts of a store: id, ``start`` (ids of all texts before it), ``n_tokens``, ``ids_crc32`` and, if wanted, ``token_ids``.

    The CRC is over the ids as little-endian unsigned 32-bit integers, the end id included.
    """
    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in range(batch.num_rows):
                ids = unpack(batch.column("planes")[chunk].as_py())
                sizes = batch.column("sizes")[chunk].values.to_numpy()
                at = np.concatenate([[0], np.cumsum(sizes)])
                digests = np.array([zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])], np.int64)
                columns = [pa.array(np.full(len(sizes), batch.column("shard")[chunk].as_py())), batch.column("ids")[chunk].values,
                           pa.array(at[:-1] + batch.column("skipped")[chunk].as_py()), pa.array(sizes), pa.array(digests)]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(ids.astype(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["shard", "id", "start", "n_tokens", "ids_crc32", "token_ids"][:len(columns)])

    chunks = spark.read.parquet(path)
    # One row per writing task, so this window stays small however large the store is.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids")).select(
        "shard", (F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")).alias("before"))
    texts = chunks.mapInArrow(unpacked, "shard long, id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<long>" * with_ids)
    return texts.join(shards, "shard").select(
        F.col("id").alias(id_column), (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", *["token_ids"] * with_ids)


def store_and_read(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write a store into a new folder of the workspace and return its texts as ``read_token_ids`` gives them, without the ids."""
    spark = documents.sparkSession
    path = workspace_path(spark, "token_ids", uuid.uuid4().hex)
    write_token_ids(documents, tokenizer_json, path)
    return read_token_ids(spark, path, with_ids=False)
