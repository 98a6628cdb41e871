"""The text and vector operators applied to the tables of a data folder.

Every job is a function of (spark, data_dir) and reads whole tables. Tokenizer
files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spreadline.llm import decontaminate, lexical_search, line_dedup, quality, secret_scan, sentence_pieces, sharding, shingle_join, token_counts, token_store, toxicity, vectors
from spreadline.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of ``embeddings`` of equal label with a cosine of 0.93 or more, linked and grouped."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of ``documents`` grouped by a Jaccard similarity of 0.9 or more on 3-word shingles."""
    return shingle_join.near_duplicate_texts(read_table(spark, data_dir, "documents"), width=3, percent=90)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ``documents`` into a token store and digest what the store gives back."""
    return token_store.store_and_read(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text())


def token_counts_per_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every text of ``documents`` and whether they exceed 512."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").read_text(), limit=512)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every text of ``documents`` that lie in passages of ``benchmark``."""
    return decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every text of ``documents``, learned from ``labels``."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every text of ``documents``, with at most 16 MB of text in each."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"), limit=16 << 20).drop("text")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without lines that an earlier line equals but for up to four edits, such as a swapped word."""
    return line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents"), threshold=4)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every text of ``documents``, and whether they decode to it."""
    return sentence_pieces.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def secrets_in_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, private keys and signed tokens in every text of ``documents``."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def documents_for_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 texts of ``documents`` that match each item of ``benchmark`` best."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), top=20)
