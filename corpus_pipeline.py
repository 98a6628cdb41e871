"""Turn raw documents into tokenized training texts, stage by stage.

Each stage takes the documents that the one before kept, and is written before
the next one reads it. So a stopped run loses one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadline.llm.decontaminate import benchmark_hits
from spreadline.llm.jobs import read_table, tokenizer_file
from spreadline.llm.line_dedup import remove_repeated_lines
from spreadline.llm.quality import with_quality
from spreadline.llm.sentence_pieces import with_pieces_and_back
from spreadline.llm.shingle_join import near_duplicate_texts
from spreadline.session import workspace_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, rejects."""
    return with_quality(docs, read_table(spark, sf_dir, "labels")).where("predicted = 1").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that occurred before, and drop documents of which nothing is left."""
    cut = remove_repeated_lines(docs).where("n_removed = 0 or length(trim(text)) > 0")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with a similarity of 0.8 or more on 5-word shingles."""
    copies = near_duplicate_texts(docs, width=5, percent=80).where("component_id != doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are ``benchmark`` passages."""
    found = benchmark_hits(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def add_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ids, and whether decoding them restores the text."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    done = with_pieces_and_back(docs, model)
    return done.withColumn("restored", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("contamination", drop_contaminated_texts),
    ("piece_ids", add_piece_ids),
]


#: Texts that Spark hands to Python at once, and the setting for it. Every core holds some such batches.
BATCH_TEXTS, BATCH_CONF = 1_000, "spark.sql.execution.arrow.maxRecordsPerBatch"


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Their results stay in a new folder of the workspace."""
    docs = read_table(spark, sf_dir, "documents")
    folder = workspace_path(spark, "corpus", uuid.uuid4().hex)
    before = spark.conf.get(BATCH_CONF)
    spark.conf.set(BATCH_CONF, str(BATCH_TEXTS))
    try:
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(BATCH_CONF, before)
    return docs
