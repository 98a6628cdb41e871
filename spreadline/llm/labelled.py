"""Labelled rows to learn from, and the folds that stay out of learning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A model is fitted on so many labelled texts at most.
TRAINING_ROWS = 20_000


def is_held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row is of the fold that nothing is learned from, by the CRC of its id as text."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, id_column: str, text_column: str, rows: int) -> DataFrame:
    """(text, label) of labelled rows outside the held-out fold: all, or ``rows`` of them drawn by a hash of the id.

    The drawn ids are bounded by ``rows`` and broadcast, so texts don't move.
    """
    chosen = labels.where(~held_out & F.col(id_column).isNotNull() & F.col(label).isin(0, 1)).select(
        F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("_id"), "_id").limit(rows)
    texts = documents.select(F.col(id_column).alias("_id"), F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")
