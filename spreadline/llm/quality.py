"""Score the quality of texts with a ranking learned from pairs.

The Bradley-Terry model takes a better text to win against a worse one with a
probability of sigmoid(score difference). Scores are linear in features of
style, so fitting is a logistic regression on feature differences. Every good
text is paired with every bad one: texts of about the same score meet the same
opponents alike, so Spark sums their features by score and only those sums are
paired. A score alone has no zero point: the cut lies where the scores of all
labelled texts best part good from bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from spreadline.llm.arrays import BLANK_SEPARATED, hash_ranges, row_numbers, word_spans
from spreadline.llm.labelled import is_held_out

#: A text with at least this score counts as good.
THRESHOLD = 0.3
#: Number of features of a text.
WIDTH = 18
#: Texts count as equal in score within these steps: for slopes, curvature (which only guides the search) and the cut.
SLOPE_STEP, CURVE_STEP, CUT_STEP = 1 / 16, 1 / 2, 1 / 1024
#: Scores beyond this count as this.
LARGEST_SCORE = 64

_UPPER, _DIGIT, _BLANK, _SHOUT, _STOP, _SYMBOL, _ACCENT = range(1, 8)
_CLASSES = np.zeros(256, np.int64)
_CLASSES[33:127] = _SYMBOL
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58], _CLASSES[128:] = _UPPER, 0, _DIGIT, _ACCENT
_CLASSES[[9, 10, 11, 12, 13, 32]] = _BLANK
_CLASSES[[ord(c) for c in ".,;:?'\"()-"]], _CLASSES[ord("!")] = _STOP, _SHOUT


def style_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Features of whole texts as (first row, end row, matrix): shares of kinds of characters, of distinct and of repeated words, and sizes."""
    for first, end, codes, bounds, starts, ends, at in word_spans(column, BLANK_SEPARATED):
        rows = end - first
        shares = np.bincount(row_numbers(bounds) * 8 + _CLASSES[codes], minlength=rows * 8).reshape(rows, 8) / np.maximum(np.diff(bounds), 1)[:, None]
        words, count = hash_ranges(BLANK_SEPARATED.lower[codes], starts, ends), np.diff(at)
        row = row_numbers(at)
        again = np.bincount(row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])], minlength=rows)
        keys = np.sort((row.astype(np.uint64) << np.uint64(44)) | (words >> np.uint64(20)))
        distinct = np.bincount((keys[np.append(True, keys[1:] != keys[:-1])] >> np.uint64(44)).astype(np.int64), minlength=rows) if len(keys) else np.zeros(rows)
        many = np.maximum(count, 1)
        kinds = shares[:, [_UPPER, _DIGIT, _SHOUT, _STOP, _SYMBOL, _ACCENT]]
        yield first, end, np.column_stack([
            kinds, np.sqrt(kinds), again / many, np.sqrt(again / many), distinct / many,
            np.log1p(count), np.log1p(np.bincount(row, ends - starts, rows) / many), np.log1p(count) * distinct / many])


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    width: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1, and THRESHOLD at the cut."""
        logit = ((features - self.mean) / self.scale @ self.weights - self.cut) / self.width + np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)


def _sums_by_score(known: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(label, score, sums) of texts of about the same score, twice.

    First their number and the sums of their features, by SLOPE_STEP, then the
    sums of all products of two features, by CURVE_STEP.
    """
    upper = np.triu_indices(WIDTH)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, label = (_matrix(batch.column("features")) - mean) / scale, batch.column("label").to_numpy()
            scores = np.clip(rows @ weights, -LARGEST_SCORE, LARGEST_SCORE)
            for kind, (step, values) in enumerate([(SLOPE_STEP, np.column_stack([np.ones(len(rows)), rows])), (CURVE_STEP, rows[:, upper[0]] * rows[:, upper[1]])]):
                places, at = np.unique(np.rint(scores / step).astype(np.int64) * 2 + label, return_inverse=True)
                sums = np.stack([np.bincount(at, v, len(places)) for v in values.T], 1)
                columns = np.full(sums.size, kind, np.int32), np.repeat(places, sums.shape[1]), np.tile(np.arange(sums.shape[1]), len(places)), sums.ravel()
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "place", "number", "value"])

    found = known.mapInArrow(summed, "kind int, place long, number long, value double").groupBy("kind", "place", "number").agg(F.sum("value")).toArrow()
    kinds, *columns = (c.to_numpy() for c in found.columns)
    tables = []
    for kind, (step, size) in enumerate([(SLOPE_STEP, WIDTH + 1), (CURVE_STEP, len(upper[0]))]):
        place, number, value = (c[kinds == kind] for c in columns)
        places, at = np.unique(place, return_inverse=True)
        sums = np.zeros((len(places), size))
        sums[at, number] = value
        tables.append((places & 1, (places >> 1) * step, sums))
    return tables


def _chances(better: np.ndarray, worse: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(better[:, None] - worse, -50, 50)))


def fit_ranking(known: DataFrame) -> QualityModel:
    """Fit on (label, features) of all labelled texts; label 1 is good. Without both kinds, every text counts as the only kind seen, or as good."""
    nothing, one = np.zeros(WIDTH), np.ones(WIDTH)
    (label, _, sums), _ = _sums_by_score(known, nothing, one, nothing)
    if len(label) < 2:
        return QualityModel(nothing, one, nothing, 1.0 if len(label) and not label[0] else -1.0, 1.0)
    count = sums[:, 0].sum()
    mean = sums[:, 1:].sum(axis=0) / count
    upper = np.triu_indices(WIDTH)
    own = upper[0] == upper[1]
    scale = np.sqrt(_sums_by_score(known, mean, one, nothing)[1][2].sum(axis=0)[own] / count)
    scale = np.where(scale > 1e-9, scale, 1)
    pairs = float(np.prod(sums[:, 0]))
    weights = np.zeros(WIDTH)
    for _ in range(25):  # Newton steps on the logistic loss, with a small ridge
        (label, score, sums), (group, middle, products) = _sums_by_score(known, mean, scale, weights)
        good, bad = label == 1, label == 0
        n, total = sums[:, 0], sums[:, 1:]
        wins = _chances(score[good], score[bad])
        slope = (((wins - 1) @ n[bad]) @ total[good] - (n[good] @ (wins - 1)) @ total[bad]) / pairs + 1e-3 * weights
        doubt = wins * (1 - wins)
        met = total[good].T @ doubt @ total[bad]
        against_bad, against_good = _chances(middle[group == 1], score[bad]), _chances(score[good], middle[group == 0])
        alone = (against_bad * (1 - against_bad) @ n[bad]) @ products[group == 1] + (n[good] @ (against_good * (1 - against_good))) @ products[group == 0]
        curve = np.zeros((WIDTH, WIDTH))
        curve[upper] = alone
        curve = (curve + curve.T - np.diag(curve.diagonal()) - met - met.T) / pairs + 1e-3 * np.eye(WIDTH)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 5e-3:  # smaller ones are lost in SLOPE_STEP
            break
    # Sums depend on the order of rows in their last digits; rounding makes the fit repeat.
    mean, scale, weights = (np.round(x, 9) for x in (mean, np.maximum(scale, 1e-8), weights))
    return QualityModel(mean, scale, weights, *_cut_and_width(known, mean, scale, weights))


def _cut_and_width(known: DataFrame, mean: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """The score that best parts good from bad, and an eighth of the way between their medians."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.clip((_matrix(batch.column("features")) - mean) / scale @ weights, -LARGEST_SCORE, LARGEST_SCORE)
            yield pa.RecordBatch.from_arrays([pa.array(np.rint(scores / CUT_STEP).astype(np.int64)), batch.column("label")], ["place", "label"])

    found = known.mapInArrow(scored, "place long, label int").groupBy("place").agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).toArrow().sort_by("place")
    scores, good, bad = found.columns[0].to_numpy() * CUT_STEP, *(np.cumsum(c.to_numpy()) for c in found.columns[1:])
    # At each score: shares of bad texts up to it and of good texts above, weighed alike.
    best = int((bad / bad[-1] - good / good[-1]).argmax())
    middle = [scores[np.searchsorted(x, x[-1] / 2)] for x in (good, bad)]
    return float(scores[best:best + 2].mean()), max(abs(float(middle[0] - middle[1])) / 8, 1e-6)


def with_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "quality",
                 returned: list[str] | None = None) -> DataFrame:
    """Learn quality from all labelled texts and score every text.

    Only features of the text itself are used. Rows of the held-out fold are
    never learned from. Adds ``held_out``, ``score`` (0 to 1, higher is
    better) and ``predicted`` (1 if the score is at least 0.3, else 0) to the
    ``returned`` columns, or to all; earlier columns of these names are
    replaced. Null and empty texts are scored like texts without words;
    repeated rows stay. Without usable labels every text passes.
    """
    held_out = is_held_out(id_column, folds, fold)
    documents = documents.drop("held_out", "score", "predicted")
    returned = documents.columns if returned is None else returned

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, features in style_features(batch.column("text")):
                values = pa.ListArray.from_arrays(pa.array(np.arange(end - first + 1, dtype=np.int32) * WIDTH), pa.array(features.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, end - first), values], ["id", "features"])

    marked = labels.where(~held_out & F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
    texts = documents.where(~held_out & F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # Features are far smaller than texts, so they are what is joined and kept.
    features = texts.mapInArrow(measured, texts.select("id").schema.add("features", ArrayType(DoubleType())))
    known = features.join(marked, "id").select("label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_ranking(known)
    known.unpersist()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, features in style_features(batch.column(text_column)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in returned), pa.array(model.score(features))], [*returned, "score"])

    found = documents.mapInArrow(scored, documents.select(*returned).schema.add("score", "double"))
    return found.withColumns({"held_out": held_out, "predicted": (F.col("score") >= THRESHOLD).cast("int")})


def score_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``with_quality`` without the texts: id, ``held_out``, ``score``, ``predicted``."""
    found = with_quality(documents.select(id_column, text_column), labels, id_column=id_column, text_column=text_column, returned=[id_column])
    return found.select(id_column, "held_out", "score", "predicted")
