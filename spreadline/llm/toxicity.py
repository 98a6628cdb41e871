"""Score the toxicity of texts by weak supervision.

Voters are words and beginnings of words: a short lexicon of insults, and
patterns that are much more common in labelled toxic texts than in others. A
generative model takes the true class of each text as hidden and estimates how
often each voter fires in either class. Voters that fire together (a word and
its beginnings) are correlated and share one vote's weight. The posterior
labels train a linear classifier on the same patterns, which scores all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.llm.arrays import ALPHANUMERIC, hash_ranges, row_numbers, word_spans
from spreadline.llm.labelled import TRAINING_ROWS, is_held_out, training_texts

THRESHOLD = 0.3
#: Insults that vote whatever the labels say.
INSULTS = ("clown", "disgusting", "dumb", "fool", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Lengths, in bytes, of the beginnings of words that are tried as patterns.
STEMS = (4, 5, 6)
#: Voters drawn from the labelled texts, the most telling first.
VOTERS = 500
#: A voter must be in so many toxic texts, and so many times as common there as elsewhere.
LEAST_TEXTS, LEAST_LIFT = 3, 5.0
#: How far a given label is believed when the other voters disagree.
LABEL_TRUST = 0.95


def _patterns(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Hashes of all words and of their beginnings as (first row, end row, rows, hashes)."""
    for first, end, codes, _, starts, ends, at in word_spans(column, ALPHANUMERIC):
        codes, row = ALPHANUMERIC.lower[codes], row_numbers(at)
        rows, hashes = [row], [hash_ranges(codes, starts, ends)]
        for length in STEMS:
            longer = ends - starts > length
            rows.append(row[longer])
            # The hash of a beginning differs from that of the word of the same letters.
            hashes.append(~hash_ranges(codes, starts[longer], starts[longer] + length))
        yield first, end, np.concatenate(rows), np.concatenate(hashes)


def _insult_hashes() -> np.ndarray:
    codes, sizes = np.frombuffer("".join(INSULTS).encode(), np.uint8), np.array([len(w) for w in INSULTS])
    return hash_ranges(codes, np.cumsum(sizes) - sizes, np.cumsum(sizes))


class Votes:
    """Finds which voters fire in which texts."""

    def __init__(self, voters: np.ndarray):
        self.voters = np.sort(voters)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[(self.voters & np.uint64(0xFFFF)).astype(np.int64)] = True

    def fired(self, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, voter number) pairs."""
        hit = self.maybe[(hashes & np.uint64(0xFFFF)).astype(np.int64)]
        rows, hashes = rows[hit], hashes[hit]
        number = np.minimum(np.searchsorted(self.voters, hashes), len(self.voters) - 1)
        found = self.voters[number] == hashes
        pairs = np.unique(rows[found] * len(self.voters) + number[found])
        return pairs // len(self.voters), pairs % len(self.voters)


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The probability that each text is toxic, by a generative model of its votes.

    ``votes`` is texts by voters, 1 where one fires. The given label is one
    more voter, right with a probability of LABEL_TRUST. Votes count less the
    more a voter's firing is correlated with that of others within a class.
    """
    given = (2 * labels - 1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    toxic = np.clip(labels.astype(np.float64), 0.05, 0.95)
    weight = np.ones(votes.shape[1])
    for turn in range(rounds):
        fires = [(votes.T @ p + 0.1) / (p.sum() + 1) for p in (toxic, 1 - toxic)]
        if turn == 0:
            spread = votes - (toxic[:, None] * fires[0] + (1 - toxic)[:, None] * fires[1]).astype(votes.dtype)
            scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
            together = np.clip((spread.T @ spread) / scale[:, None] / scale, 0, 1)
            np.fill_diagonal(together, 1)
            weight = 1 / np.where(together > 0.2, together, 0).sum(axis=1)
        prior = np.clip(toxic.mean(), 0.01, 0.99)
        found, silent = np.log(fires[0] / fires[1]), np.log((1 - fires[0]) / (1 - fires[1]))
        logit = given + np.log(prior / (1 - prior)) + votes @ (weight * (found - silent)) + (weight * silent).sum()
        new = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(new - toxic).max() < 1e-4:
            return new
        toxic = new
    return toxic


@dataclass(frozen=True)
class ToxicityModel:
    votes: Votes
    weights: np.ndarray
    base: float

    def score(self, rows: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
        row, voter = self.votes.fired(rows, hashes)
        return 1 / (1 + np.exp(-np.clip(self.base + np.bincount(row, self.weights[voter], texts), -50, 50)))


def fit_classifier(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic regression on posterior labels, with a ridge on the weights."""
    size = votes.shape[1]
    inputs = np.column_stack([votes, np.ones(len(votes))]).astype(np.float64)
    weights = np.zeros(size + 1)
    ridge = np.append(np.full(size, 0.1), 1e-3)
    for _ in range(30):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -50, 50)))
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + np.diag(ridge)
        step = np.linalg.solve(curve, inputs.T @ (guess - toxic) + ridge * weights)
        weights -= np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-4:
            break
    return weights[:-1], float(weights[-1])


def _train(known: DataFrame) -> ToxicityModel:
    """Fit on a bounded table of (text, label)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for first, end, rows, hashes in _patterns(batch.column("text")):
                order = np.lexsort([rows, hashes])
                rows, hashes = rows[order], hashes[order]
                once = np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[:len(rows)]
                keys, which, texts = np.unique(hashes[once], return_inverse=True, return_counts=True)
                toxic = np.bincount(which, labels[first:end][rows[once]], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(toxic), pa.array(texts)], ["pattern", "toxic", "texts"])

    totals = known.agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).first()
    toxic, clean = totals.toxic or 0, totals.texts - (totals.toxic or 0)
    patterns = known.mapInArrow(counted, "pattern long, toxic long, texts long").groupBy("pattern").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).where(F.col("toxic") >= LEAST_TEXTS)
    lift = (F.col("toxic") / F.lit(toxic + 1)) / ((F.col("texts") - F.col("toxic") + 0.5) / F.lit(clean + 1))
    telling = patterns.where(lift >= LEAST_LIFT).orderBy((F.sqrt("toxic") * F.log(lift)).desc(), "pattern").limit(VOTERS).collect()
    votes = Votes(np.unique(np.concatenate([_insult_hashes(), np.array([r.pattern for r in telling], np.int64).view(np.uint64)])))

    def fired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, hashes in _patterns(batch.column("text")):
                row, voter = votes.fired(rows, hashes)
                at = np.searchsorted(row, np.arange(end - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, end - first), pa.ListArray.from_arrays(pa.array(at), pa.array(voter.astype(np.int32)))], ["label", "voters"])

    rows = known.mapInArrow(fired, "label int, voters array<int>").toArrow()
    # Sorted, since the order of rows depends on the cluster and the fit should repeat.
    keys = list(zip(rows.column("label").to_pylist(), rows.column("voters").to_pylist()))
    rows = rows.take(sorted(range(len(keys)), key=keys.__getitem__))
    voters = rows.column("voters").combine_chunks()
    grid = np.zeros((len(voters), len(votes.voters)), np.float32)
    grid[np.repeat(np.arange(len(voters)), voters.value_lengths().to_numpy()), voters.flatten().to_numpy()] = 1
    return ToxicityModel(votes, *fit_classifier(grid, posterior_labels(grid, rows.column("label").to_numpy())))


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Learn toxicity from labelled texts and score every text.

    Only the words of a text are used. Rows of the held-out fold are never
    learned from. Returns id, ``held_out``, ``score`` (0 to 1, higher is more
    likely toxic) and ``predicted`` (1 if the score is at least 0.3, else 0).
    Null and empty texts are scored as texts without any vote; repeated rows
    stay; other columns are ignored. Without usable labels only the lexicon
    of insults votes.
    """
    held_out = is_held_out(id_column, folds, fold)
    known = training_texts(documents, labels, label_column, held_out, id_column, text_column, training_rows)
    if known.isEmpty():
        votes = Votes(np.unique(_insult_hashes()))
        model = ToxicityModel(votes, np.full(len(votes.voters), 4.0), -4.0)
    else:
        model = _train(known)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, rows, hashes in _patterns(batch.column("text")):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), pa.array(model.score(rows, hashes, end - first))], ["id", "held_out", "score"])

    texts = documents.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(scored, f"id {kind}, held_out boolean, score double").select(
        F.col("id").alias(id_column), "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
