"""Exact ranked search: the documents that score highest for each of many queries.

A document is a sparse vector, one number per word (its damped frequency), and
a query holds the weights of its words, so a score is an inner product. Each
task arranges its documents in ball trees: a node knows the mean of its vectors,
how far they lie from it, and how far along each word's axis. Either distance
bounds the score of every document below, and the lower bound counts. The search opens the most promising node first and stops when no bound reaches
the scores already found. Only documents that it reaches are scored, in whole
numbers, so the ranking does not depend on rounding or on the order of rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spreadline.llm.arrays import ALPHANUMERIC, row_numbers, word_slices

#: Queries searched in one pass over the documents, and the text they may have together.
BLOCK_QUERIES, BLOCK_CHARS = 500, 1 << 18
#: A tree is built of so many documents, or elements if these are reached before; a leaf has so many documents at most.
TREE_ROWS, TREE_ELEMENTS, LEAF_ROWS = 4096, 1 << 20, 64
#: Nodes of a tree times words of its queries, at most; larger leaves keep to it.
NODE_CELLS = 1 << 23
#: Bounds are raised by this share, which exceeds the rounding errors of their sums.
SLACK = 1e-9
#: Tasks that share the candidates of one query before the last merge.
SALTS = 64


class Queries:
    """A block of queries: their words as sorted hashes, and for each the words' numbers and counts."""

    def __init__(self, texts: pa.Array):
        hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, words, at in word_slices(texts, ALPHANUMERIC):
            hashes.append(words)
            rows.append(row_numbers(at) + first)
        rows = np.concatenate(rows)
        self.vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
        self.terms = [np.unique(numbers[rows == row], return_counts=True) for row in range(len(texts))]

    def weigh(self, n_documents: int, frequency: np.ndarray) -> None:
        """Set the weight of each word, higher the fewer documents hold it."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)


def _postings(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slices of texts: (first row, end row, words of each row, then row, term and count of each query word in it)."""
    for first, end, words, at in word_slices(column, ALPHANUMERIC):
        place = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        known = vocabulary[place] == words
        pairs, counts = np.unique(row_numbers(at)[known] * len(vocabulary) + place[known], return_counts=True)
        yield first, end, np.diff(at), pairs // len(vocabulary), pairs % len(vocabulary), counts


class BallTree:
    """Sparse vectors of documents, halved again and again until at most LEAF_ROWS share a node.

    Every row has an element at least. Its elements lie between two pointers.
    """

    def __init__(self, pointers: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self._pointers, self._terms, self._values, self.n_terms = pointers, terms, values.astype(float), n_terms
        self.rows = np.arange(len(pointers) - 1)
        self.ranges: list[tuple[int, int]] = []
        self.children: list[tuple[int, int]] = []
        self._leaf_rows = max(LEAF_ROWS, len(self.rows) * n_terms // NODE_CELLS)
        centres: list[np.ndarray] = []
        reaches: list[np.ndarray] = []
        radii: list[float] = []
        self._add(0, len(self.rows), centres, reaches, radii)
        self.centres, self.reaches, self.radii = np.array(centres).T.copy(), np.array(reaches).T.copy(), np.array(radii)
        at, self.pointers = self._elements(self.rows)  # rows of a leaf lie side by side from now on
        self.terms, self.values = terms[at], values[at]
        del self._terms, self._values

    def _elements(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the rows' elements, and pointers to each row's among them."""
        sizes = self._pointers[rows + 1] - self._pointers[rows]
        pointers = np.concatenate([[0], np.cumsum(sizes)])
        return np.repeat(self._pointers[rows] - pointers[:-1], sizes) + np.arange(pointers[-1]), pointers

    def _mean(self, rows: np.ndarray) -> np.ndarray:
        at, _ = self._elements(rows)
        return np.bincount(self._terms[at], self._values[at], self.n_terms) / len(rows)

    def _distances(self, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances of rows from a point, never too small."""
        at, pointers = self._elements(rows)
        own, there = self._values[at], point[self._terms[at]]
        return np.maximum(np.add.reduceat(own * (own - 2 * there), pointers[:-1]) + (1 + SLACK) * (point @ point), 0)

    def _add(self, start: int, end: int, centres: list[np.ndarray], reaches: list[np.ndarray], radii: list[float]) -> int:
        """Add the node of some rows and all nodes below; its centre, its largest value of each word, and its radius."""
        rows, node = self.rows[start:end], len(radii)
        centres.append(self._mean(rows))
        distances = self._distances(rows, centres[node])
        radii.append(math.sqrt(distances.max()))
        reaches.append(np.zeros(self.n_terms))
        self.ranges.append((start, end))
        self.children.append(())
        if len(rows) > self._leaf_rows:
            # Halve between the row that lies farthest out and the one farthest from that.
            one = self._mean(rows[[distances.argmax()]])
            from_one = self._distances(rows, one)
            other = self._mean(rows[[from_one.argmax()]])
            self.rows[start:end] = rows[np.argsort(from_one - self._distances(rows, other), kind="stable")]
            middle = (start + end) // 2
            below = self._add(start, middle, centres, reaches, radii), self._add(middle, end, centres, reaches, radii)
            self.children[node] = below
            np.maximum(reaches[below[0]], reaches[below[1]], out=reaches[node])
        else:
            at, _ = self._elements(rows)
            np.maximum.at(reaches[node], self._terms[at], self._values[at])
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Add to ``best`` all rows that belong there, by their ids."""
        query = weights.astype(float)
        in_ball = query @ self.centres[terms] + math.sqrt(query @ query) * self.radii
        bounds = np.minimum(in_ball, query @ self.reaches[terms]) * (1 + SLACK)
        dense = np.zeros(self.n_terms, np.int64)
        dense[terms] = weights
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= best.least:
            _, node = heapq.heappop(waiting)
            for child in self.children[node]:
                heapq.heappush(waiting, (-bounds[child], child))
            if not self.children[node]:
                start, end = self.ranges[node]
                own = slice(self.pointers[start], self.pointers[end])
                scores = np.add.reduceat(self.values[own] * dense[self.terms[own]], self.pointers[start:end] - self.pointers[start])
                best.add(scores, ids[self.rows[start:end]])


class Best:
    """The highest scores of one query so far, equal ones by ascending id."""

    def __init__(self, top: int):
        self.top = top
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """What a score must reach to change the list."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            order = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[order], ids[order]


def _searched(batches: Iterator[pa.RecordBatch], queries: Queries, mean_words: tuple[int, int], top: int) -> list[Best]:
    """The best documents of each query among those of a task. ``mean_words`` is (all documents, all their words)."""
    n_documents, n_words = mean_words
    best = [Best(top) for _ in queries.terms]
    ids, sizes, terms, values = [], [], [], []

    def search() -> None:
        if ids:
            tree = BallTree(np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), np.concatenate(terms), np.concatenate(values), len(queries.vocabulary))
            own = np.concatenate(ids)
            for (found, counts), of_query in zip(queries.terms, best):
                if len(found):
                    tree.search(found, queries.weights[found] * counts, own, of_query)
        for part in (ids, sizes, terms, values):
            part.clear()

    for batch in batches:
        numbers = batch.column("id").to_numpy(zero_copy_only=False)
        for first, end, words, row, term, count in _postings(batch.column("text"), queries.vocabulary):
            damping = 12 * (75 + 25 * words * n_documents // n_words)
            own, size = np.unique(row, return_counts=True)
            ids.append(numbers[first:end][own])
            sizes.append(size)
            terms.append(term)
            values.append(1_000_000_000 * count // (1000 * count + damping[row]))
            if sum(map(len, ids)) >= TREE_ROWS or sum(map(len, terms)) >= TREE_ELEMENTS:
                search()
    search()
    return best


def _counted(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> np.ndarray:
    """How many documents of a task hold each query word; then all documents with words, and all words."""
    found = np.zeros(len(vocabulary) + 2, np.int64)
    for batch in batches:
        for _, _, words, _, term, _ in _postings(batch.column("text"), vocabulary):
            found[:-2] += np.bincount(term, minlength=len(vocabulary))
            found[-2:] += np.count_nonzero(words), words.sum()
    return found


def _search_block(texts: DataFrame, block: list[tuple], id_type: str, top: int) -> DataFrame:
    """(number of the query in the block, its id, document, score) of each task's best documents."""
    spark = texts.sparkSession
    queries = Queries(pa.array([text for _, text in block], pa.string()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = _counted(batches, queries.vocabulary)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["term", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, best in enumerate(_searched(batches, queries, totals, top)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best.ids), number)), pa.array(best.ids), pa.array(best.scores)], ["query", "doc", "score"])

    frequency = np.zeros(len(queries.vocabulary) + 2, np.int64)
    for term, n in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # a row per word of the block
        frequency[term] = n
    totals = int(frequency[-2]), int(frequency[-1])
    queries.weigh(totals[0], frequency[:-2])
    ids = spark.createDataFrame([(number, query) for number, (query, _) in enumerate(block)], f"query long, item {id_type}")
    return texts.mapInArrow(search, "query long, doc long, score long").join(F.broadcast(ids), "query")


def _blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries in blocks of bounded size, read one after the other."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        size = len(row[1] or "")
        if block and (len(block) == BLOCK_QUERIES or chars + size > BLOCK_CHARS):
            yield block
            block, chars = [], 0
        block.append(tuple(row))
        chars += size
    if block:
        yield block


def rank_documents(documents: DataFrame, queries: DataFrame, top: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``top`` documents for each query, by the words they share.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z as
    a-z. A word counts more the rarer it is among documents, and the more often
    it occurs in a document for the document's length; a word that a query
    repeats counts each time. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``, which is above 0; equal scores are ranked by id.

    Ids of documents are whole numbers; rows without one are ignored. Null and
    empty texts have no words, so they find nothing and are never found.
    Queries are searched in blocks of at most BLOCK_QUERIES, each in two passes
    over the documents. Other columns are ignored.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    items = queries.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    id_type = items.schema["item"].dataType.simpleString()
    found = texts.sparkSession.createDataFrame([], f"block int, query long, doc long, score long, item {id_type}")
    for number, block in enumerate(_blocks(items)):
        found = found.unionByName(_search_block(texts, block, id_type, top).withColumn("block", F.lit(number)))
    best_first = [F.desc("score"), "doc"]
    salt = F.pmod(F.xxhash64("doc"), F.lit(SALTS))
    for keys in (["block", "query", salt], ["block", "query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(F.col("rank") <= top)
    return found.select(F.col("item").alias(item_column), "rank", F.col("doc").alias(id_column), "score")
