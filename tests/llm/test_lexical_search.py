"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa

from spreadline.llm import lexical_search
from spreadline.llm.lexical_search import rank_documents


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(documents: list[tuple], queries: list[tuple], top: int) -> set[tuple]:
    """(item, rank, document, score) by brute force."""
    counts = {i: Counter(words(t)) for i, t in documents if i is not None}
    n_documents, n_words = sum(bool(c) for c in counts.values()), sum(map(Counter.total, counts.values()))
    frequency = Counter(w for c in counts.values() for w in c)
    found = set()
    for item, text in queries:
        scores = []
        for i, own in counts.items():
            damping = 75 + (25 * own.total() * n_documents) // n_words if n_words else 0
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[w] + 1))) * (10 ** 9 * own[w] // (1000 * own[w] + 12 * damping)) for w in words(text) if own[w])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return found


def made_up_texts(count: int) -> list[str]:
    """Texts on six topics made up for the tests, with words of their own and words that all share."""
    draw, texts = random.Random(2), []
    topics = [[f"t{topic}w{i}" for i in range(40)] for topic in range(6)]
    for _ in range(count):
        pool = draw.choice(topics) + ["The", "of", "é1", "ÀB", "x_y"] * 4
        texts.append(" ".join(draw.choice(pool) for _ in range(draw.choice([1, 5, 40, 200]))))
    return texts


def test_ranking_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 13)
    draw, texts = random.Random(4), made_up_texts(900)
    queries = [(i, " ".join(draw.choice(texts).split()[:30])) for i in range(30)] + [(30, None), (31, ""), (32, "absent"), (None, "Lone lone the"), (33, texts[3])]
    texts += [texts[3]] * 120 + [None, "", "-- \n", "the " * 400_000, "lone"]
    documents = [*zip(draw.sample(range(-500, len(texts) - 500), len(texts)), texts), (None, texts[0])]
    frame = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id int, text string, rank int")
    got = [tuple(r) for r in rank_documents(frame, items, top=7).collect()]
    assert len(got) == len(set(got)) and set(got) == ranked(documents, queries, 7)


def test_small_trees_skip_documents_and_lose_none(monkeypatch):
    monkeypatch.setattr(lexical_search, "TREE_ROWS", 150)
    monkeypatch.setattr(lexical_search, "LEAF_ROWS", 4)
    texts, scored = made_up_texts(1200), []
    add = lexical_search.Best.add
    monkeypatch.setattr(lexical_search.Best, "add", lambda self, scores, ids: (scored.append(len(ids)), add(self, scores, ids)))
    batches = [pa.RecordBatch.from_pydict({"id": range(i, i + 100), "text": texts[i:i + 100]}) for i in range(0, 1200, 100)]
    queries = lexical_search.Queries(pa.array(texts[:50]))
    found = lexical_search._counted(iter(batches), queries.vocabulary)
    queries.weigh(int(found[-2]), found[:-2])
    best = lexical_search._searched(iter(batches), queries, (int(found[-2]), int(found[-1])), 5)
    got = {(item, rank, i, s) for item, b in enumerate(best) for rank, (i, s) in enumerate(zip(b.ids.tolist(), b.scores.tolist()), 1)}
    assert got == ranked([*enumerate(texts)], [*enumerate(texts[:50])], 5)
    assert sum(scored) < 0.5 * 50 * 1200


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert rank_documents(none, items).collect() == []
    assert rank_documents(items.selectExpr("1L as doc_id", "text"), items.limit(0)).collect() == []
