"""The text and vector operators against brute force, library results and round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from spreadline.llm import line_dedup, shingle_join
from spreadline.llm.components import connected_components
from spreadline.llm.decontaminate import benchmark_hits
from spreadline.llm import quality, shingle_join, vectors
from spreadline.llm.jobs import texts_without_repeated_lines
from spreadline.llm.line_dedup import remove_repeated_lines, within_edits
from spreadline.llm.quality import score_quality
from spreadline.llm.sentence_pieces import PieceModel, decode_pieces, encode_and_decode, encode_pieces, with_pieces_and_back
from spreadline.llm.sharding import assign_shards, write_shards
from spreadline.llm.shingle_join import near_duplicate_texts
from spreadline.llm.token_counts import count_tokens
from spreadline.llm.token_store import pack, read_token_ids, unpack, write_token_ids
from spreadline.llm.toxicity import score_toxicity
from spreadline.llm.vectors import near_duplicate_vectors

#: Texts made up for the tests: null, empty, blank, one word, odd blanks, special tokens, other scripts.
ODD_TEXTS = [None, "", "   ", "\n\n", "word", "Word", "a b", " <|endoftext|> it's  we'll\t\n x", "naïve 一二三 ½ é́  é", "x" * 3000, "▁ mark"]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    """Random texts, about half of them edited copies of earlier ones."""
    draw, texts = random.Random(seed), []
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    for _ in range(count):
        if texts and draw.random() < 0.5:
            own = draw.choice(texts).split(" ")
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                own[draw.randrange(len(own))] = draw.choice(words)
        else:
            own = [draw.choice(words) for _ in range(draw.randint(1, 150))]
        texts.append(" ".join(own))
    return texts


@pytest.fixture(scope="module")
def texts(spark):
    """(doc_id, text) with odd rows, and a column whose name clashes with the operators' own."""
    rows = list(enumerate([*made_up_texts(300), *ODD_TEXTS]))
    return spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, id string").repartition(5), dict(rows)


def roots(ids, links):
    low = {i: i for i in ids}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for a, b in links:
        a, b = root(a), root(b)
        low[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (300, 301), (301, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    nodes = {*range(41), *range(100, 160), 300, 301}
    assert got == roots(nodes, [(a, b) for a, b in links if a is not None and a != b])


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 60)])
def test_near_duplicate_texts_equal_brute_force(texts, width, percent):
    frame, rows = texts
    sets = {}
    for i, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = roots(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_texts(frame, width, percent).collect()}
    assert got == {i: (len(s), low[i]) for i, s in sets.items()}


def test_near_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    vectors = [(i, (centres[i % 12] + draw.normal(size=8) * 0.15).tolist(), i % 3) for i in range(400)]
    vectors += [(500 + k, vectors[0][1], 0) for k in range(5)]
    odd = [(600, None, 1), (601, [0.0] * 8, 1), (602, [float("nan")] * 8, 1), (603, [float("inf"), *[1.0] * 7], 1), (604, vectors[1][1], None), (605, [], 1), (606, [None] * 8, 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(
        spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array([np.float32(v) for _, v, _ in vectors], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label, ids = np.array([x[2] for x in vectors]), [x[0] for x in vectors]
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    low = roots(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(linked, 1)))])
    expected = {i: (int(n) - 1, low[i], low[i] == i) for i, n in zip(ids, linked.sum(axis=1))}
    assert got == expected | {i: (0, i, True) for i, *_ in odd}


def test_many_vectors_around_few_centres_are_hardly_copied_to_be_compared(spark, monkeypatch):
    draw, dealt = np.random.default_rng(5), []
    centres = draw.normal(size=(3, 8))
    rows = [(i, (centres[i % 3] + draw.normal(size=8) * 0.2).tolist(), 1) for i in range(3000)]

    with monkeypatch.context() as patched:
        dealt_into_blocks = vectors.dealt_into_blocks
        patched.setattr(vectors, "dealt_into_blocks", lambda *arguments: dealt.append(dealt_into_blocks(*arguments)) or dealt[-1])
        got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert dealt[0].count() < 2 * len(rows)
    unit = np.array([np.float32(v) for _, v, _ in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    low = roots(range(3000), [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(linked, 1)))])
    assert got == {i: (int(n) - 1, low[i]) for i, n in enumerate(linked.sum(axis=1))}


def test_large_groups_of_similar_texts_are_compared_in_turns(spark, monkeypatch):
    draw, turns = random.Random(8), []
    words = [f"w{k}" for k in range(300)]
    rows = [(i, " ".join(w if draw.random() > 0.02 else "other" for w in words[:60 + i % 5])) for i in range(300)]
    plain, deal = near_duplicate_texts(frame := spark.createDataFrame(rows, "doc_id long, text string")), shingle_join.dealt_into_blocks
    monkeypatch.setattr(shingle_join, "PART_SHINGLES", 20_000)
    monkeypatch.setattr(shingle_join, "dealt_into_blocks", lambda *arguments: turns.append(deal(*arguments)) or turns[-1])
    got = near_duplicate_texts(frame)
    assert sorted(got.collect()) == sorted(plain.collect())
    assert len(turns) > 1 and all(turn.count() < 2 * len(rows) for turn in turns)


def test_benchmark_hits_equal_brute_force(spark, texts):
    frame, rows = texts
    items = [(k, rows[k * 7][:150]) for k in range(10)] + [(50, "word"), (51, None), (52, ""), (53, "a b"), (10, rows[70])]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[k:k + size]), set()).add(str(item))
    expected = {}
    for i, text in rows.items():
        own, hit, met = words(text), set(), set()
        for size in range(1, 14):
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit.update(range(k, k + size))
                    met |= found
        expected[i] = (len(own), len(hit), len(met), hashlib.sha256(",".join(sorted(met)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(own))
    got = benchmark_hits(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in got} == expected


def test_tokens_equal_the_library(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    frame, rows = texts
    definition = tokenizer_path("byte_bpe_50k.json").read_text()
    library = Tokenizer.from_str(definition)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows.items()}
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(frame, definition, limit=50).collect()}
    assert got == {i: (len((rows[i] or "").encode()), len(x), len(x) > 50) for i, x in ids.items()}

    write_token_ids(frame, definition, str(tmp_path / "store"))
    start = 0
    for row in read_token_ids(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        own = [*ids[row.doc_id], 0]
        assert (row.start, row.n_tokens, row.token_ids, row.ids_crc32) == (start, len(own), own, zlib.crc32(np.array(own, "<u4")))
        start += len(own)


@pytest.mark.parametrize("percent, small, large", [(70, 10, 14), (50, 20, 40), (80, 40, 50)])
def test_similar_sets_of_unlike_sizes_share_a_key(percent, small, large):
    draw = np.random.default_rng(percent)
    for _ in range(200):
        sets = draw.integers(0, 1 << 64, large, dtype=np.uint64)
        rows, keys = shingle_join._segment_keys(np.concatenate([np.sort(sets[:small]), np.sort(sets)]), np.array([0, small, small + large]), percent)
        assert np.intersect1d(keys[rows == 0], keys[rows == 1]).size


def test_packed_ids_come_back():
    for size in (0, 1, 65_536, 70_001):
        ids = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
        assert (unpack(pack(ids)) == ids).all()


def test_piece_ids_equal_the_library(texts):
    import sentencepiece

    frame, rows = texts
    model = tokenizer_path("piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in encode_and_decode(frame, model).collect():
        text = rows[row.doc_id] or ""
        assert row.piece_ids == library.encode(text) and row.restored == ("▁" not in text)


def test_unigram_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(tokenizer_path("piece_bpe_32k.model").read_bytes())
    for piece in model.pieces:
        piece.score /= 1000.7
    with pytest.raises(ValueError, match="unigram"):
        PieceModel(model.SerializeToString())


def test_pieces_and_tokens_of_texts_longer_than_a_slice(spark):
    import sentencepiece
    import tokenizers

    long = [" ".join(made_up_texts(1500, seed)) for seed in (7, 8)]
    assert min(map(len, long)) > 1 << 18
    frame = spark.createDataFrame([(0, long[0]), (1, "short"), (2, long[1])], "doc_id long, text string").coalesce(1)
    model, rules = tokenizer_path("piece_bpe_32k.model").read_bytes(), tokenizer_path("byte_bpe_50k.json").read_text()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = {r.doc_id: r for r in encode_and_decode(frame, model).collect()}
    assert all(r.restored for r in rows.values()) and [rows[0].piece_ids, rows[2].piece_ids] == [library.encode(t) for t in long]
    counts = {r.doc_id: r.n_tokens for r in count_tokens(frame, rules).collect()}
    assert [counts[0], counts[2]] == [len(tokenizers.Tokenizer.from_str(rules).encode(t, add_special_tokens=False).ids) for t in long]


def edits(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


@pytest.mark.parametrize("threshold", [1, 2, 3, 4])
def test_edit_distance_in_a_band(spark, threshold):
    draw = random.Random(threshold)
    pairs = [tuple(sorted(("".join(draw.choice("abé") for _ in range(draw.randint(0, 9))) for _ in range(2)), key=len, reverse=True)) for _ in range(600)]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.col("a"), F.col("b"), threshold).alias("near")).collect()
    assert all(r.near == (edits(r.a, r.b) <= threshold) for r in got)


@pytest.mark.parametrize("threshold", [1, 2, 4])
def test_repeated_lines_equal_brute_force(spark, threshold):
    draw = random.Random(5)
    base = ["".join(draw.choice("abcdefgh ") for _ in range(draw.randint(17, 28))) for _ in range(40)]

    def edited(line):
        line = list(line)
        for _ in range(draw.choice([0, 0, 1, 2, 3])):
            line[draw.randrange(len(line))] = draw.choice(["x", "", "yz"])
        return "".join(line)

    rows = {i: "\n".join(edited(draw.choice(base)) for _ in range(draw.randint(0, 4))) for i in range(60)} | {90: None, 91: "", 92: "\n\n"}
    earlier, expected = [], {}
    for i, text in rows.items():
        kept = []
        for line in (text or "").split("\n"):
            known = len(line) >= 20 and any(edits(line, x) <= threshold for x in earlier if abs(len(x) - len(line)) <= threshold)
            earlier += [line] * (len(line) >= 20)
            kept += [] if known else [line]
        expected[i] = None if text is None else "\n".join(kept)
    frame = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(3)
    assert {r.doc_id: r.text for r in remove_repeated_lines(frame, threshold).collect()} == expected


def test_lines_with_a_swapped_word_are_repeats(spark, tmp_path):
    lines = ["All rights reserved by the owner of this page.", "All rights reserved by the maker of this page.", "All rights reserved by the readers of our page."]
    spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.n_removed for r in texts_without_repeated_lines(spark, str(tmp_path)).collect()}
    assert got == {0: 0, 1: 1, 2: 0}


def test_many_lines_with_a_common_segment_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 40)
    monkeypatch.setattr(line_dedup, "MANY_COPIES", 3)
    draw = random.Random(2)
    lines = [f"the same beginning of all lines {''.join(draw.choice('abc') for _ in range(draw.randint(8, 13)))}" for _ in range(200)] + ["one line with many copies"] * 9
    expected = {i: int(any(edits(line, x) <= 4 for x in lines[:i])) for i, line in enumerate(lines)}
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_lines(frame, 4).collect()} == expected


def test_lines_beyond_ascii_equal_brute_force(spark):
    draw = random.Random(3)
    base = ["".join(draw.choice("aäé中😀 bc") for _ in range(draw.randint(20, 40))) for _ in range(12)]
    lines = [line[:k] + draw.choice(["", "ü", "xy", "😀"]) + line[k + draw.randint(0, 3):] for line in base * 6 for k in [draw.randrange(len(line))]]
    expected = {i: int(len(line) >= 20 and any(len(x) >= 20 and edits(line, x) <= 4 for x in lines[:i])) for i, line in enumerate(lines)}
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in remove_repeated_lines(frame, 4).collect()} == expected


def test_compared_lines_are_split_into_letters_once(spark):
    assert str(line_dedup._band_within(F.col("a"), F.col("b"), 4)).count("split(") == 2


def test_shards_fit_and_hold_every_row(spark, texts, tmp_path):
    frame, rows = texts
    stored = str(tmp_path / "texts")
    frame.unionByName(spark.range(200).select(F.lit(7).cast("long").alias("doc_id"), F.lit("one key").alias("text"), F.lit("x").alias("id"))).write.parquet(stored)
    sharded = assign_shards(spark.read.parquet(stored), limit=1000)
    write_shards(sharded, str(tmp_path / "shards"))
    sizes = {r.shard: r for r in spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").agg(
        F.sum("n_bytes").alias("bytes"), F.max("shard_bytes").alias("known"), F.count("*").alias("rows")).collect()}
    assert sum(r.rows for r in sizes.values()) == len(rows) + 200
    assert all(r.bytes == r.known and (r.bytes <= 1000 or r.rows == 1) for r in sizes.values())


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scores_hold_on_rows_that_were_not_learned_from(spark, score, label):
    draw, rows, labels = random.Random(9), [], []
    for i, text in enumerate(made_up_texts(1200, seed=4)):
        marked = draw.random() < 0.3  # made-up insults and shouting stand for the labelled property
        if marked:
            text = f"{text} {draw.choice(['idiot', 'scum', 'moron'])} {draw.choice(['zzgru', 'zzgro'])}{i % 9}" if label == "toxic" else text.upper().replace(" ", "!! ")
        rows.append((i, text))
        labels.append((i, int(marked) if label == "toxic" else int(not marked)))
    rows += [(5000, None), (5001, "")]
    frame, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (None, 1), (5001, None)], f"doc_id long, {label} int")
    got = {r.doc_id: r for r in score(frame, known).collect()}
    folds, fold = (4, 2) if label == "toxic" else (5, 0)
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % folds == fold) for i, r in got.items())
    held = [got[i].predicted == y for i, y in labels if got[i].held_out]
    assert np.mean(held) > 0.95
    assert score(frame, known.limit(0)).count() == len(rows)


def test_quality_is_learned_from_every_labelled_text(spark, monkeypatch):
    learned, fit = [], quality.fit_ranking
    monkeypatch.setattr(quality, "fit_ranking", lambda known, *more: learned.append(known.count() if hasattr(known, "count") else len(known)) or fit(known, *more))
    frame = spark.range(30_000).selectExpr("id doc_id", "if(id % 3 = 0, 'GOOD', 'bad thing') text", "int(id % 3 = 0) quality")
    got = score_quality(frame.drop("quality"), frame.drop("text"))
    assert learned == [sum(zlib.crc32(str(i).encode()) % 5 != 0 for i in range(30_000))]
    assert got.join(frame, "doc_id").where("predicted != quality").isEmpty()


@pytest.mark.parametrize("run", [
    near_duplicate_texts, remove_repeated_lines, lambda t: assign_shards(t, 10), lambda t: benchmark_hits(t, t.withColumnRenamed("doc_id", "item_id")),
    lambda t: count_tokens(t, tokenizer_path("byte_bpe_50k.json").read_text()), lambda t: encode_and_decode(t, tokenizer_path("piece_bpe_32k.model").read_bytes())])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_only_phrases_are_not_compared_whole(spark, monkeypatch):
    """Each text shares half its words with the next one, so common keys link all of them in a chain."""
    rows = [(i, " ".join(f"w{k}" for k in range(30 * i, 30 * i + 60))) for i in range(1500)]
    rows += [(2000, rows[7][1] + " more")]
    compared, deal = [], shingle_join.dealt_into_blocks
    monkeypatch.setattr(shingle_join, "dealt_into_blocks", lambda members, *more: compared.append(members) or deal(members, *more))
    got = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).where("component_id != doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in got] == [(2000, 7)]
    assert {r.id for r in compared[0].select("id").collect()} == {7, 2000}


def test_encoding_and_decoding_takes_one_python_step(texts):
    frame, model = texts[0], tokenizer_path("piece_bpe_32k.model").read_bytes()
    got = with_pieces_and_back(frame, model)
    assert got._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    apart = decode_pieces(encode_pieces(frame, model), model)
    assert got.schema == apart.schema and sorted(got.collect(), key=lambda r: r.doc_id) == sorted(apart.collect(), key=lambda r: r.doc_id)
