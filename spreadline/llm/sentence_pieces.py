"""Encode texts into SentencePiece ids and back.

Words begin with the mark that stands for a blank. New words of a batch are
sorted, so that words with a common beginning follow each other, and walked
like a trie, depth first: the forward states of the beginning that a word
shares with the one before are kept, and only the rest is worked out.

The forward state of a position is the last piece of the best path to it. In
a model trained by merges, a step from one piece to the next is allowed only
if merging would leave the two apart; exactly one path through a word has only
such steps, and it is the library's own result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from spreadline.llm.arrays import slices
from spreadline.llm.pretokens import WordIds, word_batches

MARK = "▁"
#: Bytes of text, or ids, that a task works on at once; each takes some hundred bytes of memory meanwhile.
SLICE = 1 << 17
#: What a task does with its batches.
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class PieceModel:
    """The pieces of a SentencePiece BPE model (content of a .model file)."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in every]
        self.byte_ids = np.array([self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in every if not (self.processor.is_byte(i) or self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.rank = {pieces[i]: -self.processor.get_score(i) for i in plain}
        if not all(float(rank).is_integer() for rank in self.rank.values()):  # merges are numbered, unigrams have log probabilities
            raise ValueError("only models trained by merges are supported, not unigram models")
        if any(MARK in p.lstrip(MARK) for p in self.ids) or self.processor.normalize("A  b") != f"{MARK}A{MARK}{MARK}b":
            raise ValueError("only models that keep texts as they are and begin words with a mark are supported")
        #: Characters that no longer piece holds; nothing merges across them.
        self.joining = np.zeros(0x110000, bool)
        self.joining[[ord(c) for c in {c for p in self.ids if len(p) > 1 for c in p}]] = True
        #: The two parts that each piece is merged from last; pieces that merging never gives are left out.
        self.parts: dict[str, tuple[str, str]] = {}
        for piece in self.ids:
            merges: list[tuple[str, str]] = []
            if self.merge(piece, merges) == [piece]:
                self.parts[piece] = merges[-1] if merges else ("", "")
        self.apart: dict[tuple[str, str], bool] = {}
        #: Each piece by its text, so that remembered pairs share one copy of it.
        self.same = {piece: piece for piece in self.parts}
        #: By its last two characters, how long a piece may be.
        self.reach: dict[str, int] = {}
        for piece in self.parts:
            self.reach[piece[-2:]] = max(len(piece), self.reach.get(piece[-2:], 0))

    def merge(self, word: str, merges: list[tuple[str, str]] | None = None) -> list[str]:
        """The pieces of a word by merging the best-ranked neighbours, leftmost first, until none merge."""
        symbols: list[str] = list(word)
        left, right = list(range(-1, len(word) - 1)), [*range(1, len(word)), -1]
        waiting: list[tuple[float, int, int, str]] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b >= 0 and (joined := symbols[a] + symbols[b]) in self.rank:
                heapq.heappush(waiting, (self.rank[joined], a, b, joined))

        for k in range(len(word) - 1):
            offer(k, k + 1)
        while waiting:
            _, a, b, joined = heapq.heappop(waiting)
            if right[a] != b or not symbols[a] or symbols[a] + symbols[b] != joined:
                continue
            if merges is not None:
                merges.append((symbols[a], symbols[b]))
            symbols[a], symbols[b], right[a] = joined, "", right[b]
            if right[b] >= 0:
                left[right[b]] = a
            offer(left[a], a)
            offer(a, right[a])
        return [s for s in symbols if s]

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging leaves two neighbouring pieces as they are.

        Undoes their merges from the last to the first. If the parts that meet
        at the border could have merged before the merge just undone, they
        would have, and the pieces would never have come about.
        """
        key, rank, parts = (self.same.get(a, a), self.same.get(b, b)), self.rank, self.parts
        limit, ties = float("inf"), True
        while True:
            crossing = rank.get(a + b)
            if crossing is not None and (crossing < limit or ties and crossing == limit):
                result = False
                break
            before, after = len(a) > 1, len(b) > 1
            if not before and not after:
                result = True
                break
            # Of equal merges the left one comes first, so the right one is undone first.
            if before and (not after or rank[a] > rank[b]):
                limit, ties, a = rank[a], False, parts[a][1]
            else:
                limit, ties, b = rank[b], True, parts[b][0]
        if len(self.apart) > 500_000:
            self.apart.clear()
        self.apart[key] = result
        return result

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has."""
        order = sorted(range(len(words)), key=words.__getitem__)
        parts, reach, apart = self.parts, self.reach, self.apart
        found: list[list[int]] = [[]] * len(words)
        last, ends_with = "", [""]  # forward states: the last piece of the path to each position of the word at hand
        for k in order:
            word = words[k]
            if word.startswith(MARK * 2):
                pieces = self.merge(word)  # pieces of several marks share a rank, which the border test can't order
            else:
                shared = 0
                for x, y in zip(last, word):
                    if x != y:
                        break
                    shared += 1
                del ends_with[shared + 1:]
                for end in range(shared + 1, len(word) + 1):
                    for start in range(max(0, end - reach.get(word[max(0, end - 2):end], 1)), end):
                        piece = word[start:end]
                        if piece in parts or end - start == 1:
                            fits = not start or apart.get((ends_with[start], piece))
                            if fits or fits is None and self.stay_apart(ends_with[start], piece):
                                ends_with.append(piece)
                                break
                last, pieces, end = word, [], len(word)
                while end:
                    pieces.append(ends_with[end])
                    end -= len(ends_with[end])
                pieces.reverse()
            ids: list[int] = []
            for piece in pieces:
                known = self.ids.get(piece)
                if known is None:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
                else:
                    ids.append(known)
            found[k] = ids
        sizes = np.array([len(x) for x in found], np.int64)
        return np.fromiter((i for x in found for i in x), np.uint32, sizes.sum()), sizes

    def cut(self, codes: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of marked words, ``border`` being where texts end. Characters that never merge stand alone."""
        mark = codes == ord(MARK)
        alone = ~self.joining[codes]
        starts = np.ones(len(codes), bool)
        starts[1:] = (mark[1:] & ~mark[:-1]) | alone[1:] | alone[:-1]
        starts[border] = True
        starts[border[:-1] + 1] = True
        starts = np.flatnonzero(starts)
        ends = np.append(starts[1:], len(codes))
        inside = np.ones(len(codes), bool)
        inside[border] = False
        return starts[inside[starts]], ends[inside[starts]]


class PieceTexts:
    """The text of each piece, which is all that decoding needs."""

    def __init__(self, model: bytes):
        import sentencepiece

        known = sentencepiece.SentencePieceProcessor(model_proto=model)
        text = []
        for i in range(known.get_piece_size()):
            piece = known.id_to_piece(i)
            if known.is_byte(i):
                text.append(bytes([int(piece[3:-1], 16)]))
            else:
                text.append(b"" if known.is_control(i) or known.is_unknown(i) or known.is_unused(i) else piece.replace(MARK, " ").encode())
        self.text_at = np.concatenate([[0], np.cumsum([len(t) for t in text])])
        self.text_bytes = np.frombuffer(b"".join(text), np.uint8)

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """Texts of ragged id rows. The blank that encoding put in front goes."""
        size = np.diff(self.text_at)[ids]
        done = np.concatenate([[0], np.cumsum(size)])
        data = self.text_bytes[np.repeat(self.text_at[:-1][ids] - done[:-1], size) + np.arange(done[-1])].tobytes()
        return [data[a:b].decode("utf-8", "replace")[1:] for a, b in zip(done[at[:-1]], done[at[1:]])]


@lru_cache(maxsize=1)
def _piece_texts(model: bytes) -> PieceTexts:
    return PieceTexts(model)


@lru_cache(maxsize=1)
def _model(model: bytes) -> tuple[PieceModel, WordIds]:
    """Shared by all tasks of a Python worker, so that words stay known."""
    pieces = PieceModel(model)
    return pieces, WordIds(pieces.encode_words)


def _encoder(model: bytes, text_column: str, pieces_column: str) -> Step:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, words = _model(model)
        for batch in batches:
            texts = batch.column(text_column).fill_null("")
            for first, end in slices(np.asarray(pc.binary_length(texts)), SLICE):
                own = [MARK + t.replace(" ", MARK) if t else "" for t in texts.slice(first, end - first).to_pylist()]
                for a, b, joined, starts, ends, hashes, at in word_batches(pa.array(own, pa.string()), pieces.cut):
                    ids, done = words.get(joined, starts, ends, hashes)
                    row = pa.ListArray.from_arrays(pa.array(done[at].astype(np.int32)), pa.array(ids.astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([*batch.slice(first + a, b - a).columns, row], [*batch.schema.names, pieces_column])

    return encoded


def _decoder(model: bytes, pieces_column: str, text_column: str) -> Step:
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _piece_texts(model)
        for batch in batches:
            column = batch.column(pieces_column)
            sizes = np.array(column.value_lengths().fill_null(0))
            for first, end in slices(sizes, SLICE):
                at = np.concatenate([[0], np.cumsum(sizes[first:end])])
                texts = pieces.decode(column.slice(first, end - first).flatten().to_numpy(), at)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, pa.array(texts, pa.string())], [*batch.schema.names, text_column])

    return decoded


def encode_pieces(documents: DataFrame, model: bytes, text_column: str = "text", pieces_column: str = "piece_ids") -> DataFrame:
    """Add the SentencePiece ids of a text as an array column, equal to the library's.

    ``model`` is the content of a .model file. No begin or end ids are added.
    Null and empty texts have no ids. All columns and repeated rows stay; an
    earlier column named like the new one is replaced.
    """
    documents = documents.drop(pieces_column)
    return documents.mapInArrow(_encoder(model, text_column, pieces_column), StructType([*documents.schema, StructField(pieces_column, ArrayType(IntegerType()))]))


def decode_pieces(documents: DataFrame, model: bytes, pieces_column: str = "piece_ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of SentencePiece ids. Null and empty arrays give an empty text; an earlier column of the name is replaced."""
    documents = documents.drop(text_column)
    return documents.mapInArrow(_decoder(model, pieces_column, text_column), StructType([*documents.schema, StructField(text_column, StringType())]))


def with_pieces_and_back(documents: DataFrame, model: bytes, text_column: str = "text", pieces_column: str = "piece_ids",
                         decoded_column: str = "decoded") -> DataFrame:
    """What ``encode_pieces`` and then ``decode_pieces`` add, in one pass.

    A task then needs one Python process instead of two that each keep a model and its known words.
    """
    documents = documents.drop(pieces_column, decoded_column)
    encoded, decoded = _encoder(model, text_column, pieces_column), _decoder(model, pieces_column, decoded_column)
    return documents.mapInArrow(lambda batches: decoded(encoded(batches)), StructType(
        [*documents.schema, StructField(pieces_column, ArrayType(IntegerType())), StructField(decoded_column, StringType())]))


def encode_and_decode(documents: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Ids of every text, with whether decoding them restores it: id, ``n_pieces``, ``piece_ids``, ``restored``.

    A null text counts as empty. Only a text that holds the blank's mark
    itself isn't restored, because its mark comes back as a blank.
    """
    texts = documents.select(F.col(id_column), F.coalesce(text_column, F.lit("")).alias("text"))
    done = with_pieces_and_back(texts, model)
    return done.select(id_column, F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.col("text")).alias("restored"))
