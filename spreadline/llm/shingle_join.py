"""Near-duplicate texts: an exact Jaccard join of word n-gram sets.

Two sets of sizes a and b with a similarity of at least p percent differ in at
most H = (100 - p)(a + b) / (100 + p) shingles. Within a band of sizes every
set is cut by the same ranges of shingle hashes into segments. More segments
than H can spoil means that similar sets agree in at least one segment whole:

* each segment gives one key, so similar sets share a key;
* a segment may also give its one-deletion neighbourhood (a key for each
  shingle left out), which survives one difference and so saves a segment;
* spare segments allow a set to leave out as many nearly empty ones, whose
  keys many unrelated texts share.

``_plan_bands`` weighs these for each band by the keys they cost.

Many unlike texts share a key too. So a sketch of each set (for every bit
whether an odd number of shingles fall on it) tells how many shingles two sets
differ in at least, and only those that may be similar are connected. The
groups that this forms are compared whole, in blocks of bounded size, by exact
intersection of the shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadline.llm.arrays import BLANK_SEPARATED, list_array, mix64, word_slices
from spreadline.llm.bit_table import bit_table, may_hold
from spreadline.llm.components import connected_components
from spreadline.llm.pair_blocks import BLOCK_COLUMNS, dealt_into_blocks, groups, smallest_linked
from spreadline.llm.salting import salted_join
from spreadline.session import checkpoint_dir, saved

#: Sizes within a band differ by this factor at most.
BAND_RATIO = 1.25
#: What the key of an empty segment costs, in ordinary keys: all texts with such a segment share it.
EMPTY_KEY_COST = 1000
#: What the key of one or two shingles costs: texts share it that have little else in common.
FEW_KEY_COST = 2
#: Texts of one key whose sketches a task compares at once, half of them against the other half.
KEY_TEXTS = 10_000
#: Shingles in one part of a comparison block; each text counts TEXT_WEIGHT more.
PART_SHINGLES = 600_000
TEXT_WEIGHT = 500


@lru_cache(maxsize=None)
def _plan_bands(percent: int) -> np.ndarray:
    """Rows of (largest size, segments, segments with a one-deletion neighbourhood, spare segments, slight size).

    Segments of fewer shingles than the slight size are left out, as long as
    the spare ones make up for them. 0 segments: only equal sets are similar.
    """
    def beyond(expected: float, spare: int) -> float:
        """About how often more segments are slight than are spare."""
        return min(expected, math.exp(min(99, (spare + 1) * math.log(max(expected, 1e-99)) - math.lgamma(spare + 2))))

    bands, low = [], 1
    while low < 1 << 31:
        high = max(low, int(low * BAND_RATIO))
        most = 2 * high * (100 - percent) // (100 + percent)
        if not most:
            bands.append((high, 0, 0, 0, 0))
        else:
            options = []
            for deletions in range(min(most, 4) + 1):
                for spare in [0] if deletions else sorted({*range(32), *np.linspace(0, most // 2, 60, dtype=int).tolist()}):
                    segments = most + 1 + spare - deletions
                    if segments < max(deletions, 1):
                        continue
                    size = low / segments
                    empty = segments * math.exp(-size)
                    few = empty * (size + size * size / 2)
                    keys = segments + deletions * size
                    options.append((keys + EMPTY_KEY_COST * beyond(empty + few, spare), (high, segments, deletions, spare, 3)))
                    options.append((keys + EMPTY_KEY_COST * beyond(empty, spare) + FEW_KEY_COST * few, (high, segments, deletions, spare, 1)))
            bands.append(min(options)[1])
        low = high + 1
    return np.array(bands, np.int64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Sorted distinct hashes of the word n-grams of each text, by slices of rows as word_slices gives them.

    Words are runs of non-blank characters, A-Z as a-z. A text of fewer words
    than ``width`` has its whole sequence as its one shingle; one without
    words has none.
    """
    for first, end, words, at in word_slices(column, BLANK_SEPARATED):
        count = np.diff(at)
        sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
        pointers = np.concatenate([[0], np.cumsum(sizes)])
        start = np.repeat(at[:-1] - pointers[:-1], sizes) + np.arange(pointers[-1])
        length = np.repeat(np.minimum(count, width), sizes)
        padded = np.concatenate([words, np.zeros(width, np.uint64)])
        shingles = length.astype(np.uint64)
        for k in range(width):
            shingles = mix64(shingles + np.where(k < length, padded[start + k], np.uint64(0)) * np.uint64(2 * k + 3))
        for a, b in zip(pointers[:-1], pointers[1:]):
            shingles[a:b].sort()
        new = np.ones(len(shingles), bool)
        new[1:] = shingles[1:] != shingles[:-1]
        new[pointers[:-1][sizes > 0]] = True
        yield first, end, shingles[new], np.concatenate([[0], np.cumsum(new)])[pointers]


def _segment_keys(shingles: np.ndarray, pointers: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs; similar, different sets share a key at least."""
    plan, size = _plan_bands(percent), np.diff(pointers)
    own = np.searchsorted(plan[:, 0], size)
    reach = np.searchsorted(plan[:, 0], size * 100 // percent)
    found = []
    for further in range(int(np.max(reach - own, initial=0)) + 1):
        band, rows = own + further, np.flatnonzero((size > 0) & (reach >= own + further))
        rows = rows[plan[band[rows], 1] > 0]
        if not len(rows):
            continue
        _, segments, deletions, spare, slight_size = plan[band[rows]].T
        sizes = size[rows]
        row = np.repeat(np.arange(len(rows)), sizes)
        own_at = np.concatenate([[0], np.cumsum(sizes)])
        values = shingles[np.arange(own_at[-1]) - np.repeat(own_at[:-1] - pointers[rows], sizes)]
        base = np.concatenate([[0], np.cumsum(segments)])
        # Sorted hashes fall into segments in order, so each segment is a range.
        number = ((values >> np.uint64(32)) * segments.astype(np.uint64)[row] >> np.uint64(32)).astype(np.int64)
        segment = base[row] + number
        filled = np.bincount(segment, minlength=base[-1])
        scrambled = mix64(values)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scrambled, dtype=np.uint64)])
        ends = np.cumsum(filled)
        segment_row = np.repeat(np.arange(len(rows)), segments)
        place = mix64(((band[rows][segment_row] << 40) + np.arange(base[-1]) - base[segment_row]).astype(np.uint64))
        whole = sums[ends] - sums[ends - filled] + place
        slight = filled < slight_size[segment_row]
        too_many = np.bincount(segment_row, slight, len(rows)) > spare
        kept = ~slight | too_many[segment_row]
        found.append((rows[segment_row[kept]], mix64(whole[kept])))
        near = number < deletions[row]
        found.append((rows[row[near]], mix64(whole[segment[near]] - scrambled[near])))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


def _sketches(shingles: np.ndarray, pointers: np.ndarray) -> pa.Array:
    """For each set a row of bits, about as many as it has shingles: whether an odd number of them fall on the bit.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    size = np.diff(pointers)
    width = 64 << np.ceil(np.log2(np.maximum(size / 64, 1))).astype(np.int64)
    ends = np.cumsum(width)
    place = (mix64(shingles) & np.repeat(width - 1, size).astype(np.uint64)).astype(np.int64) + np.repeat(ends - width, size)
    bits = np.packbits(np.bincount(place, minlength=int(width.sum())) & 1 == 1, bitorder="little")
    offsets = np.concatenate([[0], ends // 8]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(bits)])


def _folded(sketches: pa.Array, width: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their sketches) for each wanted width in words; a wider sketch is folded onto itself."""
    offsets = np.frombuffer(sketches.buffers()[1], np.int32, len(sketches) + 1 + sketches.offset)[sketches.offset:] // 8
    words, own = np.frombuffer(sketches.buffers()[2], np.uint64), np.diff(offsets)
    for wanted in np.unique(width):
        rows = np.flatnonzero(width == wanted)
        folded = np.zeros((len(rows), wanted), np.uint64)
        for part in range(int(own[rows].max()) // int(wanted)):
            has = own[rows] > part * wanted
            folded[has] ^= words[offsets[rows[has], None] + part * wanted + np.arange(wanted)]
        yield rows, folded


def _connected(group: np.ndarray, size: np.ndarray, sketch: np.ndarray, percent: int) -> np.ndarray:
    """For each row the first row of its group that it reaches over rows that may be similar.

    ``group`` is sorted. In each step one row of every group that was reached, or else a new one, meets all that were not.
    """
    reached, met, rows = np.full(len(group), -1), np.zeros(len(group), bool), np.arange(len(group))
    while True:
        starts = np.flatnonzero(np.diff(group[rows], prepend=group[rows[0]] - 1)) if len(rows) else rows
        open_groups = np.logical_or.reduceat(reached[rows] < 0, starts) if len(rows) else starts
        counts = np.diff(np.append(starts, len(rows)))
        rows = rows[np.repeat(open_groups, counts) & ~met[rows]] if len(rows) else rows
        if not len(rows):
            return reached
        starts = np.flatnonzero(np.diff(group[rows], prepend=group[rows[0]] - 1))
        counts = np.diff(np.append(starts, len(rows)))
        pivot = np.minimum.reduceat(rows + len(group) * (reached[rows] < 0), starts) % len(group)
        reached[pivot] = np.where(reached[pivot] < 0, pivot, reached[pivot])
        met[pivot] = True
        others = reached[rows] < 0
        one, other = np.repeat(pivot, counts)[others], rows[others]
        differ = np.zeros(len(one), np.int64)
        for word in range(sketch.shape[1]):
            differ += np.bitwise_count(sketch[one, word] ^ sketch[other, word])
        alike = (100 + percent) * np.maximum(differ, np.abs(size[one] - size[other])) <= (100 - percent) * (size[one] + size[other])
        reached[other[alike]] = reached[one[alike]]


def _whole_runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Batches that are sorted by a column, cut anew so that equal values stay together."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column).to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if rest and (last or rest[-1].column(column)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)])
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def _sharing_texts(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(ids) of texts that share a key, each such list once."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for first, _, shingles, pointers in shingle_sets(batch.column("text"), width):
                row, keys = _segment_keys(shingles, pointers, percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[first + row])], ["key", "id"])

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _whole_runs(batches, "key"):
            keys, ids = run.column("key").to_numpy(), run.column("id").to_numpy()
            new = np.append(True, (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1]))
            keys, ids = keys[new], ids[new]
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts = np.diff(np.append(starts, len(keys)))
            for k in np.flatnonzero(counts > KEY_TEXTS):
                parts = np.array_split(ids[starts[k]:starts[k] + counts[k]], math.ceil(2 * counts[k] / KEY_TEXTS))
                for i, part in enumerate(parts):
                    for other in parts[i + 1:]:
                        yield pa.RecordBatch.from_arrays([list_array(np.append(part, other), np.array([0, len(part) + len(other)]))], ["ids"])
            some = (counts > 1) & (counts <= KEY_TEXTS)
            yield pa.RecordBatch.from_arrays([list_array(ids[np.repeat(some, counts)], np.append(0, np.cumsum(counts[some])))], ["ids"])

    keys = texts.mapInArrow(keyed, "key long, id long")
    return keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(listed, "ids array<long>").distinct()


def _candidate_links(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between texts that share a key and may be similar, enough of them to connect all texts that do."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _whole_runs(batches, "group"):
            run = run.combine_chunks()
            group, ids, size = (run.column(c).to_numpy() for c in ("group", "id", "size"))
            sketches = run.column("sketch").combine_chunks()
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            least = np.minimum.reduceat(pc.binary_length(sketches).to_numpy() // 8, starts)
            for rows, folded in _folded(sketches, np.repeat(least, np.diff(np.append(starts, len(group))))):
                first = rows[_connected(group[rows], size[rows], folded, percent)]
                linked = first != rows
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows[linked]]), pa.array(ids[first[linked]])], ["a", "b"])

    members = _sharing_texts(texts, width, percent).select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))
    members = members.join(sets.select("id", "size", "sketch"), "id")
    return members.repartition("group").sortWithinPartitions("group").mapInArrow(linked, "a long, b long")


def _common(values: np.ndarray, row: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the sets of rows a with those of rows b."""
    order = np.argsort(values)
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    row, number = row[shared], np.unique(number[shared], return_inverse=True)[1]
    out = np.zeros((len(a), len(b)), np.float64)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        here = slice(*np.searchsorted(number, [start, start + 4096]))
        grid = np.zeros((len(a) + len(b) if a is not b else len(a), number[here][-1] - start + 1), np.float32)
        grid[row[here], number[here] - start] = 1
        out += grid[:len(a)] @ grid[-len(b):].T
    return out


def _links_in_blocks(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for block in groups(batches, BLOCK_COLUMNS):
        i, j = block.column("block_i")[0].as_py(), block.column("block_j")[0].as_py()
        block = block.take(pa.array(np.argsort(block.column("part").to_numpy(), kind="stable"))).combine_chunks()
        ids, part = block.column("id").to_numpy(), block.column("part").to_numpy()
        found = [(shingles, np.diff(pointers)) for _, _, shingles, pointers in shingle_sets(block.column("text").combine_chunks(), width)]
        shingles, size = (np.concatenate(x) for x in zip(*found))
        rows = np.arange(len(ids))
        a = rows[part == i]
        b = a if i == j else rows[part == j]
        if not len(a) or not len(b):
            continue
        common = _common(shingles, np.repeat(rows, size), a, b)
        linked = 100 * common >= percent * (size[a][:, None] + size[b][None, :] - common)
        low_a, low_b = smallest_linked(linked, ids[a], ids[b])
        found, low = np.concatenate([ids[a], ids[b]]), np.concatenate([low_a, low_b])
        yield pa.RecordBatch.from_arrays([pa.array(found[found != low]), pa.array(low[found != low])], ["a", "b"])


def _turns(candidates: DataFrame, sets: DataFrame) -> int:
    """In how many turns to compare, so that copies for the blocks of one take about the space of all texts.

    A large group is copied once for each of its parts. The files of a turn are deleted before the next one.
    """
    found = candidates.groupBy("component").agg(F.sum("size").alias("size"), F.ceil(F.sum(F.col("size") + TEXT_WEIGHT) / PART_SHINGLES).alias("parts"))
    copied, whole = found.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0, sets.agg(F.sum("size")).first()[0] or 1
    return max(1, math.ceil(copied / whole))


def near_duplicate_texts(documents: DataFrame, width: int = 5, percent: int = 80,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group texts whose sets of word n-grams have a Jaccard similarity of at least ``percent`` / 100.

    Ids are unique 64-bit integers. Returns per text its id, ``n_shingles``
    (size of its set) and ``component_id`` (smallest id reachable by links,
    its own included). Equal sets always link. Null and empty texts and those
    of blanks have 0 shingles and link with nothing. An empty table gives an
    empty result; other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, shingles, pointers in shingle_sets(batch.column("text"), width):
                prints = []
                for salt in (0, 0x5851F42D4C957F2D):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles ^ np.uint64(salt)), dtype=np.uint64)])
                    prints.append(pa.array((sums[pointers[1:]] - sums[pointers[:-1]]).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, end - first), pa.array(np.diff(pointers)), *prints, _sketches(shingles, pointers)],
                    ["id", "size", "print_a", "print_b", "sketch"])

    sets = saved(texts.mapInArrow(sized, "id long, size long, print_a long, print_b long, sketch binary"))
    key = ["size", "print_a", "print_b"]
    classes = sets.where("size > 0").groupBy(*key).agg(F.min("id").alias("first"))

    def drawn(ids: DataFrame) -> DataFrame:
        """Texts that have these ids, and perhaps a few more."""
        wanted = bit_table(ids)

        def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(wanted, batch.column("id").to_numpy())))

        return texts.mapInArrow(some, "id long, text string")

    # Of equal sets only the first one needs keys.
    links = _candidate_links(drawn(classes.select("first")), sets, width, percent)
    found = connected_components(links).join(classes.select(F.col("first").alias("node"), "size"), "node")
    several = found.groupBy("component").count().where("count > 1").select("component")
    candidates = saved(salted_join(found, several, ["component"], F.col("node")))
    # Texts are moved, not their shingles, which take several times the space.
    members = candidates.withColumnRenamed("node", "id").join(drawn(candidates.select("node")), "id")
    weights = candidates.select("component", (F.col("size") + TEXT_WEIGHT).alias("weight"))
    turns = _turns(candidates, sets)
    if turns > 1:
        members = saved(members)
    links = None
    for turn in range(turns):
        blocks = dealt_into_blocks(members, "component", "id", weights, PART_SHINGLES, turn, turns)
        found = blocks.mapInArrow(lambda batches: _links_in_blocks(batches, width, percent), "a long, b long")
        found = saved(found) if turns > 1 else found
        links = found if links is None else links.unionByName(found)
    grouped = classes.join(connected_components(links).withColumnRenamed("node", "first"), "first", "left").select(
        *key, F.coalesce("component", "first").alias("component"))
    return sets.join(grouped, key, "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
