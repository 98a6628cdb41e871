"""Remove lines that occurred before, exactly or within a small edit distance.

Equal lines are found by a 128-bit hash. For near-equal ones, threshold + 1
segments of equal size are laid out in a line, the first half from its start
and the others from its end: so many edits leave one of them whole. Each line
is indexed by its segments, and probed with its substrings at the few places
to which edits can move a segment. Lines that share a frequent segment meet in
blocks of bounded size, where a sketch of their letter pairs tells most unlike
ones apart. Before that, each of them is compared with the earliest line of its
segment; most lines of a group of near copies are settled by it and need no
other partner. Lines are compared by their edit distance along a diagonal band,
whose columns are bit vectors. All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadline.llm.salting import salted_join
from spreadline.session import checkpoint_dir, saved

#: Shorter lines (headings, list marks, single words) repeat by nature and stay.
MIN_CHARS = 20
#: Up to so many candidate lines are broadcast to fetch their texts; more are joined by a shuffle.
BROADCAST_LINES = 500_000
#: Of a line with more copies, only the first is cut into segments.
MANY_COPIES = 1_000
#: Lines that share a segment with more others than this are sketched.
CROWD = 50
#: About how many lines of either side meet in one block.
BLOCK_LINES = 1_000
#: Letters whose counts tell most unlike lines apart; each edit changes two counts by one at most.
COUNTED = "etaoinsrdlucmhgpbfvwzq. "


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once a row however often it is used, also inside lambda functions."""
    return F.transform(F.array(value), use)[0]


def _band_start(length: Column, threshold: int) -> Column:
    """Least length of the band that a length is in. Bands are at least ``threshold`` wide and grow with the length."""
    quarter = F.call_function("shiftleft", F.lit(1), F.greatest(F.length(F.bin(length)) - 3, F.lit(0)))
    return length - length % F.greatest(quarter, F.lit(1 << (threshold - 1).bit_length() if threshold else 1))


def _cuts(threshold: int) -> list[tuple[int, int]]:
    """(segment, shift) of the places where segments of near lines may lie.

    Some segment is left whole with as many edits before it as there are
    segments before it, and no more edits after it than segments after it.
    Edits on the side from which it is laid out move it by at most their number.
    """
    reach = [min(number, threshold - number) for number in range(threshold + 1)]
    return [(number, shift) for number, most in enumerate(reach) for shift in range(-most, most + 1)]


def _segment_key(number: Column, shift: Column, band: Column, threshold: int) -> Column:
    """Key of the part of ``letters``, a line of ``length`` characters, where segments of a band have a number, after a shift."""
    size = F.floor(band / (threshold + 1)).cast("int")
    start = F.when(2 * number <= threshold, size * number).otherwise(F.col("length") - size * (threshold + 1 - number))
    return F.xxhash64(number, band, F.substring("letters", start + shift + 1, size))


def _letters(line: Column) -> Column:
    """A line with a byte a character, where any place is reached at once. Characters beyond ASCII all look alike."""
    return F.when(F.octet_length(line) == F.char_length(line), line).otherwise(F.regexp_replace(line, r"[^\x00-\x7F]", "?")).cast("binary").alias("letters")


def _pair_sketch(line: Column) -> Column:
    """128 bits, each telling whether an odd number of the line's letter pairs falls to it; an edit changes 4 at most."""
    def places(letters: Column) -> Column:
        return F.transform(letters, lambda letter, place: F.pmod(F.xxhash64(letter, F.get(letters, place + 1)), F.lit(128)).cast("int"))

    def bits(places: Column) -> Column:
        def half(number: int) -> Column:
            return F.aggregate(F.filter(places, lambda p: F.floor(p / 64) == number), F.lit(0).cast("long"), lambda done, p: done.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), p % 64)))

        return F.struct(half(0).alias("low"), half(1).alias("high"))

    return _once(_once(F.split(line, ""), places), bits)


def _check() -> Column:
    """A second hash of a line, with another seed, which makes 128 bits with the first."""
    return F.xxhash64(F.lit("line"), "line").alias("check")


def _near_the_earliest(meeting: DataFrame, sketches: DataFrame, threshold: int) -> DataFrame:
    """(hash, check) of lines within ``threshold`` edits of the earliest line that shares one of their frequent segments."""
    crowd = meeting.where(F.col("members") > CROWD).join(sketches.select("hash", "first"), "hash")
    earliest = crowd.groupBy("key").agg(F.min(F.struct("first", "hash"))["hash"].alias("earliest"))
    pairs = salted_join(crowd.select("key", "hash"), earliest, ["key"], F.col("hash")).where("hash != earliest").select("hash", "earliest").distinct()
    sides = [sketches.select(F.col("hash").alias(key), F.struct("length", "line", "hash", "check", "sketch").alias(side)) for key, side in (("hash", "a"), ("earliest", "b"))]
    met = pairs.join(sides[0], "hash").join(sides[1], "earliest").where(~_unlike(F.col("a"), F.col("b"), threshold)).select(
        "a.hash", "a.check", F.greatest(F.struct("a.length", "a.line"), F.struct("b.length", "b.line")).alias("longer"),
        F.least(F.struct("a.length", "a.line"), F.struct("b.length", "b.line")).alias("shorter"))
    return met.where(within_edits(F.col("longer.line"), F.col("shorter.line"), threshold)).select("hash", "check").distinct()


def _unlike(a: Column, b: Column, threshold: int) -> Column:
    """Whether lengths or sketches show that two lines are more than ``threshold`` edits apart."""
    differing = [F.bit_count(a["sketch"][half].bitwiseXOR(b["sketch"][half])) for half in ("low", "high")]
    return (F.abs(a["length"] - b["length"]) > threshold) | (differing[0] + differing[1] > 4 * threshold)


def _meeting_pairs(lines: DataFrame, distinct: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Lines (hash, check) found to be near an earlier one, and pairs of hashes (one, other) left to compare.

    Every line within ``threshold`` edits of an earlier one is among those found,
    or meets it in a pair.
    """
    common = F.broadcast(distinct.where(F.col("copies") > MANY_COPIES).select("hash", "first"))
    cut = lines.select(F.xxhash64("line").alias("hash"), "id", "place", _letters(F.col("line")), F.char_length("line").alias("length")).join(common, "hash", "left").where(
        F.col("first").isNull() | (F.struct("id", "place") == F.col("first"))).withColumn("band", _band_start(F.col("length"), threshold))
    # A line up to ``threshold`` shorter may be in the band below.
    cut = cut.withColumn("below", F.when((F.col("band") > 0) & (F.col("length") - threshold < F.col("band")), _band_start(F.col("band") - 1, threshold)))
    # One row per cut, so that the expression that every row goes through stays small enough to be compiled.
    own, below = (F.array(*[F.struct(F.lit(number).alias("number"), F.lit(shift).alias("shift"), F.lit(is_below).alias("is_below")) for number, shift in _cuts(threshold)])
                  for is_below in (False, True))
    cut = cut.withColumn("cut", F.explode(F.when(F.col("below").isNull(), own).otherwise(F.concat(own, below)))).withColumn(
        "own", F.when(F.col("cut.is_below"), F.col("below")).otherwise(F.col("band")))
    keys = cut.select("hash", _segment_key(F.col("cut.number"), F.col("cut.shift"), F.col("own"), threshold).alias("key"),
                      (~F.col("cut.is_below") & (F.col("cut.shift") == 0)).alias("indexed"))

    group = Window.partitionBy("key")
    meeting = saved(keys.withColumns({"least": F.min("hash").over(group), "most": F.max("hash").over(group), "members": F.count("*").over(group)}).where(
        "least != most").groupBy("key", "hash", "members").agg(F.max("indexed").alias("indexed")))
    crowded = meeting.where(F.col("members") > CROWD).select("hash").distinct()
    sketches = saved(lines.select(F.xxhash64("line").alias("hash"), "id", "place", "line").join(crowded, "hash").groupBy("hash").agg(
        F.first("line").alias("line"), F.min(F.struct("id", "place")).alias("first")).withColumns({"length": F.char_length("line"), "letters": _letters(F.col("line"))}).withColumn("band", _band_start(F.col("length"), threshold)).select(
        "hash", _check(), "first", "line", "length", _pair_sketch(F.col("line")).alias("sketch"), F.array(*[_segment_key(F.lit(number), F.lit(0), F.col("band"), threshold) for number in range(threshold + 1)]).alias("segments")))

    found = saved(_near_the_earliest(meeting, sketches, threshold))
    crowd = sketches.drop("line", "check").join(found.select("hash", F.lit(True).alias("done")), "hash", "left")

    parts = F.ceil(F.col("members") / BLOCK_LINES).cast("int")
    dealt = meeting.join(crowd, "hash", "left").withColumns({
        "part": F.pmod(F.xxhash64("hash"), parts).cast("int"), "met": F.explode(F.sequence(F.lit(0), parts - 1))})
    index = dealt.where("indexed").select("key", F.col("part").alias("met"), F.col("met").alias("part"), F.col("hash").alias("other"),
                                           F.col("sketch").alias("other_sketch"), F.col("segments").alias("other_segments"), F.col("length").alias("other_length"),
                                           F.col("first").alias("other_first"), F.col("done").alias("other_done"))
    unlike = _unlike(F.struct("length", "sketch"), F.struct(F.col("other_length").alias("length"), F.col("other_sketch").alias("sketch")), threshold)
    # The later line of a pair is all that a pair can settle.
    settled = F.when(F.col("first") > F.col("other_first"), F.col("done")).when(F.col("first") < F.col("other_first"), F.col("other_done"))
    # Lines with several equal segments meet at the first of them only.
    first_equal = F.coalesce(*[F.when(F.get("segments", F.lit(k)) == F.get("other_segments", F.lit(k)), F.get("segments", F.lit(k))) for k in range(threshold + 1)])
    return found, dealt.join(index, ["key", "part", "met"]).where("hash != other and (not indexed or other < hash)").where(
        ~F.coalesce(settled, F.lit(False)) & ~F.coalesce(unlike, F.lit(False)) & F.coalesce(first_equal == F.col("key"), F.lit(True))).select(
        F.greatest("hash", "other").alias("one"), F.least("hash", "other").alias("other")).distinct()


def _common_start(a: Column, b: Column) -> Column:
    """Characters that two texts have in common from the start, found by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in range(30, -1, -1)])

    def found(shorter: Column) -> Column:
        def further(done: Column, step: Column) -> Column:
            return F.when((step <= shorter - done) & (F.substring(a, done + 1, step) == F.substring(b, done + 1, step)), done + step).otherwise(done)

        return F.aggregate(steps, F.lit(0), further)

    return _once(F.least(F.char_length(a), F.char_length(b)), found)


def within_edits(longer: Column, shorter: Column, threshold: int) -> Column:
    """Whether the edit distance of two texts is at most ``threshold`` (30 at most).

    What both have in common at the start and the end is left out first. If
    more than a character is left, both its ends differ, so it takes two edits.
    """
    def rest(pair: Column) -> Column:
        return _once(_common_start(pair["a"], pair["b"]), lambda start: F.struct(*(
            F.reverse(F.substring(pair[x], start + 1, F.char_length(pair[x]))).alias(x) for x in "ab")))

    def judged(pair: Column) -> Column:
        near = _band_within(pair["a"], pair["b"], threshold)
        return near if threshold > 1 else F.when(F.char_length(pair["a"]) > 1, False).otherwise(near)

    return _once(_once(_once(F.struct(longer.alias("a"), shorter.alias("b")), rest), rest), judged)


def _band_within(longer: Column, shorter: Column, threshold: int) -> Column:
    """Whether the edit distance is at most ``threshold``, by bit vectors.

    The table of distances is walked column by column within a diagonal band.
    Bit k of a column's vectors stands for the cell k - threshold rows below
    the diagonal: ``up`` and ``down`` say where the distance grows or shrinks
    from the cell above, ``level`` where it equals that of the cell before on
    the diagonal. The distance is summed along the last cell's own diagonal.
    """
    band = 2 * threshold + 1
    full = (1 << band) - 1

    def equal_rows(rows: Column, at: Column) -> Column:
        bits = [F.when(F.get(rows, at["place"] + (k - threshold)) == at["letter"], 1 << k).otherwise(0).cast("long") for k in range(band)]
        return reduce(Column.bitwiseOR, bits)

    def inverse(bits: Column) -> Column:
        return bits.bitwiseXOR(F.lit(full).cast("long"))

    def next_column(surplus: Column, state: Column, equal: Column) -> Column:
        up, down = state["up"], state["down"]
        level = (equal.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(equal).bitwiseOR(down).bitwiseAND(F.lit(full).cast("long"))

        def moved(level: Column) -> Column:
            grows, shrinks, below = down.bitwiseOR(inverse(level.bitwiseOR(up))), level.bitwiseAND(up), F.shiftright(level, 1)
            return F.struct(shrinks.bitwiseOR(inverse(below.bitwiseOR(grows))).alias("up"), below.bitwiseAND(grows).alias("down"),
                            (state["distance"] + 1 - F.getbit(level, surplus + threshold)).cast("long").alias("distance"))

        return _once(level, moved)

    def distance(pair: Column) -> Column:
        def unless_far(state: Column, at: Column) -> Column:
            # The distance never shrinks along a diagonal.
            return F.when(state["distance"] > threshold, state).otherwise(
                _once(equal_rows(pair["rows"], at), lambda equal: next_column(pair["surplus"], state, equal)))

        letters = F.transform(F.split(shorter, ""), lambda letter, place: F.struct(letter.alias("letter"), place.alias("place")))
        start = F.struct(F.lit(((1 << threshold + 1) - 1) << threshold).cast("long").alias("up"), F.lit(0).cast("long").alias("down"), pair["surplus"].cast("long").alias("distance"))
        return F.aggregate(letters, start, unless_far, lambda s: s["distance"])

    surplus = F.char_length(longer) - F.char_length(shorter)
    return F.when(surplus > threshold, False).when(F.char_length(shorter) == 0, True).otherwise(
        _once(F.struct(F.split(longer, "").alias("rows"), surplus.alias("surplus")), distance) <= threshold)


def remove_repeated_lines(documents: DataFrame, threshold: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut lines out of texts that an earlier line of the table equals or nearly equals.

    Lines are ordered by id, then place in the text; ids are unique. A line of
    at least MIN_CHARS characters goes if an earlier one is within
    ``threshold`` edits of it, whether that one stays or not. So the first
    copy of each passage stays. Returns all columns with the text replaced,
    and ``n_lines`` and ``n_removed``. Null and empty texts stay as they are,
    with 0 lines; earlier columns of the added names are replaced.
    """
    checkpoint_dir(documents.sparkSession)
    line_hash = [F.xxhash64("line").alias("hash"), _check()]
    lines = documents.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("place", "line")).where(
        F.char_length("line") >= MIN_CHARS)
    places = saved(lines.select("id", "place", *line_hash))
    distinct = places.groupBy("hash", "check").agg(F.min(F.struct("id", "place")).alias("first"), F.count("*").alias("copies"))

    found, pairs = _meeting_pairs(lines, distinct, threshold)
    pairs = saved(pairs)
    wanted = saved(pairs.select(F.explode(F.array("one", "other")).alias("hash")).distinct())
    if wanted.count() <= BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = lines.select(*line_hash, "id", "place", "line").join(wanted, "hash").groupBy("hash", "check").agg(
        F.first("line").alias("line"), F.min(F.struct("id", "place")).alias("first"))
    counts = F.array(*[F.char_length(F.replace(F.col("line"), F.lit(letter), F.lit(""))) - F.col("length") for letter in COUNTED])
    texts = saved(texts.withColumn("length", F.char_length("line")).withColumn("counts", counts))
    apart = reduce(Column.__add__, [F.abs(F.col("a.counts")[k] - F.col("b.counts")[k]) for k in range(len(COUNTED))])
    sides = [texts.select(F.col("hash").alias(side), F.struct("length", "line", "first", "hash", "check", "counts").alias(name)) for side, name in (("one", "a"), ("other", "b"))]
    ordered = pairs.join(sides[0], "one").join(sides[1], "other").where(
        (F.abs(F.col("a.length") - F.col("b.length")) <= threshold) & (apart <= 2 * threshold)).select(
        F.greatest("a", "b").alias("longer"), F.least("a", "b").alias("shorter"))
    near = ordered.where(within_edits(F.col("longer.line"), F.col("shorter.line"), threshold)).select(
        F.when(F.col("longer.first") > F.col("shorter.first"), F.col("longer")).otherwise(F.col("shorter")).alias("later")).select(
        "later.hash", "later.check").unionByName(found).distinct().withColumn("near", F.lit(True))

    repeated = distinct.join(near, ["hash", "check"], "left").where("near or copies > 1").select("hash", "check", "first", F.coalesce("near", F.lit(False)).alias("near"))
    removed = saved(salted_join(places, repeated, ["hash", "check"], F.struct("id", "place")).where(
        F.col("near") | (F.struct("id", "place") != F.col("first"))).groupBy(F.col("id").alias("_id")).agg(F.collect_set("place").alias("_removed")))
    documents = documents.drop("n_lines", "n_removed").join(removed, F.col(id_column) == F.col("_id"), "left")
    parts = F.split(text_column, "\n")
    kept = F.concat_ws("\n", F.filter(parts, lambda line, place: ~F.array_contains("_removed", place)))
    return documents.withColumns({
        "n_lines": F.when(F.length(text_column) > 0, F.size(parts)).otherwise(0), "n_removed": F.coalesce(F.array_size("_removed"), F.lit(0)),
        text_column: F.when(F.col("_removed").isNull(), F.col(text_column)).otherwise(kept)}).drop("_id", "_removed")
