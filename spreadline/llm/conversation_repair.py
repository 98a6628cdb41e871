"""Repair the turn structure of conversations at the least cost.

A training conversation reads: a system turn or none, then user and assistant
by turns, the assistant last. ``repair_turns`` brings any conversation into that
form by keeping, relabelling, deleting and inserting turns. Which edits are
cheapest depends on the whole conversation, so each one is walked twice: from
its last turn to its first, to learn the cost of everything that follows, and
from the first to the last, to take the edits.

Spark brings a conversation's turns into one partition and sorts them; both
walks are streams over Arrow batches that keep a few numbers. The first leaves
one byte per turn, the best edit from each state, in a column. Spark's sorts
spill these columns like any other, so a conversation of any length passes
through a task of constant memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: What an edit costs. A turn that was cut off and stays costs CUT_OFF more.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5
#: The first fault of a turn: those after the second force it to be deleted.
_FAULTS = (None, "truncated", "blank", "duplicate")

# What the conversation holds so far: nothing, a system turn, a user turn last, an assistant turn last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The state after a user or assistant turn is added; only one of the two fits in each state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLE_OF = {_USER: "user", _ASSISTANT: "assistant"}
#: Cost to complete a conversation when no turns are left.
_AT_END = (0, 2 * COSTS["I"], COSTS["I"], 0)
_LETTERS = "DIKR"

_WHITE = " \t\n\v\f\r"


@cache
def _step(later: tuple[int, ...], fault: int, initial: str | None) -> tuple[tuple[int, ...], int]:
    """The costs from each state before a turn, and the best edits as two bits a state, given the costs after it.

    Of equally cheap edits the first letter in the alphabet wins. Each letter
    leads to one state only, so the edits of a conversation are the first in the
    alphabet too. Costs are relative to the least, so few cases ever occur.
    """
    options: list[dict[str, int]] = []
    for state in range(4):
        here = {"D": COSTS["D"] + later[state]}
        if fault < 2:
            stays = CUT_OFF * fault
            here["R"] = COSTS["R"] + stays + later[_NEXT[state]]
            if initial == "s" and state == _NOTHING:
                here["K"] = COSTS["K"] + stays + later[_SYSTEM]
            elif initial == _ROLE_OF[_NEXT[state]][0]:
                here["K"] = COSTS["K"] + stays + later[_NEXT[state]]
        options.append(here)
    least = [min(here.values()) for here in options]
    for state in (_USER, _ASSISTANT, _NOTHING, _SYSTEM, _USER):  # an insertion may follow another one
        options[state]["I"] = COSTS["I"] + least[_NEXT[state]]
        least[state] = min(least[state], options[state]["I"])
    letters = [min(letter for letter, cost in here.items() if cost == low) for here, low in zip(options, least)]
    packed = sum(_LETTERS.index(letter) << 2 * state for state, letter in enumerate(letters))
    return tuple(cost - min(least) for cost in least), packed


def _walk_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to turns, which come last to first, the best edit from each state and whether the conversation ends there."""
    before, later = object(), _AT_END
    for batch in batches:
        best, ends = [], []
        for conversation, fault, initial in zip(*(batch.column(c).to_pylist() for c in ("id", "fault", "initial"))):
            ends.append(conversation != before)
            later, packed = _step(_AT_END if ends[-1] else later, _FAULTS.index(fault), initial)
            best.append(packed)
            before = conversation
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.int16()), pa.array(ends)], [*batch.schema.names, "best", "ends"])


def _walk_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the best edits of turns, which come first to last."""
    state = _NOTHING
    for batch in batches:
        edits = []
        for role, initial, best, ends in zip(*(batch.column(c).to_pylist() for c in ("role", "initial", "best", "ends"))):
            taken = []
            while (letter := _LETTERS[best >> 2 * state & 3]) == "I":
                state = _NEXT[state]
                taken.append({"edit": "I", "role": _ROLE_OF[state]})
            if letter != "D":
                state = _SYSTEM if letter == "K" and initial == "s" else _NEXT[state]
            taken.append({"edit": letter, "role": {"D": None, "K": role}.get(letter, _ROLE_OF.get(state))})
            while ends and state in (_SYSTEM, _USER):
                state = _NEXT[state]
                taken.append({"edit": "I", "role": _ROLE_OF[state]})
            if ends:
                state = _NOTHING
            edits.append(taken)
        kept = [c for c in batch.schema.names if c not in ("initial", "best")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(edits, _EDITS)], [*kept, "edits"])


_EDITS = pa.list_(pa.struct([("edit", pa.string()), ("role", pa.string())]))


def edit_turns(conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
               role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every turn with its fault and the cheapest edits that repair its conversation.

    A repaired conversation is empty, or has an optional system turn and then
    user and assistant turns in pairs. Roles count by their first letter.
    Returns ``id``, ``turn``, ``role``, ``text``, ``fault`` and ``edits``, turn
    by turn; ``ends`` marks the last turn of a conversation. An edit has a letter
    and the role that it leaves: D deletes the turn, K keeps it, R gives it the
    role, I inserts an empty turn before or, after the last one, behind it.

    ``fault`` is the first that holds of ``blank`` (nothing but white space, or
    null), ``duplicate`` (role and text occurred earlier) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end). Blank and duplicate turns are deleted.
    Null turns come first; turns with one number are ordered by role and text.
    Turns without conversation id form a conversation. Other columns are ignored.
    """
    turns = conversations.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"), F.col(role_column).alias("role"), F.col(text_column).alias("text"))
    # All that follows needs whole conversations, so this is the only shuffle.
    turns = turns.repartition("id").withColumn("copy", F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")))
    end = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    fault = F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    turns = turns.withColumns({"fault": fault, "initial": F.left("role", F.lit(1))})
    order = ("turn", "role", "text", "copy")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in turns.schema.fields)
    back = turns.sortWithinPartitions("id", *(F.desc_nulls_last(c) for c in order)).mapInArrow(_walk_back, f"{types}, best smallint, ends boolean")
    return back.sortWithinPartitions("id", *(F.asc_nulls_first(c) for c in order)).mapInArrow(
        _walk_on, types.replace(", initial string", "") + ", ends boolean, edits array<struct<edit: string, role: string>>").drop("copy")


def repaired_turns(edited: DataFrame) -> DataFrame:
    """The repaired conversations: ``id``, ``turn``, ``role`` and ``text`` of the turns that stay or were inserted.

    Inserted turns have an empty text and the number of the turn they were inserted at.
    """
    rows = edited.select("id", "turn", "text", F.explode("edits").alias("edit")).where("edit.edit != 'D'")
    return rows.select("id", "turn", "edit.role", F.when(F.col("edit.edit") == "I", "").otherwise(F.col("text")).alias("text"))


class _Summary:
    """What is counted of one conversation while its turns pass."""

    def __init__(self) -> None:
        self.low = self.high = self.turn = self.initial = None
        self.distinct = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(_FAULTS, 0)
        self.audit: list[str] = []
        self.text = hashlib.sha256()
        self.is_empty = True

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str | None, edits: list[dict]) -> None:
        if turn is not None:
            self.distinct += turn != self.turn
            self.low = turn if self.low is None else self.low
            self.high = self.turn = turn
        initial = (role or " ")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        for edit in edits:
            letter = edit["edit"]
            self.audit.append(letter)
            self.cost += COSTS[letter] + CUT_OFF * (fault == "truncated" and letter in "KR")
            if letter != "D":
                line = f"{edit['role']}:{'' if letter == 'I' else text}"
                self.text.update((line if self.is_empty else f"\n{line}").encode())
                self.is_empty = False

    def row(self, conversation: object) -> tuple:
        gaps = self.high - self.low + 1 - self.distinct if self.distinct else 0
        return (conversation, gaps, *(self.faults[f] for f in ("blank", "duplicate", "truncated")), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summary = _Summary()
    for batch in batches:
        done = []
        for conversation, ends, *turn in zip(*(batch.column(c).to_pylist() for c in ("id", "ends", "turn", "role", "text", "fault", "edits"))):
            summary.add(*turn)
            if ends:
                done.append(summary.row(conversation))
                summary = _Summary()
        if done:
            ids, *columns = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("id").type), *map(pa.array, columns)], ["id", *_COUNTS, "audit", "repaired_sha256"])


def repair_summary(edited: DataFrame) -> DataFrame:
    """One row per conversation of ``edit_turns``, whose order of rows must be untouched.

    ``gaps`` counts turn numbers that are missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the faulty turns, ``illegal`` the
    neighbours whose roles don't follow each other. ``cost`` and ``audit`` are the
    cost and the letters of the edits; ``repaired_sha256`` is the digest of the
    repaired ``role:text`` lines. Like the walks, this is a stream over the turns.
    """
    schema = f"id {edited.schema['id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string, repaired_sha256 string"
    return edited.mapInArrow(_summarise, schema)
