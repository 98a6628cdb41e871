"""Repaired conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from spreadline.llm.conversation_repair import edit_turns, repair_summary, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, id string"


def cheapest(turns: list[tuple]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) by trying all edits with up to two insertions; more never pay for five turns."""
    seen, choices = set(), []
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text or "")
        if not last or (role, text) in seen:
            choices.append([(2, "D", None)])
        else:
            cut = 0 if last[-1] in ".!?" else 5
            choices.append([(2, "D", None), (cut, "K", f"{role}:{text}"), (1 + cut, "R", f"user:{text}"), (1 + cut, "R", f"assistant:{text}")])
        seen.add((role, text))
    best = None
    inserted = [(5, "I", "user:"), (5, "I", "assistant:")]
    for edits in itertools.product(*choices):
        for extra in range(3):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), extra):
                for new in itertools.product(inserted, repeat=extra):
                    done = list(edits)
                    for place, edit in sorted(zip(places, new), key=lambda x: -x[0]):
                        done.insert(place, edit)
                    lines = [line for _, _, line in done if line is not None]
                    if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
                        found = sum(c for c, _, _ in done), "".join(e for _, e, _ in done), "\n".join(lines)
                        best = min(best or found, found)
    return best


def made_up_conversations(count: int) -> list[tuple]:
    """Short conversations made up for the test, most of them broken in some way."""
    draw, rows = random.Random(11), []
    for conversation in range(count):
        numbers = sorted(draw.choice(range(6)) for _ in range(draw.randint(1, 5)))
        for turn in numbers:
            rows.append((conversation, turn, draw.choice(["user", "assistant", "user", "assistant", "system", " "]), draw.choice(["One.", "Two!", "three", "Four?  \n", " \v", ""]), "own"))
    return rows


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up_conversations(150)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # conversations run on into the next batch
    try:
        edited = edit_turns(spark.createDataFrame(rows, SCHEMA).repartition(3))
        got = {r.id: r for r in repair_summary(edited).collect()}
        repaired = repaired_turns(edited).groupBy("id").count().collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 150
    sizes = {r.id: r["count"] for r in repaired}
    for conversation, group in itertools.groupby(rows, key=lambda r: r[0]):
        turns = sorted(r[1:4] for r in group)
        cost, audit, text = cheapest(turns)
        row, numbers = got[conversation], [t[0] for t in turns]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert row.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert sizes.get(conversation, 0) == len(audit) - audit.count("D")


def test_nulls_and_no_rows(spark):
    rows = [(None, None, None, None, "x"), (None, 2, "user", "Hi.", "x"), (None, 5, "assistant", "Yes.", "x"), (7, None, "system", "Be.", "x")]
    got = {r.id: r for r in repair_summary(edit_turns(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (got[None].audit, got[None].gaps, got[None].blank) == ("DKK", 2, 1)
    assert (got[7].audit, got[7].gaps, got[7].cost) == ("D", 0, 2)
    assert repair_summary(edit_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_a_long_conversation_is_repaired_as_a_stream(spark):
    turns = spark.range(60_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0 or id = 30001, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    row = repair_summary(edit_turns(turns)).collect()
    assert len(row) == 1 and (row[0].cost, row[0].audit.count("R"), row[0].illegal) == (1, 1, 2)
