"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import re

from rivulet.llm.repair import repair, repair_conversations, repaired_turns, repair_report


def every_edit(turns: str, inserts: int):
    """All (cost, edits, initials) with at most ``inserts`` new turns."""
    if inserts:
        for cost, edits, initials in every_edit(turns, inserts - 1):
            yield from ((cost + 5, "I" + edits, new + initials) for new in "ua")
    if not turns:
        yield 0, "", ""
        return
    turn, extra = turns[0], 5 * turns[0].isupper()
    for cost, edits, initials in every_edit(turns[1:], inserts):
        yield cost + 2, "D" + edits, initials
        if turn != "x":
            yield cost + extra, "K" + edits, turn.lower() + initials
            yield from ((cost + extra + 1, "R" + edits, new + initials) for new in "ua")


def test_repairs_are_the_cheapest():
    for size in range(5):
        for turns in itertools.product("suaoxUA", repeat=size):
            tried = every_edit("".join(turns), 1 if size > 2 else 2)
            best = min((cost, edits) for cost, edits, initials in tried if re.fullmatch("(s?(ua)+)?", initials))
            assert repair("".join(turns)) == best, turns


def test_long_conversations_pass_from_block_to_block():
    assert repair("ua" * 50_000) == (0, "K" * 100_000)
    assert repair("s" + "ua" * 20 + "u" + "ua" * 20) == (2, "K" * 41 + "D" + "K" * 40)
    assert repair("x" * 1000) == (2000, "D" * 1000)


def test_report_and_repaired_turns(spark):
    # Made up for the test: each conversation has one kind of fault, the last one has them all.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."),
            (2, None, "system", "Be kind."), (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 5, "assistant", "So!\n"),
            (3, 0, "user", " \t"), (3, 1, None, None),
            (None, 0, "user", "Hm?"), (None, 1, "user", "cut off"), (None, 2, "user", "No."), (None, 3, "tool", "Done.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id int, turn int, role string, text string, audit string")
    found = {r.conv_id: tuple(r)[1:] for r in repair_conversations(df).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Yes.")),
        2: (1, 0, 1, 0, 1, 2, "KKDK", digest("system:Be kind.", "user:Why?", "assistant:So!\n")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest()),
        None: (0, 0, 0, 1, 3, 5, "DDKR", digest("user:No.", "assistant:Done."))}
    turns = repaired_turns(df, repair_report(df)).where("conv_id = 2").orderBy("position").collect()
    assert [tuple(r)[1:] for r in turns] == [(0, "K", "system", "Be kind."), (1, "K", "user", "Why?"), (2, "K", "assistant", "So!\n")]
    assert repair_conversations(df.limit(0)).count() == 0


def test_missing_turns_are_inserted(spark):
    # Made up for the test: an answer whose question is lost, and a question without its answer among long exchanges.
    rows = [(7, i, role, f"{i}.") for i, role in enumerate(["assistant", "user", "assistant", "user"])]
    df = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    report = repair_report(df)
    assert report.collect()[0].audit == "DKKD"
    forced = report.selectExpr("conv_id", "'IKKKKI' audit")
    assert [(r.edit, r.role, r.text) for r in repaired_turns(df, forced).orderBy("position").collect()] == [
        ("I", "user", ""), ("K", "assistant", "0."), ("K", "user", "1."), ("K", "assistant", "2."), ("K", "user", "3."), ("I", "assistant", "")]
