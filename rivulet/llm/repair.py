"""Conversations brought into order with the cheapest edits: an optional system turn, then user and assistant in turn.

A repair is a derivation. An item says that the turns from some place on can be finished from some state of the dialogue;
a deduction joins one edit of a turn to the item behind it, at the sum of their costs. An agenda gives out items from the
cheapest on, so an item is final when it first comes up, and the search ends with the item for the whole conversation.
Long conversations are worked through from the end in short blocks that take over the costs of the block behind them.
Blocks look alike in most conversations, so their results are remembered.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.text import bound_batches, written

#: States of a dialogue: nothing said, system text given, question open, question answered.
START, BRIEFED, ASKED, ANSWERED = STATES = range(4)
#: The state after a turn, by the state before it and the initial of the turn's role.
AFTER = {(START, "s"): BRIEFED, (START, "u"): ASKED, (BRIEFED, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: States in which a conversation may end, and the role that is due in each state.
CLOSED = (START, ANSWERED)
DUE = ("user", "user", "assistant", "user")

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 5
#: Turns of a block.
BLOCK = 12
#: Neighbouring roles that are in order, by their initials.
IN_ORDER = ("su", "ua", "au")
WHITE = " \t\n\x0b\x0c\r"
#: Digest of a conversation of which no turn is left.
NOTHING = hashlib.sha256().hexdigest()

#: Cost, turns covered, edits and the state behind them. Turns covered only order the agenda among equal costs.
Value = tuple[float, int, str, int]


@lru_cache(1 << 16)
def cheapest(block: str, behind: tuple[float, ...]) -> tuple[Value, ...]:
    """For each state before a block, the cheapest edits of its turns; of equally cheap ones, the first in ASCII order.

    A turn is written as the initial of its role, ``s``, ``u``, ``a`` or ``o`` for any other, as a capital if its text is
    truncated, or as ``x`` if it must go. ``behind`` holds what the rest of the conversation costs from each state; an
    infinite cost marks the end of the conversation, where turns may still be inserted.
    """
    size, last = len(block), float("inf") in behind
    edits: dict[tuple[int, str], Value] = {}
    deductions = defaultdict(list)

    def deduce(place: int, state: int, edit: str, cost: int, to: int) -> None:
        covered = edit != INSERT
        edits[place, edit] = (cost, int(covered), edit, to)
        deductions[place + covered, to].append(((place, state), (place, edit)))

    for place in range(size + last):
        for state in STATES:
            due = AFTER[state, DUE[state][0]]
            deduce(place, state, INSERT, COSTS[INSERT], due)
            if place == size:
                continue
            turn, extra = block[place].lower(), TRUNCATED * block[place].isupper()
            deduce(place, state, DELETE, COSTS[DELETE], state)
            if turn != "x":
                deduce(place, state, REROLE, COSTS[REROLE] + extra, due)
                if (state, turn) in AFTER:
                    deduce(place, state, KEEP, COSTS[KEEP] + extra, AFTER[state, turn])
    agenda = [((cost, 0, "", state), (size, state)) for state, cost in enumerate(behind) if cost < float("inf")]
    heapq.heapify(agenda)
    final: dict[tuple[int, int], Value] = {}
    while any((0, state) not in final for state in STATES):
        value, item = heapq.heappop(agenda)
        if item not in final:
            final[item] = value
            for head, edit in deductions[item]:
                if head not in final:
                    cost, covered, letter, _ = edits[edit]
                    heapq.heappush(agenda, ((cost + value[0], covered + value[1], letter + value[2], value[3]), head))
    return tuple(final[0, state] for state in STATES)


def repair(turns: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation, written as in ``cheapest``."""
    behind = tuple(0.0 if state in CLOSED else float("inf") for state in STATES)
    blocks, total = [], 0.0
    for begin in range((max(len(turns), 1) - 1) // BLOCK * BLOCK, -1, -BLOCK):
        values = cheapest(turns[begin:begin + BLOCK], behind)
        least = min(v[0] for v in values)
        total += least
        behind = tuple(v[0] - least for v in values)
        blocks.append(values)
    state, edits = START, []
    for values in reversed(blocks):
        edits.append(values[state][2])
        state = values[state][3]
    return int(total + behind[START]), "".join(edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with what the repair goes by; nulls in roles and texts count as one space."""
    text = F.coalesce("text", F.lit(" "))
    bare = F.rtrim(text, F.lit(WHITE))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
        F.left(text, F.lit(64)).alias("head"), F.sha2(text.cast("binary"), 256).alias("digest"),
        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"))


ORDER = ("turn", "role", "head", "digest")
REPORT = (("gaps", "long"), ("blank", "long"), ("duplicate", "long"), ("truncated", "long"), ("illegal", "long"), ("cost", "long"),
          ("audit", "string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. A conversation's turns are taken by
    ``turn``, nulls first, then by role and text. Each turn's first fault counts: no text, role and text as in an
    earlier turn, no full stop at the end. ``gaps`` counts missing turn numbers, ``illegal`` neighbours out of order.
    ``audit`` has one letter for each edit. Only digests of the texts are shuffled; a conversation is read as a
    stream that keeps one character for each turn. Conversations without turns give no row.
    """
    rows = _ordered(turns).drop("text").repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    rows = rows.withColumn("fault", F.when((F.col("fault") == "blank").eqNullSafe(True), "blank").when(again, "duplicate").otherwise(F.col("fault")))
    rows = rows.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    key = rows.schema["conv_id"].dataType.simpleString()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation = None
        for batch in batches:
            done = []
            for conv, turn, initial, fault in zip(*[column.to_pylist() for column in batch.columns]):
                if conversation is None or conv != conversation.key:
                    done += [conversation.report()] if conversation else []
                    conversation = _Faults(conv)
                conversation.add(turn, initial, fault)
            yield _reports(done, batch.schema.field(0).type)
        if conversation:
            yield _reports([conversation.report()], batch.schema.field(0).type)

    bound_batches(turns.sparkSession)
    return rows.mapInArrow(report, f"conv_id {key}, " + ", ".join(f"{name} {kind}" for name, kind in REPORT))


class _Faults:
    """Counts of one conversation, and one character for each of its turns."""

    def __init__(self, key: object) -> None:
        self.key, self.turns, self.before = key, bytearray(), None
        self.first = self.last = None
        self.distinct = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        if self.before is not None and self.before + initial not in IN_ORDER:
            self.illegal += 1
        self.before = initial
        if fault:
            self.faults[fault] += 1
        known = initial if initial in ("s", "u", "a") else "o"
        self.turns += (("x" if fault in ("blank", "duplicate") else known.upper() if fault else known)).encode()

    def report(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return self.key, gaps, *self.faults.values(), self.illegal, *repair(self.turns.decode())


def _reports(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, *[pa.string() if kind == "string" else pa.int64() for _, kind in REPORT]]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", *(n for n, _ in REPORT)])


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The turns of ``repair_report``'s repairs: (conv_id, position, edit, role, text), deleted turns left out.

    A conversation's turns stand together and in order within a partition. They pass through one after the other, so
    long conversations need no more memory than one batch and their list of edits.
    """
    rows = _ordered(turns).select("conv_id", *ORDER, "text", F.lit(None).cast("string").alias("audit"))
    audits = report.select("conv_id", *[F.lit(None).alias(name) for name in (*ORDER, "text")], "audit")
    both = rows.unionByName(audits).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    key = both.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, position = "", 0, START, count()
        for batch in batches:
            out = []

            def put(conv: object, edit: str, role: str, text: str) -> None:
                nonlocal state
                state = AFTER[state, role[0]]
                out.append((conv, next(position), edit, role, text))

            def insert(conv: object) -> None:
                nonlocal at
                while edits[at:at + 1] == INSERT:
                    put(conv, INSERT, DUE[state], "")
                    at += 1

            for conv, role, text, audit in zip(*[column.to_pylist() for column in batch.columns]):
                if audit is not None:
                    edits, at, state, position = audit, 0, START, count()
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        put(conv, edit, role if edit == KEEP else DUE[state], text)
                insert(conv)
            columns = list(zip(*out)) or [()] * 5
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["conv_id", "position", "edit", "role", "text"])

    bound_batches(turns.sparkSession)
    schema = f"conv_id {key}, position bigint, edit string, role string, text string"
    return both.select("conv_id", "role", "text", "audit").mapInArrow(apply, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """``repair_report`` with ``repaired_sha256``: the digest of the repaired turns, written ``role:text`` and one a line."""
    report = written(repair_report(turns), "conversation-repairs")
    repaired = repaired_turns(turns, report).select("conv_id", F.concat("role", F.lit(":"), "text").alias("line"))
    key = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv, line in zip(*[column.to_pylist() for column in batch.columns]):
                if state is None or conv != current:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = conv, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield _digests(done, batch.schema.field(0).type)
        if state:
            yield _digests([(current, state.hexdigest())], batch.schema.field(0).type)

    digests = repaired.mapInArrow(digest, f"same_conv {key}, repaired_sha256 string")
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("same_conv")), "left").drop("same_conv")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.lit(NOTHING))))


def _digests(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    convs, digests = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(convs, key), pa.array(digests, pa.string())], names=["same_conv", "repaired_sha256"])
