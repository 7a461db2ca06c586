"""Chat formatting: conversations of any known layout as marked turns with a loss mask.

A layout is recognised by the hash of its nested field paths. The hash selects a declarative mapping that
turns the layout into canonical rows ``(conversation, position, role, text)``; one template then renders every
row. Control strings inside roles and texts are escaped reversibly, so ``parse_turn`` reads back exactly what
was formatted.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import bound_batches

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)


@dataclass(frozen=True)
class Mapping:
    """How one layout becomes turns.

    ``items`` names an array of messages (empty for none) and ``role`` and ``text`` the fields of a message. With
    no array, ``fields`` lists (role, field) pairs in turn order; a null or empty field gives no turn, but for the
    last one, the answer. ``row`` marks tables that hold one turn per row; ``position`` is then their order.
    """

    paths: tuple[str, ...]
    items: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    row: bool = False
    position: str = ""


#: Role names of known sources and their canonical forms; other roles stay as they are.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

MAPPINGS = (
    Mapping(("role", "text", "turn"), role="role", text="text", row=True, position="turn"),
    Mapping(("messages[].content", "messages[].role"), items="messages", role="role", text="content"),
    Mapping(("conversations[].from", "conversations[].value"), items="conversations", role="from", text="value"),
    Mapping(("completion", "prompt"), fields=(("user", "prompt"), ("assistant", "completion"))),
    Mapping(("prompt", "response"), fields=(("user", "prompt"), ("assistant", "response"))),
    Mapping(("prompt", "response", "system"),
            fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Mapping(("instruction", "output"), fields=(("user", "instruction"), ("assistant", "output"))),
    Mapping(("input", "instruction", "output"),
            fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of a set of nested field paths; their order does not matter."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()[:16]


BY_FINGERPRINT = {fingerprint(m.paths): m for m in MAPPINGS}


def schema_paths(kind: T.DataType, at: str = "") -> list[str]:
    """Leaf paths of a schema, array elements marked with ``[]``."""
    if isinstance(kind, T.StructType):
        return [p for f in kind for p in schema_paths(f.dataType, f"{at}.{f.name}".lstrip("."))]
    if isinstance(kind, T.ArrayType):
        return schema_paths(kind.elementType, f"{at}[]")
    return [at]


def record_paths(value: object, at: str = "") -> list[str]:
    """Leaf paths of one parsed JSON record, named as in ``schema_paths``."""
    if isinstance(value, dict):
        return [p for k, v in value.items() for p in record_paths(v, f"{at}.{k}".lstrip("."))]
    if isinstance(value, list):
        return [p for v in value for p in record_paths(v, f"{at}[]")]
    return [at]


def _role(column: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.coalesce(known[F.coalesce(column, F.lit(""))], column, F.lit(""))


def canonical_turns(df: DataFrame, conversation: str) -> DataFrame:
    """Rows (conversation, position, role, text) of a table in any known layout.

    Columns that belong to no layout are ignored when no mapping has exactly the table's paths: the mapping with
    the most paths among those the table holds is then chosen. Null roles and texts count as empty; a null
    position sorts first. An unknown layout raises ``ValueError``.
    """
    paths = schema_paths(df.drop(conversation).schema)
    mapping = BY_FINGERPRINT.get(fingerprint(paths))
    if mapping is None:
        held = [m for m in MAPPINGS if set(m.paths) <= set(paths)]
        if not held:
            raise ValueError(f"no mapping for the layout {sorted(set(paths))}")
        mapping = BY_FINGERPRINT[fingerprint(max(held, key=lambda m: len(m.paths)).paths)]
    key = F.col(f"`{conversation}`").alias("conversation")
    if mapping.row:
        return df.select(key, F.col(mapping.position).cast("long").alias("position"),
                         _role(F.col(mapping.role)).alias("role"),
                         F.coalesce(F.col(mapping.text), F.lit("")).alias("text"))
    if mapping.items:
        items = df.select(key, F.posexplode(mapping.items).alias("position", "item"))
        return items.select("conversation", F.col("position").cast("long").alias("position"),
                            _role(F.col("item")[mapping.role]).alias("role"),
                            F.coalesce(F.col("item")[mapping.text], F.lit("")).alias("text"))
    turns = F.array(*[F.struct(F.lit(role).alias("role"), F.coalesce(F.col(name), F.lit("")).alias("text"),
                               F.lit(name == mapping.fields[-1][1]).alias("answer"))
                      for role, name in mapping.fields])
    rows = df.select(key, F.posexplode(F.filter(turns, lambda t: t["answer"] | (t["text"] != ""))))
    return rows.select("conversation", F.col("pos").cast("long").alias("position"), "col.role", "col.text")


def record_turns(df: DataFrame, conversation: str, record: str) -> DataFrame:
    """Canonical turns of a column of JSON records whose layouts may differ from row to row.

    Each record's own fingerprint selects its mapping. Records that are null, no JSON object or of an unknown
    layout give one row with the role ``unmapped`` and the record as text, so none is lost.
    """
    kind = df.schema[conversation].dataType

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, turns = [], []
            for i, raw in enumerate(batch.column(1).to_pylist()):
                for turn in _turns_of(raw):
                    taken.append(i)
                    turns.append(turn)
            position, role, text = zip(*turns) if turns else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(taken, pa.int64())), pa.array(position, pa.int64()),
                 pa.array(role, pa.string()), pa.array(text, pa.string())],
                names=["conversation", "position", "role", "text"])

    bound_batches(df.sparkSession)
    schema = T.StructType([T.StructField("conversation", kind), T.StructField("position", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return df.select(conversation, record).mapInArrow(convert, schema)


def _turns_of(raw: str | None) -> list[tuple[int, str, str]]:
    try:
        value = json.loads(raw or "")
    except ValueError:
        value = None
    mapping = BY_FINGERPRINT.get(fingerprint(record_paths(value))) if isinstance(value, dict) else None
    if mapping is None:
        return [(0, "unmapped", raw or "")]
    if mapping.items:
        pairs = [(m.get(mapping.role), m.get(mapping.text)) for m in value[mapping.items]]
    elif mapping.row:
        pairs = [(value[mapping.role], value[mapping.text])]
    else:
        last = mapping.fields[-1][1]
        pairs = [(role, value[name]) for role, name in mapping.fields if value[name] or name == last]
    as_text = lambda x: "" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False)
    return [(i, ROLES.get(role, as_text(role)), as_text(text)) for i, (role, text) in enumerate(pairs)]


def _escaped(column: Column) -> Column:
    """One more backslash between ``<`` and ``|``: no control string is left, and ``unescape`` takes it back."""
    return F.regexp_replace(column, r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Rendered turns: (conversation, position, formatted, loss_start, loss_end).

    The ``formatted`` strings of a conversation, joined by position, are its training text. The loss mask covers
    the code points from ``loss_start`` up to ``loss_end`` of an assistant's string: its text, without markers.
    Other turns have an empty mask. A line break inside a role is written as ``\\n``.
    """
    role = _escaped(F.replace(F.replace(F.col("role"), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))
    text = _escaped(F.col("text"))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    begin = F.char_length(head)
    return turns.select(
        "conversation", "position", F.concat(head, text, F.lit(END + "\n")).alias("formatted"), begin.alias("loss_start"),
        F.when(F.col("role") == "assistant", begin + F.char_length(text)).otherwise(begin).alias("loss_end"))


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and text that ``format_turns`` rendered."""
    role, text = TURN.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return role, unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted turns.

    Columns: conv_id, n_turns, turns_sha256 (role, line break, text, line break of each turn), loss_chars,
    loss_sha256 (text under the loss mask, unescaped) and formatted_chars. Turns with equal positions are taken in
    the order of their strings. A conversation's turns arrive sorted and are hashed one by one, so that even a
    conversation with a large share of all rows needs no more memory than one batch.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in ("conversation", "formatted", "loss_start", "loss_end")]
            for key, piece, begin, end in zip(*columns):
                if state is None or key != current:
                    if state is not None:
                        done.append(_result(current, state))
                    current, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse_turn(piece)
                loss = unescape(piece[begin:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(loss)
                state[3].update(loss.encode())
                state[4] += len(piece)
            yield _digests(done, batch.schema.field("conversation").type)
        if state is not None:
            yield _digests([_result(current, state)], batch.schema.field("conversation").type)

    bound_batches(formatted.sparkSession)
    schema = T.StructType([T.StructField("conv_id", formatted.schema["conversation"].dataType)]
                          + [T.StructField(name, kind) for name, kind in _DIGEST_TYPES])
    ordered = formatted.repartition("conversation").sortWithinPartitions("conversation", "position", "formatted")
    return ordered.mapInArrow(digest, schema)


_DIGEST_TYPES = (("n_turns", T.LongType()), ("turns_sha256", T.StringType()), ("loss_chars", T.LongType()),
                 ("loss_sha256", T.StringType()), ("formatted_chars", T.LongType()))


def _result(key: object, state: list) -> tuple:
    turns, all_turns, loss_chars, loss, chars = state
    return key, turns, all_turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def _digests(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [key, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=["conv_id", *(name for name, _ in _DIGEST_TYPES)])
