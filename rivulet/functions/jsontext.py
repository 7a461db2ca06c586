"""Whole JSON texts worked through in Python: keys renamed at every depth, and the types found at every path."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_code

#: Paths that one task counts at a time; beyond it, it sends on what it has.
PATHS = 100_000


class Written(str):
    """A number as it stands in the text."""


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _text(value: object) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_text(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_text, value)) + "]"
    return value if isinstance(value, Written) else json.dumps(value)


def rename_keys(text: str | None, rename: Callable[[str], str]) -> tuple[str | None, int | None]:
    """The JSON text with all keys renamed, and how many keys it has; nulls if it isn't JSON.

    Of keys that become equal the later counts. Numbers stay as written.
    """

    def renamed(pairs: list[tuple[str, object]]) -> dict[str, object]:
        return {rename(key): value for key, value in pairs}

    def counted(value: object) -> int:
        if isinstance(value, dict):
            return len(value) + sum(map(counted, value.values()))
        return sum(map(counted, value)) if isinstance(value, list) else 0

    try:
        value = json.loads(text or "", object_pairs_hook=renamed, parse_int=Written, parse_float=Written, parse_constant=_no_number)
        return _text(value), counted(value)
    except (ValueError, RecursionError):
        return None, None


def snake_key(key: str) -> str:
    """camelCase and PascalCase as snake_case; question ids stay."""
    if key.startswith("QID"):
        return key
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", re.sub(r"([A-Z])([A-Z][a-z])", r"\1_\2", key)).lower()


def with_snake_keys(df: DataFrame, text: str, record: str = "record", keys: str = "keys") -> DataFrame:
    """Adds a JSON column with its keys in snake_case at every depth, and the number of keys."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rename_keys(value, snake_key) for value in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([r for r, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())],
                                             names=[*batch.schema.names, record, keys])

    ship_code()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return df.mapInArrow(convert, f"{fields}, `{record}` string, `{keys}` int")


def types_by_path(text: str) -> set[tuple[str, str]]:
    """(path, type) of every value in a JSON text; of text that isn't JSON only the empty path, with type ``invalid``."""
    try:
        open_values = [("", json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_number))]
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found = set()
    while open_values:
        path, value = open_values.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            open_values += ((f"{path}.{key}" if path else key, member) for key, member in value.items())
        elif isinstance(value, list):
            open_values += ((f"{path}[]", member) for member in value)
    return found


_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "number"}


def path_catalog(df: DataFrame, group: list[str], text: str, at: str) -> DataFrame:
    """Per group, path and type: the number of JSON texts that have it, with their least and greatest time ``at``.

    Tasks count what they read before anything is shuffled. Null texts are skipped, repeated rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, list] = {}
        kinds = [pa.string()] * (len(group) + 2) + [pa.int64(), pa.int64(), pa.int64()]

        def part() -> pa.RecordBatch:
            rows = list(zip(*[(*key, *figures) for key, figures in seen.items()])) or [()] * len(kinds)
            seen.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds)],
                                              names=[*group, "path", "json_type", "documents", "first", "last"])

        for batch in batches:
            for *key, value, time in zip(*[column.to_pylist() for column in batch.columns]):
                for path, kind in types_by_path(value):
                    own = (*key, path.encode(errors="replace").decode(), kind)
                    n, first, last = seen.get(own, (0, time, time))
                    seen[own] = [n + 1, *((first, last) if time is None else (time, time) if first is None else (min(first, time), max(last, time)))]
            if len(seen) > PATHS:
                yield part()
        yield part()

    ship_code()
    rows = df.where(F.col(text).isNotNull()).select(*[F.col(g).cast("string") for g in group], text, F.unix_micros(F.col(at).cast("timestamp")))
    fields = ", ".join(f"`{g}` string" for g in group)
    parts = rows.mapInArrow(count, f"{fields}, path string, json_type string, documents bigint, first bigint, last bigint")
    return parts.groupBy(*group, "path", "json_type").agg(
        F.sum("documents").alias("documents"), F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))
