"""Zipped JSON exports read element by element, so that neither archive members nor lists need to fit in memory."""

from __future__ import annotations

import io
import json
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.session import ship_code

SPACE = re.compile(r"[ \t\n\r]*")
#: Characters read at a time, and bytes of elements sent on at a time.
PIECE, BATCH = 1 << 16, 8 << 20
#: An incomplete literal or escape is at most this long.
LITERAL = 16


def _no_number(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


class JsonReader:
    """Walks through a JSON text that is read in pieces; only the value asked for is held."""

    def __init__(self, stream: io.TextIOBase) -> None:
        self.stream, self.text, self.at = stream, "", 0
        self.decode = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_number).raw_decode

    def more(self) -> bool:
        piece = self.stream.read(max(PIECE, len(self.text) - self.at))
        self.text, self.at = self.text[self.at:] + piece, 0
        return bool(piece)

    def peek(self) -> str:
        """The next character that is no white space, empty at the end."""
        while True:
            self.at = SPACE.match(self.text, self.at).end()
            if self.at < len(self.text):
                return self.text[self.at]
            if not self.more():
                return ""

    def take(self, allowed: str) -> str:
        found = self.peek()
        if not found or found not in allowed:
            raise ValueError(f"expected one of {allowed} instead of {found!r}")
        self.at += 1
        return found

    def value(self) -> str:
        """The next value as written."""
        self.peek()
        while True:
            try:
                end = self.decode(self.text, self.at)[1]
            except json.JSONDecodeError as wrong:
                unfinished = wrong.msg.startswith("Unterminated") or wrong.pos >= len(self.text) - LITERAL
                if unfinished and self.more():
                    continue
                raise
            found, rest = self.text[self.at:end], self.text[end:end + 3]
            if len(rest) == 3 or rest and rest[0] not in ".eE":
                self.at = end
                return found
            if not self.more():  # otherwise a number might go on
                self.at = len(found)
                return found

    def items(self, close: str) -> Iterator[None]:
        """Stops before each item of the list or object that has just been opened."""
        if self.peek() == close:
            self.at += 1
            return
        yield
        while self.take("," + close) != close:
            yield

    def key(self) -> str:
        if self.peek() != '"':
            raise ValueError("expected a key")
        name = json.loads(self.value())
        self.take(":")
        return name

    def skip(self) -> None:
        opened = self.peek()
        if opened == "[" or opened == "{":
            self.at += 1
            for _ in self.items("]" if opened == "[" else "}"):
                if opened == "{":
                    self.key()
                self.skip()
        else:
            self.value()


def elements_of(stream: io.TextIOBase, array: str) -> Iterator[str]:
    """Elements of the list ``array`` of a JSON object, as written. Any other JSON text has none."""
    reader = JsonReader(stream)
    if reader.peek() == "{":
        reader.at += 1
        for _ in reader.items("}"):
            if reader.key() == array and reader.peek() == "[":
                reader.at += 1
                for _ in reader.items("]"):
                    yield reader.value()
            else:
                reader.skip()
    else:
        reader.skip()
    if reader.peek():
        raise ValueError("more text after the end")


def _records(content: bytes | None, array: str) -> Iterator[tuple[str | None, int | None, str | None, str | None]]:
    """(member, position, record, error) of an archive. It is read to its end before the first record is given out."""
    member = None
    try:
        if content is None:
            raise ValueError("no content")
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            member = next((name for name in archive.namelist() if name.endswith(".json")), None)
            if member is None:
                raise ValueError("no json member")
            elements = lambda: elements_of(io.TextIOWrapper(archive.open(member), "utf-8-sig", newline=""), array)
            deque(elements(), maxlen=0)
            yield from ((member, at, record, None) for at, record in enumerate(elements()))
    except (ValueError, EOFError, OSError, zipfile.BadZipFile, zlib.error, NotImplementedError, RuntimeError) as wrong:
        yield member, None, None, f"{type(wrong).__name__}: {wrong}"


def archive_records(archives: DataFrame, keys: list[str], content: str, array: str) -> DataFrame:
    """``keys``, member, position and record for each element of ``array`` in an archive's first ``.json`` member.

    ``record`` is the element as written. An archive that is null, damaged, without such a member or with text that is not
    JSON gives one row with ``error`` and no record; one whose member lacks the list gives none.
    """
    names = ["member", "position", "record", "error"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                rows, size = [], 0

                def part() -> pa.RecordBatch:
                    own = [batch.column(i).take(pa.array([row] * len(rows), pa.int64())) for i in range(len(keys))]
                    return pa.RecordBatch.from_arrays([*own, *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]], names=[*keys, *names])

                for found in _records(batch.column(len(keys))[row].as_py(), array):
                    rows.append(found)
                    size += len(found[2] or "")
                    if size > BATCH:
                        yield part()
                        rows, size = [], 0
                if rows:
                    yield part()

    ship_code()
    chosen = archives.select(*keys, content)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:len(keys)])
    return chosen.mapInArrow(read, f"{fields}, member string, position bigint, record string, error string")
