"""Secret scans: credentials by pattern, and encoded keys and tokens confirmed by their structure.

Patterns for assignments, access key ids and long hexadecimal strings are reported as they match. Base64 and
hexadecimal candidates are decoded and reported as keys or tokens only if their inside has the structure of one:
nested lengths that add up in a DER private key, the fields of an OpenSSH key, or a signed token's JSON header.
"""

from __future__ import annotations

import base64
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import bound_batches, documents, utf8

ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}")
#: Shortest value of an assignment.
ASSIGNED = 6

#: Kinds in the order in which spans with the same start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

#: The first line of a base64 text that may hold a key, at the start of a word or after an escaped line break. The
#: second character tells the length of a DER sequence in steps of 16, from 28 bytes on; the long start is OpenSSH's.
KEY_START = re.compile(rb"(?:M(?=[B-I])|b(?=3BlbnNzaC1rZXktdjEA))(?:(?<![A-Za-z0-9+/_-].)|(?<=\\[nr].))[A-Za-z0-9+/]{39,}")
#: Base64 text up to the end of a line, with the line break before it: a real one, or an escaped one as in JSON.
KEY_LINE = re.compile(rb"(?:(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*)?([A-Za-z0-9+/]+)")
ANY_HEX = re.compile(rb"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
TOKEN = re.compile(rb"(?<![A-Za-z0-9_.-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)(?![A-Za-z0-9_-])")
OPENSSH = b"openssh-key-v1\0"
#: No key has so many parts, and no file so many OpenSSH keys.
ITEMS, KEYS = 16, 1 << 10

Span = tuple[int, int, int]


def _der_items(data: bytes, at: int, end: int) -> list[tuple[int, int, int]] | None:
    """(tag, begin, end) of the items that fill ``data[at:end]`` exactly, or None. Keys have no more than ``ITEMS``."""
    items = []
    while at < end:
        if at + 2 > end or len(items) == ITEMS:
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > end:
                return None
            size = int.from_bytes(data[at:at + width])
            at += width
        if at + size > end:
            return None
        items.append((tag, at, at + size))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an RSA, DSA, EC or PKCS #8 private key in DER, or an OpenSSH private key."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        cipher = data[at + 4:at + 4 + min(int.from_bytes(data[at:at + 4]), 64)]
        for _ in range(3):  # cipher, key derivation and its options, each after its length
            at += 4 + int.from_bytes(data[at:at + 4])
        return at + 4 <= len(data) and cipher.isascii() and cipher != b"" and data[at:at + 4] != b"\0" * 4
    outer = _der_items(data, 0, len(data))
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    items = _der_items(data, *outer[0][1:])
    if not items or items[0][0] != 0x02 or items[0][2] - items[0][1] != 1:
        return False  # every such key begins with a version number of one byte
    tags = [tag for tag, _, _ in items]
    if tags[1:3] == [0x30, 0x04]:  # PKCS #8: algorithm, then the key as a string of bytes
        algorithm = _der_items(data, *items[1][1:])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if len(tags) > 1 and tags[1] == 0x04:  # EC: the secret number, then curve or public key
        return items[1][2] - items[1][1] >= 16 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    return len(tags) in (6, 9, 10) and set(tags[1:9]) == {0x02}  # DSA and RSA: a row of numbers


def is_token_header(part: bytes) -> bool:
    """Whether the first part of a dotted token is a JSON object that names a signature algorithm."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + b"=" * (-len(part) % 4)))
    except ValueError:
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _der_size(data: bytes) -> int:
    """Bytes of the DER sequence that ``data`` begins with; 0 if no version number comes first, as it does in keys."""
    width = data[1] & 0x7F if data[1] >= 0x80 else 0
    size = int.from_bytes(data[2:2 + width]) if width else data[1]
    return 2 + width + size if data[2 + width:4 + width] == b"\2\1" else 0


def _openssh_size(data: _Decoded) -> int:
    """Bytes of the OpenSSH key that ``data`` begins with; all of ``data`` if the key is cut off."""
    at = len(OPENSSH)
    field = lambda: 4 + int.from_bytes(data[at:at + 4])
    cipher = data[at + 4:at + min(field(), 68)]
    for _ in range(3):
        at += field()
    public, at = field() - 4, at + 4
    while 0 <= public < KEYS and at < len(data):  # the public keys, then all private ones as one field
        at, public = at + field(), public - 1
    if cipher.endswith((b"gcm@openssh.com", b"poly1305@openssh.com")):
        at += 16  # these ciphers add a tag
    return min(at, len(data))


class _Lines:
    """Successive lines of base64 text, found once however many of them look like the start of a key."""

    def __init__(self, text: bytes, at: int) -> None:
        self.text, self.starts, self.before = text, [], [0]
        while line := KEY_LINE.match(text, at):
            self.starts.append(line.start(1))
            self.before.append(self.before[-1] + line.end(1) - line.start(1))
            at = line.end()

    def line_at(self, start: int) -> int | None:
        """The line that begins at a place of the text."""
        line = bisect_left(self.starts, start)
        return line if line < len(self.starts) and self.starts[line] == start else None

    def characters(self, begin: int, end: int) -> bytes:
        parts, line = [], bisect_right(self.before, begin) - 1
        while begin < end and line < len(self.starts):
            upto = min(end, self.before[line + 1])
            at = self.starts[line] - self.before[line]
            parts.append(self.text[at + begin:at + upto])
            begin, line = upto, line + 1
        return b"".join(parts)

    def end_of(self, characters: int) -> int:
        """Where in the text so many characters of the lines end."""
        line = bisect_left(self.before, characters) - 1
        return self.starts[line] + characters - self.before[line]


class _Decoded:
    """The bytes that lines of base64 text stand for, from one line on. Only the slices asked for are decoded."""

    def __init__(self, lines: _Lines, line: int, size: int | None = None) -> None:
        self.lines, self.first = lines, lines.before[line]
        held = (lines.before[-1] - self.first) * 3 // 4
        self.size = held if size is None else min(size, held)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int | slice) -> int | bytes:
        if isinstance(at, int):
            return self[at:at + 1][0]
        begin, end, _ = at.indices(self.size)
        coded = self.lines.characters(self.first + begin // 3 * 4, self.first - (-end // 3) * 4)
        coded = coded[:-1] if len(coded) % 4 == 1 else coded  # no byte ends in a single character
        return base64.b64decode(coded + b"=" * (-len(coded) % 4))[begin % 3:begin % 3 + max(0, end - begin)]

    def startswith(self, prefix: bytes) -> bool:
        return self[:len(prefix)] == prefix

    def end(self) -> int:
        """Where in the text the encoding ends."""
        return self.lines.end_of(min(self.first - (-self.size * 4 // 3), self.lines.before[-1]))


def _decoded_keys(text: bytes) -> Iterator[tuple[int, int]]:
    at, lines = 0, None
    while match := KEY_START.search(text, at):
        start, at = match.start(), match.end()
        line = lines and lines.line_at(start)
        if line is None:
            lines, line = _Lines(text, start), 0
        data = _Decoded(lines, line)
        size = _openssh_size(data) if data.startswith(OPENSSH) else _der_size(data[:30])
        key = _Decoded(lines, line, size)
        if size and is_private_key(key):  # whatever follows the key, on its line or on the next, is not part of it
            end = key.end()
            at = end + len(text[end:end + 2]) - len(text[end:end + 2].lstrip(b"="))
            yield start, at
    for match in ANY_HEX.finditer(text):
        if match[0][:2] in (b"30", b"6f", b"6F") and is_private_key(bytes.fromhex(match[0].decode())):
            yield match.span()


def find_secrets(text: bytes) -> list[Span]:
    """Spans (start, kind as an index into ``KINDS``, end) in bytes, by start and then kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    spans += [(start, 3, end) for start, end in _decoded_keys(text)]
    spans += [(m.start(), 4, m.end()) for m in TOKEN.finditer(text) if is_token_header(m[1])]
    return sorted(spans)


def _in_characters(text: bytes, spans: list[Span]) -> list[Span]:
    """The same spans in code points."""
    if text.isascii():
        return spans
    at, characters, places = 0, 0, {}
    for place in sorted({p for start, _, end in spans for p in (start, end)}):
        characters += len(text[at:place].decode())
        places[place], at = characters, place
    return [(places[start], kind, places[end]) for start, kind, end in spans]


def scan(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, secrets), one for each row of ``df``; ``secrets`` lists (kind, start, end) by start, then kind.

    Positions count code points, the end is exclusive. Null texts count as empty and hold none.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[kind], "start": start, "end": end}
                      for start, kind, end in _in_characters(t, find_secrets(t))] for t in utf8(batch.column(1))]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=[key, "secrets"])

    bound_batches(df.sparkSession)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                           T.StructField("secrets", T._parse_datatype_string("array<struct<kind string, start long, end long>>"))])
    return df.select(key, text).mapInArrow(find, schema)


def redact(text: bytes) -> bytes:
    """The text with each secret replaced by ``[kind]``; secrets that overlap are replaced together."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for i, (start, kind, end) in enumerate(spans):
        if start >= at or i == 0:
            out += [text[at:start], b"[" + KINDS[kind].encode() + b"]"]
        at = max(at, end)
    return b"".join([*out, text[at:]])


def redact_column(df: DataFrame, text: str, length: str | None = None) -> DataFrame:
    """``df`` with secrets in its column ``text`` redacted, and their new length in column ``length`` if given.

    All other columns and rows stay as they are; null texts stay null, with their length.
    """
    columns = df.columns

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(columns.index(text))
            texts = [None if null else redact(t).decode() for null, t in zip(values.is_null().to_pylist(), utf8(values))]
            new = {text: pa.array(texts, values.type)}
            if length in columns:
                old = batch.column(columns.index(length))
                sizes = [n if t is None else len(t) for t, n in zip(texts, old.to_pylist())]
                new[length] = pa.array(sizes, old.type)
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(i)) for i, c in enumerate(columns)], names=columns)

    bound_batches(df.sparkSession)
    return df.mapInArrow(clean, df.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how often each pattern matches, a digest of those matches, and all spans with confirmed keys."""
    found = scan(documents(spark, root), "doc_id", "text")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*PATTERN_KINDS))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
