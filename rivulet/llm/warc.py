"""WARC archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, and every record gets a line in the index: its URL with
the host reversed, and where it lies. The lines are sorted into compressed blocks; a sparse directory holds the first
key of each block. A lookup searches the index files' first keys, then one file's directory, reads only the blocks that
can hold the key, and then only the bytes of the records themselves.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.text import bound_batches, written
from rivulet.session import new_target, read_table

#: Smallest payload in bytes that is stored once and referred to by its copies.
SHARED_BYTES = 1000
#: Index lines in a block.
BLOCK_LINES = 2000
#: Bytes of records that one task reads.
READ_BYTES = 16 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"
ENTRY = "key binary, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> bytes:
    """A URL with its host reversed (``com,example)/path``), so that a site's pages sort together; ``-`` for null."""
    if url is None:
        return b"-"
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url, safe="/:?&=%").encode()
    path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return quote(f"{','.join(reversed(host.split('.')))}{port}){path}", safe=",):/?&=%+;@!$'(*~#[]").encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head[2:2] = [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(raw: bytes) -> dict:
    """Page, record type, reference, payload, and the full payload's size and digest, of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "payload": None if revisit else payload}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _write_records(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        path, at, out = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None  # a repeated task writes another file
        try:
            for batch in batches:
                entries = []
                out = out or store.open_output_stream(path, compression=None)
                for page_id, url, html, digest, refers_to in zip(*[c.to_pylist() for c in batch.columns]):
                    member = gzip.compress(record(page_id, url, (html or "").encode(), digest, refers_to), 4, mtime=0)
                    out.write(member)
                    entries.append((url_key(url), page_id, path.rpartition("/")[2], at, len(member)))
                    at += len(member)
                columns = list(zip(*entries)) or [()] * 5
                kinds = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["key", "page_id", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row (page_id, url, html) under ``folder``; returns where each lies.

    Of equal payloads of at least ``SHARED_BYTES`` bytes, the one with the largest page id is stored, the others refer
    to it. Rows that repeat that page id are stored too. Null payloads count as empty. ``folder`` must exist for every
    executor: a path or URI that pyarrow's file systems can write.
    """
    store, base = _open(folder)
    store.create_dir(base)
    bound_batches(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = (rows.where(F.col("size") >= SHARED_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "stored"))
    refers_to = F.when((F.col("size") >= SHARED_BYTES) & ~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored"))
    rows = rows.join(shared, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return written(rows.mapInArrow(_write_records(folder), ENTRY), "warc-entries")


@dataclass(frozen=True)
class Index:
    """An index: its folder and, in order of keys, each index file with its first and last key and its directory."""

    folder: str
    files: tuple[tuple[bytes, bytes, str, int, int], ...]


def _write_blocks(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        name, at, directory, lines, last = f"{uuid.uuid4().hex}.idx", 0, [], [], b""
        out = None

        def flush() -> None:
            nonlocal at, lines
            block = zlib.compress("\n".join(lines).encode(), 4)
            out.write(block)
            directory.append([lines[0].partition("\t")[0], at, len(block)])
            at += len(block)
            lines = []

        for batch in batches:
            for key, *place in zip(*[c.to_pylist() for c in batch.columns]):
                out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                lines.append("\t".join([key.decode(), *("" if x is None else str(x) for x in place)]))
                last = key
                if len(lines) == BLOCK_LINES:
                    flush()
        if out:
            if lines:
                flush()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed)
            out.close()
            yield pa.RecordBatch.from_pydict({"first": [directory[0][0].encode()], "last": [last], "name": [name],
                                              "at": [at], "size": [len(packed)]})

    return write


def write_index(entries: DataFrame, folder: str) -> Index:
    """Sort the entries of ``write_archives`` into blocks. Spark's driver sees one row per index file.

    Equal keys may spread over several blocks and files, so a URL with very many captures is no obstacle.
    """
    store, base = _open(folder)
    store.create_dir(base)
    ordered = entries.repartitionByRange("key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
    files = ordered.mapInArrow(_write_blocks(folder), "first binary, last binary, name string, at long, size long")
    rows = [(bytes(r.first), bytes(r["last"]), r.name, r.at, r.size) for r in written(files, "warc-index").select(
        "first", "last", "name", "at", "size").collect()]
    return Index(folder, tuple(sorted(rows)))


def _read(store: fs.FileSystem, path: str, at: int, size: int) -> bytes:
    with store.open_input_file(path) as source:
        return source.read_at(size, at)


def lookup(index: Index, urls: DataFrame, url: str = "url") -> DataFrame:
    """Rows (key, page_id, file, offset, length): all captures of the given URLs, each once."""
    files, folder = index.files, index.folder
    lasts, firsts = [f[1] for f in files], [f[0] for f in files]

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(u) for u in batch.column(0).to_pylist()], pa.binary())], names=["key"])

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), known = _open(folder), (None, [], [])
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                for _, _, name, at, size in files[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    if known[0] != name:
                        directory = json.loads(zlib.decompress(_read(store, f"{base}/{name}", at, size)))
                        known = name, directory, [d[0].encode() for d in directory]
                    begin = max(0, bisect_left(known[2], key) - 1)
                    found += [(key, name, b[1], b[2]) for b in known[1][begin:bisect_right(known[2], key)]]
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.binary(), pa.string(), pa.int64(), pa.int64()))],
                                             names=["key", "name", "at", "size"])

    def to_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), known = _open(folder), (None, [], [])
        for batch in batches:
            found = []
            for key, name, at, size in zip(*[c.to_pylist() for c in batch.columns]):
                if known[0] != (name, at):
                    lines = zlib.decompress(_read(store, f"{base}/{name}", at, size)).decode().split("\n")
                    lines = [line.split("\t") for line in lines]
                    known = (name, at), lines, [line[0].encode() for line in lines]
                for line in known[1][bisect_left(known[2], key):bisect_right(known[2], key)]:
                    found.append((key, int(line[1]) if line[1] else None, line[2], int(line[3]), int(line[4])))
            columns = list(zip(*found)) or [()] * 5
            kinds = [pa.binary(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["key", "page_id", "file", "offset", "length"])

    bound_batches(urls.sparkSession)
    keys = urls.select(url).distinct().mapInArrow(to_keys, "key binary").distinct()
    blocks = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        to_blocks, "key binary, name string, at long, size long")
    return blocks.repartition("name", "at").sortWithinPartitions("name", "at", "key").mapInArrow(to_captures, ENTRY)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places, read by their bytes only and checked against their digests."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, base), name, source = _open(folder), None, None
        for batch in batches:
            found = []
            for file, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                if file != name:
                    if source:
                        source.close()
                    name, source = file, store.open_input_file(f"{base}/{file}")
                found.append(parse_record(gzip.decompress(source.read_at(length, offset))))
                if len(found) == BLOCK_LINES:
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names=names)
                    found = []
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names=names)
        if source:
            source.close()

    bound_batches(captures.sparkSession)
    places = written(captures.select("file", "offset", "length"), "warc-places")
    # neighbours are read together; places are small, so Spark can't tell from them how many tasks the records need
    tasks = -(-(places.agg(F.sum("length")).head()[0] or 1) // READ_BYTES)
    places = places.repartition(tasks, "file", F.floor(F.col("offset") / READ_BYTES)).sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, index them, look up every URL and return what the records say."""
    pages = read_table(spark, root, "pages")
    archives, folder = (new_target(spark, job) for job in ("warc", "warc-blocks"))
    index = write_index(write_archives(pages, archives), folder)
    return read_records(lookup(index, pages), archives).drop("payload")
