"""Document fingerprints from content-defined chunks.

A gear hash rolls over the text's bytes, and a text is cut where it meets a mask: a strict one up to the normal chunk
size, a loose one beyond it, which keeps chunk sizes close together. Cuts depend only on the bytes before them, so an
insertion changes the chunks around it and no others. The fingerprint is the set of chunk digests with their lengths;
shared length over own length tells how much of one text another contains.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from rivulet.llm.text import bound_batches, utf8

#: Chunk sizes in bytes.
LEAST, NORMAL, MOST = 32, 96, 512
#: High bits of the hash that must be zero at a cut, before and after the normal size.
STRICT_BITS, LOOSE_BITS = 8, 5
#: Digits of a chunk's digest and of its length in a fingerprint.
DIGEST, LENGTH = 12, 3
#: One random number per byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([i])) for i in range(256)], np.uint32)
#: Bytes hashed at a time; each part starts with the 31 bytes before it.
PART = 1 << 20


def gear_hashes(raw: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 32 bytes' numbers, each shifted by its distance."""
    hashes = GEAR[raw]
    for k in (1, 2, 4, 8, 16):
        hashes[k:] += hashes[:-k] << np.uint32(k)
    return hashes


def cuts(text: bytes) -> list[int]:
    """The ends of the text's chunks."""
    raw = np.frombuffer(text, np.uint8)
    strict, loose = [], []
    for begin in range(0, len(raw), PART):
        before = min(begin, 31)
        hashes = gear_hashes(raw[begin - before:begin + PART])[before:]
        some = np.nonzero(hashes >> np.uint32(32 - LOOSE_BITS) == 0)[0]
        loose += (some + begin + 1).tolist()
        strict += (some[hashes[some] >> np.uint32(32 - STRICT_BITS) == 0] + begin + 1).tolist()
    ends, at, end = [], 0, len(raw)
    while end - at > LEAST:
        i = bisect_left(strict, at + LEAST)
        if i < len(strict) and strict[i] < at + NORMAL:
            at = strict[i]
        else:
            i = bisect_left(loose, at + NORMAL)
            at = min(loose[i] if i < len(loose) else end, at + MOST, end)
        ends.append(at)
    if at < end:
        ends.append(end)
    return ends


def chunk_set(text: bytes) -> dict[int, int]:
    """Length by digest of the text's distinct chunks."""
    found, begin = {}, 0
    for end in cuts(text):
        found[xxhash.xxh64_intdigest(text[begin:end]) >> 64 - 4 * DIGEST] = end - begin
        begin = end
    return found


def as_text(chunks: dict[int, int]) -> str:
    """A set of chunks as a string; equal sets give equal strings."""
    return "".join([f"{digest:0{DIGEST}x}{chunks[digest]:0{LENGTH}x}" for digest in sorted(chunks)])


def from_text(fingerprint: str) -> dict[int, int]:
    width = DIGEST + LENGTH
    parts = (fingerprint[i:i + width] for i in range(0, len(fingerprint), width))
    return {int(p[:DIGEST], 16): int(p[DIGEST:], 16) for p in parts}


def containment(chunks: dict[int, int], other: dict[int, int]) -> float:
    """How much of the first text the second contains, from 0 to 1; an empty text is contained in an empty one only."""
    if not chunks:
        return float(not other)
    return sum([chunks[d] for d in chunks.keys() & other.keys()]) / sum(chunks.values())


def compare(df: DataFrame, keep: list[str], text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprints of the column ``text`` and of other text columns, and how much of the text those contain.

    ``others`` maps column names to the names used in the result. It has one row for each row of ``df``: the columns
    ``keep``, ``fingerprint``, and for each other text ``<name>_fingerprint`` and ``near_<name>``. Whole texts are
    used, null ones count as empty.
    """
    n = len(keep)
    names = [name for other in others.values() for name in (f"{other}_fingerprint", f"near_{other}")]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [chunk_set(t) for t in utf8(batch.column(n))]
            columns = [*batch.columns[:n], pa.array(map(as_text, own), pa.string())]
            for i in range(len(others)):
                sets = [chunk_set(t) for t in utf8(batch.column(n + 1 + i))]
                columns += [pa.array(map(as_text, sets), pa.string()), pa.array(map(containment, own, sets), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "fingerprint", *names])

    bound_batches(df.sparkSession)
    schema = T.StructType([df.schema[name] for name in keep] + [T.StructField("fingerprint", T.StringType())]
                          + [T.StructField(n, T.DoubleType() if n.startswith("near_") else T.StringType()) for n in names])
    return df.select(*keep, text, *others).mapInArrow(fingerprint, schema)
