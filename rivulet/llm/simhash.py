"""Near-duplicate detection by SimHash fingerprints, compared as vertical bit planes.

Documents whose fingerprints differ in at most ``radius`` bits are linked, and links join documents to groups.
Two fingerprints within the radius are equal in at least one of ``radius + 1`` bands of their bits, so candidates
share a band's value. Within such a bucket the fingerprints are stored as bit planes: one machine word holds the
same bit of 64 fingerprints, and carry-save counters add up 64 distances with a few bitwise operations. A block of
64 is abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.components import components
from rivulet.llm.text import bound_batches, documents, free_names, utf8, written

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Distinct fingerprints of one bucket compared in one piece; a larger bucket is split into pairs of blocks.
BLOCK = 1 << 16
#: Fingerprints whose bits are counted at a time, for texts of any length.
COUNTED = 1 << 16
#: Planes that are added up between two looks at which blocks can be abandoned.
PLANES_AT_ONCE = 8
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
ONE = np.uint64(1)


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 for a text without words.

    Letters A-Z count as lower case. Shingles are ``words`` words joined by spaces, repeats included; a text of
    fewer words is one shingle. A bit is set if it is set in over half of the shingles' hashes.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), COUNTED):
        block = hashes[i:i + COUNTED].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, key: str, text: str, words: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (key, fingerprint as a signed 64-bit number), one for each row of ``df``; null texts count as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t, words) for t in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=[key, "fingerprint"])

    bound_batches(df.sparkSession)
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("fingerprint", T.LongType())])
    return df.select(key, text).mapInArrow(compute, schema)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes (64 x words): bit i of word w in plane p is bit p of ``values[64 * w + i]``."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(values: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j), i < j < ends[i], whose values differ in at most ``radius`` bits, a part at a time.

    ``ends`` gives for each value the end of its bucket, in which all values stand together.
    """
    planes = bit_planes(values)
    counters = max(1, radius.bit_length())
    start = (1 << counters) - 1 - radius  # so that a counter overflows just when the distance exceeds the radius
    first = np.arange(len(values)) + 1
    queries, word = np.nonzero(first < ends)[0], None
    word = first[queries] >> 6
    while len(queries):
        active, at = queries, word
        lanes = FULL << np.clip(first[active] - 64 * at, 0, 63).astype(np.uint64)
        left = np.clip(ends[active] - 64 * at, 0, 64)
        lanes &= np.where(left == 64, FULL, (ONE << np.minimum(left, 63).astype(np.uint64)) - ONE)
        over = ~lanes
        sums = [np.full(len(active), FULL if start >> k & 1 else 0, np.uint64) for k in range(counters)]
        for p in range(64):
            carry = planes[p][at] ^ (np.uint64(0) - (values[active] >> np.uint64(p) & ONE))
            for k in range(counters):
                sums[k], carry = sums[k] ^ carry, sums[k] & carry
            over |= carry
            if p % PLANES_AT_ONCE == PLANES_AT_ONCE - 1:
                alive = over != FULL
                active, at, over, sums = active[alive], at[alive], over[alive], [s[alive] for s in sums]
                if not len(active):
                    break
        if len(active):
            row, lane = np.nonzero(np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield active[row], 64 * at[row] + lane
        more = 64 * (word + 1) < ends[queries]
        queries, word = queries[more], word[more] + 1


def _roots(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(above := parents[parents], parents):
        parents = above
    return parents


def spanning_links(values: np.ndarray, ends: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same values to groups as all close pairs do, but fewer than there are values."""
    parents = np.arange(len(values))
    for a, b in close_pairs(values, ends, radius):
        while len(a):
            a, b = parents[a], parents[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            parents = _roots(parents)
    linked = np.nonzero(parents != np.arange(len(values)))[0]
    return values[linked], values[parents[linked]]


def _bucket_links(radius: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            rows = np.concatenate(held, axis=1)
            changes = np.nonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))[0]
            if rows.shape[1] >= BLOCK and len(changes):
                cut = changes[-1] + 1  # the last bucket may go on in the next batch
                yield links_of(rows[:, :cut])
                held = [rows[:, cut:]]
            else:
                held = [rows]
        if held and held[0].shape[1]:
            yield links_of(np.concatenate(held, axis=1))

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.nonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0))[0] + 1
        sizes = np.diff(np.concatenate([[0], edges, [rows.shape[1]]]))
        ends = np.repeat(np.cumsum(sizes), sizes)
        a, b = spanning_links(rows[-1].view(np.uint64), ends, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return link


def fingerprint_links(values: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join distinct fingerprints (column ``fingerprint``) to the groups of all close pairs.

    A bucket beyond ``BLOCK`` fingerprints is dealt out as pairs of blocks, so no task holds more than two blocks
    and no pair is left out. The table of such buckets has at most 2^(64 / (radius + 1)) rows per band.
    """
    width = -(-64 // (radius + 1))
    bands = F.array(*[F.struct(F.lit(i).cast("long").alias("band"),
                               F.shiftrightunsigned("fingerprint", i * width)
                               .bitwiseAND(F.lit((1 << min(width, 64 - i * width)) - 1 if width < 64 else -1))
                               .alias("bits")) for i in range(-(-64 // width))])
    entries = values.select("fingerprint", F.explode(bands).alias("x")).select("x.band", "x.bits", "fingerprint")
    large = (entries.groupBy("band", "bits").count().where(F.col("count") > BLOCK)
             .select("band", "bits", F.ceil(F.col("count") / BLOCK).alias("blocks")))
    entries = entries.join(large, ["band", "bits"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda j: F.struct(F.least(own, j).alias("low"), F.greatest(own, j).alias("high")))
    entries = entries.select("band", "bits", F.explode(cells).alias("cell"), "fingerprint")
    cell = ["band", "bits", "low", "high"]
    entries = entries.select("band", "bits", "cell.low", "cell.high", "fingerprint").repartition(*cell)
    return entries.sortWithinPartitions(*cell).mapInArrow(_bucket_links(radius), "a long, b long")


def near_duplicates(df: DataFrame, key: str, text: str, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Rows (key, fingerprint, component): for each row of ``df`` the smallest key of its near-duplicate group.

    Texts without words have fingerprint 0 and are linked like others. Null texts count as empty. Rows with a null
    key get a component too: the smallest key of their group that is not null, if there is one. Equal fingerprints
    are compared once, however many documents share them. An empty table gives an empty result.
    """
    prints = written(fingerprints(df, key, text, words), "simhash")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(key).alias("least")), "simhash-distinct")
    roots = components(fingerprint_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component"))
    named = rooted.join(groups, "root").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component")


def one_per_group(df: DataFrame, key: str, text: str, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """The rows of ``df`` without near-duplicates: of each group the row with the smallest key stays.

    A null key counts as larger than all others. Of rows with equal keys the text's hash decides, and of rows equal in
    both any one stays. Other columns may have any names.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    groups = near_duplicates(df.select(row.alias("row"), F.col(text).alias("text")), "row", "text", words, radius)
    own, stays, place = free_names(df, "row", "stays", "copy")
    stay = groups.select(F.col("component").alias(stays)).distinct()
    found = df.withColumn(own, row).join(stay, F.col(own) == F.col(stays))
    copy = F.row_number().over(Window.partitionBy(stays).orderBy(F.lit(0)))
    return found.withColumn(place, copy).where(F.col(place) == 1).select(*[F.col(f"`{name}`") for name in df.columns])


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    groups = near_duplicates(documents(spark, root), "doc_id", "text")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))
