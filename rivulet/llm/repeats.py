"""Removal of long byte strings that occur more than once in a corpus.

Every start of a ``LENGTH``-byte string is a suffix to compare. Suffixes are put into buckets by the hash of one of the
string's parts, which is chosen by content, so that equal strings share it. Neighbouring suffixes mostly
share a bucket and form a run:

1. a bucket with a single run, in which no part repeats, holds no repeated string;
2. runs with equal bytes in one bucket are repeated as a whole;
3. what remains are runs across the edge of a repeated passage. They are cut into ever shorter runs, which settles all
   but a few suffixes at the very edge, and these are compared one by one.

Equal means equal digests of 128 bits: among 10 ** 13 strings, the chance that any two different ones share a digest is
below one in a trillion.

Buckets are aggregated before they are shuffled, so a string found in very many documents is no obstacle. Texts are
never shuffled: what is known about the documents is written to one folder for each block of rows of an input file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import bound_batches, documents, utf8, written
from rivulet.session import new_target

LENGTH = 200
#: The part that gives a suffix its bucket, and its bytes, each time that runs are formed: that with the smallest hash, or of those whose
#: hash is divisible by ``SHARE`` the last or first one. Across the end of a passage the last parts differ, across its start
#: the first ones do. Their parts are long, as few long parts are common outside of repeated passages.
CHOICES = (("smallest", 32), ("last", 128), ("first", 128))
SHARE = 16
#: A row's number is that of its file, times 2 ** FILE_BITS, plus its place in the file; 2 ** BLOCK_BITS rows are a block.
FILE_BITS, BLOCK_BITS = 36, 14
#: Bytes handled at a time.
PART = 1 << 20
BASE = 0x9E3779B97F4A7C15
#: Columns that hold a digest.
DIGEST = ["digest", "digest_rest"]
DIGEST_SCHEMA = "digest long, digest_rest long"


def _powers(sizes: tuple[int, ...]) -> dict[int, np.uint64]:
    return {k: np.uint64(pow(BASE, k, 1 << 64)) for k in sizes}


POWERS = _powers((1, 2, 4, 8, 16, 32, 64))


def _mixed(hashes: np.ndarray, level: int = 0) -> np.ndarray:
    hashes = hashes ^ hashes >> np.uint64(32) ^ np.uint64(BASE * level & (1 << 64) - 1)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(29)


def _polynomials(raw: np.ndarray, most: int) -> dict[int, np.ndarray]:
    """Polynomial hashes of the 1, 2, 4, ... up to ``most`` bytes from each position on."""
    found, size = {1: raw.astype(np.uint64) + np.uint64(1)}, 1
    while size < most:
        found[2 * size] = found[size][:-size] * POWERS[size] + found[size][size:]
        size *= 2
    return found


def _digests(strings: Iterable[bytes]) -> list[pa.Array]:
    """The halves of the strings' 128-bit digests."""
    halves = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), np.int64).reshape(-1, 2)
    return [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy())]


def _buckets(parts: np.ndarray, choice: str, gram: int) -> np.ndarray:
    """Of each suffix, the hash of the part that is its bucket; the smallest one where no other can be chosen."""
    least, size, width = parts, 1, LENGTH - gram + 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:size - width], least[width - size:])
    if choice == "smallest":
        return least
    places, eligible = np.arange(len(parts)), parts % np.uint64(SHARE) == 0
    if choice == "first":
        chosen = np.minimum.accumulate(np.where(eligible, places, len(parts) + width)[::-1])[::-1][:len(least)]
        inside = chosen < places[:len(least)] + width
    else:
        chosen = np.maximum.accumulate(np.where(eligible, places, -1))[width - 1:]
        inside = chosen >= places[:len(least)]
    return np.where(inside, parts[np.where(inside, chosen, 0)], least)


def runs(joined: bytes, offsets: np.ndarray, counts: np.ndarray, level: int = 0) -> tuple[np.ndarray, ...]:
    """Runs of the suffixes that start in the intervals (offset, count) of some joined texts.

    Returns the interval, start, number of suffixes, bucket, and whether the bucket's part is found again in the run.
    """
    choice, gram = CHOICES[level]
    parts = _mixed(_polynomials(np.frombuffer(joined, np.uint8), gram)[gram], level)
    of = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(of)) + (offsets - np.cumsum(counts) + counts)[of]
    buckets = _buckets(parts, choice, gram)[at]
    first = np.nonzero(np.concatenate([[True], (buckets[1:] != buckets[:-1]) | (of[1:] != of[:-1])]))[0]
    suffixes = np.diff(np.append(first, len(at)))
    starts, buckets = at[first], buckets[first]
    # all parts that lie in a run's bytes, one run after the other
    inside = suffixes + LENGTH - gram
    edges = np.cumsum(inside) - inside
    places = np.arange(inside.sum()) + np.repeat(starts - edges, inside)
    again = np.add.reduceat(parts[places] == np.repeat(buckets, inside), edges, dtype=np.int64) > 1
    return of[first], starts, suffixes, buckets, again


def _is_file_scan(df: DataFrame) -> bool:
    """Whether ``df`` only chooses rows and columns of Parquet files, so that a place in a file names one row."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation" and "parquet" in plan.simpleString(1).lower()


def _rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (row, key, text). ``row`` numbers rows by their file and place in it, however a scan splits the files."""
    df = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if not _is_file_scan(df):
        df = written(df, "repeat-texts")
    path = F.col("_metadata.file_path")
    paths = sorted(r.path for r in df.select(path.alias("path")).distinct().collect())
    files = written(df.sparkSession.createDataFrame(list(enumerate(paths)), "file long, path string"), "repeat-files")
    # Spark's driver lists all input files anyway, so their table is small enough to send to every executor
    placed = df.select("key", "text", path.alias("path"), F.col("_metadata.row_index").alias("place"))
    row = F.shiftleft("file", FILE_BITS) + F.col("place")
    return placed.join(F.broadcast(files), "path").select(row.alias("row"), "key", "text")


def _known(folder: str, row: int) -> dict[int, np.ndarray]:
    """What was written about the rows of one block: (start, suffixes) by row."""
    store, base = fs.FileSystem.from_uri(f"{folder}/part={row >> BLOCK_BITS}")
    if store.get_file_info(base).type == fs.FileType.NotFound:
        return {}
    table = ds.dataset(base, filesystem=store, format="parquet").to_table(columns=["row", "start", "suffixes"])
    values = np.stack([c.to_numpy() for c in table.columns], axis=1)
    values = values[np.lexsort((values[:, 1], values[:, 0]))]
    rows, edges = np.unique(values[:, 0], return_index=True)
    return dict(zip(rows.tolist(), (v[:, 1:] for v in np.split(values, edges[1:]))))


def _write_known(df: DataFrame, job: str) -> str:
    """Write (row, start, suffixes) so that each block has a folder of its own; returns the parent folder."""
    folder = new_target(df.sparkSession, job)
    part = F.shiftright("row", BLOCK_BITS).alias("part")
    df.select("row", "start", "suffixes", part).repartition("part").write.partitionBy("part").parquet(folder)
    return folder


def _intervals(batches: Iterator[pa.RecordBatch], folder: str | None) -> Iterator[tuple]:
    """Joined bytes, and of each interval of suffixes in them its row, start in the text, offset and length.

    The intervals are those that ``folder`` lists, or else whole texts.
    """
    known, part = {}, None
    texts, found, size = [], [], 0
    for batch in batches:
        for row, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            if folder and row >> BLOCK_BITS != part:
                known, part = _known(folder, row), row >> BLOCK_BITS
            for start, count in _merged(known.get(row)) if folder else [(0, len(text) - LENGTH + 1)]:
                for begin in range(start, start + count, PART):
                    n = min(PART, start + count - begin)
                    texts.append(text[begin:begin + n + LENGTH - 1])
                    found.append((row, begin, size, n))
                    size += n + LENGTH - 1
                    if size >= PART:
                        yield b"".join(texts), *np.array(found, np.int64).T
                        texts, found, size = [], [], 0
    if found:
        yield b"".join(texts), *np.array(found, np.int64).T


def _merged(found: np.ndarray | None) -> list[tuple[int, int]]:
    """Runs that touch each other, as one."""
    if found is None:
        return []
    ends = found[:, 0] + found[:, 1]
    first = np.concatenate([[True], found[1:, 0] > ends[:-1]])
    begins, stops = found[first, 0], ends[np.append(first[1:], True)]
    return list(zip(begins.tolist(), (stops - begins).tolist()))


def _find_runs(level: int, folder: str | None):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for joined, rows, begins, offsets, counts in _intervals(batches, folder):
            of, starts, suffixes, buckets, again = runs(joined, offsets, counts, level)
            ends = (starts + suffixes + LENGTH - 1).tolist()
            columns = rows[of], begins[of] + starts - offsets[of], suffixes, buckets.view(np.int64), again
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *_digests(joined[a:b] for a, b in zip(starts.tolist(), ends))],
                                             names=["row", "start", "suffixes", "bucket", "again", *DIGEST])

    return find


def _compare_suffixes(folder: str):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for joined, rows, begins, offsets, counts in _intervals(batches, folder):
            of = np.repeat(np.arange(len(counts)), counts)
            within = np.arange(len(of)) - (np.cumsum(counts) - counts)[of]
            digests = _digests(joined[a:a + LENGTH] for a in (offsets[of] + within).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(rows[of]), pa.array(begins[of] + within), *digests], names=["row", "start", *DIGEST])

    return compare


def _settle_runs(found: DataFrame) -> DataFrame:
    """Runs (row, start, suffixes, whole, open): those repeated as a whole, and those to be looked at more closely."""
    equal = found.groupBy("bucket", *DIGEST).agg(F.count("*").alias("n"), F.max("again").alias("again"),
                                                F.min(F.struct("row", "start")).alias("first"))
    buckets = equal.groupBy("bucket").agg(F.sum("n").alias("all"), F.count("*").alias("kinds"), F.max("again").alias("any"))
    shared = buckets.where("all > 1 or any").select("bucket", "kinds")
    marked = equal.join(shared, "bucket").select("bucket", *DIGEST, "first", "kinds", (F.col("n") > 1).alias("whole"))
    # one of several equal runs stands for them all when other runs of its bucket are compared
    stands = (F.col("kinds") > 1) & (F.col("first") == F.struct("row", "start"))
    return found.join(marked, ["bucket", *DIGEST]).select("row", "start", "suffixes", "whole", (~F.col("whole") | stands).alias("open"))


def repeated_strings(rows: DataFrame) -> str:
    """Find all repeated strings in (row, text); returns the folder that lists, by block, (row, start, suffixes)."""
    bound_batches(rows.sparkSession)
    texts = rows.select("row", "text")
    folder, settled = None, []
    for level in range(len(CHOICES)):
        found = texts.mapInArrow(_find_runs(level, folder), f"row long, start long, suffixes long, bucket long, again boolean, {DIGEST_SCHEMA}")
        marks = written(_settle_runs(written(found, "repeat-runs")), "repeat-marks")
        settled.append(marks.where("whole").select("row", "start", "suffixes"))
        folder = _write_known(marks.where("open"), "repeat-open")
    single = written(texts.mapInArrow(_compare_suffixes(folder), f"row long, start long, {DIGEST_SCHEMA}"), "repeat-suffixes")
    twice = single.groupBy(*DIGEST).count().where("count > 1").select(*DIGEST)
    hits = single.join(twice, DIGEST).select("row", "start", F.lit(1).cast("long").alias("suffixes"))
    return _write_known(reduce(DataFrame.union, settled, hits), "repeat-found")


def _cut(text: bytes, found: np.ndarray | None) -> tuple[int, int, bytes]:
    """Removed bytes and spans, and the rest of the text."""
    if found is None:
        return 0, 0, text
    starts, ends = found[:, 0], np.maximum.accumulate(found[:, 0] + found[:, 1] + LENGTH - 1)
    first = np.concatenate([[True], starts[1:] > ends[:-1]])
    begins, stops = starts[first].tolist(), ends[np.append(first[1:], True)].tolist()
    rest = b"".join(text[a:b] for a, b in zip([0, *stops], [*begins, len(text)]))
    return len(text) - len(rest), len(begins), rest


def remove_repeats(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, n_bytes, n_removed, n_spans, kept), one for each row of ``df``.

    Removed is every byte covered by a string of ``LENGTH`` bytes that also starts anywhere else, in the same text or
    in another. ``kept`` holds the remaining bytes; a cut can fall inside a character. Null texts count as empty, equal
    rows as copies of each other. Anything but a selection from Parquet files is first written as such.
    """
    rows = _rows(df, key, text)
    folder = repeated_strings(rows)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, part = {}, None
        for batch in batches:
            results = []
            for row, value in zip(batch.column(0).to_pylist(), utf8(batch.column(2))):
                if row >> BLOCK_BITS != part:
                    known, part = _known(folder, row), row >> BLOCK_BITS
                results.append((len(value), *_cut(value, known.get(row))))
            columns = list(zip(*results)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = T.StructType([T.StructField(key, df.schema[key].dataType)] + [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
                          + [T.StructField("kept", T.BinaryType())])
    return rows.mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much of it repeats elsewhere, and a digest of what remains."""
    cleaned = remove_repeats(documents(spark, root), "doc_id", "text")
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
