"""Landed export files and paged child reads: zip archives, sheet grids, report pages, child fetches.

Python runs on executors only to open archives and to call a caller's fetch
function; everything else is Spark expressions.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.session import ship_code


# ----------------------------------------------------------------- zipped exports


def _first_json_member(batches, path_col: str, content_col: str):
    import io
    import zipfile

    import pyarrow as pa

    schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("text", pa.string()),
                        ("error", pa.string())])
    for batch in batches:
        d = batch.to_pydict()
        out = {"archive": [], "member": [], "text": [], "error": []}
        for path, content in zip(d[path_col], d[content_col]):
            member, text, error = None, None, None
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    names = [n for n in zf.namelist() if n.lower().endswith(".json")]
                    if names:
                        member = names[0]
                        text = zf.read(member).decode("utf-8")
                    else:
                        error = "no json member"
            except (zipfile.BadZipFile, UnicodeDecodeError, TypeError) as exc:
                error = f"{type(exc).__name__}: {exc}"
            for k, v in (("archive", path), ("member", member), ("text", text), ("error", error)):
                out[k].append(v)
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def read_zipped_export(archives: DataFrame, array: str = "responses", path_col: str = "path",
                       content_col: str = "content") -> DataFrame:
    """One row per element of ``array`` in the first ``.json`` member of each archive.

    ``archives`` has the ``binaryFile`` layout (``path``, ``content``). Archives
    are opened in executor tasks; the JSON is parsed by Spark. Output:
    ``archive, member, position, record`` (the element as JSON text), plus
    one row with ``record`` null and an ``error`` for unreadable archives.
    """
    ship_code()
    members = archives.select(path_col, content_col).mapInArrow(
        lambda it: _first_json_member(it, path_col, content_col),
        "archive string, member string, text string, error string")
    parsed = F.from_json(F.col("text"), f"struct<{array}:array<string>>")[array]
    ok = members.where(F.col("error").isNull()).select(
        "archive", "member", F.posexplode_outer(parsed).alias("position", "record"), F.lit(None).cast("string").alias("error"))
    bad = members.where(F.col("error").isNotNull()).select(
        "archive", "member", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("record"),
        "error")
    return ok.unionByName(bad)


def read_zipped_exports(spark: SparkSession, folder: str, array: str = "responses") -> DataFrame:
    """Read every ``*.zip`` archive under ``folder`` (recursively) and unnest ``array``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip") \
        .option("recursiveFileLookup", "true").load(folder)
    return read_zipped_export(files, array)


# ----------------------------------------------------------------- sheet grids


def sanitize_name(name: Column, position: Column) -> Column:
    """Column name from a header cell: runs of non-alphanumerics become ``_``; blank is ``_col<i>``."""
    clean = F.regexp_replace(F.coalesce(name, F.lit("")), r"[^\p{L}\p{N}]+", "_")
    return F.when(F.trim(F.coalesce(name, F.lit(""))) == "", F.concat(F.lit("_col"), position.cast("string"))) \
        .otherwise(clean)


def grid_to_table(cells: DataFrame, sheet: str, row_index: str, values: str, header_row: int = 1) -> DataFrame:
    """A sheet grid as a long table ``sheet, row_index, column, value``.

    ``cells`` holds one row per grid row with an array of cell texts. The
    header row gives the column names; data rows start after it; short rows
    are padded with ``""``. Only the header row of each sheet is joined back,
    so no sheet is gathered in one place.
    """
    header = cells.where(F.col(row_index) == header_row).select(
        sheet, F.transform(values, lambda x, i: sanitize_name(x, i)).alias("_names"))
    data = cells.where(F.col(row_index) > header_row).join(header, on=sheet, how="inner")
    zipped = F.transform("_names", lambda n, i: F.struct(n.alias("column"),
                                                         F.coalesce(F.get(F.col(values), i), F.lit("")).alias("value")))
    return data.select(sheet, row_index, F.inline(zipped))


#: Stands between cells while a line is split; Unicode reserves this code point for such internal use.
SEPARATOR = "\uffff"


def csv_cells(line: Column) -> Column:
    """One CSV text line as an array of cells, however many it has.

    Commas inside double quotes do not split; a quoted cell loses its quotes
    and ``""`` inside it becomes ``"``. An empty unquoted cell is null and a
    quoted empty cell is ``""``. A leading byte-order mark is dropped.
    """
    # every second part between quotes lies outside of them; only its commas separate cells
    parts = F.split(F.regexp_replace(line, "^\ufeff", ""), '"')
    marked = F.transform(parts, lambda x, i: F.when(i % 2 == 0, F.replace(x, F.lit(","), F.lit(SEPARATOR))).otherwise(x))
    cells = F.split(F.array_join(marked, '"'), SEPARATOR)

    def cell(c: Column) -> Column:
        quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
        inner = F.regexp_replace(F.substring(c, F.lit(2), F.length(c) - 2), '""', '"')
        return F.when(quoted, inner).when(c != "", c)

    return F.when(line.isNotNull(), F.transform(cells, cell))


def split_csv_lines(lines: DataFrame, line: str) -> DataFrame:
    """CSV text lines to an array of cells (quoted cells may hold commas), every cell kept."""
    return lines.withColumn("cells", csv_cells(F.col(line)))


# ----------------------------------------------------------------- report responses


def decode_report_rows(pages: DataFrame, body: str, dimensions: list[tuple[str, str]],
                       metrics: list[tuple[str, str]]) -> DataFrame:
    """Positional report rows to named, typed columns.

    ``body`` is a report response ``{rows: [{dimensionValues: [{value}],
    metricValues: [{value}]}]}``. Dimension types: ``string`` or ``date``
    (``YYYYMMDD``); metric types: ``bigint`` or ``double``. A short row, an
    empty value or text that does not parse gives null.
    """
    row_type = "struct<rows:array<struct<dimensionValues:array<struct<value:string>>," \
               "metricValues:array<struct<value:string>>>>>"
    rows = pages.select("*", F.posexplode(F.from_json(F.col(body), row_type)["rows"]).alias("row_no", "_r"))
    cols = []
    for i, (name, kind) in enumerate(dimensions):
        text = F.nullif(F.get(F.col("_r.dimensionValues"), i)["value"], F.lit(""))
        cols.append((C.to_date_compact(text) if kind == "date" else text).alias(name))
    for i, (name, kind) in enumerate(metrics):
        text = F.get(F.col("_r.metricValues"), i)["value"]
        cols.append((C.to_long(text) if kind == "bigint" else C.to_double(text)).alias(name))
    keep = [c for c in pages.columns if c != body]
    return rows.select(*keep, "row_no", *cols)


# ----------------------------------------------------------------- child fetches


class Throttled(Exception):
    """Raised by a fetch function when the source asks the caller to slow down."""

    def __init__(self, retry_after: float = 1.0):
        super().__init__(f"throttled, retry after {retry_after}s")
        self.retry_after = retry_after


def _fetch_partition(batches, keys: list[str], fetch: Callable[[dict], Iterable[dict]], retries: int,
                     backoff: float):
    import pyarrow as pa

    schema = pa.schema([(k, pa.string()) for k in keys] + [("position", pa.int64()), ("child", pa.string()),
                                                            ("error", pa.string())])
    for batch in batches:
        out = {k: [] for k in keys} | {"position": [], "child": [], "error": []}

        def emit(parent, pos, child, error):
            for k in keys:
                out[k].append(None if parent[k] is None else str(parent[k]))
            out["position"].append(pos)
            out["child"].append(child)
            out["error"].append(error)

        for parent in batch.to_pylist():
            attempt, done = 0, False
            while not done:
                children = []
                try:
                    children = [json.dumps(c, separators=(",", ":")) for c in fetch(parent)]
                    for pos, child in enumerate(children):
                        emit(parent, pos, child, None)
                    done = True
                except Throttled as exc:
                    attempt += 1
                    if attempt > retries:
                        emit(parent, None, None, f"throttled after {retries} retries")
                        done = True
                    else:
                        time.sleep(min(exc.retry_after, backoff * 2 ** (attempt - 1)))
                except Exception as exc:  # an inaccessible parent is reported, the others still load
                    emit(parent, None, None, f"{type(exc).__name__}: {exc}")
                    done = True
        yield pa.RecordBatch.from_pydict(out, schema=schema)


def fetch_children(parents: DataFrame, keys: list[str], fetch: Callable[[dict], Iterator[dict]],
                   tasks: int | None = None, retries: int = 5, backoff: float = 0.5) -> DataFrame:
    """For each parent, page through its children with ``fetch`` and stamp the parent keys.

    ``fetch(parent)`` yields child records (dicts) and may raise
    :class:`Throttled`; it is retried with exponential backoff. Any other
    error marks the parent inaccessible: one row with ``error`` set and no
    child. Parents are spread over ``tasks`` partitions, which also bounds
    the number of concurrent requests. Output: keys, ``position``, ``child``
    (JSON text), ``error``.
    """
    ship_code()
    n = tasks or parents.sparkSession.sparkContext.defaultParallelism
    return parents.select(*keys).repartition(n, *keys).mapInArrow(
        lambda it: _fetch_partition(it, keys, fetch, retries, backoff),
        ", ".join(f"{k} string" for k in keys) + ", position bigint, child string, error string")
