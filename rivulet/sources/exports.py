"""Export files and paged responses as tables: CSV, JSON Lines and response envelopes.

All three are Spark reads plus Column expressions; files are split across
tasks by Spark's file sources (a multi-line CSV is read one file per task).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json import elements, get_variant, parse_any, parse_object

# byte-order mark that some exporters put before the header
BOM = "\ufeff"


def export_column_name(header: str) -> str:
    """Header text as a column name: byte-order mark removed, trimmed, lower case, spaces as ``_``."""
    return re.sub(r"\s+", "_", header.replace(BOM, "").strip().lower())


def read_csv_export(spark: SparkSession, path: str | list[str], schema: str | None = None) -> DataFrame:
    """CSV export files with a header row; an empty cell is null.

    Quoted cells may span lines. Column names are normalised by
    :func:`export_column_name`. Without ``schema`` every column is text (typing
    is left to the coercion functions); with it, columns are cast by name and
    a cell that does not fit is null.
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").csv(path))
    df = raw.toDF(*[export_column_name(c) for c in raw.columns])
    if schema is None:
        return df
    from pyspark.sql.types import StructType

    st = StructType.fromDDL(schema)
    return df.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in df.columns
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in st.fields])


def read_jsonl_export(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """JSON Lines export files as ``(good, bad)``.

    Blank lines are skipped. ``good`` has ``file_name, line, record`` (the
    object as a variant); ``bad`` has ``file_name, line`` of every non-blank
    line that is not a JSON object, so a caller can count and report them.
    """
    lines = spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))
    lines = lines.where(F.trim(F.col("line")) != "").withColumn("record", parse_object(F.col("line")))
    return (lines.where(F.col("record").isNotNull()),
            lines.where(F.col("record").isNull()).drop("record"))


def unnest_pages(pages: DataFrame, body: str, path: list[str | int], item: list[str | int] | None = None,
                 keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """One row per element of the array at ``path`` inside each response body.

    ``path`` is the envelope's array (``["entry"]``, ``["d", "results"]``,
    ``["results"]``, ``["value"]``); ``item`` optionally selects a field of each
    element (``["resource"]``). The body is parsed once per page. ``keep`` names
    page columns carried to every element; ``position`` adds the element's index.
    Pages whose body is not JSON or lacks the array give no rows.
    """
    keep = keep if keep is not None else [c for c in pages.columns if c != body]
    arr = elements(parse_any(F.col(body)), path)
    cols: list[Column] = [F.col(c) for c in keep]
    if position:
        rows = pages.select(*cols, F.posexplode(arr).alias(position, "_item"))
    else:
        rows = pages.select(*cols, F.explode(arr).alias("_item"))
    value = get_variant(F.col("_item"), item) if item else F.col("_item")
    return rows.select(*keep, *([position] if position else []), value.alias("record"))
