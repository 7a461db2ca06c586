"""Shared helpers: tables of texts, bounded Arrow batches and written intermediate tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rivulet.session import new_target, read_table, shared_dir, ship_code

#: Bytes of one Arrow batch sent to a Python task, so that long texts do not add up in its memory.
BATCH_BYTES = 16 << 20

#: Words everywhere in this package: runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table ``<root>/documents.parquet``."""
    return read_table(spark, root, "documents")


def bound_batches(spark: SparkSession) -> None:
    """Prepare a session for Arrow functions: batches limited by bytes as well as by rows, code sent along."""
    ship_code()
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null gives an empty text."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [value or b"" for value in column.cast(kind).to_pylist()]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, made longer than every column name of ``df`` so that they clash with none."""
    longest = max(map(len, df.columns))
    return [name + "_" * longest for name in names]


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read the stored rows instead of repeating the work, also after an executor is lost.
    """
    path = new_target(df.sparkSession, job)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored through ``checkpoint()`` in the shared folder, its lineage cut."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
