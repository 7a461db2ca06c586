"""Row-level table operators: top rows, unions, duplicates, embedded entities, lookups.

Each is a plain DataFrame plan. Top-k uses ``orderBy().limit(k)`` (or
``row_number() <= k`` per group), which Spark evaluates as a per-partition
top-k before a single small merge; nothing collects a table to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def most_recent(df: DataFrame, order_by: list[str | Column], k: int,
                partition_by: list[str] | None = None, rank: str = "rank") -> DataFrame:
    """The top ``k`` rows by ``order_by`` (use ``F.desc`` for newest first).

    The order should end with a unique column so ties are broken the same way
    on every run. With ``partition_by``, the top ``k`` of every group, numbered
    ``1..k`` in ``rank``; Spark keeps only the top rows of each group per
    partition before the shuffle.
    """
    order = [_col(c) for c in order_by]
    if not partition_by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def children_of_newest(parents: DataFrame, children: DataFrame, on: list[str], modified: str,
                       n: int = 50) -> DataFrame:
    """Children of the ``n`` parents modified most recently (ties to the greater key).

    Parents may repeat (one row per version); each counts once with its
    latest ``modified``. The ``n`` chosen keys are a bounded table, so the
    semi join sends them to every task instead of shuffling the children.
    """
    latest = parents.groupBy(*on).agg(F.max(modified).alias("_modified"))
    newest = latest.orderBy(F.desc_nulls_last("_modified"), *[F.desc(c) for c in on]).limit(n).select(*on)
    return children.join(F.broadcast(newest), on=on, how="left_semi")


def union_sources(frames: Mapping[str, DataFrame], tag: str = "origin") -> DataFrame:
    """One table from several sources with the same meaning, tagged by origin.

    Columns are matched by name; a column missing from one source is null there.
    """
    out = None
    for origin, df in frames.items():
        tagged = df.select(F.lit(origin).alias(tag), *[F.col(c) for c in df.columns if c != tag])
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no sources to union")
    return out


def drop_identical_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once. Maps compare by their sorted entries.

    Spark cannot group on a map column, so each top-level map column is
    compared through ``array_sort(map_entries(...))``; two rows whose maps hold
    the same entries in any order are duplicates. Nulls compare equal.
    """
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, MapType)]
    if not maps:
        return df.dropDuplicates()
    keyed = df.withColumns({f"_sorted_{m}": F.array_sort(F.map_entries(m)) for m in maps})
    subset = [c for c in keyed.columns if c not in maps]
    return keyed.dropDuplicates(subset).drop(*[f"_sorted_{m}" for m in maps])


def embedded_dimension(df: DataFrame, path: str, entity_id: str, order_by: list[str]) -> DataFrame:
    """Distinct entities embedded in rows (one object or an array of them); the first seen wins.

    ``path`` names the embedded struct or array of structs, ``entity_id`` a
    field of it, and ``order_by`` the row columns that say which row came
    first. The result has the entity's fields.
    """
    is_array = isinstance(df.select(path).schema.fields[0].dataType, ArrayType)
    ent = F.explode(F.col(path)) if is_array else F.col(path)
    rows = df.select(ent.alias("_e"), *[F.col(c) for c in order_by])
    rows = rows.where(F.col("_e").isNotNull() & F.col(f"_e.{entity_id}").isNotNull())
    first = F.min_by(F.col("_e"), F.struct(*[F.col(c) for c in order_by]))
    return rows.groupBy(F.col(f"_e.{entity_id}").alias("_id")).agg(first.alias("_e")).select("_e.*")


def facet_counts(df: DataFrame, facet: str, record_id: str | None = None, name: str = "records") -> DataFrame:
    """One row per facet value (organisation, group, tag) with the number of records carrying it.

    ``facet`` is a column or an array column; with ``record_id`` a record that
    lists a value twice counts once.
    """
    is_array = isinstance(df.select(facet).schema.fields[0].dataType, ArrayType)
    value = F.explode(F.col(facet)) if is_array else F.col(facet)
    rows = df.select(value.alias("value"), *([F.col(record_id)] if record_id else []))
    rows = rows.where(F.col("value").isNotNull())
    agg = F.count_distinct(record_id) if record_id else F.count(F.lit(1))
    return rows.groupBy("value").agg(agg.alias(name))


def attach_details(df: DataFrame, details: DataFrame, on: list[str],
                   order: list[str] | None = None) -> DataFrame:
    """Each row with its optional details; detail columns are null when there are none.

    Details should hold one row per key; with ``order`` the greatest row per
    key is taken first (aggregated before the join, so a key with many detail
    rows does not multiply the rows).
    """
    if order:
        body = F.struct(*[F.col(c) for c in details.columns])
        details = details.groupBy(*on).agg(F.max_by(body, F.struct(*[F.col(c) for c in order])).alias("_d")) \
            .select("_d.*")
    return df.join(details, on=on, how="left")


def flatten_paths(df: DataFrame, mapping: Mapping[str, str], keep: list[str] | None = None) -> DataFrame:
    """Top-level columns from nested paths (``{"author_login": "author.login"}``).

    A missing parent gives null, not an error.
    """
    cols = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*cols, *[F.col(p).alias(n) for n, p in mapping.items()])


def stamp_lineage(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Constant lineage columns (source, parent keys, ingestion time) added to every row."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})
