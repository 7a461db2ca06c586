"""Previous and next rows within a key, without sending a whole key to one task.

A window ``partitionBy(key).orderBy(t)`` puts every row of a key in one task,
so a key that holds a large share of the rows stalls the job. Here the rows of
a heavy key are first cut into ranges of ``t``; ``lag`` and ``lead`` run inside
each range, and the first and last row of each range are stitched to the
neighbouring ranges through a small per-range summary (one row per range).

Heavy keys are found with a partially aggregated count. Their ranges hold
about equally many rows: the edges are approximate quantiles of ``t``, so rows
that bunch in time are spread too. Light keys form a single range.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import new_target

ROWS_PER_RANGE = 200_000
#: Ranges of one key at most; beyond it, ranges grow and are sorted with spilling.
MAX_RANGES = 10_000

_B = "_seq_range"
RANGE = _B
#: Range of the keys that are not split.
WHOLE = -1


def _order_number(c: Column, dtype: str) -> Column:
    if dtype.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if dtype == "date":
        return F.unix_date(c).cast("double")
    return c.cast("double")


def range_of(value: Column, bounds: Column) -> Column:
    """How many of the sorted ``bounds`` (an array column) lie below ``value``, by binary search; 0 for null."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(MAX_RANGES.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step)
                       .otherwise(at))


def assign_ranges(df: DataFrame, keys: list[str], order_col: str,
                  rows_per_range: int | None = None) -> DataFrame:
    """Add a range number within each key; heavy keys are split by ``order_col``, all others have range ``WHOLE``.

    Rows with equal ``order_col`` always share a range. ``rows_per_range``
    defaults to the module's ``ROWS_PER_RANGE``. Heavy keys and their edges are
    few, about one edge per ``rows_per_range`` rows, and are sent to the rows:
    a join that shuffles by key would sort all rows of a heavy key in one task.
    """
    rows_per_range = rows_per_range or ROWS_PER_RANGE
    num = _order_number(F.col(order_col), dict(df.dtypes)[order_col])
    heavy = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_range)
    most = heavy.agg(F.max("_n")).head()[0]
    if most is None:
        return df.withColumn(_B, F.lit(WHOLE).cast("bigint"))
    parts = min(MAX_RANGES, -(-most // rows_per_range))
    shares = [i / parts for i in range(1, parts)]
    edges = (df.join(F.broadcast(heavy), on=keys, how="left_semi").groupBy(*keys)
             .agg(F.percentile_approx(num, shares, 4 * parts + 100).alias("_all"), F.floor(F.lit(most) / F.count(F.lit(1))).alias("_step")))
    # the edges are those of the heaviest key; a key with a third of its rows needs every third of them
    bounds = edges.select(*keys, F.filter("_all", lambda _, i: (i + 1) % F.col("_step") == 0).alias("_bounds"))
    joined = df.join(F.broadcast(bounds), on=keys, how="left")
    ranges = F.when(F.col("_bounds").isNull(), WHOLE).otherwise(range_of(num, F.col("_bounds")))
    return joined.withColumn(_B, ranges.cast("bigint")).drop("_bounds")


def with_neighbors(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                   prev: bool = True, following: bool = True,
                   rows_per_range: int | None = None, keep_ranges: bool = False) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``order + carry`` of the adjacent rows.

    ``(keys, order)`` must identify a row. Rows with a null key are dropped
    (quarantine them first). The first order column decides ranges;
    a frame that already carries ranges from :func:`assign_ranges` (for
    example a subset of an earlier ranged frame) keeps them, which saves the
    heavy-key pass. Only split keys have neighbours in other ranges, so their
    few edges are sent to the rows, which are shuffled and sorted once.
    """
    d = df if RANGE in df.columns else assign_ranges(df, keys, order[0], rows_per_range)
    fields = list(dict.fromkeys(order + carry))
    payload = F.struct(*[F.col(c) for c in fields])
    ordkey = F.struct(*[F.col(c) for c in order])
    edge = d.where(F.col(_B) != WHOLE).groupBy(*keys, _B).agg(F.min_by(payload, ordkey).alias("_first"),
                                                              F.max_by(payload, ordkey).alias("_last"))
    w_rng = Window.partitionBy(*keys).orderBy(_B)
    edge = edge.select(*keys, _B,
                       F.lag("_last").over(w_rng).alias("_edge_prev"),
                       F.lead("_first").over(w_rng).alias("_edge_next"))
    keyed = reduce(and_, [F.col(k).isNotNull() for k in keys])
    j = d.where(keyed).join(F.broadcast(edge), on=keys + [_B], how="left")
    w_in = Window.partitionBy(*keys, _B).orderBy(*order)
    if prev:
        j = j.withColumn("_prev", F.coalesce(F.lag(payload).over(w_in), F.col("_edge_prev")))
    if following:
        j = j.withColumn("_next", F.coalesce(F.lead(payload).over(w_in), F.col("_edge_next")))
    return j.drop("_edge_prev", "_edge_next") if keep_ranges else j.drop(_B, "_edge_prev", "_edge_next")


def carry_forward(df: DataFrame, keys: list[str], order: list[str], marker: str,
                  carry: list[str], rows_per_range: int | None = None) -> DataFrame:
    """Add ``_last``: struct of ``order + carry`` of the latest marked row at or before each row.

    Rows where ``marker`` is true are the ones carried (for an as-of join:
    readings marked, probes unmarked). Rows of a heavy key are split into
    ranges; each range takes the last marked row of earlier ranges from a
    per-range summary, so no key is processed in one task.
    """
    d = assign_ranges(df, keys, order[0], rows_per_range)
    fields = list(dict.fromkeys(order + carry))
    payload = F.when(F.col(marker), F.struct(*[F.col(c) for c in fields]))
    ordkey = F.struct(*[F.col(c) for c in order])
    summary = d.where(F.col(marker)).groupBy(*keys, _B).agg(
        F.max_by(F.struct(*[F.col(c) for c in fields]), ordkey).alias("_rng_last"))
    ranges = d.select(*keys, _B).distinct()
    w_rng = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = ranges.join(summary, on=keys + [_B], how="left").select(
        *keys, _B, F.last("_rng_last", ignorenulls=True).over(w_rng).alias("_carry_in"))
    j = d.join(carry_in, on=keys + [_B], how="inner")
    w_in = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = F.last(payload, ignorenulls=True).over(w_in)
    return j.withColumn("_last", F.coalesce(local, F.col("_carry_in"))).drop(_B, "_carry_in")


def earlier_max(df: DataFrame, keys: list[str], order: list[str], value: str, rows_per_range: int | None = None) -> DataFrame:
    """Add ``_before``: the greatest ``value`` among the rows before each row of its key, null for the first.

    Intervals sorted by start show with it what earlier ones already cover. Heavy keys are split into ranges, which take
    the greatest value of earlier ranges from a summary. ``df`` is read several times, so give it stored rows.
    """
    d = assign_ranges(df, keys, order[0], rows_per_range)
    before = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    tops = d.groupBy(*keys, _B).agg(F.max(value).alias("_top"))
    carried = tops.select(*keys, _B, F.max("_top").over(before.partitionBy(*keys)).alias("_carried"))
    inside = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return d.join(carried, [*keys, _B]).withColumn("_before", F.greatest(F.max(value).over(inside), F.col("_carried"))).drop(_B, "_carried")


def numbered(df: DataFrame, key: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: each row's position within its key from 1, by ``order``, which must leave no ties between different rows.

    Rows are dealt into sorted slices of about equal size and written once. A key that fills many slices is numbered in
    each of them, starting from the number of its rows in earlier ones.
    """
    target = new_target(df.sparkSession, "numbered")
    df.repartitionByRange(F.col(key), *order).withColumn("_slice", F.spark_partition_id()).write.parquet(target)
    rows = df.sparkSession.read.schema(df.withColumn("_slice", F.lit(0)).schema).parquet(target)
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "_slice").agg(F.count("*").alias("_rows")).select(
        key, "_slice", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order))
    return rows.join(starts, [key, "_slice"]).withColumn(name, F.col("_start") + place).drop("_slice", "_start")
