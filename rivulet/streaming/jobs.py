"""Structured Streaming jobs: append, catch-up, upsert, history and overlap dedupe.

Every job reads a stream, keeps its progress in a checkpoint folder, and
survives a stop or a lost executor: the file sink and the versioned tables of
:mod:`rivulet.streaming.tables` are idempotent per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.operators import changes as CH
from rivulet.streaming import tables

#: Tables written beside a job's target, such as rejected rows: a folder and what of each micro-batch goes there. A
#: replayed batch replaces its own version, so nothing is written twice.
Sides = dict[str, Callable[[DataFrame], DataFrame]]


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def append_to_parquet(stream: DataFrame, target: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Append every row to a Parquet table (no keys, no deduplication), exactly once."""
    w = stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _trigger(w, available_now).start()


def catch_up(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Drain what exists when the run starts, in bounded micro-batches, then stop.

    ``availableNow`` freezes the end position at start; the source's own
    limit (``maxFilesPerTrigger`` or ``maxBytesPerTrigger``) bounds each batch.
    """
    return append_to_parquet(stream, target, checkpoint, available_now=True)


def _write_sides(batch: DataFrame, batch_id: int, sides: Sides | None) -> None:
    for path, rows in (sides or {}).items():
        rows(batch).write.mode("overwrite").parquet(tables.version_path(path, batch_id))


def dedupe_overlap(stream: DataFrame, target: str, checkpoint: str, keys: list[str], order: list[str],
                   delay: str, available_now: bool = True) -> StreamingQuery:
    """Append the first delivery of each key; drop re-deliveries within ``delay`` (an interval such as ``3 days``).

    Of several deliveries in one micro-batch the least by ``order`` counts, whose first column is the delivery time.
    Earlier batches are only compared as far back as ``delay`` before the batch's own first delivery, so the rows
    looked up stay bounded however long the stream runs.
    """
    at, reach = order[0], F.expr(f"INTERVAL {delay}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        first = CH.earliest_per_key(batch, keys, order)
        log = tables.read_log(batch.sparkSession, target, upto=batch_id - 1)
        if log is not None:
            begin = batch.agg((F.min(at) - reach).alias("begin")).head()[0]
            seen = log.where(F.col(at) >= F.lit(begin)).select(*[F.col(k).alias(f"seen_{k}") for k in keys], F.col(at).alias("seen_at"))
            same = [F.col(k) == F.col(f"seen_{k}") for k in keys]
            first = first.join(seen, [*same, F.col(at) <= F.col("seen_at") + reach], "left_anti")
        first.write.mode("overwrite").parquet(tables.version_path(target, batch_id))

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def keyed_upsert(stream: DataFrame, target: str, checkpoint: str, keys: list[str], order: list[str],
                 prepare: Callable[[DataFrame], DataFrame] | None = None,
                 pick: Callable[[DataFrame, list[str], list[str]], DataFrame] = CH.latest_per_key,
                 sides: Sides | None = None, available_now: bool = True) -> StreamingQuery:
    """Type 1 table kept across micro-batches: the greatest ``order`` per key wins, or what ``pick`` chooses.

    Each batch is reduced to one row per key and merged into the buckets of its keys, so batch order and late rows do
    not change the result. Tombstones stay in the table (hidden on read by :func:`read_upserted`) so an older, late
    upsert cannot revive a key. Rows with a null key are not supported.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_sides(batch, batch_id, sides)
        tables.merge(prepare(batch) if prepare else batch, target, batch_id, keys, lambda rows: pick(rows, keys, order))

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_upserted(spark, target: str, keys: list[str], order: list[str], is_delete: str | None = None,
                  pick: Callable[[DataFrame, list[str], list[str]], DataFrame] = CH.latest_per_key) -> DataFrame:
    """Current rows of a table kept by :func:`keyed_upsert` (tombstones hidden)."""
    df = tables.read_merged(spark, target, lambda rows: pick(rows, keys, order))
    return df.where(~F.col(is_delete)).drop(is_delete) if is_delete else df


#: Number of the run that computed a key's history.
_RUN = "_run"


def _newest_run(keys: list[str]) -> tables.Combine:
    """Of each key only the rows of the last run that computed it."""
    return lambda rows: rows.join(rows.groupBy(*keys).agg(F.max(_RUN).alias(_RUN)), [*keys, _RUN], "left_semi")


def keyed_history(stream: DataFrame, log_root: str, target: str, checkpoint: str, keys: list[str],
                  history: Callable[[DataFrame], DataFrame],
                  prepare: Callable[[DataFrame], DataFrame] | None = None,
                  sides: Sides | None = None, available_now: bool = True) -> StreamingQuery:
    """Type 2 table kept across micro-batches, correct under late changes.

    Each batch adds its rows to an uncollapsed change log. The history of the keys it touched is then recomputed from
    the log's buckets that hold them, and replaces what the table had of these keys; see :func:`read_history`.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_sides(batch, batch_id, sides)
        rows = prepare(batch) if prepare else batch
        tables.merge(rows, log_root, batch_id, keys, lambda log: log)
        touched = rows.select(*keys).distinct()
        buckets = [r[0] for r in touched.select(tables.bucket_of(keys)).distinct().collect()]
        log = tables.read_merged(rows.sparkSession, log_root, lambda log: log, batch_id + 1, buckets)
        fresh = history(log.join(touched, on=keys, how="left_semi")).withColumn(_RUN, F.lit(batch_id).cast("long"))
        tables.merge(fresh, target, batch_id, keys, _newest_run(keys))

    w = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now).start()


def read_history(spark, target: str, keys: list[str]) -> DataFrame:
    """The versions in a table kept by :func:`keyed_history`."""
    return tables.read_merged(spark, target, _newest_run(keys)).drop(_RUN)
