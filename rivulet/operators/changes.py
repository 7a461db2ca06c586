"""Change application: type 1 and type 2 tables from change feeds and snapshots.

Ordering rules (shared by every operator here):

* events of one key are ordered by the sequence columns;
* at an equal sequence a delete comes after an upsert;
* remaining ties are broken by the caller's tie-breaker columns (for landed
  records, the payload text), so the result never depends on arrival order;
* within one sequence value only the last event counts.

Type 1 reduces each key with ``groupBy(keys).agg(max_by(...))``, which Spark
aggregates partially on the map side, so a key that holds a large share of the
rows is pre-reduced before the shuffle. Type 2 needs the previous and next
event of each key; :mod:`rivulet.operators.sequence` supplies them without
moving a whole key into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from rivulet.operators.sequence import RANGE, assign_ranges, with_neighbors

IS_DELETE = "is_delete"


def _cols(names: list[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _orderable(t: DataType) -> bool:
    if isinstance(t, (MapType, VariantType)):
        return False
    if isinstance(t, StructType):
        return all(_orderable(f.dataType) for f in t.fields)
    if isinstance(t, ArrayType):
        return _orderable(t.elementType)
    return True


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest.

    When every column can be ordered, the row is packed once as
    ``struct(order..., rest...)`` and reduced with ``max``, so a wide ordering
    column (a payload used as tie-breaker) is held once per aggregation buffer
    rather than twice as with ``max_by(row, order)``.
    """
    rest = [c for c in df.columns if c not in order]
    if all(_orderable(f.dataType) for f in df.schema.fields):
        packed = F.max(F.struct(*_cols(order), *_cols(rest)))
    else:
        packed = F.max_by(F.struct(*_cols(df.columns)), F.struct(*_cols(order)))
    return df.groupBy(*keys).agg(packed.alias("_w")).select(*[F.col("_w")[c].alias(c) for c in df.columns])


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are least, nulls last."""
    by = F.struct(*[c for name in order for c in (F.col(name).isNull().alias(f"{name}_null"), F.col(name))])
    first = df.groupBy(*keys).agg(F.min_by(F.struct(*_cols(df.columns)), by).alias("_w"))
    return first.select(*[F.col("_w")[c].alias(c) for c in df.columns])


def cdc_latest(changes: DataFrame, keys: list[str], sequence_by: list[str],
               tiebreak: list[str] | None = None) -> DataFrame:
    """Type 1: the change with the greatest sequence per key."""
    return latest_per_key(changes, keys, sequence_by + (tiebreak or []))


def cdc_latest_with_deletes(changes: DataFrame, deletes: DataFrame, keys: list[str],
                            sequence_by: list[str], tiebreak: list[str] | None = None,
                            keep_tombstones: bool = False) -> DataFrame:
    """Type 1 from a change feed plus a tombstone feed.

    A key whose last event is a delete is absent. With ``keep_tombstones`` the
    state keeps those keys with ``is_delete = true``, so that a later, older
    upsert applied to the state cannot revive them.
    """
    events = (changes.withColumn(IS_DELETE, F.lit(False))
              .unionByName(deletes.withColumn(IS_DELETE, F.lit(True)), allowMissingColumns=True))
    state = latest_per_key(events, keys, sequence_by + [IS_DELETE] + (tiebreak or []))
    if keep_tombstones:
        return state
    return state.where(~F.col(IS_DELETE)).drop(IS_DELETE)


def history_from_events(events: DataFrame, keys: list[str], sequence: str, values: list[str],
                        tiebreak: list[str] | None = None,
                        is_delete: str | None = None) -> DataFrame:
    """Type 2 versions from upserts and deletes.

    An upsert equal to the open version (nulls equal) changes nothing; any
    other upsert closes the open version at its sequence and opens a new one;
    a delete closes the open version and opens none. Output: keys, values,
    ``valid_from``, ``valid_to`` (null while open) and ``is_current``.
    """
    tiebreak = tiebreak or []
    ev = events if is_delete else events.withColumn("_del", F.lit(False))
    delete_col = is_delete or "_del"
    ev = ev.select(*_cols(keys), F.col(sequence).alias("_seq"), F.col(delete_col).alias("_del"),
                   F.struct(*_cols(values)).alias("_vals"), *_cols(tiebreak))
    # Ranges are assigned before the same-sequence reduction: a range depends only on the key and the
    # sequence value, so every reduced row keeps its range, and the heavy-key count reads the events
    # without re-running the reduction's shuffle (counting before it only splits keys sooner).
    ev = assign_ranges(ev, keys, "_seq")
    # only the last event at one sequence value counts
    ev = latest_per_key(ev, keys + ["_seq"], ["_del"] + tiebreak).select(*keys, "_seq", "_del", "_vals", RANGE)
    ev = with_neighbors(ev, keys, ["_seq"], ["_del", "_vals"], following=False, keep_ranges=True)
    p = F.col("_prev")
    opens = ~F.col("_del") & (p.isNull() | p["_del"] | ~F.col("_vals").eqNullSafe(p["_vals"]))
    closes = F.col("_del") & p.isNotNull() & ~p["_del"]
    marks = ev.where(opens | closes).select(*keys, "_seq", "_del", "_vals", RANGE)
    marks = with_neighbors(marks, keys, ["_seq"], [], prev=False)
    versions = marks.where(~F.col("_del"))
    return versions.select(*_cols(keys), "_vals.*", F.col("_seq").alias("valid_from"),
                           F.col("_next._seq").alias("valid_to"),
                           F.col("_next").isNull().alias("is_current"))


def cdc_history(changes: DataFrame, keys: list[str], sequence_by: str, values: list[str],
                tiebreak: list[str] | None = None) -> DataFrame:
    """Type 2 from a change feed: one row per version with a validity interval."""
    return history_from_events(changes, keys, sequence_by, values, tiebreak)


def cdc_history_with_deletes(changes: DataFrame, deletes: DataFrame, keys: list[str],
                             sequence_by: str, values: list[str],
                             tiebreak: list[str] | None = None) -> DataFrame:
    """Type 2 from changes and tombstones: a delete closes the open version."""
    events = (changes.withColumn(IS_DELETE, F.lit(False))
              .unionByName(deletes.withColumn(IS_DELETE, F.lit(True)), allowMissingColumns=True))
    return history_from_events(events, keys, sequence_by, values, tiebreak, is_delete=IS_DELETE)


def dedupe_snapshot_rows(snapshot: DataFrame, keys: list[str], values: list[str],
                         extra_keys: list[str] | None = None) -> DataFrame:
    """One row per key of a snapshot: the greatest values in order, nulls lowest."""
    group = (extra_keys or []) + keys
    return latest_per_key(snapshot, group, values)


def snapshot_apply(previous: DataFrame, current: DataFrame, keys: list[str],
                   values: list[str]) -> DataFrame:
    """Compare two full listings: keys classed insert, update, delete or unchanged.

    Output: keys, values from ``current`` (null for deletes) and ``change``.
    """
    cur = current.select(*_cols(keys), F.struct(*_cols(values)).alias("_cur"))
    prev = previous.select(*_cols(keys), F.struct(*_cols(values)).alias("_prev"))
    j = cur.join(prev, on=keys, how="full_outer")
    change = (F.when(F.col("_prev").isNull(), "insert")
              .when(F.col("_cur").isNull(), "delete")
              .when(F.col("_cur").eqNullSafe(F.col("_prev")), "unchanged")
              .otherwise("update"))
    out = j.select(*_cols(keys), *[F.col("_cur")[v].alias(v) for v in values], change.alias("change"))
    return out



def snapshot_changes(snapshots: DataFrame, keys: list[str], version: str, values: list[str]) -> DataFrame:
    """Every successive pair of snapshots compared, as :func:`snapshot_apply` does for one pair.

    ``snapshots`` holds one row per key and snapshot (deduplicate first).
    Output: ``previous_version``, ``version``, keys, values from the later
    snapshot (null for deletes) and ``change``. Each row meets its key's row of
    the next snapshot in one join on ``(keys, pair)``, so a key present in
    many snapshots is spread over many pairs. The snapshot index has one row per
    snapshot; Spark chooses how to join it.
    """
    index = snapshots.select(version).distinct().cache()
    n = index.count()
    index = index.withColumn("_idx", F.row_number().over(Window.orderBy(version)) - 1)
    idx = index
    rows = snapshots.join(idx, on=version).select(*_cols(keys), "_idx", F.struct(*_cols(values)).alias("_vals"))
    cur = rows.where(F.col("_idx") >= 1).select(*keys, F.col("_idx").alias("_pair"), F.col("_vals").alias("_cur"))
    prev = rows.where(F.col("_idx") < n - 1).select(*keys, (F.col("_idx") + 1).alias("_pair"),
                                                     F.col("_vals").alias("_prev"))
    j = cur.join(prev, on=keys + ["_pair"], how="full_outer")
    change = (F.when(F.col("_prev").isNull(), "insert")
              .when(F.col("_cur").isNull(), "delete")
              .when(F.col("_cur").eqNullSafe(F.col("_prev")), "unchanged")
              .otherwise("update"))
    names = index.select(F.col("_idx").alias("_pair"), F.col(version))
    prev_names = index.select((F.col("_idx") + 1).alias("_pair"), F.col(version).alias("previous_" + version))
    out = j.join(names, on="_pair").join(prev_names, on="_pair")
    return out.select("previous_" + version, version, *_cols(keys),
                      *[F.col("_cur")[v].alias(v) for v in values], change.alias("change"))


def as_of(history: DataFrame, at: Column, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """The version of each key valid at instant ``at`` in a type 2 table (``[valid_from, valid_to)``).

    Keys deleted or not yet created at ``at`` are absent. This is a filter, so
    over a table partitioned or sorted by ``valid_from`` it prunes files.
    """
    return history.where((F.col(valid_from) <= at) & (F.col(valid_to).isNull() | (F.col(valid_to) > at)))

def snapshot_history(snapshots: DataFrame, keys: list[str], version: str, taken_at: str,
                     values: list[str]) -> DataFrame:
    """Type 2 from successive full snapshots; absence from a snapshot closes a version.

    ``snapshots`` holds one row per key and snapshot (deduplicate first). The
    snapshot index has one row per snapshot; Spark chooses how to join it.
    """
    index = snapshots.groupBy(version).agg(F.min(taken_at).alias("_taken")).cache()
    n = index.count()
    index = index.withColumn("_idx", F.row_number().over(Window.orderBy(version)) - 1)
    idx = index.select(version, "_idx", "_taken")
    last_idx = n - 1
    present = snapshots.join(idx, on=version).select(*_cols(keys), "_idx", "_taken", *_cols(values))
    nb = with_neighbors(present.select(*keys, "_idx"), keys, ["_idx"], [], prev=False)
    gone = nb.where((F.col("_next").isNull() & (F.col("_idx") < last_idx)) |
                    (F.col("_next._idx") > F.col("_idx") + 1))
    next_time = index.select((F.col("_idx") - 1).alias("_idx"), F.col("_taken").alias("_gone_at"))
    deletes = gone.join(next_time, on="_idx").select(*_cols(keys), F.col("_gone_at").alias("_taken"))
    upserts = present.select(*_cols(keys), "_taken", *_cols(values))
    events = (upserts.withColumn(IS_DELETE, F.lit(False))
              .unionByName(deletes.withColumn(IS_DELETE, F.lit(True)), allowMissingColumns=True))
    return history_from_events(events, keys, "_taken", values, is_delete=IS_DELETE)


def archived_to_deletes(df: DataFrame, archived: str, archived_at: str, updated_at: str,
                        since: Column | None = None) -> DataFrame:
    """Archived records become tombstones sequenced by their archive time.

    Adds ``is_delete`` and ``event_at`` (archive time, else the update time, for
    archived rows; the update time otherwise). With ``since``, only events
    newer than the cursor are kept.
    """
    is_del = F.coalesce(F.col(archived), F.lit(False))
    at = F.when(is_del, F.coalesce(F.col(archived_at), F.col(updated_at))).otherwise(F.col(updated_at))
    out = df.withColumn(IS_DELETE, is_del).withColumn("event_at", at)
    if since is not None:
        out = out.where(F.col("event_at") > since)
    return out


def split_soft_deletes(df: DataFrame, is_deleted: Column) -> tuple[DataFrame, DataFrame]:
    """Separate inline delete markers from upserts: ``(upserts, tombstones)``."""
    flagged = df.withColumn("_soft_del", F.coalesce(is_deleted, F.lit(False)))
    return (flagged.where(~F.col("_soft_del")).drop("_soft_del"),
            flagged.where(F.col("_soft_del")).drop("_soft_del"))


def restate_recent(target: DataFrame, fresh: DataFrame, keys: list[str], date_col: str,
                   first_day: Column, last_day: Column) -> DataFrame:
    """Replace a lookback window of a dated table by a fresh computation.

    Target rows outside ``[first_day, last_day]`` stay unless a fresh row has
    their key; all fresh rows are written, and target rows inside the window
    without a fresh row are dropped.
    """
    in_window = F.col(date_col).between(first_day, last_day)
    kept = target.where(~in_window).join(fresh.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(fresh)


def history_to_changes(log: DataFrame, history_id: str, added: str, deleted: str,
                       grain: str = "message") -> DataFrame:
    """Added and deleted ids from a nested history log.

    Each log row holds arrays of ``{message: {id, threadId}}`` entries that
    were added or deleted at ``history_id`` (a numeric sequence sent as text).
    At ``message`` grain the output is every distinct added id and the first
    deletion of each deleted id; at ``thread`` grain ids are thread ids, and
    deleting any message of a thread tombstones the thread. Output:
    ``change`` ('added' or 'deleted'), ``id``, ``history_id`` (bigint).
    """
    seq = F.col(history_id).cast("decimal(38,0)").cast("bigint")
    pick = "threadId" if grain == "thread" else "id"

    def ids(col: str, change: str) -> DataFrame:
        return log.select(seq.alias("history_id"), F.explode(col).alias("_e")) \
            .select(F.lit(change).alias("change"), F.col("_e.message")[pick].alias("id"), "history_id") \
            .where(F.col("id").isNotNull())

    adds = ids(added, "added").groupBy("change", "id").agg(F.min("history_id").alias("history_id"))
    dels = ids(deleted, "deleted").groupBy("change", "id").agg(F.min("history_id").alias("history_id"))
    return adds.unionByName(dels)
