"""Jobs over landed change records of one source with four tables.

``change_records`` holds records landed from paged reads: ``source_table``,
``feed`` (``changes`` or ``deletes``), ``record_key``, ``cursor_at`` (the
record's cursor extracted at landing), ``payload`` (JSON text), ``read_batch``
and ``fetched_at``. The descriptors below declare each table's key, cursor,
mode and typed schema.

Landed rows with no key, no cursor or a payload that is not a JSON object are
quarantined (written aside with their table), never silently dropped.
"""

from __future__ import annotations

import datetime as dt
import functools
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import coerce as C
from rivulet.functions.conform import conform
from rivulet.functions.json import get_text, get_variant, parse_object
from rivulet.operators import changes as CH
from rivulet.operators.sequence import carry_forward
from rivulet.operators.sync import replay_runs, sync
from rivulet.session import ensure_utc, new_target, read_table


@dataclass(frozen=True)
class TableDescriptor:
    """Key, cursor field, mode and declared payload schema of one source table."""

    name: str
    key: str | None
    cursor_field: str
    mode: str  # 'append', 'scd1', 'scd1_deletes' or 'scd2'
    schema: T.StructType = field(compare=False)


USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType(), False),
    T.StructField("user_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
METRIC_VALUE = T.StructType([
    T.StructField("count", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("measure", T.DoubleType()),
])
METRICS_SCHEMA = T.StructType([
    T.StructField("metric_id", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("value", METRIC_VALUE),
    T.StructField("host", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])
EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType(), False),
    T.StructField("event_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

DESCRIPTORS = {
    "events": TableDescriptor("events", None, "created_at", "append", EVENTS_SCHEMA),
    "users": TableDescriptor("users", "user_id", "updated_at", "scd1", USERS_SCHEMA),
    "orders": TableDescriptor("orders", "order_id", "updated_at", "scd1_deletes", ORDERS_SCHEMA),
    "metrics": TableDescriptor("metrics", "metric_id", "updated_at", "scd2", METRICS_SCHEMA),
}

# Key field of each table inside the payload.
KEY_FIELDS = {"events": "event_id", "users": "user_id", "orders": "order_id", "metrics": "metric_id"}


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed change records table under ``root``."""
    return read_table(spark, root, "change_records")


def is_valid(df: DataFrame) -> Column:
    """A landed row is usable when it has a key, a cursor and a JSON-object payload."""
    return (F.col("record_key").isNotNull() & F.col("cursor_at").isNotNull()
            & parse_object(F.col("payload")).isNotNull())


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)``; quarantined rows carry a ``reason``."""
    reason = (F.when(F.col("record_key").isNull(), "null_key")
              .when(F.col("cursor_at").isNull(), "null_cursor")
              .when(parse_object(F.col("payload")).isNull(), "unparsable"))
    tagged = df.withColumn("reason", reason)
    return (tagged.where(F.col("reason").isNull()).drop("reason"),
            tagged.where(F.col("reason").isNotNull()))


def table_rows(df: DataFrame, table: str, feed: str | None = None) -> DataFrame:
    """Landed rows of one source table: of one feed, or of all."""
    rows = df.where(F.col("source_table") == table)
    return rows if feed is None else rows.where(F.col("feed") == feed)


# ----------------------------------------------------------------- typing

def users_typed(valid: DataFrame) -> DataFrame:
    """Users change rows: payload text fields, key and cursor from the landing."""
    v = parse_object(F.col("payload"))
    return valid.select(
        F.col("record_key").alias("user_id"),
        get_text(v, ["email"]).alias("email"),
        get_text(v, ["display_name"]).alias("display_name"),
        get_text(v, ["status"]).alias("status"),
        F.col("cursor_at").alias("updated_at"),
        "payload", "read_batch")


def orders_typed(valid: DataFrame, *more: str) -> DataFrame:
    """Orders change or tombstone rows; amount from a number or numeric text. Columns in ``more`` are kept."""
    v = parse_object(F.col("payload"))
    return valid.select(
        F.col("record_key").alias("order_id"),
        get_text(v, ["user_id"]).alias("user_id"),
        C.to_double(get_text(v, ["amount"])).alias("amount"),
        get_text(v, ["status"]).alias("status"),
        F.col("cursor_at").alias("updated_at"),
        (F.col("feed") == "deletes").alias("is_delete"),
        "payload", "read_batch", *more)


def metrics_typed(valid: DataFrame) -> DataFrame:
    """Metrics change rows with the nested value flattened and typed."""
    v = parse_object(F.col("payload"))
    return valid.select(
        F.col("record_key").alias("metric_id"),
        get_text(v, ["name"]).alias("name"),
        C.to_long(get_text(v, ["value", "count"])).alias("value_count"),
        get_text(v, ["value", "label"]).alias("value_label"),
        C.to_double(get_text(v, ["value", "measure"])).alias("value_measure"),
        get_text(v, ["host"]).alias("host"),
        F.col("cursor_at").alias("updated_at"),
        "payload", "read_batch")


def events_typed(valid: DataFrame) -> DataFrame:
    """Event change rows; ``payload`` stays JSON text (or null)."""
    v = parse_object(F.col("payload"))
    return valid.select(
        get_text(v, ["event_id"]).alias("event_id"),
        get_text(v, ["event_type"]).alias("event_type"),
        get_text(v, ["user_id"]).alias("user_id"),
        get_text(v, ["payload"]).alias("payload"),
        F.col("cursor_at").alias("created_at"),
        "read_batch")


USER_COLS = ["user_id", "email", "display_name", "status", "updated_at"]
ORDER_COLS = ["order_id", "user_id", "amount", "status", "updated_at"]
METRIC_VALUES = ["name", "value_count", "value_label", "value_measure", "host"]
METRIC_COLS = ["metric_id"] + METRIC_VALUES + ["updated_at"]


# ----------------------------------------------------------------- change application

def users_current(records: DataFrame) -> DataFrame:
    """Type 1 users: the greatest cursor per key, ties to the greatest payload text."""
    valid, _ = split_valid(table_rows(records, "users", "changes"))
    typed = users_typed(valid)
    return CH.cdc_latest(typed, ["user_id"], ["updated_at"], ["payload"]).select(*USER_COLS)


def orders_current(records: DataFrame, keep_tombstones: bool = False) -> DataFrame:
    """Type 1 orders from changes plus tombstones; deleted keys are absent."""
    valid, _ = split_valid(table_rows(records, "orders"))
    typed = orders_typed(valid)
    ups = typed.where(~F.col("is_delete")).drop("is_delete")
    dels = typed.where(F.col("is_delete")).drop("is_delete")
    out = CH.cdc_latest_with_deletes(ups, dels, ["order_id"], ["updated_at"], ["payload"],
                                     keep_tombstones=keep_tombstones)
    return out.select(*ORDER_COLS, *(["is_delete"] if keep_tombstones else []))


def orders_history(records: DataFrame) -> DataFrame:
    """Type 2 orders: a delete closes the open version, a later upsert opens one."""
    valid, _ = split_valid(table_rows(records, "orders"))
    typed = orders_typed(valid)
    ups = typed.where(~F.col("is_delete")).drop("is_delete")
    dels = typed.where(F.col("is_delete")).drop("is_delete")
    return CH.cdc_history_with_deletes(ups, dels, ["order_id"], "updated_at",
                                       ["user_id", "amount", "status"], ["payload"])


def metrics_history(records: DataFrame) -> DataFrame:
    """Type 2 metrics: one row per version, consecutive equal values collapsed."""
    valid, _ = split_valid(table_rows(records, "metrics"))
    typed = metrics_typed(valid)
    return CH.cdc_history(typed, ["metric_id"], "updated_at", METRIC_VALUES, ["payload"])


def metrics_current(records: DataFrame) -> DataFrame:
    """Type 1 metrics: the greatest cursor per key, ties to the greatest payload text."""
    valid, _ = split_valid(table_rows(records, "metrics"))
    typed = metrics_typed(valid)
    return CH.cdc_latest(typed, ["metric_id"], ["updated_at"], ["payload"]).select(*METRIC_COLS)


def users_history(records: DataFrame) -> DataFrame:
    """Type 2 users from the change feed."""
    valid, _ = split_valid(table_rows(records, "users", "changes"))
    typed = users_typed(valid)
    return CH.cdc_history(typed, ["user_id"], "updated_at",
                          ["email", "display_name", "status"], ["payload"])


def users_as_of(records: DataFrame, at: dt.datetime) -> DataFrame:
    """Type 2 users as they stood at instant ``at``: the version valid then, per user."""
    hist = users_history(records)
    return CH.as_of(hist, F.lit(at).cast("timestamp")).select(
        "user_id", "email", "display_name", "status", "valid_from", "valid_to")


def events_appended(records: DataFrame) -> DataFrame:
    """Append mode: every valid event row typed, repeats kept."""
    valid, _ = split_valid(table_rows(records, "events"))
    return events_typed(valid)


# ----------------------------------------------------------------- multi-table sync

@dataclass
class TableOverride:
    """A caller's replacement for a descriptor's keys, sequence or mode."""

    keys: list[str] | None = None
    sequence_by: str | None = None
    mode: str | None = None  # APPEND_ONLY, SCD_TYPE_1 or SCD_TYPE_2


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_tables(records: DataFrame, target_root: str,
                  overrides: dict[str, TableOverride] | None = None) -> DataFrame:
    """Sync every source table by its mode and report rows written per target.

    Writes ``<target_root>/<table>`` for each table and ``<target_root>/_quarantine``
    with the quarantined rows and their source table. Returns
    ``table_name, mode, rows, quarantined``.
    """
    spark = records.sparkSession
    overrides = overrides or {}
    _, quarantined = split_valid(records)
    quarantined.write.mode("overwrite").parquet(os.path.join(target_root, "_quarantine"))
    q_counts = dict(spark.read.parquet(os.path.join(target_root, "_quarantine"))
                    .groupBy("source_table").count().collect())
    report = []
    for name, desc in DESCRIPTORS.items():
        ov = overrides.get(name, TableOverride())
        mode = _mode(name, ov.mode, desc.mode)
        sequence = ov.sequence_by
        rows = _sync_one(records, name, mode, ov.keys, sequence)
        out = _write(rows, os.path.join(target_root, name))
        report.append((name, mode, out.count(), int(q_counts.get(name, 0))))
    schema = "table_name string, mode string, rows bigint, quarantined bigint"
    return spark.createDataFrame(report, schema)


def _mode(table: str, wanted: str | None, default: str) -> str:
    """The sync mode for an override; type 1 of a table with tombstones applies them."""
    if wanted is None:
        return default
    modes = {"APPEND_ONLY": "append", "SCD_TYPE_1": "scd1_deletes" if table == "orders" else "scd1", "SCD_TYPE_2": "scd2"}
    if wanted.upper() not in modes:
        raise ValueError(f"unknown mode {wanted!r} for {table}: use one of {', '.join(modes)}")
    return modes[wanted.upper()]


def _sync_one(records: DataFrame, name: str, mode: str, keys: list[str] | None,
              sequence: str | None) -> DataFrame:
    if mode == "append":
        if name == "events":
            return events_appended(records)
        valid, _ = split_valid(table_rows(records, name))
        return valid
    default = {"users": users_current, "orders": orders_current, "metrics": metrics_history}
    if keys is None and sequence is None and name in default and \
            mode == DESCRIPTORS[name].mode:
        return default[name](records)
    typed = {"users": users_typed, "orders": orders_typed, "metrics": metrics_typed,
             "events": events_typed}[name]
    valid, _ = split_valid(table_rows(records, name, "changes" if name == "users" else None))
    rows = typed(valid)
    key_cols = keys or [KEY_FIELDS[name]]
    seq = sequence or ("created_at" if name == "events" else "updated_at")
    if "is_delete" not in rows.columns:
        rows = rows.withColumn("is_delete", F.lit(False))
    ups = rows.where(~F.col("is_delete")).drop("is_delete")
    dels = rows.where(F.col("is_delete")).drop("is_delete")
    if mode in ("scd1", "scd1_deletes"):
        return CH.cdc_latest_with_deletes(ups, dels, key_cols, [seq], ["payload"])
    values = [c for c in ups.columns if c not in key_cols + [seq, "payload", "read_batch"]]
    return CH.cdc_history_with_deletes(ups, dels, key_cols, seq, values, ["payload"])


def override_rows(records: DataFrame, table: str, override: TableOverride) -> tuple[DataFrame, DataFrame]:
    """``(target rows, quarantined rows)`` of one table's changes, by the mode and key that the override names.

    Target rows keep the payload as landed: record_key, payload, valid_from, valid_to. An overridden key is read from the
    payload; rows without it are quarantined.
    """
    valid, rejected = split_valid(table_rows(records, table, "changes"))
    v = parse_object(F.col("payload"))
    keyed = valid.withColumn("record_key", get_text(v, override.keys)) if override.keys else valid
    rejected = rejected.unionByName(keyed.where("record_key is null").withColumn("reason", F.lit("null_key")))
    rows = keyed.where("record_key is not null").select("record_key", "payload", F.col("cursor_at").alias("valid_from"))
    mode, never = _mode(table, override.mode, DESCRIPTORS[table].mode), F.lit(None).cast("timestamp").alias("valid_to")
    if mode == "append":
        return rows.select("*", never), rejected
    if mode != "scd2":
        return CH.latest_per_key(rows, ["record_key"], ["valid_from", "payload"]).select("*", never), rejected
    fields = [f.name for f in DESCRIPTORS[table].schema if f.name not in (KEY_FIELDS[table], DESCRIPTORS[table].cursor_field)]
    # of one instant only the greatest payload counts, so a version's own row is found again by its start
    counted = rows.groupBy("record_key", "valid_from").agg(F.max("payload").alias("payload"))
    typed = counted.select("record_key", "valid_from", *[get_text(v, [name]).alias(name) for name in fields]).withColumnRenamed("valid_from", "at")
    versions = CH.cdc_history(typed, ["record_key"], "at", fields).select("record_key", "valid_from", "valid_to")
    return counted.join(versions, ["record_key", "valid_from"]).select("record_key", "payload", "valid_from", "valid_to"), rejected


#: Settings of a pipeline that replace what the source declares.
TABLE_SETTINGS = {
    "users": TableOverride(mode="SCD_TYPE_2"),
    "metrics": TableOverride(mode="SCD_TYPE_1", keys=["host"]),
    "orders": TableOverride(mode="APPEND_ONLY"),
}


def ingest_with_table_settings(spark: SparkSession, root: str, settings: dict[str, TableOverride] | None = None) -> DataFrame:
    """One run over all tables where the pipeline's settings go before the modes and keys that the source declares.

    Writes a target per table and the quarantined rows by source table; returns all targets as one.
    """
    ensure_utc(spark)
    settings, target, tables = TABLE_SETTINGS if settings is None else settings, new_target(spark, "table_settings"), []
    for table in DESCRIPTORS:
        rows, rejected = override_rows(landed(spark, root), table, settings.get(table, TableOverride()))
        rejected.write.parquet(f"{target}/_quarantine/source={table}")
        tables.append(_write(rows, f"{target}/{table}").select(F.lit(table).alias("table_name"), "*"))
    return functools.reduce(DataFrame.unionByName, tables)


# ----------------------------------------------------------------- query entry points

def _quarantine(records: DataFrame, target: str) -> None:
    """Write the rows that can't be synced aside, with the reason."""
    split_valid(records)[1].write.mode("overwrite").parquet(os.path.join(target, "_quarantine"))


def _sync_to_parquet(spark: SparkSession, root: str, table: str, feed: str | None, build) -> DataFrame:
    ensure_utc(spark)
    records = table_rows(landed(spark, root), table, feed)
    target = new_target(spark, table)
    _quarantine(records, target)
    return _write(build(records), os.path.join(target, "table"))


def ingest_cdc_users(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 sync of the users table, written to Parquet."""
    return _sync_to_parquet(spark, root, "users", "changes", users_current)


def ingest_cdc_orders_with_deletes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type 1 sync of orders from changes and tombstones.

    An existing ``target`` is brought up to date; each of the two feeds is read from a week before its own cursor on, as
    records arrive up to a week late. The written state keeps tombstones, so that a late, older upsert can't revive an order.
    """
    ensure_utc(spark)
    records = table_rows(landed(spark, root), "orders")
    target = target or new_target(spark, "orders")
    _quarantine(records, target)
    typed = orders_typed(split_valid(records)[0], "feed")
    state = sync(typed, target, ["order_id"], ["updated_at", "is_delete", "payload"], "updated_at", ["feed"], dt.timedelta(days=7))
    return state.where("not is_delete").select(*ORDER_COLS)


def incremental_sync_runs(spark: SparkSession, root: str) -> DataFrame:
    """What a daily sync of each source table would have read and missed, resuming with a lookback of one day.

    The cursors stored between the runs are written as a table of their own.
    """
    ensure_utc(spark)
    target = new_target(spark, "sync_runs")
    replay_runs(landed(spark, root), "source_table", "cursor_at", "fetched_at", dt.timedelta(days=1)).write.parquet(f"{target}/runs")
    runs = spark.read.parquet(f"{target}/runs")
    runs.select("source_table", "run_at", F.col("cursor_after").alias("cursor")).write.parquet(f"{target}/cursors")
    return runs


def orders_user_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Current orders with the details their user had when the order last changed."""
    ensure_utc(spark)
    records = landed(spark, root)
    return attach_user_as_of(orders_current(records), split_valid(table_rows(records, "users", "changes"))[0])


def attach_user_as_of(orders: DataFrame, users: DataFrame) -> DataFrame:
    """``orders`` with email, display_name and status of the newest user change at or before ``updated_at``.

    Changes and orders are laid on one time line per user, so a user with very many orders is split by time. Of
    changes at one instant the greatest payload counts. Orders without a user, or before its first change, get nulls.
    """
    versions = (users.groupBy(F.col("record_key").alias("user_id"), F.col("cursor_at").alias("at")).agg(F.max("payload").alias("payload"))
                .withColumns({"is_order": F.lit(False), "is_version": F.lit(True)}))
    probes = orders.select("order_id", "user_id", "amount", F.col("updated_at").alias("at"), F.lit(True).alias("is_order"),
                           F.lit(False).alias("is_version"))
    line = versions.unionByName(probes.where("user_id is not null"), allowMissingColumns=True)
    known = carry_forward(line, ["user_id"], ["at", "is_order", "order_id"], "is_version", ["payload"]).where("is_order")
    found = known.select("order_id", "user_id", "amount", "at", F.col("_last.payload").alias("payload"))
    nobody = probes.where("user_id is null").select("order_id", "user_id", "amount", "at", F.lit(None).cast("string").alias("payload"))
    v = parse_object(F.col("payload"))
    return found.unionByName(nobody).select(
        "order_id", "user_id", "amount", F.col("at").alias("updated_at"), get_text(v, ["email"]).alias("email"),
        get_text(v, ["display_name"]).alias("display_name"), get_text(v, ["status"]).alias("user_status"))


def ingest_cdc_metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of metrics, written to Parquet."""
    return _sync_to_parquet(spark, root, "metrics", None, metrics_history)


def ingest_orders_history_with_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of orders with deletes, written to Parquet."""
    return _sync_to_parquet(spark, root, "orders", None, orders_history)


def ingest_all_tables(spark: SparkSession, root: str,
                      overrides: dict[str, TableOverride] | None = None) -> DataFrame:
    """One run syncing every table by its mode; one report row per target."""
    ensure_utc(spark)
    return ingest_tables(landed(spark, root), new_target(spark, "all_tables"), overrides)


def scan_source_table(spark: SparkSession, root: str, table: str = "users",
                      equals: dict[str, str] | None = None) -> DataFrame:
    """Batch read of one source table with its declared schema and equality filters.

    Table and feed are filtered in the Parquet scan; the payload is typed by
    the declared schema, and the equality filters are applied to typed values.
    A field that cannot be typed is null, the row's other fields stay.
    """
    ensure_utc(spark)
    equals = {"status": "active"} if equals is None else equals
    desc = DESCRIPTORS[table]
    typed = conform(table_rows(landed(spark, root), table, "changes"), "payload", desc.schema, reject=False)
    typed = typed.where(parse_object(F.col("payload")).isNotNull())
    for name, value in equals.items():
        typed = typed.where(F.col(name) == F.lit(value))
    return typed.select(*[f.name for f in desc.schema.fields], "read_batch")


def history_as_of(spark: SparkSession, root: str,
                  at: dt.datetime = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Users as of one instant (default mid-February 2024, inside the landed span)."""
    ensure_utc(spark)
    return users_as_of(landed(spark, root), at)


def stream_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed records streamed into an append-only Parquet table.

    The stream takes every landed file that its checkpoint does not know; a
    run drains what is available and stops, and the next run resumes from the
    checkpoint, so each row is written once.
    """
    from rivulet.streaming import jobs

    ensure_utc(spark)
    target, ckpt = new_target(spark, "landed_stream"), new_target(spark, "landed_stream_checkpoint")
    # as a pattern, the path may be one file or a folder of files
    stream = spark.readStream.schema(landed(spark, root).schema).parquet(os.path.join(root, "change_records.*"))
    jobs.append_to_parquet(stream, target, ckpt).awaitTermination()
    return spark.read.parquet(target)


def conform_metrics_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Type each metric payload against its nested schema, with a per-row error.

    Failed rows are also written to a quarantine table with their error.
    """
    ensure_utc(spark)
    rows = table_rows(landed(spark, root), "metrics")
    typed = conform(rows, "payload", METRICS_SCHEMA, required=["metric_id"])
    out = typed.select("record_key", "read_batch", "error",
                       *[f.name for f in METRICS_SCHEMA.fields])
    target = new_target(spark, "metrics_conform")
    out.write.mode("overwrite").parquet(target)
    written = spark.read.parquet(target)
    written.where(F.col("error").isNotNull()).write.mode("overwrite").parquet(target + "_quarantine")
    return written


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_VALID_SQL = ("record_key IS NOT NULL AND cursor_at IS NOT NULL AND "
              "CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END")

CURRENT_USERS_SQL = f"""
WITH v AS (
  SELECT record_key, cursor_at, payload FROM change_records
  WHERE source_table = 'users' AND feed = 'changes' AND {_VALID_SQL}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY cursor_at DESC, payload DESC) AS rn FROM v
)
SELECT record_key AS user_id, payload->>'$.email' AS email, payload->>'$.display_name' AS display_name,
       payload->>'$.status' AS status, cursor_at AS updated_at
FROM r WHERE rn = 1
"""

DAILY_RUNS_SQL = """
WITH r AS (
  SELECT source_table, cursor_at, fetched_at, date_trunc('day', fetched_at) + INTERVAL 1 DAY AS landed
  FROM change_records WHERE cursor_at IS NOT NULL
), reached AS (
  SELECT d.source_table, d.landed AS run_at, max(r.cursor_at) AS cursor_after
  FROM (SELECT DISTINCT source_table, landed FROM r) d
  LEFT JOIN r ON r.source_table = d.source_table AND r.fetched_at < d.landed AND r.cursor_at <= d.landed
  GROUP BY ALL
), runs AS (
  SELECT source_table, run_at, lag(cursor_after) OVER (PARTITION BY source_table ORDER BY run_at) AS cursor_before, cursor_after
  FROM reached
)
SELECT runs.source_table, run_at, cursor_before, cursor_after,
       count(*) FILTER (WHERE cursor_at <= run_at AND (cursor_before IS NULL OR cursor_at > cursor_before - INTERVAL 1 DAY)) AS rows_read,
       count(*) FILTER (WHERE landed = run_at AND cursor_at <= cursor_before - INTERVAL 1 DAY) AS rows_missed
FROM runs JOIN r ON r.source_table = runs.source_table AND r.fetched_at < run_at
GROUP BY ALL
"""
CURRENT_ORDERS_SQL = f"""
WITH v AS (
  SELECT record_key, cursor_at, payload, feed = 'deletes' AS is_delete FROM change_records
  WHERE source_table = 'orders' AND {_VALID_SQL}
), r AS (
  SELECT *, row_number() OVER (PARTITION BY record_key
                               ORDER BY cursor_at DESC, is_delete DESC, payload DESC) AS rn FROM v
)
SELECT record_key AS order_id, payload->>'$.user_id' AS user_id,
       TRY_CAST(payload->>'$.amount' AS DOUBLE) AS amount, payload->>'$.status' AS status,
       cursor_at AS updated_at
FROM r WHERE rn = 1 AND NOT is_delete
"""

ACTIVE_USERS_SCAN_SQL = f"""
SELECT payload->>'$.user_id' AS user_id, payload->>'$.email' AS email,
       payload->>'$.display_name' AS display_name, payload->>'$.status' AS status,
       CASE WHEN json_type(payload, '$.updated_at') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN to_timestamp(CAST(payload->>'$.updated_at' AS DOUBLE))
            ELSE TRY_CAST(payload->>'$.updated_at' AS TIMESTAMPTZ) END AS updated_at,
       read_batch
FROM change_records
WHERE source_table = 'users' AND feed = 'changes'
  AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
  AND payload->>'$.status' = 'active'
"""

_COUNT_SQL = "CAST(trunc(TRY_CAST(payload->>'$.value.count' AS DOUBLE)) AS BIGINT)"

TYPED_METRICS_SQL = f"""
SELECT record_key AS metric_id, payload->>'$.name' AS name, {_COUNT_SQL} AS value_count,
       payload->>'$.value.label' AS value_label, TRY_CAST(payload->>'$.value.measure' AS DOUBLE) AS value_measure,
       payload->>'$.host' AS host, cursor_at AS updated_at, payload
FROM change_records WHERE source_table = 'metrics' AND {_VALID_SQL}
"""

CURRENT_METRICS_SQL = f"""
SELECT metric_id, name, value_count, value_label, value_measure, host, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY metric_id ORDER BY updated_at DESC, payload DESC) AS rn
  FROM ({TYPED_METRICS_SQL})) WHERE rn = 1
"""


def history_sql(typed_sql: str, key: str, values: list[str]) -> str:
    """Reference SQL of a type 2 table from typed change rows (``key``, values, ``updated_at``, ``payload``)."""
    changed = " OR ".join(f"{v} IS DISTINCT FROM lag({v}) OVER w" for v in values)
    cols = ", ".join(values)
    return f"""
WITH c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, updated_at ORDER BY payload DESC) AS rn
                 FROM ({typed_sql})) WHERE rn = 1
), l AS (
  SELECT *, lag(updated_at) OVER w IS NULL OR {changed} AS opens FROM c
  WINDOW w AS (PARTITION BY {key} ORDER BY updated_at)
), v AS (SELECT * FROM l WHERE opens)
SELECT {key}, {cols}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY {key} ORDER BY updated_at) IS NULL AS is_current
FROM v
"""


METRICS_HISTORY_SQL = history_sql(TYPED_METRICS_SQL, "metric_id", METRIC_VALUES)

TYPED_USERS_SQL = f"""
SELECT record_key AS user_id, payload->>'$.email' AS email, payload->>'$.display_name' AS display_name,
       payload->>'$.status' AS status, cursor_at AS updated_at, payload
FROM change_records WHERE source_table = 'users' AND feed = 'changes' AND {_VALID_SQL}
"""

USERS_HISTORY_SQL = history_sql(TYPED_USERS_SQL, "user_id", ["email", "display_name", "status"])

USERS_AS_OF_SQL = f"""
SELECT user_id, email, display_name, status, valid_from, valid_to FROM ({USERS_HISTORY_SQL})
WHERE valid_from <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-02-15 00:00:00+00')
"""

STREAMED_LANDED_SQL = "SELECT * FROM change_records WHERE read_batch IS NOT NULL"

ORDERS_HISTORY_SQL = f"""
WITH e AS (
  SELECT record_key AS order_id, cursor_at, feed = 'deletes' AS del, payload,
         payload->>'$.user_id' AS user_id, TRY_CAST(payload->>'$.amount' AS DOUBLE) AS amount,
         payload->>'$.status' AS status
  FROM change_records WHERE source_table = 'orders' AND {_VALID_SQL}
), c AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, cursor_at ORDER BY del DESC, payload DESC) AS rn
                 FROM e) WHERE rn = 1
), l AS (
  SELECT *, lag(cursor_at) OVER w AS p_at, lag(del) OVER w AS p_del, lag(user_id) OVER w AS p_user,
         lag(amount) OVER w AS p_amount, lag(status) OVER w AS p_status FROM c
  WINDOW w AS (PARTITION BY order_id ORDER BY cursor_at)
), m AS (
  SELECT * FROM l
  WHERE (NOT del AND (p_at IS NULL OR p_del OR user_id IS DISTINCT FROM p_user OR amount IS DISTINCT FROM p_amount
                      OR status IS DISTINCT FROM p_status))
     OR (del AND p_at IS NOT NULL AND NOT p_del)
), n AS (
  SELECT *, lead(cursor_at) OVER (PARTITION BY order_id ORDER BY cursor_at) AS next_at FROM m
)
SELECT order_id, user_id, amount, status, cursor_at AS valid_from, next_at AS valid_to, next_at IS NULL AS is_current
FROM n WHERE NOT del
"""

APPENDED_EVENTS_SQL = f"""
SELECT payload->>'$.event_id' AS event_id, payload->>'$.event_type' AS event_type, payload->>'$.user_id' AS user_id,
       payload->>'$.payload' AS payload, cursor_at AS created_at, read_batch
FROM change_records WHERE source_table = 'events' AND feed = 'changes' AND {_VALID_SQL}
"""

ORDERS_USER_AS_OF_SQL = f"""
WITH current_orders AS ({CURRENT_ORDERS_SQL}),
versions AS (
  SELECT record_key, cursor_at, max(payload) AS payload FROM change_records
  WHERE source_table = 'users' AND feed = 'changes' AND {_VALID_SQL} GROUP BY ALL)
SELECT o.order_id, o.user_id, o.amount, o.updated_at, v.payload->>'$.email' AS email,
       v.payload->>'$.display_name' AS display_name, v.payload->>'$.status' AS user_status
FROM current_orders o ASOF LEFT JOIN versions v ON o.user_id = v.record_key AND o.updated_at >= v.cursor_at
"""
