"""Incremental reads, cursor bookkeeping and quality checks over landed records."""

from __future__ import annotations

import datetime as dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import entries, get_json, get_text, get_variant, json_kind, parse_object
from rivulet.functions.jsontext import path_catalog
from rivulet.operators import changes as CH
from rivulet.operators import incremental as INC
from rivulet.operators import quality as Q
from rivulet.operators import rows as R
from rivulet.plans import landing as L
from rivulet.session import ensure_utc, read_table

UTC = dt.timezone.utc
LANDED_COLS = ["source_table", "feed", "record_key", "cursor_at", "payload", "read_batch", "fetched_at"]

LANDED_TABLES = ["change_records", "catalog_snapshots", "export_lines", "points", "tag_pages",
                 "asset_elements", "event_frames", "api_pages", "imaging_metadata", "crm_objects",
                 "survey_responses", "chat_messages"]

# Declared payload paths of each source table.
DECLARED_PATHS = {
    "events": ["event_id", "event_type", "user_id", "payload", "created_at"],
    "users": ["user_id", "email", "display_name", "status", "updated_at"],
    "orders": ["order_id", "user_id", "amount", "status", "updated_at"],
    "metrics": ["metric_id", "name", "value", "value.count", "value.label", "value.measure",
                "host", "updated_at"],
}


#: Landed JSON: table, its groups, the text and when it was read.
JSON_TABLES = (("change_records", "source_table", "payload", "fetched_at"), ("api_pages", "endpoint", "body", "fetched_at"),
               ("clinical_exports", "resource_type", "resource", "exported_at"), ("service_pages", "service", "body", "fetched_at"))


def json_schema_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every field of all landed JSON at every depth: its types, in how many documents it occurs and since when."""
    ensure_utc(spark)
    texts = [read_table(spark, root, table).select(F.lit(table).alias("source"), F.col(group).alias("group_name"), F.col(text).alias("text"), F.col(at).alias("at"))
             for table, group, text, at in JSON_TABLES]
    return path_catalog(functools.reduce(DataFrame.unionByName, texts), ["source", "group_name"], "text", "at")


def cursor_range(spark: SparkSession, root: str) -> DataFrame:
    """Change rows with ``2024-02-01 < cursor_at <= 2024-02-15``."""
    ensure_utc(spark)
    return INC.cursor_range(L.landed(spark, root), "cursor_at",
                            dt.datetime(2024, 2, 1, tzinfo=UTC), dt.datetime(2024, 2, 15, tzinfo=UTC))


def cursor_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Users changes since 2024-03-01 widened by 6 hours, latest row per key."""
    ensure_utc(spark)
    rows = L.table_rows(L.landed(spark, root), "users", "changes")
    rows = rows.where(F.col("record_key").isNotNull() & F.col("cursor_at").isNotNull())
    picked = INC.cursor_lookback(rows, "cursor_at", dt.datetime(2024, 3, 1, tzinfo=UTC),
                                 dt.timedelta(hours=6))
    latest = CH.cdc_latest(picked.select("record_key", "cursor_at", "payload"),
                           ["record_key"], ["cursor_at"], ["payload"])
    return latest.select("record_key", "cursor_at", "payload")


def bounded_batch(spark: SparkSession, root: str) -> DataFrame:
    """The next ~1000 rows after 2024-02-01, never splitting a tied cursor."""
    ensure_utc(spark)
    rows = L.landed(spark, root).where(F.col("cursor_at").isNotNull())
    return INC.bounded_batch(rows, "cursor_at", dt.datetime(2024, 2, 1, tzinfo=UTC), 1000) \
        .select(*LANDED_COLS)


def window_batches(spark: SparkSession, root: str) -> DataFrame:
    """7-day windows from the oldest cursor up to 2024-03-31, empty ones included."""
    ensure_utc(spark)
    return INC.window_batches(L.landed(spark, root), "cursor_at", dt.timedelta(days=7),
                              dt.datetime(2024, 3, 31, tzinfo=UTC)) \
        .select("window_no", "window_start", "window_end", "rows")


def next_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Cursor to store per table and feed: greatest seen, capped at 2024-03-15."""
    ensure_utc(spark)
    return INC.next_cursor(L.landed(spark, root), ["source_table", "feed"], "cursor_at",
                           dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 3, 15, tzinfo=UTC))


def time_slice_scan(spark: SparkSession, root: str) -> DataFrame:
    """Event rows counted per 24-hour slice; slices begin after their start and include their end."""
    ensure_utc(spark)
    start, end = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 3, 31, 12, tzinfo=UTC)
    width = dt.timedelta(hours=24)
    at = F.col("cursor_at")
    rows = L.table_rows(L.landed(spark, root), "events").where((at > F.lit(start)) & (at <= F.lit(end)))
    since = F.unix_micros(at) - F.unix_micros(F.lit(start))
    rows = rows.withColumn("slice_no", F.floor((since - 1) / F.lit(int(width.total_seconds()) * 1_000_000)))
    counts = rows.groupBy("slice_no").agg(F.count(F.lit(1)).alias("rows"))
    grid = INC._window_table(spark, start, end, width, "slice")
    return (grid.join(counts, on="slice_no", how="left")
            .select("slice_no", "slice_start", "slice_end",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def _lateness(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with ``late`` (cursor behind earlier reads of the table) and ``hours`` behind."""
    ensure_utc(spark)
    rows = L.landed(spark, root).where(F.col("cursor_at").isNotNull())
    g = ["source_table", "feed"]
    per_batch = rows.groupBy(*g, "read_batch").agg(F.max("cursor_at").alias("_bmax"))
    w = Window.partitionBy(*g).orderBy("read_batch").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_batch.select(*g, "read_batch", F.max("_bmax").over(w).alias("prior_max"))
    j = rows.join(prior, on=g + ["read_batch"], how="left")
    late = F.coalesce(F.col("cursor_at") < F.col("prior_max"), F.lit(False))
    hours = (F.unix_micros("prior_max") - F.unix_micros("cursor_at")) / F.lit(3_600_000_000)
    return j.withColumn("late", late).withColumn("hours", F.when(late, hours))


def late_rows_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose cursor is behind what earlier reads of the same table delivered."""
    return _lateness(spark, root).groupBy("source_table", "feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late")).cast("bigint").alias("late_rows"),
        F.max("hours").cast("double").alias("max_lateness_hours"))


# Lookbacks in use by incremental readers, in hours: 5 minutes, 6 hours, 1, 3 and 7 days.
LOOKBACK_HOURS = [5 / 60, 6.0, 24.0, 72.0, 168.0]


def late_rows_lookback_fit(spark: SparkSession, root: str, target_share: float = 0.99) -> DataFrame:
    """How many late rows each standard lookback would catch, per table and feed.

    A lookback of ``h`` hours catches a late row when the row is at most ``h``
    hours behind the greatest cursor of earlier reads. Output per table, feed
    and lookback: ``late_rows``, ``caught_rows``, ``caught_share`` (null with no
    late rows) and ``enough`` (the smallest lookback reaching ``target_share``,
    marked once per table). One aggregation counts every lookback.
    """
    counts = _lateness(spark, root).groupBy("source_table", "feed").agg(
        F.count_if(F.col("late")).cast("bigint").alias("late_rows"),
        *[F.count_if(F.col("late") & (F.col("hours") <= F.lit(h))).cast("bigint").alias(f"_c{i}")
          for i, h in enumerate(LOOKBACK_HOURS)])
    per = counts.select("source_table", "feed", "late_rows", F.inline(F.array(*[
        F.struct(F.lit(h).cast("double").alias("lookback_hours"), F.col(f"_c{i}").alias("caught_rows"))
        for i, h in enumerate(LOOKBACK_HOURS)])))
    share = F.when(F.col("late_rows") > 0, F.col("caught_rows") / F.col("late_rows"))
    per = per.withColumn("caught_share", share)
    reaches = F.coalesce(F.col("caught_share") >= F.lit(target_share), F.lit(False))
    w = Window.partitionBy("source_table", "feed")
    first = F.min(F.when(reaches, F.col("lookback_hours"))).over(w)
    return per.withColumn("enough", F.coalesce(F.col("lookback_hours") == first, F.lit(False))).select(
        "source_table", "feed", "lookback_hours", "late_rows", "caught_rows", "caught_share", "enough")


def distinct_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct landed row once (all seven columns, nulls equal)."""
    return R.drop_identical_rows(L.landed(spark, root).select(*LANDED_COLS))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every landed table."""
    parts = [read_table(spark, root, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table_name"), "rows") for t in LANDED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def contract_violations(spark: SparkSession, root: str) -> DataFrame:
    """Contract breaches per table and feed, every row counted."""
    ensure_utc(spark)
    rows = L.landed(spark, root).withColumn("_v", parse_object(F.col("payload")))
    v = F.col("_v")
    parsed = v.isNotNull()
    table = F.col("source_table")
    key_null = F.lit(False)
    all_null = F.lit(False)
    for t, k in L.KEY_FIELDS.items():
        key_null = F.when(table == t, get_variant(v, [k]).isNull()).otherwise(key_null)
        cursor = "created_at" if t == "events" else "updated_at"
        others = F.map_filter(entries(v), lambda name, _: ~name.isin(k, cursor))
        none = F.forall(F.map_values(others), lambda value: F.coalesce(F.is_variant_null(value), F.lit(True)))
        all_null = F.when(table == t, none).otherwise(all_null)
    bad = F.lit(False)
    for path in (["amount"], ["value", "count"], ["value", "measure"]):
        text = get_text(v, path)
        bad = bad | (text.isNotNull() & ~C.is_number_text(text))
    flags = {
        "unparsable": ~parsed,
        "null_key": F.col("record_key").isNull(),
        "null_cursor": F.col("cursor_at").isNull(),
        "required_null": parsed & key_null,
        "all_null": parsed & (F.col("feed") == "changes") & all_null,
        "bad_number": parsed & bad,
    }
    return Q.count_flags(rows, ["source_table", "feed"], flags)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Observed payload paths against each table's declared paths, all rows counted."""
    rows = L.landed(spark, root)
    observed = Q.observed_paths(rows, "payload", ["source_table"])
    declared = spark.createDataFrame(
        [(t, p) for t, paths in DECLARED_PATHS.items() for p in paths], "source_table string, path string")
    return Q.schema_drift(observed, declared, ["source_table"])


def coerce_cursor_text(spark: SparkSession, root: str) -> DataFrame:
    """Cursor text of each record parsed from any source format to UTC."""
    ensure_utc(spark)
    rows = L.landed(spark, root).withColumn("_v", parse_object(F.col("payload"))) \
        .where(F.col("_v").isNotNull())
    field = F.when(F.col("source_table") == "events", F.lit("created_at")).otherwise(F.lit("updated_at"))
    raw = F.when(field == "created_at", get_text(F.col("_v"), ["created_at"])) \
        .otherwise(get_text(F.col("_v"), ["updated_at"]))
    return rows.select("record_key", "cursor_at", raw.alias("cursor_raw")) \
        .withColumn("parsed", C.to_timestamp_any(F.col("cursor_raw")))


def coerce_payload_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Metric counts and measures typed from numbers or numeric text."""
    rows = L.table_rows(L.landed(spark, root), "metrics") \
        .withColumn("_v", parse_object(F.col("payload")))
    rows = rows.where(json_kind(F.col("_v"), ["value"]) == "OBJECT")
    v = F.col("_v")
    return rows.select(
        "record_key", "cursor_at",
        get_json(v, ["value", "count"]).alias("count_raw"),
        C.to_long(get_text(v, ["value", "count"])).alias("value_count"),
        C.to_double(get_text(v, ["value", "measure"])).alias("value_measure"))


def event_user_details(spark: SparkSession, root: str) -> DataFrame:
    """Each landed event with its current user's details (null when unknown).

    The join is on ``user_id``, where one user is far more active than the
    rest; adaptive execution splits that skewed partition of the events side.
    """
    ensure_utc(spark)
    records = L.landed(spark, root)
    events = L.events_appended(records).dropDuplicates(["event_id", "created_at", "payload"])
    users = L.users_current(records).select("user_id", "display_name", "status")
    return events.join(users, on="user_id", how="left").select(
        "event_id", "event_type", "user_id", "created_at", "display_name", "status")


def order_totals_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Open order count and value per user, with the user's current status."""
    ensure_utc(spark)
    records = L.landed(spark, root)
    orders = L.orders_current(records)
    cents = F.round(F.col("amount"), 2).cast("decimal(38,2)")
    per_user = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(cents), F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("amount_total"))
    users = L.users_current(records).select("user_id", F.lit(True).alias("_known"), "status")
    j = per_user.join(users, on="user_id", how="left")
    return j.select("user_id", "orders", "amount_total",
                    F.coalesce("_known", F.lit(False)).alias("known_user"), "status")


def reconcile_orders(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Orders keys missing, unexpected or different between two synced tables."""
    return Q.reconcile(expected, actual, ["order_id"], ["user_id", "amount", "status", "updated_at"],
                       "updated_at")


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CURSOR_RANGE_SQL = """
SELECT * FROM change_records
WHERE cursor_at > TIMESTAMPTZ '2024-02-01 00:00:00+00' AND cursor_at <= TIMESTAMPTZ '2024-02-15 00:00:00+00'
"""

LATEST_USERS_SINCE_LOOKBACK_SQL = """
WITH s AS (
  SELECT record_key, cursor_at, payload FROM change_records
  WHERE source_table = 'users' AND feed = 'changes' AND record_key IS NOT NULL
    AND cursor_at >= TIMESTAMPTZ '2024-02-29 18:00:00+00'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY record_key ORDER BY cursor_at DESC, payload DESC) AS rn FROM s
)
SELECT record_key, cursor_at, payload FROM r WHERE rn = 1
"""

BOUNDED_BATCH_SQL = """
WITH c AS (
  SELECT * FROM change_records WHERE cursor_at > TIMESTAMPTZ '2024-02-01 00:00:00+00'
), cut AS (
  SELECT max(cursor_at) AS c, count(*) AS n
  FROM (SELECT cursor_at FROM c ORDER BY cursor_at LIMIT 1000)
)
SELECT c.* FROM c, cut WHERE cut.n < 1000 OR c.cursor_at <= cut.c
"""

WINDOW_BATCHES_SQL = """
WITH s AS (SELECT min(cursor_at) AS st FROM change_records),
w AS (
  SELECT k AS window_no, st + k * INTERVAL 7 DAY AS window_start,
         least(st + (k + 1) * INTERVAL 7 DAY, TIMESTAMPTZ '2024-03-31 00:00:00+00') AS window_end
  FROM s, range(0, 100) t(k)
  WHERE st + k * INTERVAL 7 DAY < TIMESTAMPTZ '2024-03-31 00:00:00+00'
)
SELECT window_no, window_start, window_end,
       (SELECT count(*) FROM change_records r
        WHERE (r.cursor_at > w.window_start OR (w.window_no = 0 AND r.cursor_at = w.window_start))
          AND r.cursor_at <= w.window_end) AS rows
FROM w
"""

NEXT_CURSOR_SQL = """
SELECT source_table, feed,
       coalesce(greatest(TIMESTAMPTZ '2024-01-01 00:00:00+00',
                         least(max(cursor_at), TIMESTAMPTZ '2024-03-15 00:00:00+00')),
                TIMESTAMPTZ '2024-01-01 00:00:00+00') AS next_cursor
FROM change_records GROUP BY source_table, feed
"""

LATE_ROWS_SQL = """
WITH r AS (SELECT * FROM change_records WHERE cursor_at IS NOT NULL),
p AS (
  SELECT r.*, (SELECT max(q.cursor_at) FROM r q
               WHERE q.source_table = r.source_table AND q.feed = r.feed AND q.read_batch < r.read_batch) AS prior_max
  FROM r
)
SELECT source_table, feed, count(*) AS rows,
       count(*) FILTER (WHERE cursor_at < prior_max) AS late_rows,
       max(epoch_us(prior_max) - epoch_us(cursor_at)) FILTER (WHERE cursor_at < prior_max) / 3600000000.0
         AS max_lateness_hours
FROM p GROUP BY source_table, feed
"""

LOOKBACK_FIT_SQL = """
WITH r AS (SELECT * FROM change_records WHERE cursor_at IS NOT NULL),
p AS (
  SELECT r.*, (SELECT max(q.cursor_at) FROM r q
               WHERE q.source_table = r.source_table AND q.feed = r.feed AND q.read_batch < r.read_batch) AS prior_max
  FROM r
),
l AS (SELECT source_table, feed, cursor_at < prior_max AS late,
             (epoch_us(prior_max) - epoch_us(cursor_at)) / 3600000000.0 AS hours FROM p),
h AS (SELECT unnest([5 / 60, 6.0, 24.0, 72.0, 168.0]) AS lookback_hours),
c AS (
  SELECT source_table, feed, lookback_hours,
         count(*) FILTER (WHERE late) AS late_rows,
         count(*) FILTER (WHERE late AND hours <= lookback_hours) AS caught_rows
  FROM l CROSS JOIN h GROUP BY source_table, feed, lookback_hours
),
s AS (SELECT *, CASE WHEN late_rows > 0 THEN caught_rows / late_rows END AS caught_share FROM c)
SELECT source_table, feed, lookback_hours, late_rows, caught_rows, caught_share,
       coalesce(lookback_hours = min(CASE WHEN caught_share >= 0.99 THEN lookback_hours END)
                                 OVER (PARTITION BY source_table, feed), false) AS enough
FROM s
"""

DISTINCT_LANDED_SQL = "SELECT DISTINCT * FROM change_records"

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in LANDED_TABLES)

OPEN_ORDER_TOTALS_SQL = f"""
WITH orders_now AS ({L.CURRENT_ORDERS_SQL}), users_now AS ({L.CURRENT_USERS_SQL})
SELECT o.user_id, count(*) AS orders,
       coalesce(sum(round(o.amount, 2)::DECIMAL(38, 2)), 0)::DECIMAL(38, 2) AS amount_total,
       bool_or(u.user_id IS NOT NULL) AS known_user, any_value(u.status) AS status
FROM orders_now o LEFT JOIN users_now u ON o.user_id = u.user_id
GROUP BY o.user_id
"""

EVENT_USER_DETAILS_SQL = f"""
WITH e AS (SELECT DISTINCT ON (event_id, created_at, payload) * FROM ({L.APPENDED_EVENTS_SQL})),
u AS ({L.CURRENT_USERS_SQL})
SELECT e.event_id, e.event_type, e.user_id, e.created_at, u.display_name, u.status
FROM e LEFT JOIN u ON e.user_id = u.user_id
"""
