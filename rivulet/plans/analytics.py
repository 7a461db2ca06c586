"""Analytics export jobs: JSON Lines events, CSV install reports and daily reports.

``export_lines`` holds the lines of landed export files (``file_name``,
``line_no``, ``line``). ``exports/events/**.jsonl`` files hold one event per
line; ``exports/installs/**.csv`` files start with a header line (with a
byte-order mark) followed by CSV data lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import get_text, json_kind, parse_object
from rivulet.operators import changes as CH
from rivulet.operators import rows as R
from rivulet.operators.sync import sync
from rivulet.session import ensure_utc, new_target, read_table
from rivulet.sources import files as FS

# Standard event properties and their output columns (all text but revenue).
STANDARD_PROPERTIES = {"distinct_id": "distinct_id", "$browser": "browser", "$os": "os", "$city": "city",
                       "mp_country_code": "country", "$current_url": "current_url",
                       "$session_id": "session_id", "utm_source": "utm_source", "currency": "currency"}
KNOWN_KEYS = ["time", "$insert_id", "revenue"] + list(STANDARD_PROPERTIES)

INSTALL_COLUMNS = ["device_id", "event_time", "install_time", "attributed_touch_type", "attributed_touch_time",
                   "event_name", "media_source", "campaign", "country_code", "platform", "app_version"]
INSTALL_TIMES = ["event_time", "install_time", "attributed_touch_time"]
NOT_SET = "(not set)"


def export_lines(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "export_lines")


def classify_event_lines(lines: DataFrame) -> DataFrame:
    """JSON Lines rows with ``_v`` (parsed line) and ``bad`` (reason, null when good); blanks skipped."""
    jl = lines.where(F.col("file_name").endswith(".jsonl") & (F.trim(F.col("line")) != ""))
    jl = jl.withColumn("_v", parse_object(F.col("line")))
    props_obj = json_kind(F.col("_v"), ["properties"]) == "OBJECT"
    bad = (F.when(F.col("_v").isNull(), "not_json_object")
           .when(~props_obj, "no_properties_object")
           .when(get_text(F.col("_v"), ["properties", "$insert_id"]).isNull(), "no_insert_id"))
    return jl.withColumn("bad", bad)


def typed_events(good: DataFrame) -> DataFrame:
    """Typed event rows (one per good line, repeats kept) with a custom property map."""
    v = F.col("_v")
    time_text = get_text(v, ["properties", "time"])
    props_text = F.get_json_object(F.col("line"), "$.properties")
    custom = F.map_filter(F.from_json(props_text, "map<string,string>"),
                          lambda k, _: ~k.isin(KNOWN_KEYS))
    cols = [get_text(v, ["properties", "$insert_id"]).alias("insert_id"), get_text(v, ["event"]).alias("event"),
            C.to_timestamp_any(time_text, epoch="auto").alias("event_time")]
    for key, name in STANDARD_PROPERTIES.items():
        cols.append(get_text(v, ["properties", key]).alias(name))
    cols += [C.to_double(get_text(v, ["properties", "revenue"])).alias("revenue"), custom.alias("custom_properties"),
             "line", "file_name", "line_no"]
    return good.select(*cols)


EVENT_COLS = ["insert_id", "event", "event_time", "distinct_id", "browser", "os", "city", "country", "current_url",
              "session_id", "utm_source", "revenue", "currency", "custom_properties"]


def events(spark: SparkSession, root: str) -> DataFrame:
    """One event per insert id (re-exports are the same event; greatest time, then line, wins)."""
    c = classify_event_lines(export_lines(spark, root))
    return _events_latest(typed_events(c.where(F.col("bad").isNull())))


def _events_latest(typed: DataFrame) -> DataFrame:
    return CH.latest_per_key(typed, ["insert_id"], ["event_time", "line"]).select(*EVENT_COLS)


def analytics_events_sync(spark: SparkSession, root: str) -> DataFrame:
    """Events upserted by insert id; malformed lines quarantined with file and line number."""
    c = classify_event_lines(export_lines(spark, root))
    target = new_target(spark, "analytics_events")
    c.where(F.col("bad").isNotNull()).select("file_name", "line_no", "line", "bad") \
        .write.mode("overwrite").parquet(target + "/_quarantine")
    _events_latest(typed_events(c.where(F.col("bad").isNull()))).write.mode("overwrite").parquet(target + "/events")
    return spark.read.parquet(target + "/events")


def normalize_header(name: Column) -> Column:
    """Header cell to a column name: BOM removed, lower-cased, runs of spaces to ``_``."""
    return F.regexp_replace(F.lower(F.trim(F.regexp_replace(name, "\\x{FEFF}", ""))), r" +", "_")


def csv_records(lines: DataFrame, suffix: str = ".csv") -> DataFrame:
    """Data lines of CSV files as ``file_name, line_no, cells map<string,string>`` keyed by header name.

    Cells keep their position: a blank header cell names none, a short line's missing cells are null, and of columns
    with the same name the first counts.
    """
    csv = lines.where(F.col("file_name").endswith(suffix))
    parsed = csv.select("file_name", "line_no", FS.csv_cells(F.col("line")).alias("_cells"))
    header = parsed.where(F.col("line_no") == 1).select(
        "file_name", F.transform("_cells", normalize_header).alias("_names"))
    data = parsed.where(F.col("line_no") > 1).join(header, on="file_name", how="inner")
    named = F.transform("_names", lambda name, i: F.struct(name.alias("name"), F.get(F.col("_cells"), i).alias("cell"),
                                                           (F.array_position("_names", name) == i + 1).alias("first")))
    m = F.map_from_entries(F.transform(F.filter(named, lambda x: x["first"]), lambda x: F.struct(x["name"], x["cell"])))
    return data.select("file_name", "line_no", m.alias("cells"))


INSTALL_KEYS, INSTALL_ORDER = ["device_id", "event_time"], ["file_name", "line_no"]


def install_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines of all install reports that have a device and an event time."""
    rec = csv_records(export_lines(spark, root))
    cols = []
    for c in INSTALL_COLUMNS:
        cell = F.element_at("cells", F.lit(c))
        cols.append((C.to_timestamp_any(cell) if c in INSTALL_TIMES else cell).alias(c))
    return rec.select(*cols, "file_name", "line_no").where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())


def installs(spark: SparkSession, root: str) -> DataFrame:
    """One install row per (device, event time); the greatest file, then line, wins."""
    return CH.latest_per_key(install_rows(spark, root), INSTALL_KEYS, INSTALL_ORDER).select(*INSTALL_COLUMNS)


def install_reports_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Installs upserted by device and event time.

    An existing ``target`` is brought up to date with the installs from one day before its cursor on, as reports
    restate the last day.
    """
    target = target or new_target(spark, "installs")
    return sync(install_rows(spark, root), target, INSTALL_KEYS, INSTALL_ORDER, "event_time",
                lookback=dt.timedelta(days=1)).select(*INSTALL_COLUMNS)


def activity_union(spark: SparkSession, root: str) -> DataFrame:
    """Events and installs in one activity table tagged by origin."""
    e = events(spark, root).select(F.col("distinct_id").alias("subject"),
                                   F.col("event_time").alias("at"), F.col("event").alias("name"), "country",
                                   "revenue")
    i = installs(spark, root).select(F.col("device_id").alias("subject"),
                                     F.col("install_time").alias("at"), F.col("event_name").alias("name"),
                                     F.col("country_code").alias("country"), "media_source")
    return R.union_sources({"events": e, "installs": i}).select("origin", "subject", "at", "name", "country",
                                                                "revenue", "media_source")


def _day(c: str) -> Column:
    return F.to_date(F.col(c))


def dimension_report(ev: DataFrame, dimensions: dict[str, Column], first_day: dt.date, last_day: dt.date,
                     where: Column | None = None, having: Column | None = None) -> DataFrame:
    """Metrics by dimensions over a date range, filtered before and after grouping.

    Metrics: ``events`` (rows), ``users`` (distinct ``distinct_id``),
    ``sessions`` (distinct ``session_id``) and ``revenue`` (sum, 0 when none).
    """
    d = ev.where(_day("event_time").between(F.lit(first_day), F.lit(last_day)))
    if where is not None:
        d = d.where(where)
    agg = d.groupBy(*[c.alias(n) for n, c in dimensions.items()]).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("distinct_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    return agg.where(having) if having is not None else agg


def dimension_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Events by date, country and event name in Q1 2024 (no session starts; at least 2 events)."""
    ev = events(spark, root)
    dims = {"date": _day("event_time"), "country": F.coalesce("country", F.lit(NOT_SET)), "event": F.col("event")}
    return dimension_report(ev, dims, dt.date(2024, 1, 1), dt.date(2024, 3, 31),
                            where=F.coalesce(F.col("event") != "session_start", F.lit(True)),
                            having=F.col("events") >= 2)


def sessions(ev: DataFrame) -> DataFrame:
    """One row per session: start, source of its first event, and event count."""
    s = ev.where(F.col("session_id").isNotNull())
    first = F.min_by(F.struct("event_time", "utm_source"), F.struct("event_time", "insert_id"))
    return s.groupBy("session_id").agg(first.alias("_f"), F.count(F.lit(1)).alias("events")) \
        .select("session_id", F.col("_f.event_time").alias("start"),
                F.coalesce(F.col("_f.utm_source"), F.lit(NOT_SET)).alias("source"), "events")


def traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily sessions, users, events and engaged sessions by session source."""
    ev = events(spark, root).where(F.col("session_id").isNotNull())
    ss = sessions(ev).withColumn("date", _day("start"))
    per = ss.groupBy("date", "source").agg(F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events"),
                                           F.count_if(F.col("events") >= 2).cast("bigint").alias("engaged_sessions"))
    users = ev.join(ss.select("session_id", "date", "source"), on="session_id") \
        .groupBy("date", "source").agg(F.count_distinct("distinct_id").alias("users"))
    return per.join(users, on=["date", "source"], how="left").select(
        "date", "source", "sessions", F.coalesce("users", F.lit(0)).alias("users"),
        F.col("events").cast("bigint"), "engaged_sessions")


#: Steps of each journey by event name.
JOURNEYS = {
    "purchase": (("Page Viewed", "page_view"), ("Add To Cart",), ("Checkout Started",), ("Purchase",)),
    "checkout": (("Checkout Started",), ("Purchase",)),
}


def journey_steps(ev: DataFrame, steps: tuple[tuple[str, ...], ...], who: str) -> DataFrame:
    """Distinct values of ``who`` per date and step, for events that follow all steps before theirs.

    Of each user or session the earliest event that completes a step is all that the next step needs to know, so a
    round per step suffices and nobody's events are gathered or sorted.
    """
    at = F.struct("event_time", "insert_id")
    counted, passed = None, ev.where(F.col(who).isNotNull() & F.col("event").isin(*steps[0]))
    for step, _ in enumerate(steps, 1):
        daily = passed.groupBy("date").agg(F.count_distinct(who).alias("passed")).withColumn("step", F.lit(step))
        counted = daily if counted is None else counted.unionByName(daily)
        if step < len(steps):
            reached = passed.groupBy(who).agg(F.min(at).alias("reached"))
            passed = ev.where(F.col("event").isin(*steps[step])).join(reached, who).where(at > F.col("reached")).drop("reached")
    return counted


def shopping_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Daily steps of the purchase and checkout journeys, with the users and sessions that came all the way."""
    names = {name for steps in JOURNEYS.values() for step in steps for name in step}
    target = new_target(spark, "journey_events")
    events(spark, root).where(F.col("event").isin(*names) & F.col("event_time").isNotNull()).select(
        "insert_id", "event", "event_time", _day("event_time").alias("date"), "distinct_id", "session_id").write.parquet(target)
    return journeys(spark.read.parquet(target))


def journeys(ev: DataFrame) -> DataFrame:
    """Per journey, date and step with events: all of its events, and the users and sessions whose event follows the steps before.

    Events are in order by time, then by insert id. Users and sessions that are null aren't counted.
    """
    reports = []
    for journey, steps in JOURNEYS.items():
        number = F.coalesce(*[F.when(F.col("event").isin(*names), step) for step, names in enumerate(steps, 1)])
        report = ev.withColumn("step", number).where("step is not null").groupBy("date", "step").agg(F.count(F.lit(1)).alias("event_count"))
        for who, name in (("distinct_id", "active_users"), ("session_id", "sessions")):
            report = report.join(journey_steps(ev, steps, who).withColumnRenamed("passed", name), ["date", "step"], "left")
        reports.append(report.select(F.lit(journey).alias("journey"), "date", "step", "event_count",
                                     F.coalesce("active_users", F.lit(0)).alias("active_users"), F.coalesce("sessions", F.lit(0)).alias("sessions")))
    return reports[0].unionByName(reports[1])


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    """Events and approximate distinct users per day and country (HyperLogLog++, 1% error)."""
    ev = events(spark, root)
    return ev.groupBy(_day("event_time").alias("date"), F.coalesce("country", F.lit(NOT_SET)).alias("country")) \
        .agg(F.count(F.lit(1)).alias("events"), F.approx_count_distinct("distinct_id", 0.01).alias("users"))


def daily_country_report(ev: DataFrame) -> DataFrame:
    """Events by UTC date and country."""
    return ev.groupBy(_day("event_time").alias("date"), F.coalesce("country", F.lit(NOT_SET)).alias("country")) \
        .agg(F.count(F.lit(1)).alias("events"))


# Preset reports: name to dimensions (all daily). The two journeys of ``JOURNEYS`` come on top.
PRESETS = {
    "traffic": ["session_source"], "acquisition": ["utm_source", "country"], "events": ["event"],
    "pages": ["current_url"], "devices": ["os", "browser"], "landing_pages": ["landing_page"],
    "ecommerce": ["currency"],
    "promotions": ["utm_source", "event"], "retention": ["cohort_day"], "demographics": ["country", "city"],
    "audiences": ["returning"], "tech": ["browser"], "advertising": ["utm_source", "current_url"],
}


def preset_reports(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen daily preset reports as one long table.

    Output: ``preset, date, dimension_1, dimension_2, events, users, sessions,
    revenue``. Landing page and session source are those of the first event of
    the event's session; cohort day is the user's first event date; returning
    marks users seen on an earlier day. The journeys have a row per step, with
    the users and sessions that took all steps before it.
    """
    ev = events(spark, root)
    first_seen = ev.groupBy("distinct_id").agg(F.min(_day("event_time")).alias("cohort_day"))
    landing = ev.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min_by("current_url", F.struct("event_time", "insert_id")).alias("landing_page"),
        F.min_by(F.struct("utm_source"), F.struct("event_time", "insert_id"))["utm_source"].alias("session_source"))
    e = ev.join(first_seen, on="distinct_id", how="left").join(landing, on="session_id", how="left") \
        .withColumn("returning", F.when(_day("event_time") > F.col("cohort_day"), "returning").otherwise("new")) \
        .withColumn("cohort_day", F.col("cohort_day").cast("string"))
    # one pass for all presets: each event becomes one row per preset it counts in,
    # then a single aggregation (partial on the map side) computes every report
    per_preset = []
    for name, dims in PRESETS.items():
        keep = F.lit(True)
        if name == "ecommerce":
            keep = F.col("revenue").isNotNull()
        dim1 = F.coalesce(F.col(dims[0]).cast("string"), F.lit(NOT_SET))
        dim2 = F.coalesce(F.col(dims[1]).cast("string"), F.lit(NOT_SET)) if len(dims) > 1 \
            else F.lit(None).cast("string")
        per_preset.append(F.when(F.coalesce(keep, F.lit(False)),
                                 F.struct(F.lit(name).alias("preset"), dim1.alias("dimension_1"),
                                          dim2.alias("dimension_2"))))
    rows = e.select(_day("event_time").alias("date"), "distinct_id", "session_id", "revenue",
                    F.explode(F.filter(F.array(*per_preset), lambda x: x.isNotNull())).alias("_p"))
    agg = rows.groupBy("_p.preset", "date", "_p.dimension_1", "_p.dimension_2").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("distinct_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    steps = shopping_journeys(spark, root).select(
        F.concat("journey", F.lit("_journey")).alias("preset"), "date", F.col("step").cast("string").alias("dimension_1"),
        F.lit(None).cast("string").alias("dimension_2"), F.col("event_count").alias("events"), F.col("active_users").alias("users"),
        "sessions", F.lit(0.0).alias("revenue"))
    return agg.where(F.col("date").isNotNull()).select(
        "preset", "date", "dimension_1", "dimension_2", "events", "users", "sessions", "revenue").unionByName(steps)


def sheet_grids(spark: SparkSession, root: str) -> DataFrame:
    """Every landed CSV export read as a sheet grid: header names sanitised, short rows padded."""
    lines = export_lines(spark, root).where(F.col("file_name").endswith(".csv"))
    return FS.grid_to_table(FS.split_csv_lines(lines, "line"), "file_name", "line_no", "cells")
