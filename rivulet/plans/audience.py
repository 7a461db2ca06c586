"""Reports on visitors: where sessions begin, who comes back, and daily figures that an analytics service reports itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import elements, get_text, parse_object
from rivulet.operators import changes as CH
from rivulet.plans.analytics import NOT_SET, events
from rivulet.session import ensure_utc, new_target, read_table


def first_sessions(ev: DataFrame) -> DataFrame:
    """The session of each user's first event: (distinct_id, session_id, is_new), without users who began outside of one."""
    first = F.min(F.struct("event_time", "insert_id", "session_id")).alias("first")
    return ev.where("distinct_id is not null").groupBy("distinct_id").agg(first).where("first.session_id is not null") \
        .select("distinct_id", "first.session_id", F.lit(True).alias("is_new"))


def url_path(url: Column) -> Column:
    """The path of a URL without query and fragment, ``/`` if it has none; text without ``://`` is not a URL."""
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)?", 1)
    return F.when(~url.contains("://") | url.isNull(), NOT_SET).when(path == "", "/").otherwise(path)


def landing_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily performance of the first page of each session."""
    return landing_pages(events(spark, root))


def landing_pages(ev: DataFrame) -> DataFrame:
    """Sessions, users, new users, purchases and revenue by the day and page that sessions start with.

    Events are reduced to a row per session and user before they meet anything else. New users are joined by user and
    session together, so neither a busy user nor a busy page gathers in one task.
    """
    visits = ev.where("session_id is not null").groupBy("session_id", "distinct_id").agg(
        F.min(F.struct("event_time", "insert_id", "current_url")).alias("first"),
        F.count_if(F.col("event") == "Purchase").alias("purchases"), F.sum("revenue").alias("revenue"))
    starts = visits.groupBy("session_id").agg(F.min("first").alias("start")).select(
        "session_id", F.to_date("start.event_time").alias("date"), url_path(F.col("start.current_url")).alias("landing_page"))
    return visits.join(starts, "session_id").join(first_sessions(ev), ["distinct_id", "session_id"], "left").groupBy("date", "landing_page").agg(
        F.count_distinct("session_id").alias("sessions"), F.count_distinct("distinct_id").alias("active_users"),
        F.count_if("is_new").alias("new_users"), F.sum("purchases").alias("key_events"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"))


def user_retention_report(spark: SparkSession, root: str) -> DataFrame:
    """New and returning users per day, with their sessions and engagement rate."""
    return retention(events(spark, root))


def retention(ev: DataFrame) -> DataFrame:
    """Sessions by day and by whether their user's first event is in them; a session belongs to the user of its first event."""
    starts = ev.where("session_id is not null").groupBy("session_id").agg(
        F.min(F.struct("event_time", "insert_id", "distinct_id")).alias("start"), F.count("*").alias("events")).select(
        "session_id", F.to_date("start.event_time").alias("date"), "start.distinct_id", "events")
    kind = F.when(F.col("distinct_id").isNull(), NOT_SET).when(F.col("is_new"), "new").otherwise("returning")
    return starts.join(first_sessions(ev), ["distinct_id", "session_id"], "left").groupBy("date", kind.alias("new_vs_returning")).agg(
        F.count_distinct("distinct_id").alias("active_users"), F.count("*").alias("sessions"),
        (F.count_if(F.col("events") >= 2) / F.count("*")).alias("engagement_rate"))


#: Output columns of the service's metrics, and how their text is read.
METRICS = {"active_users": ("activeUsers", C.to_whole_long), "sessions": ("sessions", C.to_whole_long),
           "screen_page_views": ("screenPageViews", C.to_whole_long), "engagement_rate": ("engagementRate", C.to_double)}


def report_pages_sync(spark: SparkSession, root: str) -> DataFrame:
    """Daily figures per property and country, each restated by the newest page that has them.

    Rows are parsed and written once, those without a valid date to a folder of their own (``dated=false``), where they
    can be looked into.
    """
    ensure_utc(spark)
    rows, target = new_target(spark, "report_rows"), new_target(spark, "report_figures")
    found = report_rows(read_table(spark, root, "service_pages").where("service = 'reports'"))
    found.withColumn("dated", F.col("date").isNotNull()).write.partitionBy("dated").parquet(rows)
    dated = spark.read.schema(found.schema.add("dated", "boolean")).parquet(rows).where("dated")
    newest = CH.latest_per_key(dated, ["property_id", "date", "country"], ["fetched_at", "page_id", "row"])
    newest.select("property_id", "date", "country", *METRICS).write.parquet(target)
    return spark.read.schema(newest.select("property_id", "date", "country", *METRICS).schema).parquet(target)


def report_rows(pages: DataFrame) -> DataFrame:
    """All rows of report pages, their values found by the names in the page's headers, in whatever order these are."""
    body, line = F.col("body"), F.col("line")

    def value(kind: str, name: str) -> Column:
        names = F.transform(elements(body, [f"{kind}Headers"]), lambda h: get_text(h, ["name"]))
        return get_text(F.get(elements(line, [f"{kind}Values"]), F.array_position(names, F.lit(name)).cast("int") - 1), ["value"])

    lines = pages.select("subject", "fetched_at", "page_id", parse_object(body).alias("body")).select(
        "*", F.posexplode(elements(body, ["rows"])).alias("row", "line"))
    day = value("dimension", "date")
    return lines.select(F.col("subject").alias("property_id"), F.when(day.rlike(r"^[0-9]{8}\z"), F.try_to_date(day, "yyyyMMdd")).alias("date"),
                        value("dimension", "country").alias("country"), *[read(value("metric", name)).alias(c) for c, (name, read) in METRICS.items()],
                        day.alias("date_text"), "fetched_at", "page_id", "row")
