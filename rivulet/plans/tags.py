"""Historian tags over time ranges: what they measured during event frames, and which ranges no read has covered yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import sequence as SEQ
from rivulet.plans.historian import series
from rivulet.session import ensure_utc, new_target, read_table

HOUR = 3_600_000_000
#: Tags of one element that are held in one row at a time, about.
TAGS_TOGETHER = 1000


def tag_read_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time ranges of each tag that no read has covered yet, to be backfilled."""
    ensure_utc(spark)
    return read_gaps(read_table(spark, root, "points"), read_table(spark, root, "tag_pages"))


def read_gaps(points: DataFrame, pages: DataFrame) -> DataFrame:
    """Uncovered stretches of the span of all pages, per tag of either table.

    In order of their start, pages leave a gap where one begins after everything before it has ended. An empty page at the
    end of the span, given to every tag, closes the last gap, and is the only page of tags that were never read.
    """
    spark = pages.sparkSession
    begins, ends = F.unix_micros("request_start").alias("begins"), F.unix_micros("request_end").alias("ends")
    reads = pages.select("tag_webid", begins, ends).where("begins < ends").distinct()
    span = reads.agg(F.min("begins"), F.max("ends")).head()
    first, last = (F.lit(edge).cast("bigint") for edge in span)
    tags = points.select("tag_webid").union(pages.select("tag_webid")).where("tag_webid is not null").distinct()
    target = new_target(spark, "tag_reads")
    reads.where("tag_webid is not null").unionByName(tags.select("tag_webid", last.alias("begins"), last.alias("ends"))).write.parquet(target)
    covered = SEQ.earlier_max(spark.read.parquet(target), ["tag_webid"], ["begins", "ends"], "ends")
    since = F.coalesce("_before", first)
    return covered.where(F.col("begins") > since).select(
        "tag_webid", F.timestamp_micros(since).alias("gap_start"), F.timestamp_micros("begins").alias("gap_end"))


def frame_reading_summary(spark: SparkSession, root: str) -> DataFrame:
    """What every sensor of the assets involved measured during each event frame."""
    target = new_target(spark, "frame_series")
    series(spark, root).select("tag_webid", F.unix_micros("ts").alias("at"), "value").write.parquet(target)
    return readings_in_frames(read_table(spark, root, "event_frames"), read_table(spark, root, "points"), spark.read.parquet(target))


def _numbers(first: Column, end: Column) -> Column:
    """Whole numbers from ``first`` up to, not including, ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def readings_in_frames(frames: DataFrame, points: DataFrame, readings: DataFrame) -> DataFrame:
    """Count, extremes, average, first and last value per frame and tag; every tag belongs to one element.

    Frames may be long and overlap, so readings are summed up once by hour and by day. A frame takes the whole days and
    hours inside it, and single readings only in the hours in which it begins and ends.

    An element may have many tags and many frames, most of them without a common reading. Frames therefore meet readings by
    element and hour, and all other tags of an element are added to its frames in the end, when no row moves any more.
    """
    on = F.array_distinct(F.concat(F.coalesce("referenced_element_ids", F.array()), F.array("primary_element_id")))
    edges = readings.agg(F.min("at"), F.max("at")).head()
    first, last = (F.lit(edge).cast("bigint") for edge in edges)
    tags = points.where("element_id is not null").select("element_id", "tag_webid").distinct()
    most = tags.groupBy("element_id").count().agg(F.max("count")).head()[0] or 1
    group = ["element_id", "share"]
    tags = tags.withColumn("share", F.pmod(F.xxhash64("tag_webid"), F.lit(-(-most // TAGS_TOGETHER))))
    lists = tags.groupBy(*group).agg(F.collect_list("tag_webid").alias("tags"))
    involved = frames.select("frame_id", F.unix_micros("start_time").alias("begins"), F.unix_micros("end_time").alias("ends"), F.explode(on).alias("element_id")) \
        .distinct().join(lists.select(*group), "element_id")
    clipped = involved.withColumn("begins", F.greatest("begins", first)).withColumn("ends", F.least("ends", last))

    hour, value, at = F.floor(F.col("at") / HOUR), F.col("value"), F.col("at")
    placed = readings.join(tags, "tag_webid").withColumn("cell", hour)
    hourly = placed.groupBy(*group, "tag_webid", "cell").agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high"), F.sum("value").alias("total"),
        F.min("at").alias("head_at"), F.min_by("value", "at").alias("head"), F.max("at").alias("tail_at"), F.max_by("value", "at").alias("tail"))
    merged = [F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("total").alias("total"),
              F.min("head_at").alias("head_at"), F.min_by("head", "head_at").alias("head"),
              F.max("tail_at").alias("tail_at"), F.max_by("tail", "tail_at").alias("tail")]
    figures = ["n", "low", "high", "total", "head_at", "head", "tail_at", "tail"]
    daily = hourly.groupBy(*group, "tag_webid", F.floor(F.col("cell") / 24).alias("cell")).agg(*merged)
    cells = hourly.withColumn("days", F.lit(False)).unionByName(daily.withColumn("days", F.lit(True)))

    hours = clipped.withColumn("from_hour", F.ceil(F.col("begins") / HOUR)).withColumn("to_hour", F.floor((F.col("ends") + 1) / HOUR)) \
        .withColumn("from_day", F.ceil(F.col("from_hour") / 24)).withColumn("to_day", F.floor(F.col("to_hour") / 24))
    has_days = F.col("from_day") < F.col("to_day")
    around = F.concat(_numbers(F.col("from_hour"), F.col("from_day") * 24), _numbers(F.col("to_day") * 24, F.col("to_hour")))
    single = F.when(has_days, around).otherwise(_numbers(F.col("from_hour"), F.col("to_hour")))
    whole = hours.select("frame_id", *group, F.lit(False).alias("days"), F.explode(single).alias("cell")).unionByName(
        hours.select("frame_id", *group, F.lit(True).alias("days"), F.explode(_numbers(F.col("from_day"), F.col("to_day"))).alias("cell")))
    ends = F.array_distinct(F.array(F.floor(F.col("begins") / HOUR), F.floor(F.col("ends") / HOUR)))
    partly = F.filter(ends, lambda cell: (cell < F.col("from_hour")) | (cell >= F.col("to_hour")))
    near = hours.select("frame_id", *group, "begins", "ends", F.explode(partly).alias("cell")) \
        .join(placed, [*group, "cell"]).where("at between begins and ends")

    pair = ["frame_id", *group, "tag_webid"]
    parts = whole.join(cells, [*group, "days", "cell"]).select(*pair, *figures).unionByName(
        near.select(*pair, F.lit(1).cast("bigint").alias("n"), value.alias("low"), value.alias("high"), value.alias("total"),
                    at.alias("head_at"), value.alias("head"), at.alias("tail_at"), value.alias("tail")))
    row = F.struct("tag_webid", F.col("n").alias("readings"), F.col("low").alias("minimum"), F.col("high").alias("maximum"),
                   (F.col("total") / F.col("n")).alias("average"), F.col("head").alias("first_value"), F.col("tail").alias("last_value"))
    measured = parts.groupBy(*pair).agg(*merged).groupBy("frame_id", *group).agg(F.collect_list(row).alias("measured"))

    found, nothing = F.coalesce("measured", F.array()), F.lit(None).cast("double")
    silent = F.transform(F.array_except("tags", found["tag_webid"]), lambda tag: F.struct(
        tag.alias("tag_webid"), F.lit(0).cast("bigint").alias("readings"),
        *[nothing.alias(name) for name in ("minimum", "maximum", "average", "first_value", "last_value")]))
    return involved.select("frame_id", *group).join(measured, ["frame_id", *group], "left").join(lists, group) \
        .select("frame_id", F.inline(F.concat(found, silent)))
