"""Channel message jobs: current messages from delta reads and activity reports.

``chat_messages`` holds every version read of a message or reply. An edited
message appears again with a later ``last_modified_at``; a deletion is a row
with ``deleted_at`` set or a ``removed`` marker, which becomes a tombstone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.operators import changes as CH
from rivulet.operators import rows as R
from rivulet.operators.sync import sync
from rivulet.session import ensure_utc, new_target, read_table

MESSAGE_COLS = ["team_id", "channel_id", "message_id", "reply_to_id", "created_at", "last_modified_at",
                "from_user", "body_type", "body"]


MESSAGE_KEYS = ["channel_id", "message_id"]


def message_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions read, with ``_at`` (when it was modified) and ``is_delete``."""
    ensure_utc(spark)
    m = read_table(spark, root, "chat_messages").withColumn("_at", C.to_timestamp_iso_z(F.col("last_modified_at")))
    ups, dels = CH.split_soft_deletes(m, F.col("deleted_at").isNotNull() | F.col("removed").isNotNull())
    return ups.withColumn(CH.IS_DELETE, F.lit(False)).unionByName(dels.withColumn(CH.IS_DELETE, F.lit(True)), allowMissingColumns=True)


def current_messages(spark: SparkSession, root: str) -> DataFrame:
    """Latest version per (channel, message); messages whose last version is a delete are absent."""
    return _typed(CH.latest_per_key(message_versions(spark, root), MESSAGE_KEYS, ["_at", CH.IS_DELETE, "body"]))


def _typed(state: DataFrame) -> DataFrame:
    cur = state.where(~F.col(CH.IS_DELETE))
    return cur.select("team_id", "channel_id", "message_id", "reply_to_id",
                      C.to_timestamp_iso_z(F.col("created_at")).alias("created_at"),
                      F.col("_at").alias("last_modified_at"), "from_user", "body_type", "body")


def chat_messages_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current messages and replies, written as two tables (``kind=message`` and ``kind=reply``).

    An existing ``target`` is brought up to date: each channel is read from its own cursor on. Tombstones stay in the
    state behind the two tables, so that an older version read late can't bring a deleted message back.
    """
    target = target or new_target(spark, "chat_messages")
    state = sync(message_versions(spark, root), f"{target}/state", MESSAGE_KEYS, ["_at", CH.IS_DELETE, "body"], "_at", ["channel_id"])
    kind = F.when(F.col("reply_to_id").isNull(), "message").otherwise("reply")
    _typed(state).withColumn("kind", kind).write.mode("overwrite").partitionBy("kind").parquet(f"{target}/current")
    return spark.read.parquet(f"{target}/current").select(*MESSAGE_COLS)


def channel_activity(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Top channels by current message count with newest and oldest message times."""
    cur = current_messages(spark, root)
    agg = cur.groupBy("team_id", "channel_id").agg(
        F.count(F.lit(1)).alias("messages"), F.max("created_at").alias("newest"), F.min("created_at").alias("oldest"))
    return agg.orderBy(F.desc("messages"), "team_id", "channel_id").limit(top)


def thread_activity(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top threads by current reply count, with latest reply and an 80-character preview."""
    cur = current_messages(spark, root)
    replies = cur.where(F.col("reply_to_id").isNotNull()).groupBy("channel_id", F.col("reply_to_id").alias("message_id")) \
        .agg(F.count(F.lit(1)).alias("reply_count"), F.max("created_at").alias("latest_reply"))
    heads = cur.where(F.col("reply_to_id").isNull()).select("channel_id", "message_id",
                                                            F.substring("body", 1, 80).alias("preview"))
    j = heads.join(replies, on=["channel_id", "message_id"], how="inner")
    return j.select("channel_id", "message_id", "reply_count", "latest_reply", "preview") \
        .orderBy(F.desc("reply_count"), F.desc("latest_reply"), F.asc("message_id")).limit(top)


def most_recent_messages(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most recent current messages of every channel.

    ``row_number() <= k`` lets Spark keep only the top rows of each channel
    before the shuffle, so a busy channel does not move all its rows.
    """
    ranked = R.most_recent(current_messages(spark, root), [F.desc("created_at"), F.desc("message_id")], k,
                           partition_by=["channel_id"])
    return ranked.select("channel_id", "rank", "message_id", "created_at", "from_user")


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

CURRENT_MESSAGES_SQL = """
WITH v AS (
  SELECT *, deleted_at IS NOT NULL OR removed IS NOT NULL AS is_delete,
         CAST(last_modified_at AS TIMESTAMPTZ) AS lm FROM chat_messages
), r AS (
  SELECT *, row_number() OVER (PARTITION BY channel_id, message_id
                               ORDER BY lm DESC, is_delete DESC, body DESC) AS rn FROM v
)
SELECT team_id, channel_id, message_id, reply_to_id, CAST(created_at AS TIMESTAMPTZ) AS created_at,
       lm AS last_modified_at, from_user, body_type, body
FROM r WHERE rn = 1 AND NOT is_delete
"""

CHANNEL_ACTIVITY_SQL = f"""
SELECT team_id, channel_id, count(*) AS messages, max(created_at) AS newest, min(created_at) AS oldest
FROM ({CURRENT_MESSAGES_SQL}) GROUP BY team_id, channel_id
ORDER BY messages DESC, team_id, channel_id LIMIT 20
"""

RECENT_MESSAGES_SQL = f"""
SELECT channel_id, rank, message_id, created_at, from_user FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel_id ORDER BY created_at DESC, message_id DESC) AS INTEGER)
         AS rank
  FROM ({CURRENT_MESSAGES_SQL})) WHERE rank <= 5
"""

THREAD_ACTIVITY_SQL = f"""
WITH m AS ({CURRENT_MESSAGES_SQL})
SELECT h.channel_id, h.message_id, count(*) AS reply_count, max(r.created_at) AS latest_reply,
       substr(h.body, 1, 80) AS preview
FROM m h JOIN m r ON r.channel_id = h.channel_id AND r.reply_to_id = h.message_id
WHERE h.reply_to_id IS NULL
GROUP BY h.channel_id, h.message_id, h.body
ORDER BY reply_count DESC, latest_reply DESC, h.message_id LIMIT 10
"""
