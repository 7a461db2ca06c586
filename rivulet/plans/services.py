"""Office services: ticket comments, spreadsheets read as records, mailboxes kept from history logs, members of teams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import elements, get_text, parse_object
from rivulet.operators import changes as CH
from rivulet.operators.relate import follow_links
from rivulet.operators.sync import sync
from rivulet.session import ensure_utc, new_target, read_table

COMMENT_COLUMNS = ["id", "ticket_id", "created_at", "author_id", "public", "body"]


def ticket_comments_sync(spark: SparkSession, root: str) -> DataFrame:
    """Current ticket comments, taken from the audit events that hold them and written to Parquet."""
    ensure_utc(spark)
    target = new_target(spark, "ticket_comments")
    ticket_comments(read_table(spark, root, "service_pages").where("service = 'tickets'")).write.parquet(target)
    return spark.read.parquet(target)


def ticket_comments(pages: DataFrame) -> DataFrame:
    """One row per comment id: the newest ``created_at``, ties to the later page and the later place in it.

    A comment takes id, ticket and time from its event unless it has the field itself, even as null. Comments without
    an id and bodies that are no JSON objects give no rows.
    """
    event, child = F.col("event"), F.col("child")
    events = pages.select("page_id", F.posexplode(elements(parse_object(F.col("body")), ["ticket_events"])).alias("event_at", "event"))
    children = events.select("page_id", "event_at", "event", F.posexplode(elements(event, ["child_events"])).alias("child_at", "child"))

    def inherited(name: str) -> Column:
        own = F.try_variant_get(child, f"$.{name}", "variant").isNotNull()
        return F.when(own, get_text(child, [name])).otherwise(get_text(event, [name]))

    created, public = inherited("created_at"), get_text(child, ["public"])
    slashed = F.when(created.rlike(r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(created, F.lit("yyyy/MM/dd HH:mm:ss")))
    comments = children.where(get_text(child, ["event_type"]) == "Comment").select(
        C.to_long(inherited("id")).alias("id"), C.to_long(inherited("ticket_id")).alias("ticket_id"),
        F.coalesce(C.to_timestamp_iso_z(created), slashed).alias("created_at"), C.to_long(get_text(child, ["author_id"])).alias("author_id"),
        F.when(public == "true", True).when(public == "false", False).alias("public"), get_text(child, ["body"]).alias("body"),
        "page_id", "event_at", "child_at").where("id is not null")
    return CH.latest_per_key(comments, ["id"], ["created_at", "page_id", "event_at", "child_at"]).select(*COMMENT_COLUMNS)


def sheet_records(spark: SparkSession, root: str) -> DataFrame:
    """Spreadsheet rows as records named by their sheet's header row."""
    return records_of(read_table(spark, root, "sheet_rows"))


def records_of(rows: DataFrame) -> DataFrame:
    """Rows below each header, their cells in a map by column name.

    Names keep letters, digits and single inner underscores; a column without a name is called after its place. Of
    columns with one name the last counts. Missing cells are empty, cells beyond the header are dropped, and a sheet
    without a header row gives no records.
    """
    sheet = ["spreadsheet_id", "sheet_name"]

    def name(cell: Column, at: Column) -> Column:
        plain = F.regexp_replace(F.regexp_replace(cell, r"[^A-Za-z0-9_]+|_+", "_"), r"_+", "_")
        plain = F.regexp_replace(plain, r"^_|_$", "")
        return F.when(plain != "", plain).otherwise(F.concat(F.lit("_col"), at.cast("string")))

    names = F.coalesce(F.transform("cells", name), F.array().cast("array<string>"))
    headers = rows.where("row_no = 1").select(*sheet, names.alias("names"))
    data = rows.where("row_no != 1").join(headers, sheet)
    cells = F.transform("names", lambda n, i: F.struct(
        n.alias("name"), F.coalesce(F.get("cells", i), F.lit("")).alias("cell"),
        F.array_contains(F.slice("names", i + 2, F.size("names")), n).alias("again")))
    last = F.transform(F.filter(cells, lambda x: ~x["again"]), lambda x: F.struct(x["name"], x["cell"]))
    return data.select(*sheet, "row_no", F.map_from_entries(last).alias("fields"))


def mailbox_sync(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """State of every message and thread that a mailbox's history logs name.

    Messages and threads that are not deleted are written as two tables (``grain=message`` and ``grain=thread``). An
    existing ``target`` is brought up to date: of each mailbox the records after its last history id are read.
    """
    ensure_utc(spark)
    target = target or new_target(spark, "mailboxes")
    named = mailbox_changes(read_table(spark, root, "service_pages").where("service = 'mailbox'"))
    state = sync(named, f"{target}/state", ["mailbox", "grain", "id"], ["history_id", "is_deleted"], "history_id", ["mailbox"])
    state.where("not is_deleted").select("mailbox", "id", "history_id", "grain").write.mode("overwrite").partitionBy("grain").parquet(f"{target}/current")
    return state.select("mailbox", "grain", "id", "history_id", "is_deleted")


def mailbox_changes(pages: DataFrame) -> DataFrame:
    """One row per message and thread that a history record names: mailbox, grain, id, history_id, is_deleted.

    A deleted message takes its thread with it. Ordered by history id and then by ``is_deleted``, the last row of an id
    is its state, in whatever order pages come and however often. Null ids give no rows.
    """
    record = F.col("record")
    records = pages.select(F.col("subject").alias("mailbox"), F.explode(elements(parse_object(F.col("body")), ["history"])).alias("record"))
    records = records.select("mailbox", "record", get_text(record, ["id"]).try_cast("bigint").alias("history_id")).where("history_id is not null")

    def named(field: str, is_deleted: bool) -> Column:
        return F.transform(F.coalesce(elements(record, [field]), F.array().cast("array<variant>")), lambda m: F.struct(
            get_text(m, ["message", "id"]).alias("message"), get_text(m, ["message", "threadId"]).alias("thread"), F.lit(is_deleted).alias("is_deleted")))

    changes = records.select("mailbox", "history_id", F.inline(F.concat(named("messagesAdded", False), named("messagesDeleted", True))))
    grains = F.array(*[F.struct(F.lit(grain).alias("grain"), F.col(grain).alias("id")) for grain in ("message", "thread")])
    return changes.select("mailbox", F.inline(grains), "history_id", "is_deleted").where("id is not null")


def team_members_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Members of all teams, read page by page from an API's recorded responses.

    Pages of a team that could not be read are written beside the members, with their status.
    """
    target = new_target(spark, "team_members")
    members, failed = crawl_members(read_table(spark, root, "link_responses"))
    failed.write.parquet(f"{target}/failed_pages")
    members.write.parquet(f"{target}/members")
    return spark.read.parquet(f"{target}/members")


def crawl_members(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members of each team, pages of teams that failed), by the links in the responses.

    A URL's last attempt counts. The lists of teams begin at every URL ending in ``/teams``, the members of a team below
    it. A page that failed or was never recorded ends its chain; what came before it stays. Of a member listed more than
    once in a team, the last listing counts.
    """
    last = CH.latest_per_key(responses, ["request_url"], ["attempt", "status", "body"])
    body = parse_object(F.col("body"))
    pages = last.select(F.col("request_url").alias("page"), "status", F.when((F.col("status") == 200) & body.isNotNull(), F.col("body")).alias("body"))
    links = pages.select("page", get_text(body, ["nextLink"]).alias("next"))
    items = F.posexplode(elements(body, ["value"])).alias("place", "item")
    item = F.col("item")

    lists = follow_links(pages.where(F.col("page").endswith("/teams")).select(F.col("page").alias("start")), links)
    teams = lists.join(pages, "page").select("start", items).select("start", get_text(item, ["id"]).alias("team_id")).where("team_id is not null")
    teams = teams.select("team_id", F.concat("start", F.lit("/"), "team_id", F.lit("/members")).alias("start")).distinct()
    read = follow_links(teams.select("start"), links).join(teams, "start").join(pages, "page", "left")
    listed = read.select("team_id", "start", "position", items).select(
        "team_id", get_text(item, ["id"]).alias("member_id"), get_text(item, ["displayName"]).alias("display_name"),
        F.coalesce(F.array_contains(F.try_variant_get(item, "$.roles", "array<string>"), "owner"), F.lit(False)).alias("is_owner"),
        "start", "position", "place").where("member_id is not null")
    members = CH.latest_per_key(listed, ["team_id", "member_id"], ["start", "position", "place"]).drop("start", "position", "place")
    return members, read.where("body is null").select("team_id", "page", "status")
