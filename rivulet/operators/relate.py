"""Relations between tables: enrichment, bridges, inheritance, trees and intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.session import shared_dir


def enrich_coalesce(base: DataFrame, extra: DataFrame, on: list[str], fill: list[str]) -> DataFrame:
    """Left join that fills null ``fill`` columns of ``base`` from ``extra``."""
    e = extra.select(*on, *[F.col(c).alias(f"_x_{c}") for c in fill])
    j = base.join(e, on=on, how="left")
    for c in fill:
        j = j.withColumn(c, F.coalesce(F.col(c), F.col(f"_x_{c}"))).drop(f"_x_{c}")
    return j


def junction_table(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                   bridge: str = "bridge_id") -> DataFrame:
    """Many-to-many bridge keyed ``<left>_<right>``: distinct pairs whose right side exists."""
    pairs = left.select(left_key, right_key).where(F.col(right_key).isNotNull()).distinct()
    kept = pairs.join(right.select(right_key).distinct(), on=right_key, how="left_semi")
    return kept.select(F.concat_ws("_", left_key, right_key).alias(bridge), left_key, right_key)


def inherit_from_parent(child: DataFrame, parent: DataFrame, on: Column | list[str],
                        columns: dict[str, str]) -> DataFrame:
    """Fill null or empty child fields from the parent (``child_col -> parent_col``)."""
    j = child.join(parent, on=on, how="left")
    for c, p in columns.items():
        j = j.withColumn(c, F.coalesce(F.nullif(F.col(c), F.lit("")), F.col(p)))
    return j


def _stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def flatten_hierarchy(nodes: DataFrame, node_id: str, parent_id: str, name: str) -> DataFrame:
    """Every node reachable from a root with its parent, depth and path.

    Roots have a null or empty parent, depth 0 and parent ``''``; the path is ``/`` followed by the names from the root
    down. Each node knows an ancestor and the path to it. A round joins it to what that ancestor knows, which doubles the
    distance, so a tree of depth 1,000 takes ten rounds. Nodes on a cycle have no root above them and are not reached.
    If repeated ids make a path revisit a node, paths longer than the number of rows are left out.
    """
    parent = F.nullif(F.col(parent_id), F.lit(""))
    state = nodes.select(F.col(node_id).alias("_id"), F.coalesce(parent, F.lit("")).alias("_parent"), parent.alias("_up"),
                         F.when(parent.isNull(), 0).otherwise(1).alias("depth"), F.concat(F.lit("/"), F.coalesce(name, F.lit(""))).alias("path"))
    state, found, before = _stored(state), F.col("_up").isNull(), -1
    longest, done = state.count(), state.where(found).count()
    while done != before:
        above = state.select(F.col("_id").alias("_up"), F.col("_up").alias("_next"), F.col("depth").alias("_more"), F.col("path").alias("_above"))
        moved = state.where(~found).join(above, "_up").select(
            "_id", "_parent", F.col("_next").alias("_up"), (F.col("depth") + F.col("_more")).alias("depth"), F.concat("_above", "path").alias("path"))
        state = _stored(state.where(found).unionByName(moved.where(F.col("depth") <= longest)))
        before, done = done, state.where(found).count()
    return state.where(found).select(F.col("_id").alias(node_id), F.col("_parent").alias(parent_id), "depth", "path")


def ancestors(nodes: DataFrame, node_id: str, parent_id: str) -> DataFrame:
    """Every node with itself and all nodes above it, each once: (node, above).

    Each round doubles the distance that is looked up. On a loop, the rounds end once they find nothing new.
    """
    known = nodes.select(F.col(node_id).alias("node"))
    up = nodes.select(F.col(node_id).alias("node"), F.col(parent_id).alias("above"))
    jumps = _stored(up.join(known.select(F.col("node").alias("above")), "above", "left_semi").select("node", "above"))
    pairs, before = _stored(known.select("node", F.col("node").alias("above"))), 0
    while (found := pairs.count()) > before:
        higher = jumps.select("node", F.col("above").alias("via"))
        further = higher.join(pairs.select(F.col("node").alias("via"), "above"), "via").select("node", "above")
        onward = higher.join(jumps.select(F.col("node").alias("via"), "above"), "via").select("node", "above")
        pairs, jumps, before = _stored(pairs.unionByName(further).distinct()), _stored(onward), found
    return pairs


def follow_links(starts: DataFrame, links: DataFrame) -> DataFrame:
    """All pages that are read when links are followed: (start, page, position), the start itself at position 0.

    ``starts`` has the column ``start``, ``links`` page and next, one row per page. A chain ends at a page without a link,
    or at one that it has read before. Each round also joins the links to one another, so that they reach twice as far:
    a chain of 1,000 pages takes ten rounds.
    """
    reached = _stored(starts.select("start", F.col("start").alias("page"), F.lit(0).cast("long").alias("position")).distinct())
    jumps, step, size, before = links.where(F.col("next").isNotNull()).select("page", "next"), 1, reached.count(), -1
    while size != before:
        further = reached.join(jumps, "page").select("start", F.col("next").alias("page"), (F.col("position") + step).alias("position"))
        reached = _stored(reached.unionByName(further).groupBy("start", "page").agg(F.min("position").alias("position")))
        jumps = _stored(jumps.join(jumps.select(F.col("page").alias("next"), F.col("next").alias("_after")), "next").select("page", F.col("_after").alias("next")))
        step, before, size = step * 2, size, reached.count()
    return reached


def overlapping_intervals(frames: DataFrame, group: str, ident: str, start: str, end: str,
                          bucket_seconds: int = 86_400) -> DataFrame:
    """Pairs of intervals in one group that share an instant (closed; null end is open).

    A pair meets in the time bucket of the later start: each interval is
    expanded to the buckets it covers, and each interval's start bucket is
    joined to them, so the join is an equi-join on ``(group, bucket)`` and
    every pair is produced once, without comparing all pairs of a group.
    Output: ``<ident>_a < <ident>_b``, group, ``overlap_start``, ``overlap_end``.
    """
    step = bucket_seconds * 1_000_000
    f = frames.where(F.col(group).isNotNull()).select(
        F.col(group).alias("_g"), F.col(ident).alias("_id"), F.col(start).alias("_s"), F.col(end).alias("_e"))
    last_start = f.agg(F.max(F.unix_micros("_s"))).first()[0]
    if last_start is None:
        return frames.sparkSession.createDataFrame(
            [], f"{ident}_a string, {ident}_b string, {group} string, overlap_start timestamp, overlap_end timestamp")

    def b_of(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(step)).cast("bigint")

    cover_to = F.when(F.col("_e").isNull(), F.lit(last_start // step)).otherwise(
        F.least(b_of(F.col("_e")), F.lit(last_start // step)))
    covering = f.select("_g", F.col("_id").alias("_cid"), F.col("_s").alias("_cs"), F.col("_e").alias("_ce"),
                        F.explode(F.sequence(b_of(F.col("_s")), cover_to)).alias("_b"))
    starting = f.select("_g", "_id", "_s", "_e", b_of(F.col("_s")).alias("_b"))
    j = starting.join(covering, on=["_g", "_b"], how="inner")
    # the covering interval starts first (ties: smaller id) and is still open at the later start
    earlier = (F.col("_cs") < F.col("_s")) | ((F.col("_cs") == F.col("_s")) & (F.col("_cid") < F.col("_id")))
    meets = F.col("_ce").isNull() | (F.col("_s") <= F.col("_ce"))
    pairs = j.where(earlier & meets)
    a = F.least("_id", "_cid")
    b = F.greatest("_id", "_cid")
    o_end = F.when(F.col("_e").isNull(), F.col("_ce")).when(F.col("_ce").isNull(), F.col("_e")) \
        .otherwise(F.least("_e", "_ce"))
    return pairs.select(a.alias(f"{ident}_a"), b.alias(f"{ident}_b"), F.col("_g").alias(group),
                        F.col("_s").alias("overlap_start"), o_end.alias("overlap_end"))
