"""Catalogue snapshot jobs: snapshot comparison, history and gap filling.

``catalog_snapshots`` holds successive full listings (``snapshot_no``,
``taken_at``, ``product_id``, ``name``, ``price``, ``category``). Repeated rows
of one product within a snapshot count once: the greatest
``(name, price, category)``, nulls lowest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import changes as CH
from rivulet.session import ensure_utc, new_target, read_table

VALUES = ["name", "price", "category"]


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """One row per product and snapshot."""
    ensure_utc(spark)
    raw = read_table(spark, root, "catalog_snapshots")
    return CH.dedupe_snapshot_rows(raw, ["product_id"], VALUES, extra_keys=["snapshot_no", "taken_at"])


def ingest_snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Newest listing compared with the previous one; the current table is overwritten."""
    snaps = snapshots(spark, root)
    nos = [r[0] for r in snaps.select("snapshot_no").distinct().orderBy(F.desc("snapshot_no")).limit(2).collect()]
    current = snaps.where(F.col("snapshot_no") == nos[0])
    previous = snaps.where(F.col("snapshot_no") == (nos[1] if len(nos) > 1 else -1))
    changes = CH.snapshot_apply(previous, current, ["product_id"], VALUES)
    target = new_target(spark, "catalog")
    changes.write.mode("overwrite").parquet(os.path.join(target, "changes"))
    written = spark.read.parquet(os.path.join(target, "changes"))
    written.where(F.col("change") != "delete").drop("change").write.mode("overwrite") \
        .parquet(os.path.join(target, "current"))
    return written


def ingest_snapshot_catalog_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 product history from successive snapshots, written to Parquet."""
    hist = CH.snapshot_history(snapshots(spark, root), ["product_id"], "snapshot_no", "taken_at", VALUES)
    target = new_target(spark, "catalog_history")
    hist.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def snapshot_changes_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update, delete and unchanged counts for every pair of successive snapshots."""
    changes = CH.snapshot_changes(snapshots(spark, root).drop("taken_at"), ["product_id"], "snapshot_no", VALUES)
    counts = changes.groupBy("previous_snapshot_no", "snapshot_no").agg(
        *[F.count_if(F.col("change") == c).cast("bigint").alias(c + "s") for c in ("insert", "update", "delete")],
        F.count_if(F.col("change") == "unchanged").cast("bigint").alias("unchanged"))
    return counts.select("previous_snapshot_no", "snapshot_no", "inserts", "updates", "deletes", "unchanged")


def catalog_fill_missing(spark: SparkSession, root: str) -> DataFrame:
    """Newest snapshot with null prices and categories filled from earlier snapshots."""
    snaps = snapshots(spark, root)
    newest = snaps.agg(F.max("snapshot_no")).first()[0]
    base = snaps.where(F.col("snapshot_no") == newest)
    earlier = snaps.where(F.col("snapshot_no") < newest)
    known = earlier.groupBy("product_id").agg(
        F.max_by(F.col("price"), F.when(F.col("price").isNotNull(), F.col("snapshot_no"))).alias("_price"),
        F.max_by(F.col("category"), F.when(F.col("category").isNotNull(), F.col("snapshot_no"))).alias("_category"))
    j = base.join(known, on="product_id", how="left")
    return j.select(
        "product_id", "name", F.coalesce("price", "_price").alias("price"),
        F.coalesce("category", "_category").alias("category"),
        (F.col("price").isNull() & F.col("_price").isNotNull()).alias("price_filled"),
        (F.col("category").isNull() & F.col("_category").isNotNull()).alias("category_filled"))


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_DEDUPED_SNAPSHOTS_SQL = """
SELECT snapshot_no, taken_at, product_id, name, price, category FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_no, product_id
                               ORDER BY name DESC NULLS LAST, price DESC NULLS LAST, category DESC NULLS LAST) AS rn
  FROM catalog_snapshots) WHERE rn = 1
"""

SNAPSHOT_CHANGES_SQL = f"""
WITH s AS ({_DEDUPED_SNAPSHOTS_SQL}),
cur AS (SELECT * FROM s WHERE snapshot_no = (SELECT max(snapshot_no) FROM s)),
prev AS (SELECT * FROM s WHERE snapshot_no = (SELECT max(snapshot_no) FROM s
                                             WHERE snapshot_no < (SELECT max(snapshot_no) FROM s)))
SELECT coalesce(c.product_id, p.product_id) AS product_id, c.name, c.price, c.category,
       CASE WHEN p.product_id IS NULL THEN 'insert' WHEN c.product_id IS NULL THEN 'delete'
            WHEN c.name IS NOT DISTINCT FROM p.name AND c.price IS NOT DISTINCT FROM p.price
                 AND c.category IS NOT DISTINCT FROM p.category THEN 'unchanged'
            ELSE 'update' END AS change
FROM cur c FULL OUTER JOIN prev p ON c.product_id = p.product_id
"""

CHANGES_BY_TYPE_SQL = f"""
WITH s AS ({_DEDUPED_SNAPSHOTS_SQL}),
v AS (SELECT snapshot_no, lag(snapshot_no) OVER (ORDER BY snapshot_no) AS previous_no
      FROM (SELECT DISTINCT snapshot_no FROM s)),
pairs AS (SELECT * FROM v WHERE previous_no IS NOT NULL),
cur AS (SELECT s.*, pairs.snapshot_no AS pair_no FROM s JOIN pairs ON s.snapshot_no = pairs.snapshot_no),
prv AS (SELECT s.*, pairs.snapshot_no AS pair_no FROM s JOIN pairs ON s.snapshot_no = pairs.previous_no),
c AS (
  SELECT coalesce(c.pair_no, p.pair_no) AS pair_no,
         CASE WHEN p.product_id IS NULL THEN 'insert' WHEN c.product_id IS NULL THEN 'delete'
              WHEN c.name IS NOT DISTINCT FROM p.name AND c.price IS NOT DISTINCT FROM p.price
                   AND c.category IS NOT DISTINCT FROM p.category THEN 'unchanged'
              ELSE 'update' END AS change
  FROM cur c FULL OUTER JOIN prv p ON c.product_id = p.product_id AND c.pair_no = p.pair_no
)
SELECT pairs.previous_no AS previous_snapshot_no, pairs.snapshot_no,
       count(*) FILTER (WHERE change = 'insert') AS inserts, count(*) FILTER (WHERE change = 'update') AS updates,
       count(*) FILTER (WHERE change = 'delete') AS deletes, count(*) FILTER (WHERE change = 'unchanged') AS unchanged
FROM c JOIN pairs ON c.pair_no = pairs.snapshot_no GROUP BY pairs.previous_no, pairs.snapshot_no
"""

FILLED_CATALOG_SQL = f"""
WITH s AS ({_DEDUPED_SNAPSHOTS_SQL}),
base AS (SELECT * FROM s WHERE snapshot_no = (SELECT max(snapshot_no) FROM s))
SELECT b.product_id, b.name,
       coalesce(b.price, (SELECT e.price FROM s e WHERE e.product_id = b.product_id
                          AND e.snapshot_no < b.snapshot_no AND e.price IS NOT NULL
                          ORDER BY e.snapshot_no DESC LIMIT 1)) AS price,
       coalesce(b.category, (SELECT e.category FROM s e WHERE e.product_id = b.product_id
                             AND e.snapshot_no < b.snapshot_no AND e.category IS NOT NULL
                             ORDER BY e.snapshot_no DESC LIMIT 1)) AS category,
       b.price IS NULL AND EXISTS (SELECT 1 FROM s e WHERE e.product_id = b.product_id
                                   AND e.snapshot_no < b.snapshot_no AND e.price IS NOT NULL) AS price_filled,
       b.category IS NULL AND EXISTS (SELECT 1 FROM s e WHERE e.product_id = b.product_id
                                      AND e.snapshot_no < b.snapshot_no AND e.category IS NOT NULL)
         AS category_filled
FROM base b
"""
