"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.text import checkpointed


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root): the smallest node reachable from each node of ``links`` (columns a, b).

    Each round points every node's larger neighbours at its smallest neighbour, then every node and its smaller
    neighbours at the smallest of them, until the links form stars. The state is a table of links that never grows,
    stored in the shared folder after each round; neither links nor components reach Spark's driver. Loops and
    repeated links are allowed; links with a null end are ignored.
    """
    state = checkpointed(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                   .where("a is not null and b is not null and a <> b")))
    before = _mark(state)
    while before[0]:
        state = checkpointed(_small_star(_large_star(state)))
        now = _mark(state)
        if now == before:
            break
        before = now
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return _distinct(state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots))


def _distinct(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(df.columns)


def _mark(links: DataFrame) -> tuple:
    """Row count and order-free checksum of a set of links."""
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
    return row[0], row[1]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
    larger = both.where("b > a").join(least, "a")
    return _distinct(larger.select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node ``a`` to the smaller ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return _distinct(joined.union(least.select("a", F.col("least").alias("b"))))
