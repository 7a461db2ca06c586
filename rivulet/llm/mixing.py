"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. Its source takes all documents whose hash lies under a threshold, so a mix needs no
sorting and repeats exactly. Thresholds come from histograms: sizes are summed by source and hash bucket, running
sums show in which bucket the budget ends, and only that bucket is divided further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.text import WORD, documents, free_names, written

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: The mix as a share of all words, and the most a source or a document is repeated.
SHARE, MOST = 1.5, 2
#: Each level divides a bucket into 2^LEVEL_BITS; all levels together tell apart 2^60 hashes.
LEVEL_BITS, LEVELS = 12, 5


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(key: str, text: str) -> Column:
    """The document's place in its source: a hash of its key and text from 0 up to 2^60."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 64 - LEVEL_BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, size).

    The targets add up to ``share`` times all sizes and follow the weights, but none exceeds ``most`` times its
    source's size; what lies above is shared again among the others by weight. That is the same as one common level,
    the target per weight, with the limit applied to each source. Sources are put in order of their limit per weight,
    and the first at which the level fits gives it. Both windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = totals.withColumn("weight", cycle[F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")])
    totals = totals.withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(float(share)) * F.sum("source_size").over(everything) - before) / after
    totals = totals.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    totals = totals.withColumn("level", F.max(fits).over(everything))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return totals.select("source", "source_size", target.alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows (source, source_size, target, copies, threshold) from rows (source, size, place) and the targets.

    Every document is taken ``copies`` times, and once more if its place is under ``threshold``. Budgets are nested:
    a higher target only adds documents. In the last bucket, its one document is taken if that ends nearer to the
    target.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("copies", copies.cast("long"))
    state = state.withColumn("rest", F.col("target") - F.col("copies") * F.col("source_size"))
    state = state.withColumn("threshold", F.lit(0).cast("long"))
    for level in range(LEVELS):
        below = LEVEL_BITS * (LEVELS - 1 - level)
        last = level == LEVELS - 1
        bounds = state.select(F.col("source").alias("of"), "threshold", "rest")
        inside = (F.col("source").eqNullSafe(F.col("of")) & (F.col("place") >= F.col("threshold"))
                  & (F.col("place") < F.col("threshold") + (1 << below + LEVEL_BITS)))
        sums = (sizes.join(bounds, inside).groupBy("of", "rest", F.shiftright("place", below).alias("bucket"))
                .agg(F.sum("size").alias("size")))
        upto = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
        sums = sums.withColumn("upto", upto)
        fits = F.col("upto") - (F.col("size") / 2 if last else F.lit(0)) <= F.col("rest")
        # the buckets that fit whole are taken; the first that does not is divided at the next level
        cut = sums.groupBy("of").agg(
            F.min(F.when(~fits, F.col("bucket"))).alias("open"), F.max("bucket").alias("end"),
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("taken"))
        begin = F.shiftleft(F.coalesce("open", F.col("end") + 1), below)
        state = (state.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
                 .select("source", "source_size", "target", "copies",
                         (F.col("rest") - F.coalesce("taken", F.lit(0))).alias("rest"),
                         F.coalesce(begin, "threshold").alias("threshold")))
        state = written(state, "mix-thresholds")
    return state.drop("rest")


def mix(df: DataFrame, key: str, text: str, source: str, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
        most: float = MOST) -> tuple[DataFrame, DataFrame]:
    """The size of every row, and the thresholds that say how often each is taken.

    The first table has (key, source, size, place) for each row of ``df``, the second is that of ``thresholds``.
    A null source is a source of its own, last in order. Null texts have size 0. Repeated rows have equal places and
    are taken alike. An empty table gives empty results.
    """
    sizes = written(df.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                              place(key, text).alias("place")), "mix-sizes")
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    return sizes, thresholds(sizes, targets)


def times_taken() -> Column:
    return F.col("copies") + F.when(F.col("place") < F.col("threshold"), 1).otherwise(0)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the words that the mix takes of it."""
    sizes, limits = mix(documents(spark, root), "doc_id", "text", "source")
    limits = limits.withColumnRenamed("source", "of")
    joined = sizes.join(limits, F.col("source").eqNullSafe(F.col("of")))
    return joined.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                         (times_taken() * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    Nulls, repeated rows and empty tables are treated as in ``mix``. All columns are kept, whatever their names.
    """
    _, limits = mix(docs, "doc_id", "text", "source")
    of, copies, threshold, copy = free_names(docs, "of", "copies", "threshold", "copy")
    bounds = limits.select(F.col("source").alias(of), F.col("copies").alias(copies), F.col("threshold").alias(threshold))
    taken = F.col(copies) + F.when(place("doc_id", "text") < F.col(threshold), 1).otherwise(0)
    joined = docs.join(bounds, F.col("source").eqNullSafe(F.col(of)))
    repeated = joined.withColumn(copy, F.explode(F.array_repeat(F.lit(1), taken.cast("int"))))
    return repeated.select(*[F.col(f"`{name}`") for name in docs.columns])
