"""Quality rules whose cutoffs keep the share of good documents they reject under a stated limit.

Each rule measures one share of a document, such as the share of symbols, and rejects documents above a cutoff. The
cutoffs are chosen on labelled documents, separately for each stratum (such as a language): a cutoff is admissible if
an exact binomial test shows that it rejects at most the allowed share of good documents. A rule's cutoffs are tested
from the mildest on until one fails, which needs no correction; for the many rules and strata, the error probability
is divided by their number. Of the admissible cutoffs, the one that best tells bad from good documents is taken; where
the labels are too few to prove any, the rule rejects nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.text import bound_batches, documents, free_names, utf8, written
from rivulet.session import read_table, ship_code

SYMBOLS = b"#*$%&|<>"
LETTERS = bytes(range(65, 91)), bytes(range(97, 123))
#: Documents with fewer words, or with a larger share of words in repeated 3-word windows, fail before any cutoff.
LEAST_WORDS, MOST_REPEATED = 50, 0.5

#: Counts of one document, in the order in which ``measure`` returns them.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks", "n_upper", "n_lower")
#: Each rule's share: counts in the numerator and in the denominator.
RULES = {
    "symbols": (("n_symbols",), ("word_chars",)),
    "repeated_words": (("n_repeat_words",), ("n_words",)),
    "repeated_lines": (("n_dup_lines",), ("n_lines",)),
    "marks": (("n_marks",), ("word_chars",)),
    "capitals": (("n_upper",), ("n_upper", "n_lower")),
}
#: Cutoffs tested for each rule: shares of 0 to 1 in steps that are finer near 0.
CUTOFFS = tuple(round((i / 32) ** 2, 6) for i in range(1, 32))
#: Most good documents of a stratum that all rules together may reject, and the probability that this fails anywhere.
FALSE_REJECTION, ERROR = 0.02, 0.05


def measure(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of a UTF-8 text. Words are split at ASCII white space, lines at line breaks."""
    words = text.split()
    n = len(words)
    characters = sum(map(len, words)) if text.isascii() else len(b"".join(words).decode())
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    marks = text.count(b"!") + text.count(b"?")
    upper, lower = (len(text) - len(text.translate(None, letters)) for letters in LETTERS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return n, characters, symbols, len(lines) - len(set(lines)), _repeated(words), len(lines), marks, upper, lower


def _repeated(words: list[bytes]) -> int:
    """Words that stand in a 3-word window found twice or more, the first time included."""
    if len(words) < 4:
        return 0
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    begins = np.nonzero(times[window] > 1)[0]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[begins + k] = True
    return int(covered.sum())


def measured(df: DataFrame, key: str, stratum: str, text: str) -> DataFrame:
    """Rows (key, stratum, the ``COUNTS``), one for each row of ``df``; null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([measure(t) for t in utf8(batch.column(2))], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, counts.T.copy())],
                                             names=["key", "stratum", *COUNTS])

    bound_batches(df.sparkSession)
    schema = T.StructType([T.StructField("key", df.schema[key].dataType), T.StructField("stratum", T.StringType())]
                          + [T.StructField(name, T.LongType()) for name in COUNTS])
    return df.select(F.col(key), F.col(stratum).cast("string"), F.col(text)).mapInArrow(count, schema)


def base_failed(n_words, n_repeat_words):
    """The fixed rules, on numbers, arrays or columns."""
    return (n_words < LEAST_WORDS) | (n_repeat_words * 100 > n_words * int(100 * MOST_REPEATED))


def _share(rule: str, value):
    above, below = (sum(value(name) for name in names) for names in RULES[rule])
    return above, below


def binomial_tail(rejected: int, n: int, share: float) -> float:
    """Probability of at most ``rejected`` of ``n`` if each is rejected with probability ``share``."""
    if n == 0:
        return 1.0
    k = np.arange(rejected + 1)
    logs = (math.lgamma(n + 1) - np.array([math.lgamma(i + 1) + math.lgamma(n - i + 1) for i in k])
            + k * math.log(share) + (n - k) * math.log1p(-share))
    return float(min(1.0, np.exp(logs).sum()))


def choose_cutoffs(labelled: DataFrame, limit: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Proven cutoffs (stratum, cutoffs), in the order of ``RULES``, from measured documents with labels.

    ``labelled`` has (stratum, quality, the ``COUNTS``). All its rows count, a null stratum is one like any other. A
    cutoff of 1 rejects nothing; strata with too few good labels to prove any cutoff have no row.
    """
    share, rules = limit / len(RULES), list(RULES)
    steps = []
    for rule in rules:
        above, below = _share(rule, F.col)
        passed = sum((above > below * c).cast("int") for c in CUTOFFS)  # how many cutoffs the share exceeds
        steps.append(F.struct(F.lit(rule).alias("rule"), passed.alias("passed")))
    histogram = written(labelled.select("stratum", (F.col("quality") == 1).alias("good"), F.explode(F.array(*steps)).alias("x"))
                        .groupBy("stratum", "good", "x.rule", "x.passed").count(), "quality-labels")
    # with fewer good labels, not even a cutoff that rejects none of them is proven
    least = math.log(error / len(rules)) / math.log1p(-share)
    enough = (histogram.where(F.col("good") & (F.col("rule") == rules[0])).groupBy("stratum").agg(F.sum("count").alias("n"))
              .where(F.col("n") >= least).select(F.col("stratum").alias("of")))
    tests = max(1, enough.count()) * len(rules)

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        cutoffs = []
        for rule in rules:
            good, bad = (np.bincount(side.passed, side["count"], len(CUTOFFS) + 1)
                         for side in (part[part.good & (part.rule == rule)], part[~part.good & (part.rule == rule)]))
            cutoff, best = 1.0, 0.0
            for i in reversed(range(len(CUTOFFS))):
                wrong, right = int(good[i + 1:].sum()), bad[i + 1:].sum()
                if binomial_tail(wrong, int(good.sum()), share) > error / tests:
                    break
                if right - wrong > best:
                    cutoff, best = CUTOFFS[i], right - wrong
            cutoffs.append(cutoff)
        return pd.DataFrame({"stratum": part.stratum.iloc[:1].to_list(), "cutoffs": [cutoffs]})

    ship_code()
    return (histogram.join(enough, F.col("stratum").eqNullSafe(F.col("of")), "left_semi")
            .groupBy("stratum").applyInPandas(choose, "stratum string, cutoffs array<double>"))


def with_cutoffs(df: DataFrame, stratum: str, cutoffs: DataFrame, name: str) -> DataFrame:
    """``df`` and, as its last column ``name``, the cutoffs of each row's stratum; null where none are proven."""
    of = f"{name}_of"
    # each stratum in the table has a thousand good labels or more, so it is small beside the labels
    table = F.broadcast(cutoffs.select(F.col("stratum").alias(of), F.col("cutoffs").alias(name)))
    return df.join(table, F.col(stratum).cast("string").eqNullSafe(F.col(of)), "left").drop(of)


def labelled_documents(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured documents that pass the fixed rules, with their label; of several labels the best counts."""
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").alias("of")).agg(F.max("quality").alias("quality"))
    passed = counts.where(~base_failed(F.col("n_words"), F.col("n_repeat_words")))
    return passed.join(marks, F.col("key") == F.col("of")).select("stratum", "quality", *COUNTS)


def kept(cutoffs: str):
    """The verdict as a column over measured documents: neither a fixed rule nor a cutoff rejects the row."""
    verdict = ~base_failed(F.col("n_words"), F.col("n_repeat_words"))
    for i, rule in enumerate(RULES):
        above, below = _share(rule, F.col)
        verdict &= above <= below * F.coalesce(F.col(cutoffs)[i], F.lit(1.0))
    return verdict


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and whether the fixed rules and the proven cutoffs of its language keep it."""
    counts = written(measured(documents(spark, root), "doc_id", "lang", "text"), "quality-counts")
    cutoffs = choose_cutoffs(labelled_documents(counts, read_table(spark, root, "labels")))
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return with_cutoffs(counts, "stratum", cutoffs, "cutoffs").select(
        F.col("key").alias("doc_id"), *COUNTS[:5], failed.alias("base_failed"), kept("cutoffs").alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", stratum: str = "lang", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns, whatever their names.

    Null texts have no words and are rejected; equal rows are kept or rejected alike. An empty table stays empty. Texts
    are measured where they are read, once to choose the cutoffs and once to apply them, as that moves no text.
    """
    columns = docs.columns
    [free] = free_names(docs, "cutoffs")
    cutoffs = choose_cutoffs(labelled_documents(measured(docs, key, stratum, text), labels))

    def passes(cutoffs: list[float] | None, value: bytes) -> bool:
        counts = dict(zip(COUNTS, measure(value)))
        if base_failed(counts["n_words"], counts["n_repeat_words"]):
            return False
        shares = (_share(rule, counts.__getitem__) for rule in RULES)
        return cutoffs is None or all(above <= below * cutoff for (above, below), cutoff in zip(shares, cutoffs))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(len(columns)).to_pylist()
            good = pa.array([passes(c, t) for c, t in zip(own, utf8(batch.column(columns.index(text))))], pa.bool_())
            yield batch.select(range(len(columns))).filter(good)

    bound_batches(docs.sparkSession)
    return with_cutoffs(docs, stratum, cutoffs, free).mapInArrow(select, docs.schema)
