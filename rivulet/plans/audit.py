"""Audit trail of synced tables: which field of which record changed when, from what to what."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans import landing
from rivulet.session import ensure_utc

VERSION_COLUMNS = ["valid_from", "valid_to", "is_current"]


def field_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every changed field of users, orders and metrics since their first version."""
    ensure_utc(spark)
    records = landing.landed(spark, root)
    tables = {"users": (landing.users_history(records), "user_id"), "orders": (landing.orders_history(records), "order_id"),
              "metrics": (landing.metrics_history(records), "metric_id")}
    return reduce(DataFrame.unionByName, [field_changes(history, key).select(F.lit(name).alias("source_table"), "*")
                                          for name, (history, key) in tables.items()])


def field_changes(history: DataFrame, key: str) -> DataFrame:
    """One row per changed field of a type 2 table; inserts and deletes list all fields that have a value.

    A version ends old values at ``valid_to`` and begins new ones at ``valid_from``. Both meet by record and time, so that
    no version has to look for its neighbour.
    """
    fields = [(name, kind == "string") for name, kind in history.dtypes if name not in [key, *VERSION_COLUMNS]]
    values, none = F.struct(*[F.col(name) for name, _ in fields]), F.lit(None)
    kind = history.select(values.alias("v")).schema["v"].dataType
    sides = F.array(F.struct(F.col("valid_from").alias("at"), none.cast(kind).alias("old"), values.alias("new")),
                    F.struct(F.col("valid_to").alias("at"), values.alias("old"), none.cast(kind).alias("new")))
    moments = history.select(F.col(key).cast("string").alias("record_key"), F.inline(sides)).where("at is not null") \
        .groupBy("record_key", "at").agg(F.max("old").alias("old"), F.max("new").alias("new"))

    def change(name: str, is_text: bool) -> Column:
        old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
        text, number = (lambda c: c if is_text else none.cast("string")), (lambda c: none.cast("double") if is_text else c.cast("double"))
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(name).alias("field"), text(old).alias("old_text"), text(new).alias("new_text"),
                                                     number(old).alias("old_number"), number(new).alias("new_number")))

    operation = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changes = moments.select("record_key", F.col("at").alias("changed_at"), operation.alias("operation"),
                             F.explode(F.array_compact(F.array(*[change(*f) for f in fields]))).alias("c"))
    return changes.select("record_key", "changed_at", "c.field", "operation", "c.old_text", "c.new_text", "c.old_number", "c.new_number")
