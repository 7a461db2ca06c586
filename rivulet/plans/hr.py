"""HR entity jobs from paged OData envelopes.

``api_pages`` rows with ``source = 'hr'`` hold ``{d: {results: [...], __next}}``.
Every page is read (the ``__next`` links only chain the pages already landed).
Entities carry ``__metadata``, deferred navigation links and date literals
``/Date(ms)/`` or ``/Date(ms+hhmm)/``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import entries, get_text, json_kind, parse_object
from rivulet.operators import changes as CH
from rivulet.operators import incremental as INC
from rivulet.session import ensure_utc, new_target, read_table

_DATE_LITERAL = r"^/Date\((-?\d+)(?:[+-]\d{4})?\)/$"


def odata_date(text: Column) -> Column:
    """UTC instant of a ``/Date(ms±hhmm)/`` literal, cut to whole seconds (offset ignored)."""
    ms = F.regexp_extract(text, _DATE_LITERAL, 1)
    return F.when(text.rlike(_DATE_LITERAL),
                  F.timestamp_seconds(F.floor(ms.cast("decimal(20,0)") / 1000).cast("bigint")))


def entity_rows(pages: DataFrame) -> DataFrame:
    """One row per entity of every page: ``page_id``, ``entity`` (JSON text as served)."""
    results = F.from_json(F.col("body"), "struct<d:struct<results:array<string>>>")
    return pages.select("page_id", F.explode(results["d"]["results"]).alias("entity"))


def normalize_odata(entity: Column) -> Column:
    """Entity entries without ``__*`` keys and deferred links, as ``map<string, variant>``."""
    m = entries(parse_object(entity))

    def keep(k: Column, v: Column) -> Column:
        deferred = (json_kind(v, []) == "OBJECT") & F.array_contains(F.map_keys(entries(v)), "__deferred") \
            & (F.size(entries(v)) == 1)
        return ~k.startswith("__") & ~F.coalesce(deferred, F.lit(False))

    return F.map_filter(m, keep)


def hr_pages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "api_pages").where(F.col("source") == "hr")


def hr_users(pages: DataFrame) -> DataFrame:
    """Typed users: identical entities once, then the latest version per user."""
    ent = entity_rows(pages).withColumn("_m", normalize_odata(F.col("entity")))
    text = F.to_json(F.col("_m"))
    ent = ent.withColumn("_text", text).dropDuplicates(["_text"])

    def field(name: str) -> Column:
        return C.variant_or_null_text(F.element_at(F.col("_m"), F.lit(name)))

    typed = ent.select(
        field("userId").alias("user_id"), field("firstName").alias("first_name"),
        field("lastName").alias("last_name"), F.to_date(odata_date(field("hireDate"))).alias("hire_date"),
        C.to_boolean(field("active")).alias("active"), C.to_double(field("salary")).alias("salary"),
        C.to_long(field("age")).alias("age"), odata_date(field("lastModifiedDateTime")).alias("last_modified"),
        "_text").where(F.col("user_id").isNotNull())
    return CH.latest_per_key(typed, ["user_id"], ["last_modified", "_text"]).drop("_text")


def hr_users_sync(spark: SparkSession, root: str) -> DataFrame:
    """HR users from every page, deduplicated and upserted, written to Parquet."""
    target = new_target(spark, "hr_users")
    hr_users(hr_pages(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("user_id", "first_name", "last_name", "hire_date", "active",
                                             "salary", "age", "last_modified")


def select_fields(spark: SparkSession, root: str) -> DataFrame:
    """Only the requested entity fields, including one nested in the record's metadata."""
    ent = entity_rows(hr_pages(spark, root)).withColumn("_v", parse_object(F.col("entity")))
    v = F.col("_v")
    return INC.select_fields(ent, {"user_id": get_text(v, ["userId"]), "last_name": get_text(v, ["lastName"]),
                                   "last_modified_raw": get_text(v, ["lastModifiedDateTime"]),
                                   "metadata_type": get_text(v, ["__metadata", "type"])})
