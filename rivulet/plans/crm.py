"""CRM object jobs: current objects with archive deletes, associations, typing by catalogue.

``crm_objects`` holds one row per object version read: ``object_type``, ``id``,
``created_at``/``updated_at`` (ISO text), ``archived``/``archived_at``,
``properties`` (JSON object of text values; ``""`` means empty) and
``associations`` (per kind ``{results: [{id, type}]}`` or a bare id list).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import elements, entries, get_text, get_variant, json_kind, parse_any, variant_text
from rivulet.operators import changes as CH
from rivulet.operators import relate as R
from rivulet.session import ensure_utc, new_target, read_table

ASSOCIATION_KINDS = ["contacts", "companies", "deals", "tickets"]

# Field catalogue of deals: field name to source type; other fields are strings.
DEAL_FIELDS = {"amount": "number", "closedate": "datetime", "createdate": "datetime",
               "lastmodifieddate": "datetime", "dealname": "string", "dealstage": "string",
               "pipeline": "string"}


def objects(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "crm_objects")


def property_value(v: Column) -> Column:
    """A property value as text: ``""`` and ``{}`` become null, other values JSON text."""
    empty_obj = (json_kind(v, []) == "OBJECT") & (F.size(entries(v)) == 0)
    text = variant_text(v)
    return F.when(F.is_variant_null(v) | empty_obj | (text == ""), F.lit(None).cast("string")).otherwise(text)


def empty_to_null_map(properties: Column) -> Column:
    """Properties as ``map<string,string>`` with empty strings and objects as null."""
    return F.transform_values(entries(parse_any(properties)), lambda k, v: property_value(v))


def current_objects(df: DataFrame) -> DataFrame:
    """Latest version per object; archived objects become deletes at their archive time."""
    ev = CH.archived_to_deletes(df, "archived", "archived_at", "updated_at")
    ev = ev.withColumn("_at", C.to_timestamp_iso_z(F.col("event_at"))).where(F.col("_at").isNotNull())
    state = CH.latest_per_key(ev, ["object_type", "id"], ["_at", CH.IS_DELETE, "properties"])
    return state.where(~F.col(CH.IS_DELETE))


def crm_objects_sync(spark: SparkSession, root: str) -> DataFrame:
    """Current CRM objects with typed times and cleaned properties, one table per type."""
    cur = current_objects(objects(spark, root))
    out = cur.select("object_type", "id", C.to_timestamp_iso_z(F.col("created_at")).alias("created_at"),
                     C.to_timestamp_iso_z(F.col("updated_at")).alias("updated_at"),
                     empty_to_null_map(F.col("properties")).alias("properties"))
    target = new_target(spark, "crm_objects")
    out.write.mode("overwrite").partitionBy("object_type").parquet(target)
    return spark.read.parquet(target).select("object_type", "id", "created_at", "updated_at", "properties")


def association_columns(kinds: list[str]) -> list[Column]:
    """One id array per association kind from nested results or bare lists; absent is []."""
    v = parse_any(F.col("associations"))
    cols = []
    for k in kinds:
        node = get_variant(v, [k])
        nested = F.transform(elements(node, ["results"]), lambda e: get_text(e, ["id"]))
        bare = F.transform(elements(node, []), lambda e: variant_text(e))
        cols.append(F.coalesce(nested, bare, F.array().cast("array<string>")).alias(k))
    return cols


def association_ids(df: DataFrame, kinds: list[str]) -> DataFrame:
    """Object versions with their ids per association kind."""
    return df.select("object_type", "id", "updated_at", *association_columns(kinds))


def association_ids_query(spark: SparkSession, root: str) -> DataFrame:
    """Id arrays per association kind for every CRM object version."""
    return association_ids(objects(spark, root), ASSOCIATION_KINDS)


def empty_to_null(spark: SparkSession, root: str) -> DataFrame:
    """One row per property entry, empty strings and empty objects as null."""
    df = objects(spark, root)
    m = entries(parse_any(F.col("properties")))
    rows = df.where(m.isNotNull()).select("object_type", "id", "updated_at",
                                          F.explode(m).alias("property", "_v"))
    return rows.select("object_type", "id", "updated_at", "property", property_value(F.col("_v")).alias("value"))


def cast_by_descriptors(df: DataFrame, props: Column, fields: dict[str, str]) -> list[Column]:
    """Typed columns from a field catalogue: numbers double, datetimes timestamp, rest text."""
    m = entries(parse_any(props))
    out = []
    for name, kind in fields.items():
        text = variant_text(F.element_at(m, F.lit(name)))
        if kind == "number":
            col = C.to_double(text)
        elif kind == "datetime":
            col = C.to_timestamp_any(text)
        elif kind == "boolean":
            col = F.when(text != "", C.to_boolean(text))
        else:
            col = text
        out.append(col.alias(name))
    return out


def cast_deals(spark: SparkSession, root: str) -> DataFrame:
    """Deal versions typed from the deal field catalogue."""
    deals = objects(spark, root).where(F.col("object_type") == "deals")
    typed = deals.select("id", *cast_by_descriptors(deals, F.col("properties"), DEAL_FIELDS))
    return typed.select("id", "dealname", "amount", "dealstage", "pipeline", "closedate", "createdate",
                        "lastmodifieddate")


def crm_association_bridge(spark: SparkSession, root: str) -> DataFrame:
    """Bridge between current contacts and current companies, keyed by a combined id."""
    cur = current_objects(objects(spark, root))
    contacts = association_ids(cur.where(F.col("object_type") == "contacts"), ["companies"]) \
        .select(F.col("id").alias("contact_id"), F.explode("companies").alias("company_id"))
    companies = cur.where(F.col("object_type") == "companies").select(F.col("id").alias("company_id"))
    return R.junction_table(contacts, companies, "contact_id", "company_id")


def company_overview(spark: SparkSession, root: str) -> DataFrame:
    """Each current company with its contacts, deals, tickets, deal value and latest activity."""
    target = new_target(spark, "crm_linked_objects")
    props = empty_to_null_map(F.col("properties"))
    links = F.struct(*association_columns(ASSOCIATION_KINDS))
    current_objects(objects(spark, root)).select(
        "object_type", "id", C.to_timestamp_iso_z(F.col("updated_at")).alias("updated_at"), F.element_at(props, "name").alias("name"),
        C.to_double(F.element_at(props, "amount")).alias("amount"), links.alias("links")).write.parquet(target)
    return companies_with_links(spark.read.parquet(target))


def companies_with_links(current: DataFrame) -> DataFrame:
    """One row per company. A link counts once, whichever side lists it and however often, if both objects are current."""
    companies = current.where("object_type = 'companies'")
    pairs = current.where("object_type in ('contacts', 'deals', 'tickets')").select(
        F.explode("links.companies").alias("company_id"), "object_type", "id")
    for kind in ("contacts", "deals", "tickets"):
        pairs = pairs.unionByName(companies.select(F.col("id").alias("company_id"), F.lit(kind).alias("object_type"), F.explode(f"links.{kind}").alias("id")))
    linked = pairs.distinct().join(current.select("object_type", "id", "updated_at", "amount"), ["object_type", "id"])
    totals = linked.groupBy("company_id").agg(
        *[F.count_if(F.col("object_type") == kind).alias(kind) for kind in ("contacts", "deals", "tickets")],
        F.sum(F.when(F.col("object_type") == "deals", F.col("amount"))).alias("amounts"), F.max("updated_at").alias("latest"))
    counts = [F.coalesce(kind, F.lit(0)).alias(kind) for kind in ("contacts", "deals", "tickets")]
    return companies.select(F.col("id").alias("company_id"), "name", "updated_at").join(totals, "company_id", "left").select(
        "company_id", "name", *counts, F.coalesce("amounts", F.lit(0.0)).alias("deal_amount"), F.greatest("updated_at", "latest").alias("last_activity"))
