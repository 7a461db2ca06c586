"""Patients across resources: whole contact details, and everything recorded about each of them in order of time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import elements, entries, get_text, get_variant, parse_object, variant_text
from rivulet.operators import changes as CH
from rivulet.operators.sequence import numbered
from rivulet.plans.clinical import clinical_pages, resources
from rivulet.plans.clinical_exports import exported, time

#: Members of the datatypes that a patient's lists hold; those in ``LISTS`` are lists of texts.
DATATYPES = {
    "names": ("name", ["family", "given", "text", "use"]),
    "telecom": ("telecom", ["system", "value", "use"]),
    "addresses": ("address", ["use", "line", "city", "district", "postalCode", "country"]),
    "identifiers": ("identifier", ["system", "value", "use"]),
}
LISTS = {"given", "line"}
COLUMN_NAMES = {"postalCode": "postal_code"}


def structs(resource: Column, path: str, members: list[str]) -> Column:
    """A list of one datatype as structs, in order. Null and empty elements become null, an absent list is empty."""

    def member(e: Column, name: str) -> Column:
        texts = F.coalesce(F.transform(elements(e, [name]), variant_text), F.array().cast("array<string>"))
        return (texts if name in LISTS else get_text(e, [name])).alias(COLUMN_NAMES.get(name, name))

    found = F.transform(elements(resource, [path]), lambda e: F.when(F.size(entries(e)) > 0, F.struct(*[member(e, m) for m in members])))
    return F.coalesce(found, F.array())


def patient_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every patient with all names, contact points, addresses and identifiers."""
    return directory(resources(spark, root, "Patient"))


def directory(patients: DataFrame) -> DataFrame:
    return patients.select(F.col("id").alias("patient_id"), *[structs(F.col("resource"), *d).alias(name) for name, d in DATATYPES.items()])


#: Where resources say when something happened, most exact first; what it was; and whom it concerns.
TIMES = [["effectiveDateTime"], ["effectivePeriod", "start"], ["onsetDateTime"], ["performedDateTime"], ["performedPeriod", "start"],
         ["occurrenceDateTime"], ["period", "start"], ["authoredOn"], ["issued"], ["date"]]
CONCEPTS = ["code", "vaccineCode", "medicationCodeableConcept", "type"]
PERSONS = ["subject", "patient", "beneficiary"]


def patient_timeline(spark: SparkSession, root: str) -> DataFrame:
    """What both clinical feeds know about each patient, numbered in order of time."""
    body = parse_object(F.col("body"))
    paged = clinical_pages(spark, root).select(F.lit(False).alias("is_export"), F.col("page_id").alias("source_id"),
                                               F.posexplode(elements(body, ["entry"])).alias("place", "entry"))
    paged = paged.select("is_export", "source_id", "place", get_variant(F.col("entry"), ["resource"]).alias("resource"))
    exports = exported(spark, root).select(F.lit(True).alias("is_export"), F.col("export_id").alias("source_id"), F.lit(0).alias("place"),
                                           parse_object(F.col("resource")).alias("resource"))
    return timeline(paged.unionByName(exports))


def timeline(found: DataFrame) -> DataFrame:
    """Latest versions of resources that refer to a patient, numbered from 1 per patient; undated ones come last.

    Only the few fields that the timeline shows are shuffled, not the resources.
    """
    r = F.col("resource")
    concept = F.coalesce(*[get_variant(r, [c]) for c in CONCEPTS])
    when = F.coalesce(*[get_text(r, path) for path in TIMES])
    facts = found.select(
        "is_export", "source_id", "place", get_text(r, ["resourceType"]).alias("resource_type"), get_text(r, ["id"]).alias("resource_id"),
        time(r, ["meta", "lastUpdated"]).alias("updated"), F.coalesce(*[get_text(r, [p, "reference"]) for p in PERSONS]).alias("person"),
        F.when(when.contains("-"), C.to_timestamp_any(when)).alias("occurred_at"),
        F.coalesce(get_text(concept, ["coding", 0, "code"]), get_text(concept, ["text"])).alias("code"))
    newest = CH.latest_per_key(facts.where("resource_type is not null and resource_id is not null"), ["resource_type", "resource_id"],
                               ["updated", "is_export", "source_id", "place"])
    dated = newest.where(F.col("person").rlike("(?s)^Patient/.")).select(
        F.substring("person", 9, 1 << 30).alias("patient_id"), "resource_type", "resource_id", "occurred_at", "code")
    order = [F.col("occurred_at").asc_nulls_last(), F.col("resource_type"), F.col("resource_id")]
    return numbered(dated, "patient_id", order, "entry_no").select("patient_id", "entry_no", "resource_type", "resource_id", "occurred_at", "code")
