"""Clinical search bundles: envelopes, latest versions and per-resource tables.

``api_pages`` rows with ``source = 'clinical'`` hold search bundles
``{entry: [{fullUrl, resource}]}``. Each entry's resource is parsed once into
a variant. The latest version per ``(resourceType, id)`` is chosen by
``meta.lastUpdated`` (missing sorts lowest), ties to the greater ``page_id``,
with a partially aggregated ``max_by``. Per-resource tables are flat columns
read from the variant by path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import elements, get_text, get_variant, parse_object
from rivulet.operators import quality as Q
from rivulet.session import ensure_utc, new_target, read_table

# Identifier system of the national patient number.
NATIONAL_NUMBER_SYSTEM = "https://ids.example.org/national-number"


def clinical_pages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, "api_pages").where(F.col("source") == "clinical")


def unnest_entries(pages: DataFrame) -> DataFrame:
    """One row per bundle entry: page columns plus ``resource`` (variant)."""
    body = parse_object(F.col("body"))
    rows = pages.select("page_id", "endpoint", "request_since", "fetched_at",
                        F.explode(elements(body, ["entry"])).alias("_entry"))
    return rows.select("page_id", "endpoint", "request_since", "fetched_at",
                       get_variant(F.col("_entry"), ["resource"]).alias("resource"))


def envelope(entries: DataFrame) -> DataFrame:
    """Common columns of each resource; entries without type or id are skipped."""
    r = F.col("resource")
    out = entries.select(
        get_text(r, ["resourceType"]).alias("resource_type"), get_text(r, ["id"]).alias("id"),
        C.to_timestamp_any(get_text(r, ["meta", "lastUpdated"])).alias("last_updated"),
        "page_id", "resource")
    return out.where(F.col("resource_type").isNotNull() & F.col("id").isNotNull())


def latest_versions(env: DataFrame) -> DataFrame:
    """The version with the greatest ``last_updated`` per resource, ties to the greater page."""
    body = F.struct("last_updated", "page_id", "resource")
    return env.groupBy("resource_type", "id").agg(
        F.max_by(body, F.struct("last_updated", "page_id")).alias("_w")) \
        .select("resource_type", "id", "_w.last_updated", "_w.page_id", "_w.resource")


def resources(spark: SparkSession, root: str, resource_type: str | None = None) -> DataFrame:
    """Latest version of every clinical resource (optionally of one type)."""
    env = envelope(unnest_entries(clinical_pages(spark, root)))
    if resource_type:
        env = env.where(F.col("resource_type") == resource_type)
    return latest_versions(env)


# ----------------------------------------------------------------- datatypes


def t(path: list) -> Column:
    """Text at a path of the resource."""
    return get_text(F.col("resource"), path)


def ts(path: list) -> Column:
    return C.to_timestamp_any(t(path))


def num(path: list) -> Column:
    return C.to_double(t(path))


def arr(path: list) -> Column:
    return elements(F.col("resource"), path)


def first_where(path: list, field: str, value: str) -> Column:
    """First element of an array whose ``field`` equals ``value``."""
    return F.get(F.filter(arr(path), lambda e: get_text(e, [field]) == F.lit(value)), 0)


def texts(path: list, inner: list) -> Column:
    """Array of texts at ``inner`` for each element of the array at ``path``; [] when absent."""
    return F.coalesce(F.transform(arr(path), lambda e: get_text(e, inner)), F.array().cast("array<string>"))


def coding(path: list) -> dict[str, Column]:
    return {"code": t(path + ["coding", 0, "code"]), "display": t(path + ["coding", 0, "display"]),
            "system": t(path + ["coding", 0, "system"]), "text": t(path + ["text"])}


# ----------------------------------------------------------------- resource tables


def patient_table(res: DataFrame) -> DataFrame:
    r = F.col("resource")
    national = first_where(["identifier"], "system", NATIONAL_NUMBER_SYSTEM)
    phone = first_where(["telecom"], "system", "phone")
    return res.select(
        "id", C.to_boolean(t(["active"])).alias("active"), t(["gender"]).alias("gender"),
        C.to_date_any(t(["birthDate"])).alias("birth_date"),
        ts(["deceasedDateTime"]).alias("deceased_date_time"),
        t(["name", 0, "family"]).alias("family"), t(["name", 0, "given", 0]).alias("given"),
        get_text(national, ["value"]).alias("national_number"),
        F.coalesce(F.size(arr(["identifier"])), F.lit(0)).cast("int").alias("identifier_count"),
        get_text(phone, ["value"]).alias("phone"), t(["address", 0, "city"]).alias("city"),
        "last_updated")


def observation_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["code", "coding", 0, "code"]).alias("code"),
        t(["code", "coding", 0, "display"]).alias("code_display"),
        t(["subject", "reference"]).alias("subject_reference"),
        ts(["effectiveDateTime"]).alias("effective_date_time"),
        ts(["effectivePeriod", "start"]).alias("effective_period_start"),
        ts(["effectivePeriod", "end"]).alias("effective_period_end"),
        num(["valueQuantity", "value"]).alias("value_quantity"), t(["valueQuantity", "unit"]).alias("value_unit"),
        t(["valueString"]).alias("value_string"),
        num(["referenceRange", 0, "low", "value"]).alias("range_low"),
        num(["referenceRange", 0, "high", "value"]).alias("range_high"),
        F.coalesce(F.size(arr(["component"])), F.lit(0)).cast("int").alias("component_count"))


def condition_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["clinicalStatus", "coding", 0, "code"]).alias("clinical_status"),
        t(["code", "coding", 0, "code"]).alias("code"), t(["code", "text"]).alias("code_text"),
        t(["subject", "reference"]).alias("subject_reference"),
        ts(["onsetDateTime"]).alias("onset_date_time"), num(["onsetAge", "value"]).alias("onset_age_value"),
        t(["onsetAge", "unit"]).alias("onset_age_unit"), ts(["abatementDateTime"]).alias("abatement_date_time"))


def encounter_table(res: DataFrame) -> DataFrame:
    start, end = ts(["period", "start"]), ts(["period", "end"])
    hours = (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000)
    return res.select(
        "id", t(["status"]).alias("status"), t(["class", "code"]).alias("class_code"),
        t(["subject", "reference"]).alias("subject_reference"), start.alias("period_start"),
        end.alias("period_end"), texts(["participant"], ["individual", "reference"]).alias("participants"),
        hours.cast("double").alias("length_hours"))


def medication_request_table(res: DataFrame) -> DataFrame:
    dose = ["dosageInstruction", 0, "doseAndRate", 0, "doseQuantity"]
    return res.select(
        "id", t(["status"]).alias("status"), t(["intent"]).alias("intent"),
        t(["subject", "reference"]).alias("subject_reference"), ts(["authoredOn"]).alias("authored_on"),
        t(["medicationCodeableConcept", "coding", 0, "code"]).alias("medication_code"),
        t(["medicationCodeableConcept", "coding", 0, "display"]).alias("medication_display"),
        t(["medicationReference", "reference"]).alias("medication_reference"),
        t(["dosageInstruction", 0, "text"]).alias("dosage_text"),
        t(["dosageInstruction", 0, "timing", "code", "text"]).alias("timing_code"),
        num(dose + ["value"]).alias("dose_value"), t(dose + ["unit"]).alias("dose_unit"))


def immunization_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["vaccineCode", "coding", 0, "code"]).alias("vaccine_code"),
        t(["vaccineCode", "text"]).alias("vaccine_text"), t(["patient", "reference"]).alias("patient_reference"),
        ts(["occurrenceDateTime"]).alias("occurrence_date_time"), t(["occurrenceString"]).alias("occurrence_string"))


def panel_values(res: DataFrame, code: str) -> DataFrame:
    """Positional components of a coded panel (first two component values)."""
    panel = res.where(t(["code", "coding", 0, "code"]) == F.lit(code))
    return panel.select(
        "id", t(["subject", "reference"]).alias("subject_reference"),
        F.coalesce(ts(["effectiveDateTime"]), ts(["effectivePeriod", "start"])).alias("effective"),
        num(["component", 0, "valueQuantity", "value"]).alias("systolic"),
        num(["component", 1, "valueQuantity", "value"]).alias("diastolic"),
        t(["component", 0, "valueQuantity", "unit"]).alias("unit"))


def allergy_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["clinicalStatus", "coding", 0, "code"]).alias("clinical_status"),
        t(["code", "coding", 0, "code"]).alias("code"), t(["patient", "reference"]).alias("patient_reference"),
        ts(["recordedDate"]).alias("recorded_date"),
        texts(["reaction"], ["manifestation", 0, "coding", 0, "code"]).alias("reaction_codes"),
        texts(["reaction"], ["severity"]).alias("reaction_severities"))


def procedure_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["code", "coding", 0, "code"]).alias("code"),
        t(["subject", "reference"]).alias("subject_reference"),
        F.coalesce(ts(["performedDateTime"]), ts(["performedPeriod", "start"])).alias("performed_start"),
        texts(["performer"], ["actor", "reference"]).alias("performers"))


def diagnostic_report_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["code", "coding", 0, "code"]).alias("code"),
        t(["subject", "reference"]).alias("subject_reference"), ts(["issued"]).alias("issued"),
        texts(["result"], ["reference"]).alias("results"), t(["conclusion"]).alias("conclusion"))


def coverage_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["beneficiary", "reference"]).alias("beneficiary_reference"),
        texts(["payor"], ["reference"]).alias("payors"),
        texts(["class"], ["value"]).alias("class_values"),
        ts(["period", "start"]).alias("period_start"), ts(["period", "end"]).alias("period_end"))


def care_plan_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["intent"]).alias("intent"),
        t(["subject", "reference"]).alias("subject_reference"),
        texts(["activity"], ["detail", "code", "coding", 0, "code"]).alias("activity_codes"),
        texts(["activity"], ["detail", "status"]).alias("activity_statuses"))


def goal_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["lifecycleStatus"]).alias("lifecycle_status"), t(["description", "text"]).alias("description"),
        t(["subject", "reference"]).alias("subject_reference"),
        texts(["target"], ["measure", "coding", 0, "code"]).alias("target_measures"),
        texts(["target"], ["dueDate"]).alias("target_due_dates"))


def device_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["patient", "reference"]).alias("patient_reference"),
        texts(["deviceName"], ["name"]).alias("names"), t(["type", "coding", 0, "code"]).alias("type_code"))


def document_reference_table(res: DataFrame) -> DataFrame:
    return res.select(
        "id", t(["status"]).alias("status"), t(["type", "coding", 0, "code"]).alias("type_code"),
        t(["subject", "reference"]).alias("subject_reference"), ts(["date"]).alias("date"),
        texts(["content"], ["attachment", "contentType"]).alias("attachment_types"),
        texts(["content"], ["attachment", "url"]).alias("attachment_urls"),
        texts(["context", "encounter"], ["reference"]).alias("context_encounters"),
        texts(["relatesTo"], ["target", "reference"]).alias("relates_to"))


CARE_TABLES = {"Coverage": coverage_table, "CarePlan": care_plan_table, "Goal": goal_table,
               "Device": device_table, "DocumentReference": document_reference_table}
OTHER_TABLES = {"AllergyIntolerance": allergy_table, "Procedure": procedure_table,
                "DiagnosticReport": diagnostic_report_table}


# ----------------------------------------------------------------- queries


def clinical_resources_sync(spark: SparkSession, root: str) -> DataFrame:
    """Latest version of every resource with its envelope, one table per resource type."""
    res = resources(spark, root)
    out = res.select("resource_type", "id", "last_updated",
                     F.to_json(F.col("resource")).alias("raw_json"),
                     F.to_json(get_variant(F.col("resource"), ["extension"])).alias("extension"), "page_id")
    target = new_target(spark, "clinical")
    out.write.mode("overwrite").partitionBy("resource_type").parquet(target)
    return spark.read.parquet(target).select("resource_type", "id", "last_updated", "raw_json",
                                             "extension", "page_id")


def fhir_patient(spark: SparkSession, root: str) -> DataFrame:
    """Patient demographics from the latest version of each patient."""
    return patient_table(resources(spark, root, "Patient"))


def fhir_observation(spark: SparkSession, root: str) -> DataFrame:
    """Observations with value and effective choices split into columns."""
    return observation_table(resources(spark, root, "Observation"))


def fhir_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Conditions with onset and abatement choices split into typed columns."""
    return condition_table(resources(spark, root, "Condition"))


def fhir_encounters(spark: SparkSession, root: str) -> DataFrame:
    """Encounters with class, period, participants and length."""
    return encounter_table(resources(spark, root, "Encounter"))


def fhir_medication_requests(spark: SparkSession, root: str) -> DataFrame:
    """Medication requests with coded or referenced drug and first dosage."""
    return medication_request_table(resources(spark, root, "MedicationRequest"))


def fhir_immunizations(spark: SparkSession, root: str) -> DataFrame:
    """Immunizations with the occurrence choice split into time and text."""
    return immunization_table(resources(spark, root, "Immunization"))


def fhir_panel_values(spark: SparkSession, root: str) -> DataFrame:
    """Systolic and diastolic values of blood-pressure panels."""
    return panel_values(resources(spark, root, "Observation"), "VS-BP")


def _tagged_union(res: DataFrame, tables: dict) -> DataFrame:
    """All resource tables of a family, as ``resource_type`` plus JSON rows of each table."""
    parts = [fn(res.where(F.col("resource_type") == name))
             .select(F.lit(name).alias("resource_type"), "id", F.to_json(F.struct("*")).alias("row_json"))
             for name, fn in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fhir_care_resources(spark: SparkSession, root: str) -> DataFrame:
    """Coverage, care plan, goal, device and document reference rows (one JSON row per resource)."""
    return _tagged_union(resources(spark, root), CARE_TABLES)


def fhir_other_clinical(spark: SparkSession, root: str) -> DataFrame:
    """Allergy, procedure and diagnostic report rows (one JSON row per resource)."""
    return _tagged_union(resources(spark, root), OTHER_TABLES)


def observation_code_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observation codes with the display text first seen for each."""
    env = envelope(unnest_entries(clinical_pages(spark, root))).where(F.col("resource_type") == "Observation")
    r = F.col("resource")
    own = F.coalesce(elements(r, ["code", "coding"]), F.array().cast("array<variant>"))
    comp = F.coalesce(F.flatten(F.transform(elements(r, ["component"]),
                                            lambda c: F.coalesce(elements(c, ["code", "coding"]),
                                                                 F.array().cast("array<variant>")))),
                      F.array().cast("array<variant>"))
    codes = env.select("id", F.col("last_updated").alias("seen"), F.explode(F.concat(own, comp)).alias("c"))
    codes = codes.select("id", "seen", get_text(F.col("c"), ["system"]).alias("system"),
                         get_text(F.col("c"), ["code"]).alias("code"),
                         get_text(F.col("c"), ["display"]).alias("display")).where(F.col("code").isNotNull())
    order = F.struct("seen", "id", F.col("display").isNull(), "display")
    return codes.groupBy("system", "code").agg(F.min_by("display", order).alias("display"),
                                               F.count_distinct("id").alias("observations"))


def stale_batches(spark: SparkSession, root: str) -> DataFrame:
    """Clinical pages whose dated resources all lie at or before the requested cursor."""
    pages = clinical_pages(spark, root).where(F.col("request_since").isNotNull())
    ent = unnest_entries(pages).withColumn(
        "dated_at", C.to_timestamp_any(get_text(F.col("resource"), ["meta", "lastUpdated"])))
    out = Q.stale_batches(ent, ["page_id", "endpoint"], "dated_at", "request_since")
    return out.select("page_id", "endpoint", "request_since", "newest", "dated")


def patient_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    """``origin, id, raw`` birth date text of the latest version of each patient."""
    res = resources(spark, root, "Patient")
    return res.select(F.lit("patient").alias("origin"), "id", t(["birthDate"]).alias("raw"))


# ----------------------------------------------------------------- reference SQL (DuckDB), used by the tests

LATEST_RESOURCES_SQL = """
WITH e AS (
  SELECT page_id, unnest(from_json(body->'$.entry', '["JSON"]')) AS entry
  FROM api_pages WHERE source = 'clinical'
), env AS (
  SELECT entry->>'$.resource.resourceType' AS resource_type, entry->>'$.resource.id' AS id,
         TRY_CAST(entry->>'$.resource.meta.lastUpdated' AS TIMESTAMPTZ) AS last_updated, page_id,
         entry->'$.resource' AS res
  FROM e
)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY resource_type, id
                                            ORDER BY last_updated DESC NULLS LAST, page_id DESC) AS rn
               FROM env WHERE resource_type IS NOT NULL AND id IS NOT NULL) WHERE rn = 1
"""


def _first(array_path: str, field: str, value: str, take: str) -> str:
    return (f"list_filter(from_json(res->'{array_path}', '[\"JSON\"]'), lambda x: x->>'$.{field}' = '{value}')[1]"
            f"->>'$.{take}'")


PATIENTS_SQL = f"""
SELECT id, TRY_CAST(res->>'$.active' AS BOOLEAN) AS active, res->>'$.gender' AS gender,
       TRY_CAST(res->>'$.birthDate' AS DATE) AS birth_date,
       TRY_CAST(res->>'$.deceasedDateTime' AS TIMESTAMPTZ) AS deceased_date_time,
       res->>'$.name[0].family' AS family, res->>'$.name[0].given[0]' AS given,
       {_first('$.identifier', 'system', NATIONAL_NUMBER_SYSTEM, 'value')} AS national_number,
       CAST(coalesce(json_array_length(res, '$.identifier'), 0) AS INTEGER) AS identifier_count,
       {_first('$.telecom', 'system', 'phone', 'value')} AS phone, res->>'$.address[0].city' AS city, last_updated
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'Patient'
"""

OBSERVATIONS_SQL = f"""
SELECT id, res->>'$.status' AS status, res->>'$.code.coding[0].code' AS code,
       res->>'$.code.coding[0].display' AS code_display, res->>'$.subject.reference' AS subject_reference,
       TRY_CAST(res->>'$.effectiveDateTime' AS TIMESTAMPTZ) AS effective_date_time,
       TRY_CAST(res->>'$.effectivePeriod.start' AS TIMESTAMPTZ) AS effective_period_start,
       TRY_CAST(res->>'$.effectivePeriod.end' AS TIMESTAMPTZ) AS effective_period_end,
       TRY_CAST(res->>'$.valueQuantity.value' AS DOUBLE) AS value_quantity, res->>'$.valueQuantity.unit' AS value_unit,
       res->>'$.valueString' AS value_string,
       TRY_CAST(res->>'$.referenceRange[0].low.value' AS DOUBLE) AS range_low,
       TRY_CAST(res->>'$.referenceRange[0].high.value' AS DOUBLE) AS range_high,
       CAST(coalesce(json_array_length(res, '$.component'), 0) AS INTEGER) AS component_count
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'Observation'
"""

CONDITIONS_SQL = f"""
SELECT id, res->>'$.clinicalStatus.coding[0].code' AS clinical_status, res->>'$.code.coding[0].code' AS code,
       res->>'$.code.text' AS code_text, res->>'$.subject.reference' AS subject_reference,
       TRY_CAST(res->>'$.onsetDateTime' AS TIMESTAMPTZ) AS onset_date_time,
       TRY_CAST(res->>'$.onsetAge.value' AS DOUBLE) AS onset_age_value, res->>'$.onsetAge.unit' AS onset_age_unit,
       TRY_CAST(res->>'$.abatementDateTime' AS TIMESTAMPTZ) AS abatement_date_time
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'Condition'
"""

ENCOUNTERS_SQL = f"""
SELECT id, res->>'$.status' AS status, res->>'$.class.code' AS class_code,
       res->>'$.subject.reference' AS subject_reference,
       TRY_CAST(res->>'$.period.start' AS TIMESTAMPTZ) AS period_start,
       TRY_CAST(res->>'$.period.end' AS TIMESTAMPTZ) AS period_end,
       coalesce(list_transform(from_json(res->'$.participant', '["JSON"]'), lambda p: p->>'$.individual.reference'),
                []::VARCHAR[]) AS participants,
       (epoch_us(TRY_CAST(res->>'$.period.end' AS TIMESTAMPTZ))
        - epoch_us(TRY_CAST(res->>'$.period.start' AS TIMESTAMPTZ))) / 3600000000.0 AS length_hours
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'Encounter'
"""

MEDICATION_REQUESTS_SQL = f"""
SELECT id, res->>'$.status' AS status, res->>'$.intent' AS intent, res->>'$.subject.reference' AS subject_reference,
       TRY_CAST(res->>'$.authoredOn' AS TIMESTAMPTZ) AS authored_on,
       res->>'$.medicationCodeableConcept.coding[0].code' AS medication_code,
       res->>'$.medicationCodeableConcept.coding[0].display' AS medication_display,
       res->>'$.medicationReference.reference' AS medication_reference,
       res->>'$.dosageInstruction[0].text' AS dosage_text,
       res->>'$.dosageInstruction[0].timing.code.text' AS timing_code,
       TRY_CAST(res->>'$.dosageInstruction[0].doseAndRate[0].doseQuantity.value' AS DOUBLE) AS dose_value,
       res->>'$.dosageInstruction[0].doseAndRate[0].doseQuantity.unit' AS dose_unit
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'MedicationRequest'
"""

IMMUNIZATIONS_SQL = f"""
SELECT id, res->>'$.status' AS status, res->>'$.vaccineCode.coding[0].code' AS vaccine_code,
       res->>'$.vaccineCode.text' AS vaccine_text, res->>'$.patient.reference' AS patient_reference,
       TRY_CAST(res->>'$.occurrenceDateTime' AS TIMESTAMPTZ) AS occurrence_date_time,
       res->>'$.occurrenceString' AS occurrence_string
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'Immunization'
"""

BLOOD_PRESSURE_SQL = f"""
SELECT id, res->>'$.subject.reference' AS subject_reference,
       coalesce(TRY_CAST(res->>'$.effectiveDateTime' AS TIMESTAMPTZ),
                TRY_CAST(res->>'$.effectivePeriod.start' AS TIMESTAMPTZ)) AS effective,
       TRY_CAST(res->>'$.component[0].valueQuantity.value' AS DOUBLE) AS systolic,
       TRY_CAST(res->>'$.component[1].valueQuantity.value' AS DOUBLE) AS diastolic,
       res->>'$.component[0].valueQuantity.unit' AS unit
FROM ({LATEST_RESOURCES_SQL}) WHERE resource_type = 'Observation' AND res->>'$.code.coding[0].code' = 'VS-BP'
"""

STALE_PAGES_SQL = """
WITH e AS (
  SELECT page_id, endpoint, request_since, unnest(from_json(body->'$.entry', '["JSON"]')) AS entry
  FROM api_pages WHERE source = 'clinical' AND request_since IS NOT NULL
)
SELECT page_id, endpoint, any_value(request_since) AS request_since,
       max(TRY_CAST(entry->>'$.resource.meta.lastUpdated' AS TIMESTAMPTZ)) AS newest,
       count(entry->>'$.resource.meta.lastUpdated') AS dated
FROM e GROUP BY page_id, endpoint
HAVING count(entry->>'$.resource.meta.lastUpdated') > 0 AND max(TRY_CAST(entry->>'$.resource.meta.lastUpdated' AS TIMESTAMPTZ)) <= any_value(request_since)
"""
