"""Clinical registers from exported resources: one flat table per question that care teams ask.

``clinical_exports`` holds one JSON resource per row, in all the versions that were ever exported. Each table starts
from the latest version of each resource: the greatest ``meta.lastUpdated`` (missing sorts lowest), ties to the greater
``export_id``. A coded concept is read as the code of its first coding, or else its text. Lists that a resource lacks
are empty; other absent fields, and times that cannot be read, are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import coerce as C
from rivulet.functions.json import elements, get_text, get_variant, parse_object
from rivulet.operators import changes as CH
from rivulet.session import ensure_utc, read_table

EXTENSION_ROOT = "https://profiles.example.org/ext/"


def exported(spark: SparkSession, root: str) -> DataFrame:
    """The table of exported resources under ``root``."""
    ensure_utc(spark)
    return read_table(spark, root, "clinical_exports")


def latest(exports: DataFrame, resource_type: str) -> DataFrame:
    """Rows (id, r): the latest version of each resource of one type; ``r`` is the parsed resource."""
    parsed = exports.select("export_id", parse_object(F.col("resource")).alias("r"))
    versions = parsed.select(get_text(F.col("r"), ["id"]).alias("id"), time(F.col("r"), ["meta", "lastUpdated"]).alias("updated"),
                             "export_id", "r").where((get_text(F.col("r"), ["resourceType"]) == resource_type) & F.col("id").isNotNull())
    return CH.latest_per_key(versions, ["id"], ["updated", "export_id"]).select("id", "r")


def time(v: Column, path: list) -> Column:
    """An ISO time; a bare year or number is none."""
    text = get_text(v, path)
    return F.when(text.contains("-"), C.to_timestamp_any(text))


def number(v: Column, path: list) -> Column:
    return C.to_double(get_text(v, path))


def flag(v: Column, path: list) -> Column:
    """A JSON boolean; null when absent."""
    text = get_text(v, path)
    return F.when(text == "true", True).when(text == "false", False)


def code(v: Column, path: list) -> Column:
    """A concept's first code, or else its text."""
    return F.coalesce(get_text(v, [*path, "coding", 0, "code"]), get_text(v, [*path, "text"]))


def listed(v: Column, path: list, item, kind: str) -> Column:
    """``item`` of each element of a list in order; an absent list is empty."""
    return F.coalesce(F.transform(elements(v, path), item), F.array().cast(f"array<{kind}>"))


def per_element(resources: DataFrame, path: list) -> DataFrame:
    """Rows (id, r, position, e), one per element of a list, counted from 1.

    A resource whose list is empty or absent gives one row with position 0 and no element.
    """
    rows = resources.select("id", "r", F.posexplode_outer(elements(F.col("r"), path)).alias("at", "e"))
    return rows.select("id", "r", F.coalesce(F.col("at") + 1, F.lit(0)).alias("position"), "e")


def allergy_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Allergies with each recorded reaction, its symptoms and severity."""
    return reactions(exported(spark, root))


def reactions(exports: DataFrame) -> DataFrame:
    r, e = F.col("r"), F.col("e")
    return per_element(latest(exports, "AllergyIntolerance"), ["reaction"]).select(
        F.col("id").alias("allergy_id"), "position", get_text(r, ["patient", "reference"]).alias("patient_reference"),
        code(r, ["code"]).alias("allergen"), code(r, ["clinicalStatus"]).alias("clinical_status"),
        get_text(r, ["criticality"]).alias("criticality"), code(e, ["substance"]).alias("substance"),
        listed(e, ["manifestation"], lambda m: code(m, []), "string").alias("manifestations"),
        get_text(e, ["severity"]).alias("severity"), time(e, ["onset"]).alias("onset"))


def care_plan_goals(spark: SparkSession, root: str) -> DataFrame:
    """Progress of each care plan: activities done, goals reached and the next date a goal is due."""
    return plan_progress(exported(spark, root))


def plan_progress(exports: DataFrame) -> DataFrame:
    r = F.col("r")
    status = listed(r, ["activity"], lambda a: get_text(a, ["detail", "status"]), "string")
    named = F.array_distinct(F.filter(listed(r, ["goal"], lambda g: get_text(g, ["reference"]), "string"), lambda x: x.isNotNull()))
    plans = latest(exports, "CarePlan").select(
        F.col("id").alias("plan_id"), get_text(r, ["status"]).alias("status"), get_text(r, ["title"]).alias("title"),
        get_text(r, ["subject", "reference"]).alias("subject_reference"), F.size(status).alias("activities"),
        F.size(F.filter(status, lambda s: s == "completed")).alias("completed_activities"), F.size(named).alias("goals"),
        named.alias("named"))
    due = F.array_min(listed(r, ["target"], lambda x: C.to_date_any(get_text(x, ["dueDate"])), "date"))
    goals = latest(exports, "Goal").select(
        F.concat(F.lit("Goal/"), "id").alias("goal"), F.coalesce(code(r, ["achievementStatus"]) == "achieved", F.lit(False)).alias("achieved"),
        due.alias("due"))
    fixed = [c for c in plans.columns if c != "named"]
    met = plans.select(*fixed, F.explode_outer("named").alias("goal")).join(goals, "goal", "left")
    return met.groupBy(*fixed).agg(
        F.count_if("achieved").cast("int").alias("achieved_goals"),
        F.count_if(F.col("goal").isNotNull() & F.col("achieved").isNull()).cast("int").alias("missing_goals"),
        F.min(F.when(~F.col("achieved"), F.col("due"))).alias("next_due"))


def coverage_register(spark: SparkSession, root: str) -> DataFrame:
    """Insurance coverage of patients with its period, payors and plan classes."""
    return coverages(exported(spark, root))


def coverages(exports: DataFrame) -> DataFrame:
    r = F.col("r")
    plan_class = lambda c: F.struct(code(c, ["type"]).alias("type"), get_text(c, ["value"]).alias("value"), get_text(c, ["name"]).alias("name"))
    return latest(exports, "Coverage").select(
        F.col("id").alias("coverage_id"), get_text(r, ["status"]).alias("status"),
        get_text(r, ["beneficiary", "reference"]).alias("beneficiary_reference"),
        time(r, ["period", "start"]).alias("period_start"), time(r, ["period", "end"]).alias("period_end"),
        listed(r, ["payor"], lambda p: get_text(p, ["reference"]), "string").alias("payors"),
        listed(r, ["class"], plan_class, "struct<type:string,value:string,name:string>").alias("classes"))


def device_register(spark: SparkSession, root: str) -> DataFrame:
    """Medical devices with their names, serial number, expiry and patient."""
    return devices(exported(spark, root))


def devices(exports: DataFrame) -> DataFrame:
    r = F.col("r")
    name = lambda n: F.struct(get_text(n, ["name"]).alias("name"), get_text(n, ["type"]).alias("type"))
    return latest(exports, "Device").select(
        F.col("id").alias("device_id"), get_text(r, ["status"]).alias("status"), code(r, ["type"]).alias("type_code"),
        get_text(r, ["serialNumber"]).alias("serial_number"), C.to_date_any(get_text(r, ["expirationDate"])).alias("expiration_date"),
        get_text(r, ["patient", "reference"]).alias("patient_reference"),
        listed(r, ["deviceName"], name, "struct<name:string,type:string>").alias("names"))


def diagnostic_report_results(spark: SparkSession, root: str) -> DataFrame:
    """Diagnostic reports with the observations they refer to and their values."""
    return report_results(exported(spark, root))


def report_results(exports: DataFrame) -> DataFrame:
    r, e = F.col("r"), F.col("e")
    reference = get_text(e, ["reference"])
    observation = F.when(reference.contains("Observation/"), F.regexp_replace(reference, r"(?s)^.*?Observation/", ""))
    results = per_element(latest(exports, "DiagnosticReport"), ["result"]).select(
        F.col("id").alias("report_id"), "position", get_text(r, ["status"]).alias("report_status"), code(r, ["code"]).alias("report_code"),
        time(r, ["issued"]).alias("issued"), get_text(r, ["subject", "reference"]).alias("subject_reference"),
        observation.alias("observation_id"))
    observations = latest(exports, "Observation").select(
        F.col("id").alias("observation_id"), code(r, ["code"]).alias("observation_code"), get_text(r, ["status"]).alias("observation_status"),
        number(r, ["valueQuantity", "value"]).alias("value"), get_text(r, ["valueQuantity", "unit"]).alias("unit"))
    return results.join(observations, "observation_id", "left").select(
        *results.columns, "observation_code", "observation_status", "value", "unit")


def document_attachments(spark: SparkSession, root: str) -> DataFrame:
    """Attachments of clinical documents, with the document that replaces theirs, if any."""
    return attachments(exported(spark, root))


def attachments(exports: DataFrame) -> DataFrame:
    r, e = F.col("r"), F.col("e")
    documents = latest(exports, "DocumentReference")
    target = F.col("target")
    replaced = (documents.select(F.col("id").alias("newer"), F.explode(elements(r, ["relatesTo"])).alias("e"))
                .where(get_text(e, ["code"]) == "replaces")
                .select("newer", get_text(e, ["target", "reference"]).alias("target"))
                .where(target.startswith("DocumentReference/"))
                .select("newer", F.substring(target, len("DocumentReference/") + 1, 1 << 30).alias("document_id"))
                .where("newer != document_id").groupBy("document_id").agg(F.min("newer").alias("replaced_by")))
    rows = per_element(documents, ["content"]).where("position > 0").select(
        F.col("id").alias("document_id"), "position", get_text(r, ["status"]).alias("status"), code(r, ["type"]).alias("type_code"),
        get_text(r, ["subject", "reference"]).alias("subject_reference"), time(r, ["date"]).alias("date"),
        get_text(e, ["attachment", "contentType"]).alias("content_type"), get_text(e, ["attachment", "url"]).alias("url"),
        get_text(e, ["attachment", "title"]).alias("title"))
    return rows.join(replaced, "document_id", "left")


def immunization_doses(spark: SparkSession, root: str) -> DataFrame:
    """Immunizations by vaccination protocol: series, dose number and target diseases."""
    return doses(exported(spark, root))


def doses(exports: DataFrame) -> DataFrame:
    r, e = F.col("r"), F.col("e")
    counted = lambda name: F.coalesce(get_text(e, [f"{name}PositiveInt"]), get_text(e, [f"{name}String"]))
    return per_element(latest(exports, "Immunization"), ["protocolApplied"]).select(
        F.col("id").alias("immunization_id"), "position", get_text(r, ["status"]).alias("status"),
        get_text(r, ["patient", "reference"]).alias("patient_reference"), code(r, ["vaccineCode"]).alias("vaccine_code"),
        time(r, ["occurrenceDateTime"]).alias("occurred_at"), get_text(r, ["lotNumber"]).alias("lot_number"),
        get_text(e, ["series"]).alias("series"), counted("doseNumber").alias("dose_number"), counted("seriesDoses").alias("series_doses"),
        listed(e, ["targetDisease"], lambda d: code(d, []), "string").alias("target_diseases"))


def medication_supply(spark: SparkSession, root: str) -> DataFrame:
    """Medication requests with what may be dispensed, for how long, and whether a substitute is allowed."""
    return supplies(exported(spark, root))


def supplies(exports: DataFrame) -> DataFrame:
    r, given = F.col("r"), "dispenseRequest"
    return latest(exports, "MedicationRequest").select(
        F.col("id").alias("request_id"), get_text(r, ["status"]).alias("status"), get_text(r, ["subject", "reference"]).alias("subject_reference"),
        code(r, ["medicationCodeableConcept"]).alias("medication_code"),
        listed(r, ["dosageInstruction"], lambda d: get_text(d, ["timing", "code", "coding", 0, "code"]), "string").alias("timing_codes"),
        time(r, [given, "validityPeriod", "start"]).alias("valid_from"), time(r, [given, "validityPeriod", "end"]).alias("valid_to"),
        C.to_long(get_text(r, [given, "numberOfRepeatsAllowed"])).alias("repeats_allowed"),
        number(r, [given, "quantity", "value"]).alias("quantity"), get_text(r, [given, "quantity", "unit"]).alias("quantity_unit"),
        number(r, [given, "expectedSupplyDuration", "value"]).alias("supply_duration"),
        get_text(r, [given, "expectedSupplyDuration", "unit"]).alias("supply_unit"),
        flag(r, ["substitution", "allowedBoolean"]).alias("substitution_allowed"))


def observation_values(spark: SparkSession, root: str) -> DataFrame:
    """Every measured value of observations and their components in one long table, whatever its type."""
    return measured_values(exported(spark, root))


def measured_values(exports: DataFrame) -> DataFrame:
    """An observation's own value has position 0, those of its components count from 1."""
    r, e = F.col("r"), F.col("e")
    parts = F.concat(F.array(r), F.coalesce(elements(r, ["component"]), F.array().cast("array<variant>")))
    held = lambda field: get_variant(e, [field]).isNotNull()
    value_type = (F.when(held("valueQuantity"), "quantity").when(held("valueCodeableConcept"), "codeable_concept")
                  .when(held("valueString"), "string").when(held("valueBoolean"), "boolean").when(held("valueInteger"), "integer"))
    bounds = lambda x: F.struct(number(x, ["low", "value"]).alias("low"), number(x, ["high", "value"]).alias("high"), get_text(x, ["text"]).alias("text"))
    none = F.array().cast("array<struct<low:double,high:double,text:string>>")
    kind = F.col("value_type")
    rows = latest(exports, "Observation").select(
        F.col("id").alias("observation_id"), get_text(r, ["subject", "reference"]).alias("subject_reference"),
        F.coalesce(time(r, ["effectiveDateTime"]), time(r, ["effectivePeriod", "start"])).alias("effective_start"),
        F.posexplode(parts).alias("position", "e")).withColumn("value_type", value_type)
    return rows.select(
        "observation_id", "position", code(e, ["code"]).alias("code"), "subject_reference", "effective_start", "value_type",
        F.when(kind == "quantity", number(e, ["valueQuantity", "value"])).when(kind == "integer", number(e, ["valueInteger"])).alias("value_number"),
        F.when(kind == "quantity", get_text(e, ["valueQuantity", "unit"])).alias("unit"),
        F.when(kind == "codeable_concept", code(e, ["valueCodeableConcept"])).when(kind == "string", get_text(e, ["valueString"]))
        .when(kind == "boolean", get_text(e, ["valueBoolean"])).alias("value_text"),
        code(e, ["dataAbsentReason"]).alias("absent_reason"),
        F.when(F.col("position") == 0, F.coalesce(F.transform(elements(e, ["referenceRange"]), bounds), none)).otherwise(none).alias("ranges"))


def patient_extensions(spark: SparkSession, root: str) -> DataFrame:
    """A national profile's patient extensions as columns."""
    return extension_columns(exported(spark, root))


def extension_columns(exports: DataFrame) -> DataFrame:
    """The first extension with a matching address counts; the death notification lies in a list inside its own."""
    r = F.col("r")
    first = lambda v, url: F.get(F.filter(elements(v, ["extension"]), lambda x: get_text(x, ["url"]) == url), 0)
    named = lambda name: first(r, EXTENSION_ROOT + name)
    concept = ["valueCodeableConcept"]
    return latest(exports, "Patient").select(
        F.col("id").alias("patient_id"), code(named("ethnic-category"), concept).alias("ethnic_category"),
        code(named("birth-sex"), concept).alias("birth_sex"), code(named("residential-status"), concept).alias("residential_status"),
        code(first(named("death-notification-status"), "deathNotificationStatus"), concept).alias("death_notification_status"),
        flag(named("interpreter-required"), ["valueBoolean"]).alias("interpreter_required"))


def procedure_register(spark: SparkSession, root: str) -> DataFrame:
    """Clinical procedures with their time and everyone who performed them."""
    return procedures(exported(spark, root))


def procedures(exports: DataFrame) -> DataFrame:
    r = F.col("r")
    performer = lambda p: F.struct(code(p, ["function"]).alias("role"), get_text(p, ["actor", "reference"]).alias("actor"))
    return latest(exports, "Procedure").select(
        F.col("id").alias("procedure_id"), get_text(r, ["status"]).alias("status"), code(r, ["code"]).alias("procedure_code"),
        get_text(r, ["subject", "reference"]).alias("subject_reference"),
        F.coalesce(time(r, ["performedDateTime"]), time(r, ["performedPeriod", "start"])).alias("performed_start"),
        time(r, ["performedPeriod", "end"]).alias("performed_end"),
        listed(r, ["performer"], performer, "struct<role:string,actor:string>").alias("performers"))
