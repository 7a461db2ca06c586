"""Clinical registers over made-up resources, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rivulet.plans import clinical_exports as X


@pytest.fixture
def exports(spark):
    def build(*resources):
        rows = [(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(resources)]
        return spark.createDataFrame(rows, "export_id long, resource string")

    return build


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def concept(code):
    return {"coding": [{"code": code}], "text": "not this"}


def test_latest_version_counts_and_bad_rows_are_skipped(exports):
    device = lambda status, updated=None: {"resourceType": "Device", "id": "d", "status": status, "meta": {"lastUpdated": updated}}
    df = exports(device("old", "2024-01-01T00:00:00Z"), device("tie", "2024-01-02T00:00:00Z"), device("new", "2024-01-02T00:00:00Z"),
                 device("undated"), "{broken", {"resourceType": "Device"}, {"resourceType": "Patient", "id": "p"})
    assert rows(X.devices(df), "device_id") == [("d", "new", None, None, None, None, [])]


def test_reactions(exports):
    df = exports(
        {"resourceType": "AllergyIntolerance", "id": "a", "code": {"text": "nuts"}, "reaction": [
            {"manifestation": [concept("hives"), concept("hives")], "severity": "mild", "onset": "2024-03-01T10:00:00Z"},
            {"substance": concept("walnut"), "onset": "soon"}]},
        {"resourceType": "AllergyIntolerance", "id": "b", "clinicalStatus": concept("active"), "reaction": []})
    assert rows(X.reactions(df), "allergy_id", "position") == [
        ("a", 1, None, "nuts", None, None, None, ["hives", "hives"], "mild", dt.datetime(2024, 3, 1, 10)),
        ("a", 2, None, "nuts", None, None, "walnut", [], None, None),
        ("b", 0, None, None, "active", None, None, [], None, None)]


def test_plan_progress(exports):
    goal = lambda name, status, *dates: {"resourceType": "Goal", "id": name, "achievementStatus": concept(status),
                                         "target": [{"dueDate": d} for d in dates]}
    df = exports(
        goal("1", "achieved", "2024-01-01"), goal("2", "in-progress", "2024-05-02", "2024-05-01"), {"resourceType": "Goal", "id": "3"},
        {"resourceType": "CarePlan", "id": "p", "title": "t", "activity": [{"detail": {"status": "completed"}}, {}],
         "goal": [{"reference": f"Goal/{g}"} for g in ("1", "1", "2", "3", "lost")]},
        {"resourceType": "CarePlan", "id": "q"})
    assert rows(X.plan_progress(df), "plan_id") == [
        ("p", None, "t", None, 2, 1, 4, 1, 1, dt.date(2024, 5, 1)), ("q", None, None, None, 0, 0, 0, 0, 0, None)]


def test_coverages_and_procedures(exports):
    df = exports(
        {"resourceType": "Coverage", "id": "c", "payor": [{"reference": "o1"}, {}], "class": [{"type": concept("plan"), "value": "7"}],
         "period": {"start": "2024-01-01"}},
        {"resourceType": "Procedure", "id": "x", "performedPeriod": {"start": "2024-01-01T01:00:00+01:00", "end": "2024-01-02"},
         "performer": [{"actor": {"reference": "dr"}, "function": concept("lead")}]})
    assert rows(X.coverages(df), "coverage_id") == [("c", None, None, dt.datetime(2024, 1, 1), None, ["o1", None], [("plan", "7", None)])]
    assert rows(X.procedures(df), "procedure_id") == [
        ("x", None, None, None, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), [("lead", "dr")])]


def test_report_results(exports):
    df = exports(
        {"resourceType": "Observation", "id": "o", "status": "final", "code": concept("k"), "valueQuantity": {"value": 1.5, "unit": "g"}},
        {"resourceType": "DiagnosticReport", "id": "r", "result": [{"reference": f"Observation/{o}"} for o in ("o", "gone", "o")]},
        {"resourceType": "DiagnosticReport", "id": "s"})
    found = X.report_results(df).drop("report_status", "report_code", "issued", "subject_reference")
    assert rows(found, "report_id", "position") == [
        ("r", 1, "o", "k", "final", 1.5, "g"), ("r", 2, "gone", None, None, None, None), ("r", 3, "o", "k", "final", 1.5, "g"),
        ("s", 0, None, None, None, None, None)]


def test_attachments_name_the_least_replacing_document(exports):
    relation = lambda kind, to: [{"code": kind, "target": {"reference": f"DocumentReference/{to}"}}]
    content = [{"attachment": {"url": "u"}}]
    df = exports({"resourceType": "DocumentReference", "id": "a", "content": content, "relatesTo": relation("replaces", "a")},
                 {"resourceType": "DocumentReference", "id": "c", "relatesTo": relation("replaces", "a")},
                 {"resourceType": "DocumentReference", "id": "b", "relatesTo": relation("replaces", "a")},
                 {"resourceType": "DocumentReference", "id": "0", "content": content, "relatesTo": relation("appends", "a")})
    found = X.attachments(df).select("document_id", "position", "url", "replaced_by")
    assert rows(found, "document_id") == [("0", 1, "u", None), ("a", 1, "u", "b")]


def test_doses_and_supplies(exports):
    df = exports(
        {"resourceType": "Immunization", "id": "i", "protocolApplied": [{"doseNumberPositiveInt": 2, "seriesDosesString": "three"}]},
        {"resourceType": "MedicationRequest", "id": "m", "substitution": {"allowedBoolean": False},
         "dosageInstruction": [{}, {"timing": {"code": concept("BID")}}], "dispenseRequest": {"numberOfRepeatsAllowed": 0}},
        {"resourceType": "MedicationRequest", "id": "n"})
    assert rows(X.doses(df).select("position", "dose_number", "series_doses", "target_diseases"), "position") == [(1, "2", "three", [])]
    found = X.supplies(df).select("request_id", "timing_codes", "repeats_allowed", "quantity", "substitution_allowed")
    assert rows(found, "request_id") == [("m", [None, "BID"], 0, None, False), ("n", [], None, None, None)]


def test_measured_values_of_every_type(exports):
    parts = [{"code": concept("c1"), "valueCodeableConcept": {"text": "trace"}}, {"valueString": " s "}, {"valueBoolean": True},
             {"valueInteger": 4, "referenceRange": [{"text": "ignored"}]}, {"dataAbsentReason": concept("lost")}]
    df = exports({"resourceType": "Observation", "id": "o", "effectivePeriod": {"start": "2024-01-01"}, "component": parts,
                  "valueQuantity": {"value": 2, "unit": "g"}, "valueString": "later", "referenceRange": [{"low": {"value": 1}}]})
    found = X.measured_values(df)
    assert {r.effective_start for r in found.collect()} == {dt.datetime(2024, 1, 1)}
    assert rows(found.drop("observation_id", "subject_reference", "effective_start"), "position") == [
        (0, None, "quantity", 2.0, "g", None, None, [(1.0, None, None)]), (1, "c1", "codeable_concept", None, None, "trace", None, []),
        (2, None, "string", None, None, " s ", None, []), (3, None, "boolean", None, None, "true", None, []),
        (4, None, "integer", 4.0, None, None, None, []), (5, None, None, None, None, None, "lost", [])]


def test_first_matching_extension_counts(exports):
    url = lambda name: X.EXTENSION_ROOT + name
    df = exports({"resourceType": "Patient", "id": "p", "extension": [
        {"url": url("Birth-sex"), "valueCodeableConcept": concept("no")}, {"url": url("birth-sex"), "valueCodeableConcept": concept("f")},
        {"url": url("birth-sex"), "valueCodeableConcept": concept("m")}, {"url": url("interpreter-required"), "valueBoolean": False},
        {"url": url("death-notification-status"), "extension": [
            {"url": "other"}, {"url": "deathNotificationStatus", "valueCodeableConcept": concept("formal")}]}]})
    assert rows(X.extension_columns(df), "patient_id") == [("p", None, "f", None, "formal", False)]
