"""Bundle parsing: the flatteners, entry explosion, quarantine and upserts.

All bundles here are made up for the test: invented ids, names and values.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fhirlake.functions import date_prefix, ref_id
from fhirlake.operators import flatten as FL
from fhirlake.plans.jobs import ingest_bundles
from fhirlake.sources.schemas import BUNDLE_LINES
from fhirlake.sources.tables import read_tables

RACE_URL = "http://example.org/fhir/StructureDefinition/us-core-race"


def about(pid, kind, rid, **fields):
    return {"resourceType": kind, "id": rid, "subject": {"reference": f"Patient/{pid}"}, **fields}


def coded(code, display):
    return {"coding": [{"code": code, "display": display}]}


def clinic_visit(pid="ana", gender="male"):
    """Made-up asthma check-up: one visit, two conditions and three measurements."""
    person = {
        "resourceType": "Patient", "id": pid, "gender": gender, "birthDate": "1951-11-30",
        "extension": [{"url": RACE_URL, "valueString": "samoan"}], "address": [{"postalCode": "96799"}],
    }
    visit = about(pid, "Encounter", "visit", status="in-progress", period={"start": "2019-02-28T23:45:00+13:00"},
                  **{"class": {"code": "wellness"}})
    conditions = [about(pid, "Condition", name, code=coded(code, name), onsetDateTime="1999")
                  for name, code in (("Asthma", "195967001"), ("Eczema", "43116000"))]
    measured = [about(pid, "Observation", f"flow-{n}", code=coded("19935-6", "Peak flow"), status="preliminary",
                      encounter={"reference": "Encounter/visit"}, valueQuantity={"value": 400 + n, "unit": "L/min"})
                for n in range(3)]
    return {"resourceType": "Bundle", "entry": [{"resource": r} for r in (visit, *measured, person, *conditions)]}


def lines_df(spark, bodies, start=dt.datetime(2025, 1, 1)):
    rows = [
        (i, f"file-{i % 2}.ndjson", start + dt.timedelta(hours=i), b if isinstance(b, str) else json.dumps(b))
        for i, b in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, BUNDLE_LINES)


def test_ref_id(spark):
    df = spark.createDataFrame(
        [("Patient/abc-123",), ("abc",), (None,), ("urn:uuid:9",), ("Patient/x/_history/2",)], "r string"
    )
    got = [r[0] for r in df.select(ref_id(df.r)).collect()]
    assert got == ["abc-123", "abc", None, "urn:uuid:9", "2"]


def test_date_prefix_keeps_local_day_and_partials(spark):
    df = spark.createDataFrame(
        [("2020-01-01T23:30:00-05:00",), ("2020-03",), ("",), (None,)], "d string"
    )
    got = [r[0] for r in df.select(date_prefix(df.d)).collect()]
    assert got == ["2020-01-01", "2020-03", None, None]


def test_a_visit_spreads_over_the_four_tables(spark):
    b = lines_df(spark, [clinic_visit()])
    assert [tuple(r) for r in FL.flatten_patients(b).collect()] == [("ana", "male", "1951-11-30", "samoan", "96799")]
    assert [tuple(r) for r in FL.flatten_encounters(b).collect()] == [
        ("visit", "ana", "wellness", "2019-02-28", "in-progress")]
    assert sorted(map(tuple, FL.flatten_conditions(b).collect())) == [
        ("Asthma", "ana", "195967001", "Asthma", "1999", None), ("Eczema", "ana", "43116000", "Eczema", "1999", None)]
    assert sorted(map(tuple, FL.flatten_observations(b).collect())) == [
        (f"flow-{n}", "ana", "visit", "19935-6", "Peak flow", 400.0 + n, "L/min", None, "preliminary") for n in range(3)]


def test_every_line_counts_and_bundles_may_be_empty(spark):
    b = lines_df(spark, [{"resourceType": "Bundle", "entry": []}, clinic_visit("ben"), clinic_visit("ana")])
    found = FL.flatten_observations(b).groupBy("patient_id").count().collect()
    assert {r.patient_id: r["count"] for r in found} == {"ana": 3, "ben": 3}


def test_ingest_keeps_resources_of_other_documents(spark, tmp_path):
    other = {**clinic_visit("ben"), "resourceType": "Parameters"}
    b = lines_df(spark, [clinic_visit("ana"), other, "[]"])
    ingest_bundles(b, str(tmp_path / "tables"), quarantine_path=str(tmp_path / "bad"))
    stored = read_tables(spark, str(tmp_path / "tables"))["patients"].collect()
    assert sorted(r.patient_id for r in stored) == ["ana", "ben"] == sorted(
        r.patient_id for r in FL.flatten_patients(b).collect())
    assert sorted(r.reason for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == ["malformed", "not_bundle"]


def odd_lines():
    """Made-up dirty lines: each exercises one rule of the parser."""
    org = {"resourceType": "Organization", "id": "org1", "address": {"city": "X"}}
    no_id = {"resourceType": "Observation", "subject": None, "valueString": "positive",
             "code": {"coding": []}}
    two_race = {
        "resourceType": "Patient", "id": "p9", "address": [],
        "extension": [{"url": RACE_URL}, {"url": RACE_URL, "valueString": "white"}],
    }
    quoted = {"resourceType": "Observation", "id": "o9",
              "subject": {"reference": "urn:uuid:p9"},
              "valueQuantity": {"value": "7.2", "unit": "%"},
              "effectiveDateTime": "2020-01-01T23:30:00-05:00"}
    good = {"resourceType": "Bundle", "entry": [{"resource": org}, {"resource": no_id},
                                                  {"resource": two_race}, {"resource": quoted},
                                                  {"fullUrl": "urn:uuid:none"}]}
    dup_key = '{"resourceType":"Bundle","entry":[{"resource":{"resourceType":"Patient","id":"p8","gender":"male","gender":"female"}}]}'
    return [
        good,
        dup_key,
        "",
        "   ",
        '{"resourceType":"Bundle","entry":[{"resource":',
        "[1, 2]",
        {"resourceType": "OperationOutcome", "id": "x"},
        {"resourceType": "Bundle"},
        {"resourceType": "Bundle", "entry": None},
        {"resourceType": "Bundle", "entry": {"resource": None}},
    ]


def test_odd_lines_flatten_by_the_rules(spark):
    b = lines_df(spark, odd_lines())
    pats = {r.patient_id: r for r in FL.flatten_patients(b).collect()}
    assert pats["p9"].race is None
    assert pats["p9"].postal_code is None
    assert pats["p8"].gender == "female"
    obs = sorted(FL.flatten_observations(b).collect(), key=lambda r: str(r.observation_id))
    assert len(obs) == 2
    by_id = {r.observation_id: r for r in obs}
    assert by_id[None].value is None and by_id[None].patient_id is None
    assert by_id[None].loinc_code is None
    assert by_id["o9"].value == 7.2
    assert by_id["o9"].patient_id == "urn:uuid:p9"
    assert by_id["o9"].effective_date == "2020-01-01"


def test_explode_resources_keeps_every_entry(spark):
    b = lines_df(spark, odd_lines())
    rows = FL.explode_resources(b).collect()
    assert len(rows) == 6
    types = sorted(str(r.resource_type) for r in rows)
    assert types == ["None", "Observation", "Observation", "Organization", "Patient", "Patient"]
    assert {r.entry_index for r in rows if r.line_id == 0} == {0, 1, 2, 3, 4}
