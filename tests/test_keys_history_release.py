"""Enforced keys, patient versions and the research release against plain Python versions.  Made-up rows are marked."""

from __future__ import annotations

import hashlib
import hmac
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from fhirlake.operators import history, release
from fhirlake.plans import jobs
from fhirlake.sources.schemas import FLAT_SCHEMAS, FLAT_TABLES, PATIENTS, PRIMARY_KEYS
from fhirlake.sources.tables import read_tables


@pytest.fixture(params=["sf0.001", "odd"])
def given(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return read_tables(spark, folder), jobs.read_bundle_lines(spark, f"{folder}/bundles.parquet")


def plain_outcomes(tables) -> Counter:
    rows = {t: [tuple(r) for r in tables[t].select(FLAT_SCHEMAS[t].names).collect()] for t in FLAT_TABLES}
    patients = {r[0] for r in rows["patients"]}
    encounters = {r[0] for r in rows["encounters"] if r[1] in patients}
    found, taken = Counter(), set()
    for t in FLAT_TABLES:
        for r in rows[t]:
            if t != "patients" and r[1] is None:
                outcome = "null_patient"
            elif t != "patients" and r[1] not in patients:
                outcome = "orphan_patient"
            elif t == "observations" and r[2] is not None and r[2] not in encounters:
                outcome = "orphan_encounter"
            else:
                outcome = "duplicate_key" if (t, r[0]) in taken else "loaded"
                taken.add((t, r[0]))
            found[t, outcome] += 1
    return found


def test_every_row_has_its_outcome_and_loaded_rows_load_again(spark, given, scratch):
    tables, _ = given
    outcomes = jobs.load_with_keys(spark, tables, f"{scratch}/a", "keys_test")
    assert {(r.table_name, r.outcome): r.n_rows for r in outcomes.collect()} == plain_outcomes(tables)
    loaded = {t: spark.table(f"keys_test.{t}") for t in FLAT_TABLES}
    kept = deduped(tables["patients"])
    assert sorted(map(repr, loaded["patients"].collect())) == kept
    for t in FLAT_TABLES:
        everything = loaded[t].unionByName(jobs.rejected_rows(spark, f"{scratch}/a", t).drop("outcome"))
        assert sorted(map(repr, everything.collect())) == sorted(map(repr, tables[t].select(FLAT_SCHEMAS[t].names).collect()))
    again = jobs.load_with_keys(spark, loaded, f"{scratch}/b", "keys_test")
    assert {r.outcome for r in again.collect()} == {"loaded"}
    assert {t: spark.table(f"keys_test.{t}").count() for t in FLAT_TABLES} == {r.table_name: r.n_rows for r in again.collect()}


def deduped(patients) -> list[str]:
    from fhirlake.operators.views import dedupe_patients

    return sorted(map(repr, dedupe_patients(patients).drop("n_source_rows").collect()))


def test_empty_tables_load(spark, scratch):
    tables = {t: spark.createDataFrame([], FLAT_SCHEMAS[t]) for t in FLAT_TABLES}
    assert jobs.load_with_keys(spark, tables, scratch, "keys_empty").count() == 0
    assert [spark.table(f"keys_empty.{t}").count() for t in FLAT_TABLES] == [0] * 4


def test_return_to_older_content_makes_a_version(spark):
    """Rows are made up for the test."""
    from test_flatten import clinic_visit, lines_df

    lines = lines_df(spark, [clinic_visit("p1", gender=g) for g in ("male", "female", "female", "male")])
    lines = lines.withColumn("received_at", F.timestamp_seconds(1_700_000_000 + F.col("line_id")))
    got = history.patient_versions(spark.createDataFrame([], PATIENTS), lines).orderBy("valid_from").collect()
    assert [r.gender for r in got] == ["male", "female", "male"]
    assert [r.is_current for r in got] == [False, False, True]


def test_release_keeps_links_and_hides_ids_dates_and_postal_codes(given):
    tables, _ = given
    released = release.deidentified(tables, "made-up key", 2024)
    expected = Counter()
    counts = {t: Counter(r.patient_id for r in tables[t].collect()) for t in FLAT_TABLES[1:]}

    def key(id_):
        return None if id_ is None else hmac.new(b"made-up key", id_.encode(), hashlib.sha256).hexdigest()

    for r in tables["patients"].collect():
        born = r.birth_date[:4] if r.birth_date and re.match("[0-9]{4}", r.birth_date) else None
        area = (r.postal_code or "").strip()[:3]
        area = None if not re.fullmatch("[0-9]{3}", area) else "000" if area in release.SPARSE_AREAS else area
        expected[key(r.patient_id), r.gender, r.race, "90+" if born and int(born) <= 1934 else born, area, *(counts[t][r.patient_id] for t in FLAT_TABLES[1:])] += 1
    assert Counter(map(tuple, release.released_patients(released).collect())) == expected
    ids = {r[k] for t in FLAT_TABLES for k in (PRIMARY_KEYS[t], "patient_id") for r in tables[t].collect()} - {None}
    for t in FLAT_TABLES:
        values = {v for r in released[t].collect() for v in r if isinstance(v, str)}
        assert not values & ids
        assert not any(re.search(r"\d{4}-\d{2}", v) for v in values)
