"""Controls for diabetic patients against a search over all assignments.  Rows are made up for the test."""

from __future__ import annotations

import os
import random

from fhirlake.operators.matching import matched_diabetes_controls
from fhirlake.plans import entrypoints
from fhirlake.sources.schemas import CONDITIONS, ENCOUNTERS, PATIENTS
from fhirlake.sources.tables import read_table


def comparable(case, control, max_years=2):
    if None in (case.gender, case.race, case.birth_date, control.gender, control.race, control.birth_date):
        return False
    if not (case.birth_date[:4].isdigit() and control.birth_date[:4].isdigit()):
        return False
    return (case.gender, case.race) == (control.gender, control.race) and abs(int(case.birth_date[:4]) - int(control.birth_date[:4])) <= max_years


def most_pairs(cases, controls):
    """Size of the largest assignment, found by augmenting paths."""
    taken = {}

    def place(case, seen):
        for control in controls:
            if control.patient_id not in seen and comparable(case, control):
                seen.add(control.patient_id)
                if control.patient_id not in taken or place(taken[control.patient_id], seen):
                    taken[control.patient_id] = case
                    return True
        return False

    return sum(place(case, set()) for case in cases)


def check(result, people, cohort, visits):
    by_id = {p.patient_id: p for p in people}
    cases = [p for p in people if p.patient_id in cohort]
    assert sorted(r.patient_id for r in result) == sorted(p.patient_id for p in cases)
    pairs = [r for r in result if r.control_id is not None]
    assert len({r.control_id for r in pairs}) == len(pairs)
    assert all(r.control_id not in cohort and comparable(by_id[r.patient_id], by_id[r.control_id]) for r in pairs)
    assert len(pairs) == most_pairs(cases, [p for p in people if p.patient_id not in cohort])
    for r in result:
        assert r.encounter_count == len(visits.get(r.patient_id, ()))
        assert r.control_encounter_count == (None if r.control_id is None else len(visits.get(r.control_id, ())))


def test_as_many_pairs_as_any_assignment(spark):
    draw = random.Random(5)
    people = [(f"p{i}", draw.choice("mf"), f"{draw.randint(1950, 1975)}-01-01", draw.choice("ab"), None) for i in range(240)]
    people += [("none", None, "1960-01-01", "a", None), ("undated", "m", "unknown", "a", None), ("no date", "f", None, "b", None)]
    sick = {p[0] for p in people if draw.random() < 0.5} | {"none", "undated"}
    patients = spark.createDataFrame(people, PATIENTS)
    conditions = spark.createDataFrame([(p, p, None, "Type 2 Diabetes", None, None) for p in sorted(sick) + ["orphan"]] * 2, CONDITIONS)
    stays = [(f"e{i}", draw.choice(people)[0], None, None, None) for i in range(300)]
    visits = {}
    for e, p, *_ in stays:
        visits.setdefault(p, set()).add(e)
    result = matched_diabetes_controls(patients.union(patients.limit(9)), conditions, spark.createDataFrame(stays * 2, ENCOUNTERS)).collect()
    check(result, patients.collect(), sick, visits)


def test_empty_tables_give_no_row(spark):
    assert matched_diabetes_controls(*(spark.createDataFrame([], s) for s in (PATIENTS, CONDITIONS, ENCOUNTERS))).count() == 0


def test_dirty_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    people = entrypoints.dedupe_patients(spark, folder).collect()
    cohort = {r.patient_id for r in entrypoints.diabetes_cohort(spark, folder).collect()} & {p.patient_id for p in people}
    visits = {}
    for r in read_table(spark, folder, "encounters").collect():
        if r.encounter_id is not None:
            visits.setdefault(r.patient_id, set()).add(r.encounter_id)
    check(entrypoints.matched_diabetes_controls(spark, folder).collect(), people, cohort, visits)
