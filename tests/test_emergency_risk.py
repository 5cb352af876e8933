"""Emergency risk: told apart on held-out patients, and learned from earlier records alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fhirlake.operators.model import emergency_risk_scores, held_out
from fhirlake.sources.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS
from fhirlake.sources.tables import read_tables


def tables(spark, size):
    found = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], size))
    return [found[t] for t in ("patients", "conditions", "encounters", "observations")]


def scores(*found):
    rows = emergency_risk_scores(*found).collect()
    assert len({r.patient_id for r in rows}) == len(rows)
    return {r.patient_id: r.score for r in rows}


def test_held_out_patients_with_a_visit_score_higher(spark):
    found = tables(spark, "sf0.1")
    got = scores(*found)
    assert got.keys() == {r.patient_id for r in found[0].select("patient_id").distinct().collect()}
    assert all(0 <= s <= 1 for s in got.values())
    visited = {r.patient_id for r in found[2].where("encounter_class = 'emergency' and encounter_start like '2024%'").collect()}
    held = [(s, p in visited) for p, s in got.items() if p[-1] in "0123"]
    ill, well = ([s for s, v in held if v is wanted] for wanted in (True, False))
    assert len(held) >= 1000
    assert sum((a > b) + (a == b) / 2 for a in ill for b in well) / (len(ill) * len(well)) >= 0.6


def test_later_records_of_held_out_patients_change_nothing(spark):
    patients, conditions, encounters, observations = tables(spark, "sf0.001")
    later = held_out(F.col("patient_id")) & (F.col("encounter_start") >= "2024")
    fewer = encounters.where(~F.coalesce(later, F.lit(False)))
    assert fewer.count() < encounters.count()
    labs = observations.where("effective_date < '2024'")
    assert scores(patients, conditions, fewer, labs) == pytest.approx(scores(patients, conditions, encounters, observations), abs=1e-5)


def test_empty_tables_and_no_patient_to_learn_from(spark):
    others = [spark.createDataFrame([], s) for s in (CONDITIONS, ENCOUNTERS, OBSERVATIONS)]
    assert scores(spark.createDataFrame([], PATIENTS), *others) == {}
    assert scores(spark.createDataFrame([("p0", "male", "1960-01-01", None, None)], PATIENTS), *others) == {"p0": 0.5}
