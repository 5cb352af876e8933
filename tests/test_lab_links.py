"""Lost encounter links: the latest encounter within the days allowed.  Rows are made up for the test."""

from __future__ import annotations

from fhirlake.operators.care import likely_encounters
from fhirlake.plans.jobs import repair_lab_links
from fhirlake.sources.schemas import ENCOUNTERS, OBSERVATIONS

VISITS = [("e3", "p", "2020-12-30"), ("e2", "p", "2020-12-30"), ("e2", "p", "2020-12-30"), ("e1", "p", "2020-12-20"), ("e4", "p", "2021-01-05"), ("e5", None, "2021-01-01"), ("e6", "q", "no date")]
RESULTS = [("o1", "p", None, "2021-01-02"), ("o2", "p", "gone", "2021-01-05T08:00"), ("o3", "p", "e1", "2021-01-05"), ("o4", "p", None, "2021-01-13"), ("o5", None, None, "2021-01-01"), ("o6", "q", None, None), ("o1", "p", None, "2021-01-02")]


def tables(spark):
    encounters = spark.createDataFrame([(e, p, None, day, None) for e, p, day in VISITS], ENCOUNTERS)
    return encounters, spark.createDataFrame([(o, p, e, None, None, None, None, day, None) for o, p, e, day in RESULTS], OBSERVATIONS)


def test_links_are_found_and_written(spark, scratch):
    found = repair_lab_links(*tables(spark), f"{scratch}/observations")
    rows = sorted(tuple(r) for r in found.collect() if r.patient_id)
    assert rows == [("o1", "p", "e2", 3), ("o1", "p", "e2", 3), ("o2", "p", "e4", 0), ("o4", "p", None, None), ("o6", "q", None, None)]
    assert found.where("patient_id is null").count() == 1
    written = spark.read.parquet(f"{scratch}/observations")
    assert written.columns == OBSERVATIONS.fieldNames() and written.count() == len(RESULTS)
    assert {r.observation_id: r.encounter_id for r in written.collect()} == {"o1": "e2", "o2": "e4", "o3": "e1", "o4": None, "o5": None, "o6": None}


def test_encounters_are_not_gathered_in_the_driver(spark):
    plan = likely_encounters(*tables(spark))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
