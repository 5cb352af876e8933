"""Physical plans: no per-row Python, filters and columns pushed into scans."""

from __future__ import annotations

import os

import pytest

from fhirlake.operators.quality import dq_report
from fhirlake.operators.sql import available
from fhirlake.plans import entrypoints as E
from fhirlake.sources.tables import read_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", available())
def test_no_python_evaluation(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_text(getattr(E, name)(spark, folder))
    for node in PYTHON_NODES:
        assert node not in plan


def test_report_counts_each_table_in_one_scan(spark):
    """Besides that scan only key columns are read: a table's own key, and its link to patients."""
    tables = read_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    scans = [line for line in plan_text(dq_report(tables)).splitlines() if "observations.parquet" in line]
    read = sorted(line.split("ReadSchema: ")[1] for line in scans)
    assert read == [
        "struct<observation_id:string>",
        "struct<patient_id:string,loinc_code:string,lab_display:string,value:double,effective_date:string>",
        "struct<patient_id:string>",
    ]


def test_filters_and_columns_reach_the_scan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = plan_text(E.a1c_trend(spark, folder))
    assert "PushedFilters: [IsNotNull(loinc_code), EqualTo(loinc_code,4548-4)]" in plan
    scan = [line for line in plan.splitlines() if "observations.parquet" in line][0]
    assert "ReadSchema: struct<patient_id:string,loinc_code:string,value:double,effective_date:string>" in scan
