"""The report kept by load equals the full report over the rows loaded so far."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from fhirlake.operators import quality, quality_loads
from fhirlake.operators.flatten import flatten_table
from fhirlake.plans import jobs
from fhirlake.sources.schemas import FLAT_TABLES
from fhirlake.sources.tables import read_tables


def report_rows(df):
    return sorted(map(repr, df.select(*quality.REPORT_COLUMNS).collect()))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_reports_equal_full_reports(spark, scratch, table_set):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table_set)
    tables, bundles = read_tables(spark, folder), jobs.read_bundle_lines(spark, f"{folder}/bundles.parquet")
    got = jobs.quality_by_load(spark, tables, bundles, scratch)
    days = [r[0] for r in bundles.select(F.to_date("received_at").cast("string").alias("d")).distinct().orderBy("d").collect()]
    assert [tuple(r) for r in got.select("load_no", "load_date").distinct().orderBy("load_no").collect()] == list(enumerate([None, *days]))
    for load in (0, len(days) // 2, len(days)):
        arrived = bundles.where(F.to_date("received_at").cast("string") <= days[load - 1]) if load else bundles.limit(0)
        so_far = {t: tables[t].unionByName(flatten_table(arrived, t)) for t in FLAT_TABLES}
        assert report_rows(got.where(F.col("load_no") == load)) == report_rows(quality.dq_report(so_far)), load
    documents = [json.load(open(f)) for f in glob.glob(f"{scratch}/reports/load_no=*/part-*")]
    assert sorted(d["load_no"] for d in documents) == list(range(len(days) + 1))
    assert sum(len(d["results"]) for d in documents) == got.count()


def test_stopped_step_changes_nothing(spark, scratch, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = {t: df.withColumn("load_no", F.lit(0)) for t, df in read_tables(spark, folder).items()}

    def stop(*args):
        raise RuntimeError("stopped before the changes were written")

    with monkeypatch.context() as m:
        m.setattr(quality_loads, "_counted", stop)
        with pytest.raises(RuntimeError):
            quality_loads.add_loads(spark, scratch, tables)
    assert quality_loads.finished_steps(spark, scratch) == []
    quality_loads.add_loads(spark, scratch, tables)
    loads = spark.createDataFrame([(0, None)], "load_no int, load_date string")
    assert report_rows(quality_loads.reports(spark, scratch, loads)) == report_rows(quality.dq_report(tables))
