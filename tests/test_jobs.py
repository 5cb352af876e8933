"""Jobs and sinks: NDJSON input, warehouse reloads, bucketed layout, reports.

Rows are made up for the test.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from test_flatten import clinic_visit

from fhirlake.operators import flatten as FL
from fhirlake.plans import jobs
from fhirlake.sources import warehouse


def test_equal_ndjson_lines_count_apart(spark, scratch):
    spark.createDataFrame([(json.dumps(clinic_visit("p1")),)] * 2, "value string").coalesce(1).write.text(f"{scratch}/twice")
    lines = jobs.read_ndjson_lines(spark, f"{scratch}/twice")
    assert {r.n_lines_used for r in jobs.ingest_bundles(lines, f"{scratch}/t").collect()} == {2}


def test_ingest_writes_tables_and_quarantine(spark, scratch):
    from test_flatten import lines_df

    lines = lines_df(spark, [clinic_visit("p1"), "", "{oops", clinic_visit("p2")])
    counts = {r.table_name: (r.n_rows, r.n_lines_used)
              for r in jobs.ingest_bundles(lines, f"{scratch}/t", f"{scratch}/q").collect()}
    assert counts == {"patients": (2, 2), "conditions": (4, 2), "encounters": (2, 2),
                      "observations": (6, 2)}
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/q").collect()) == ["blank", "malformed"]


def test_several_tasks_write_the_bucket_of_a_patient_with_many_rows(spark, scratch):
    rows = spark.range(3000).select(F.lit("p1").alias("patient_id"), F.col("id").cast("string").alias("condition_id"))
    warehouse.cluster_by_patient(spark, {"conditions": rows}, f"{scratch}/hot", 4, "hot_patient_test", files_per_bucket=3)
    stored = spark.table("hot_patient_test.conditions")
    assert stored.count() == 3000 and stored.exceptAll(rows).count() == 0
    held = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(held) == 3 and max(held) < 1500


def test_quality_job_fails_without_tables(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.quality_report(spark, f"{scratch}/empty", f"{scratch}/r", "2025-01-01")


def test_pretty_printed_bundle_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/files")
    for pid in ("p1", "p2"):
        with open(f"{scratch}/files/{pid}.json", "w") as f:
            json.dump(clinic_visit(pid), f, indent=2)
    lines = jobs.read_bundle_files(spark, f"{scratch}/files")
    assert sorted(r.patient_id for r in FL.flatten_patients(lines).collect()) == ["p1", "p2"]


def test_strict_ingest_stops_on_malformed_line(spark, scratch):
    from test_flatten import lines_df

    lines = lines_df(spark, [clinic_visit("p1"), "", "{oops"])
    with pytest.raises(jobs.MalformedLineError):
        jobs.ingest_bundles(lines, f"{scratch}/t", strict=True)
    ok = lines_df(spark, [clinic_visit("p1"), ""])
    assert jobs.ingest_bundles(ok, f"{scratch}/t2", strict=True).count() == 4


def test_catalog_upsert_switches_location(spark, scratch):
    from test_flatten import lines_df

    from fhirlake.sources.schemas import PATIENTS

    base = spark.createDataFrame([("p1", "male", None, None, None), ("p9", None, None, None, None)], PATIENTS)
    base.write.mode("overwrite").option("path", f"{scratch}/p0").saveAsTable("upsert_test_patients")
    batch = lines_df(spark, [clinic_visit("p1", gender="female")])
    first = jobs.replace_patients_table(spark, "upsert_test_patients", batch, f"{scratch}/versions")
    rows = sorted((r.patient_id, r.gender) for r in spark.table("upsert_test_patients").collect())
    assert rows == [("p1", "female"), ("p9", None)]
    second = jobs.replace_patients_table(spark, "upsert_test_patients", batch, f"{scratch}/versions")
    assert second != first
    assert sorted((r.patient_id, r.gender) for r in spark.table("upsert_test_patients").collect()) == rows
    # the earlier version is still readable where it was written
    assert spark.read.parquet(first).count() == 2
