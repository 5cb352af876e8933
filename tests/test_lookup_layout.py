"""The stored lab results: rows unchanged, few files to read, and what is said about them."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fhirlake.sources import lookup_layout as L
from fhirlake.sources.schemas import OBSERVATIONS
from fhirlake.sources.tables import read_table


@pytest.mark.parametrize("table_set", ["odd", "sf0.1"])
def test_rows_stay_and_lookups_read_few_files(spark, scratch, table_set):
    rows = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], table_set), "observations")
    stored = spark.table(L.store_for_lookups(spark, rows, f"{scratch}/o", f"lookups_{table_set.replace('.', '_')}"))
    assert stored.drop("cell").exceptAll(rows).isEmpty() and rows.exceptAll(stored.drop("cell")).isEmpty()
    files = defaultdict(list)
    for r in stored.select(F.col("_metadata.file_path").alias("file"), *L.LOOKUPS).collect():
        files[r.file].append(r)
    got = {r.lookup_column: r for r in L.lookup_costs(stored).collect()}
    for c in L.LOOKUPS:
        spans = [(min(v), max(v)) for v in ([r[c] for r in f if r[c] is not None] for f in files.values()) if v]
        values = {r[c] for f in files.values() for r in f} - {None}
        step = sorted(values)[:: max(1, len(values) // 500)]
        share = sum(100 * sum(a <= v <= b for a, b in spans) / len(files) for v in step) / len(step)
        assert (got[c].n_rows, got[c].n_values, got[c].n_files) == (rows.count(), len(values), len(files))
        assert got[c].mean_files_pct == pytest.approx(share, abs=1e-9 if len(step) == len(values) else 2)
        if table_set == "sf0.1":
            assert got[c].mean_files_pct <= 40
    if table_set == "sf0.1":
        assert max(map(len, files.values())) <= 0.05 * rows.count()
    one = rows.where("encounter_id is not null").first().encounter_id
    assert stored.where(F.col("encounter_id") == one).count() == rows.where(F.col("encounter_id") == one).count()


def test_empty_table(spark, scratch):
    stored = spark.table(L.store_for_lookups(spark, spark.createDataFrame([], OBSERVATIONS), f"{scratch}/o", "lookups_empty"))
    assert {(r.n_rows, r.n_values, r.n_files, r.mean_files_pct) for r in L.lookup_costs(stored).collect()} == {(0, 0, 0, None)}
