"""Erasing patients: whole rows and mentions, links, repeats and a stop half-way.  Rows are made up for the test."""

from __future__ import annotations

import glob
import uuid

import pytest

from fhirlake.sources import erasure
from fhirlake.sources.schemas import CONDITIONS, ENCOUNTERS, OBSERVATIONS, PATIENTS


@pytest.fixture()
def database(spark, scratch):
    name = f"erasure_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/{name}'")
    owners = ["a-1", "urn:uuid:a-1", "a-10", "A-1", None, "b", "b"]
    tables = {
        "patients": spark.createDataFrame([(p, None, None, None, None) for p in owners if p], PATIENTS),
        "conditions": spark.createDataFrame([(f"c{i}", p, None, None, None, None) for i, p in enumerate(owners)], CONDITIONS),
        "encounters": spark.createDataFrame([("e1", "a-1", None, None, None), ("e2", "a-1", None, None, None), ("e2", "b", None, None, None)], ENCOUNTERS),
        "observations": spark.createDataFrame([(f"o{i}", p, e) + (None,) * (len(OBSERVATIONS) - 3) for i, (p, e) in enumerate([("a-1", "e1"), ("b", "e1"), ("b", "e2"), (None, "e1"), ("b", "e9"), ("b", None)])], OBSERVATIONS),
        "bundles": spark.createDataFrame([(1, '{"id":"a-1"}'), (2, '{"id":"a-10"}'), (3, '{"broken": "Patient/a-1'), (4, ""), (4, "a-1"), (4, "")], "line_id long, body string"),
    }
    for table, rows in tables.items():
        rows.write.saveAsTable(f"{name}.{table}")
    return name


def stored(spark, database):
    return {t: sorted(map(repr, spark.table(f"{database}.{t}").collect())) for t in erasure.STORED}


def report(spark, database, *ids):
    found = erasure.erase_patients(spark, spark.createDataFrame([(i,) for i in ids], "patient_id string"), database)
    return {r.table_name: tuple(r)[1:] for r in found.collect()}


ERASED = {"patients": (6, 2, 0), "conditions": (7, 2, 0), "encounters": (3, 2, 0), "observations": (6, 1, 2), "bundles": (6, 3, 0)}


def test_counts_links_and_files(spark, scratch, database):
    assert report(spark, database, "a-1", "a-1", "unknown", None) == ERASED
    links = {r.observation_id: r.encounter_id for r in spark.table(f"{database}.observations").collect()}
    assert links == {"o1": None, "o2": "e2", "o3": None, "o4": "e9", "o5": None}
    assert [r.body for r in spark.table(f"{database}.bundles").orderBy("body").collect()] == ["", "", '{"id":"a-10"}']
    # No file of the tables holds an erased row, and nothing is left beside them.
    files = glob.glob(f"{scratch}/{database}/**/*.parquet", recursive=True)
    assert sum(spark.read.parquet(f).count() for f in files) == sum(n - gone for n, gone, _ in ERASED.values())
    before = stored(spark, database)
    assert report(spark, database, "a-1") == {t: (n - gone, 0, 0) for t, (n, gone, _) in ERASED.items()}
    assert stored(spark, database) == before


def test_a_stop_while_overwriting_loses_nothing(spark, database, monkeypatch):
    def stop(session, name):
        session.table(f"{name}.encounters").limit(0).write.mode("overwrite").saveAsTable(f"{name}.half_written")
        session.table(f"{name}.half_written").write.insertInto(f"{name}.encounters", overwrite=True)
        raise RuntimeError("stopped with one table emptied")

    with monkeypatch.context() as m:
        m.setattr(erasure, "_overwrite", stop)
        with pytest.raises(RuntimeError):
            report(spark, database, "a-1")
    assert report(spark, database, "a-1") == {t: (n - gone, 0, 0) for t, (n, gone, _) in ERASED.items()}


def test_many_erased_patients_give_the_same(spark, database, monkeypatch):
    monkeypatch.setattr(erasure, "FEW", 0)
    assert report(spark, database, "a-1", "unknown", None) == ERASED


def test_stored_rows_are_not_shuffled(spark, database):
    held = []
    found = erasure.lookup(spark.createDataFrame([("a-1",)], "key string"), held)
    marked = erasure.with_erased(spark.table(f"{database}.observations"), found)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        held[0].unpersist()
