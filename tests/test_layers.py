"""The layered warehouse: merges, repeated batches, interrupted merges, compaction.  Rows are made up for the test."""

from __future__ import annotations

import os
import uuid

import pytest
from test_flatten import clinic_visit, lines_df
from fhirlake.operators.flatten import flatten_table
from fhirlake.sources import layers
from fhirlake.sources.schemas import FLAT_TABLES, PRIMARY_KEYS


def rows(df):
    return sorted(map(repr, df.collect()))


def plain_merge(tables, bundles):
    """Stored rows whose id the batch doesn't mention, and the last record of each id that it does."""
    lines = {r.line_id: r.received_at for r in bundles.collect()}
    merged = {}
    for t in FLAT_TABLES:
        key, last = PRIMARY_KEYS[t], {}
        for line_id in sorted(lines, key=lambda i: (lines[i], i)):
            for r in flatten_table(bundles.where(f"line_id = {line_id}"), t).collect():
                if r[key] is not None:
                    last[r[key]] = r
        merged[t] = sorted(map(repr, [r for r in tables[t].collect() if r[key] not in last] + list(last.values())))
    return merged


@pytest.fixture()
def stored(spark, scratch):
    tables = {t: flatten_table(lines_df(spark, [clinic_visit("p1"), clinic_visit("p2"), clinic_visit("p2")]), t) for t in FLAT_TABLES}
    database = f"layers_{uuid.uuid4().hex[:8]}"
    layers.store_warehouse(spark, tables, scratch, database)
    return tables, database


def current(session, database):
    return {t: rows(session.table(f"{database}.{t}")) for t in FLAT_TABLES}


def test_merge_repeat_and_compact(spark, scratch, stored):
    tables, database = stored
    assert current(spark, database) == {t: rows(tables[t]) for t in FLAT_TABLES}
    batch = lines_df(spark, [clinic_visit("p2", gender="male"), clinic_visit("p3"), "", clinic_visit("p2", gender="female")])
    expected = plain_merge(tables, batch)
    for step in (layers.merge_batch, layers.merge_batch):
        step(spark, batch, scratch, database)
        assert current(spark.newSession(), database) == expected
    assert layers.compact(spark, scratch, database) == 3
    assert current(spark.newSession(), database) == expected
    layers.merge_batch(spark, lines_df(spark, [clinic_visit("p4")]), scratch, database)
    assert spark.newSession().table(f"{database}.patients").where("patient_id = 'p4'").count() == 1


def test_unfinished_merge_is_not_seen(spark, scratch, stored, monkeypatch):
    tables, database = stored
    batch = lines_df(spark, [clinic_visit("p1", gender="male"), clinic_visit("p9")])

    def stop(*args):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(layers, "_publish", stop)
        with pytest.raises(RuntimeError):
            layers.merge_batch(spark, batch, scratch, database)
    assert current(spark.newSession(), database) == {t: rows(tables[t]) for t in FLAT_TABLES}
    layers.merge_batch(spark, batch, scratch, database)
    assert current(spark, database) == plain_merge(tables, batch)
