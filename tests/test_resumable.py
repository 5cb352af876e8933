"""Batch runs that break off and go on.  Bundle lines are made up for the test."""

from __future__ import annotations

import pytest
from test_flatten import clinic_visit, lines_df

from fhirlake.plans import resumable


def rows(df):
    return {(r.stage, r.output_name): (r.n_rows, r.run_no) for r in df.collect()}


def test_a_new_run_repeats_only_unfinished_stages(spark, scratch):
    lines = lines_df(spark, [clinic_visit("p1"), clinic_visit("p2"), ""])
    whole = rows(resumable.run(spark, lines, f"{scratch}/whole", "resumable_whole"))
    assert len(whole) == 4 + 1 + 3 + 6 and {n for _, n in whole.values()} == {1}
    names = list(resumable.STAGES)
    for stop_in in ("flatten", "load"):

        def stopped(*args, stage=resumable.STAGES[stop_in]):
            stage(*args)
            raise RuntimeError("stopped before the stage was recorded")

        root, database = f"{scratch}/{stop_in}", f"resumable_{stop_in}"
        with pytest.raises(RuntimeError):
            resumable.run(spark, lines, root, database, {**resumable.STAGES, stop_in: stopped})
        second = rows(resumable.run(spark, lines, root, database))
        assert second == {k: (n, 1 if names.index(k[0]) < names.index(stop_in) else 2) for k, (n, _) in whole.items()}
    assert rows(resumable.run(spark, lines, root, database)) == second
    more = lines_df(spark, [clinic_visit("p1"), clinic_visit("p2"), "", clinic_visit("p3")])
    changed = rows(resumable.run(spark, more, root, database))
    assert changed["flatten", "patients"] == (3, 4) and {n for _, n in changed.values()} == {4}
    assert spark.table(f"{database}.v_patient_summary").count() == 3


def test_fingerprint_ignores_order_but_counts_rows(spark):
    one, two = lines_df(spark, [clinic_visit("p1")]), lines_df(spark, [clinic_visit("p1"), clinic_visit("p2")])
    assert resumable.fingerprint(two) == resumable.fingerprint(two.orderBy("body").repartition(3))
    assert len({resumable.fingerprint(df) for df in (one, two, two.union(one), two.limit(0))}) == 4
