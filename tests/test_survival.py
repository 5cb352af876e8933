"""Survival without an emergency visit, worked out by hand.  Rows are made up for the test."""

from __future__ import annotations

import pytest

from fhirlake.operators.care import emergency_free_survival
from fhirlake.sources.schemas import CONDITIONS, ENCOUNTERS


def test_patients_leave_at_their_event_or_last_encounter(spark):
    onsets = [("a", "2020-01-01"), ("a", "2020-06-01"), ("b", "2020-01-01T10:00:00Z"), ("c", "2020-01-01"), ("d", "2020-01-01"), ("e", "2020-01"), ("f", "2020-01-01")]
    visits = [
        ("a", "emergency", "2020-01-01"), ("a", "emergency", "2020-01-11"), ("a", "emergency", "2020-02-01"),
        ("b", "ambulatory", "2020-01-06"), ("c", "emergency", "2020-01-21"), ("d", "Emergency", "2020-01-31"),
        ("e", "emergency", "2020-02-01"), ("f", "emergency", "2019-12-31"), ("f", "wellness", "2020-02-30"),
    ]
    conditions = spark.createDataFrame([(str(i), p, None, "Asthma", d, None) for i, (p, d) in enumerate(onsets)] * 2, CONDITIONS)
    encounters = spark.createDataFrame([(str(i), p, c, d, None) for i, (p, c, d) in enumerate(visits)] * 2, ENCOUNTERS)
    got = [tuple(r) for r in emergency_free_survival(conditions, encounters).orderBy("day").collect()]
    # b leaves after 5 days, a has an event after 10, c after 20, and d leaves after 30.
    assert [r[:4] for r in got] == [("Asthma", 10, 3, 1), ("Asthma", 20, 2, 1)]
    assert [r[4] for r in got] == pytest.approx([2 / 3, 1 / 3])
