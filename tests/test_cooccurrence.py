"""Co-occurrence counts equal a brute-force count over small made-up rows."""

from __future__ import annotations

import itertools
import random

from fhirlake.operators.cooccurrence import condition_cooccurrence
from fhirlake.sources.schemas import CONDITIONS


def brute_force(rows):
    by_patient = {}
    for _, pid, _, disp, _, _ in rows:
        if pid is not None and disp is not None:
            by_patient.setdefault(pid, set()).add(disp)
    counts = {}
    for displays in by_patient.values():
        for a, b in itertools.combinations(sorted(displays), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return counts


def test_thousands_of_displays(spark):
    rows = [(f"c{i}", f"p{i % 2000}", None, f"condition {i}", None, None) for i in range(6000)]
    got = condition_cooccurrence(spark.createDataFrame(rows, CONDITIONS)).collect()
    assert len(got) == 3 * 2000 and {r.n_patients for r in got} == {1}


def test_matches_brute_force(spark):
    rng = random.Random(7)
    displays = ["Asthma", "asthma", " Asthma", "Gout", "Diabetes", "Épilepsie", "Z"]
    rows = []
    for i in range(400):
        pid = None if i % 97 == 0 else f"p{rng.randint(0, 60)}"
        disp = None if i % 89 == 0 else rng.choice(displays)
        rows.append((f"c{i}", pid, None, disp, None, None))
    rows += [rows[5]] * 30  # a patient with many repeated rows
    df = spark.createDataFrame(rows, CONDITIONS)
    got = {(r.display_a, r.display_b): r.n_patients for r in condition_cooccurrence(df).collect()}
    assert got == brute_force(rows)
