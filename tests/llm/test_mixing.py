"""Targets, quotas and the mix of sources."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from fhirlake.llm import mixing


def test_targets_by_hand():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    # 5/8 of 1200 exceeds 3 x 100; the other 900 go 2 : 1
    assert mixing.source_targets([100, 100, 1000], [5, 2, 1]) == pytest.approx([300, 300, 600])
    assert mixing.source_targets([], []) == []
    assert mixing.source_targets([0, 5], [5, 2]) == pytest.approx([0, 5])


def test_tree_uses_every_quota():
    quotas = np.array([100, 0, 7, 1])
    dealt = mixing.split_quotas(quotas, 5, np.random.default_rng(1))
    assert dealt.shape == (5, 4) and (dealt >= 0).all() and (dealt.sum(axis=0) == quotas).all()
    assert dealt.sum(axis=1).max() - dealt.sum(axis=1).min() <= 2


def check(rows) -> None:
    taken, target, largest = Counter(), {}, defaultdict(int)
    for r in rows:
        assert r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
    for source, n in taken.items():
        assert abs(n - target[source]) <= largest[source], source


def test_odd_rows(spark, monkeypatch):
    """The texts are made up for the test."""
    monkeypatch.setattr(mixing, "BLOCK_TEXTS", 10)
    rows = [(i, "w " * (i % 7), ["a", "b", None, "é"][i % 4], "x") for i in range(900)] + [(1000, None, "a", "x"), (1001, "", "empty", "x"), (1002, "w " * 20_000, "b", "x"), (None, "no id", "a", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    got = mixing.mixture(df, shards=4).collect()
    assert len(got) == len(rows)
    assert set(got) == set(mixing.mixture(df.repartition(7), shards=4).collect())
    check(got)
    copies = Counter(r.doc_id for r in mixing.mixed(df, shards=4).collect())
    assert copies == Counter({r.doc_id: r.copies for r in got if r.copies})
    assert mixing.mixture(df.limit(0)).count() == 0


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = mixing.mixture(spark.read.parquet(f"{folder}/documents.parquet")).collect()
    assert len(got) == 1000
    check(got)
