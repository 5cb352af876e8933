"""Vector searches against brute force."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from fhirlake.llm import cross_polytope, impact_search
from pyspark.sql import functions as F


def usable(rows, zero: bool) -> dict[int, np.ndarray]:
    found = {}
    for i, v in rows:
        if v is not None and None not in v and np.isfinite(v).all() and (zero or any(v)):
            found[i] = np.array(v, np.float64)
    return found


def brute(vectors: dict[int, np.ndarray], every: int, k: int) -> dict[int, list[tuple]]:
    found = {}
    for q in vectors:
        if q % every == 0:
            scores = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)
            found[q] = [(i, -s) for s, i in scores[:k]]
    return found


def by_query(rows) -> dict[int, list[tuple]]:
    found: dict[int, list[tuple]] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def odd_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=8))]) for i in range(300)]
    rows += [(i, rows[1][1]) for i in range(300, 340)]
    return [*rows, (400, None), (440, [0.0] * 8), (460, [1.0, None] + [0.0] * 6), (480, [float("nan")] * 8), (500, [float("inf")] * 8), rows[0]]


def test_hadamard():
    eye = cross_polytope.hadamard(np.eye(8))
    assert np.allclose(eye @ eye.T, np.eye(8)) and np.allclose(np.abs(eye), 8**-0.5)


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(impact_search, "BLOCK_VECTORS", 90)
    monkeypatch.setattr(impact_search, "BLOCK_QUERIES", 4)
    rows = odd_rows()
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = by_query(impact_search.top_inner_products(df, F.col("vec_id") % 20 == 0).collect())
    assert got == brute({i: np.floor(256 * v) for i, v in usable(rows, True).items()}, 20, 5)
    assert impact_search.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_near_search_with_ties(spark, monkeypatch):
    monkeypatch.setattr(cross_polytope, "PART_ROWS", 25)
    rows = odd_rows()
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = by_query(cross_polytope.nearest(df, F.col("vec_id") % 20 == 0, probes=16).collect())
    want = brute(usable(rows, False), 20, 20)
    assert {q: [i for i, _ in x] for q, x in got.items()} == {q: [i for i, _ in x] for q, x in want.items()}
    assert cross_polytope.nearest(df.limit(0), F.lit(True)).count() == 0


def test_many_copies_of_one_vector_fit_in_memory():
    rng = np.random.default_rng(3)
    one, others = rng.normal(size=64), rng.normal(size=(50, 64))
    held = pd.DataFrame({"vec_id": range(10_050), "embedding": [*[one] * 10_000, *others]}).sample(frac=1, random_state=1)
    asking = held[held["vec_id"] < 500]
    tracemalloc.start()
    got = cross_polytope.best_held(asking, held, 64, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6, peak
    scores = others @ one
    better = [10_000 + int(i) for i in np.argsort(-scores) if scores[i] > one @ one]
    for q, found in got.groupby("query_id"):
        assert found["vec_id"].tolist() == (better + [i for i in range(21) if i != q])[:20]
    assert got["query_id"].nunique() == 500


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.1"])
def test_given_embeddings(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got, want = by_query(cross_polytope.nearest_embeddings(spark, folder).collect()), brute(usable(rows, False), 20, 20)
    recall = np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / len(want[q]) for q in want])
    assert recall > 0.93, recall
    exact = by_query(impact_search.best_embeddings(spark, folder).collect())
    assert exact == brute({i: np.floor(256 * v) for i, v in usable(rows, True).items()}, 50, 5)


@pytest.mark.parametrize("n", [1, 2, 15, 21, 22])
def test_small_tables_are_searched_whole(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.normal(size=64).tolist()) for i in range(n)]
    got = by_query(cross_polytope.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect())
    want = {q: found for q, found in brute(usable(rows, False), 20, 20).items() if found}
    assert {q: [i for i, _ in found] for q, found in got.items()} == {q: [i for i, _ in found] for q, found in want.items()}
