"""Periodic runs against a brute-force version.  Texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fhirlake.llm import periodic_runs as pr


def every_run(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, found by trying all periods at all places."""
    found: dict[tuple[int, int], int] = {}
    for p in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - p + 1):
            if i < len(words) - p and words[i] == words[i + p]:
                start = i if start is None else start
            elif start is not None:
                if i + p - start >= max(shortest, 2 * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words: list[str], runs: list) -> str:
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(seed: int, n: int) -> list[str]:
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words: list[str] = []
        for _ in range(rng.randint(0, 6)):
            unit = [rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 30))]
            words += (unit * rng.randint(1, 9))[: rng.randint(1, 150)]
        texts.append(rng.choice([" ", "  ", "\n", "\t "]).join(words))
    return texts


def test_runs_equal_brute_force():
    texts = made_up_texts(1, 400)
    found = pr.solved([pr.hashed(pr.split(t)) for t in texts])
    assert [sorted(f) for f in found] == [every_run(t.split()) for t in texts]


def test_long_period_among_short_ones():
    rng = random.Random(2)
    unit = [str(rng.randint(0, 10**6)) for _ in range(700)] + ["x"] * 40
    words = ["start", *unit * 3, "end", *["a", "b"] * 500]
    assert sorted(pr.solved([pr.hashed([w.encode() for w in words])])[0]) == every_run(words)


@pytest.mark.parametrize("tile", [pr.TILE, 64])
def test_documents_equal_brute_force_in_one_tile_and_in_many(spark, tile):
    odd = [None, "", " \n", "a " * 500, "é 日本 " * 40, "a b\x1cc " * 30]
    texts = made_up_texts(3, 40) + odd + ["same words again " * 30] * 3
    docs = spark.createDataFrame([(i % 40, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = pr.with_periodic_runs(docs, tile=tile)
    assert got.columns == ["doc_id", "text", "runs", "periodic"]
    rows = got.collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((i % 40, t or "") for i, t in enumerate(texts))
    for r in rows:
        words = [w.decode() for w in (r.text or "").encode().split()]
        runs = every_run(words)
        assert [(x.start, x.length, x.period) for x in r.periodic.runs] == runs
        assert (r.periodic.n_words, r.periodic.collapsed) == (len(words), collapsed(words, runs))


def test_tiles_cover_every_period():
    for n in (65, 200, 1000):
        for p in range(1, n // 2 + 1):
            spans = [(s, e) for s, e, low, high in pr.tiles(n, 64) if low <= p < high]
            assert spans[0][0] == 0 and spans[-1][1] == n
            assert all(b[0] + 2 * p <= a[1] for a, b in zip(spans, spans[1:], strict=False))


def test_empty_table(spark):
    assert pr.with_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_word_many_times_is_quick():
    assert pr.solved([np.ones(200_000, np.uint64)]) == [[(0, 200_000, 1)]]
