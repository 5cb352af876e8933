"""Language identification against brute-force sums over segmentations and held-out texts."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from fhirlake.llm.language_id import TYPICAL, Lattice, LanguageModel, Vocabulary, bounded_sample, document_languages, fit, identify


def weights(pieces: list[str], seed: int = 1) -> np.ndarray:
    probability = np.random.default_rng(seed).random((len(pieces) + 1, 2))
    return probability * TYPICAL ** np.array([*map(len, pieces), 1])[:, None]


def segmentations(text: str, pieces: list[str]):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in pieces:
            head = pieces.index(text[:end])
        elif end == 1:
            head = len(pieces)
        else:
            continue
        for rest in segmentations(text[end:], pieces):
            yield [head, *rest]


def test_forward_sums_all_segmentations_and_expected_counts():
    pieces, words = ["a", "b", "ab", "ba", "▁a", "▁ab", "bab", "▁"], ["abab", "b", "xaab", "babab"]
    weight = weights(pieces)
    lattice = Lattice(words, Vocabulary(pieces))
    totals, seen = np.zeros((len(words), 2)), np.zeros_like(weight)
    for i, word in enumerate(words):
        ways = list(segmentations("▁" + word, pieces))
        values = np.array([weight[way].prod(axis=0) for way in ways])
        totals[i] = values.sum(axis=0)
        for way, value in zip(ways, values / totals[i], strict=True):
            np.add.at(seen, way, value)
    assert np.allclose(lattice.log_likelihood(weight), np.log(totals))
    assert np.allclose(lattice.expected(weight, np.ones((len(words), 2))), seen)


def test_odd_texts_and_repeated_rows(spark):
    """The texts are made up for the test."""
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "die katze", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(labelled, list("abcdefghijklmnopqrstuvwxyz") + ["the", "und", "die", "and", "▁"])
    asked = [(1, "THE cat", "x"), (2, None, "x"), (3, "", "x"), (4, "12 ½ !?", "x"), (5, "und die katze " * 60_000, "x"), (6, "the cat", "x"), (7, "a" * 5000, "x")]
    got = {r.doc_id: r.identified for r in identify(spark.createDataFrame(asked, "doc_id long, text string, lang_pred string"), model).collect()}
    assert (got[1].lang_pred, got[5].lang_pred) == ("en", "de")
    assert [got[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3 and got[2].score == 0
    assert got[1] == got[6] and all(math.isfinite(r.score) and 0 <= r.score <= 1 for r in got.values())


def test_no_labelled_text(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit(none, ["a"])
    assert isinstance(model, LanguageModel) and identify(none, model).count() == 0
    assert list(model.predict(["some text"])) == [("und", 0.0)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_held_out_accuracy(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").where("lang is not null").distinct()
    found = document_languages(spark, folder).where("held_out and lang_pred <> 'und'").join(labels, "doc_id")
    assert found.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.95


def test_sample_keeps_rare_languages(spark):
    labelled = spark.range(20_020).selectExpr("id as doc_id", "if(id < 20, 'is', if(id % 2 = 0, 'en', 'de')) as lang")
    n = {r.lang: r["count"] for r in bounded_sample(labelled, "doc_id", 1000).groupBy("lang").count().collect()}
    assert n["is"] == 20 and 400 < n["en"] < 580 and 400 < n["de"] < 580
