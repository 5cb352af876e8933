"""The language model's counts against a plain version, its probabilities' total, and its use on unseen texts.  Texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from fhirlake.llm import maxent
from fhirlake.llm.texts import portioned


def made_up_texts(seed: int, n: int) -> list[str]:
    """Sentences in which each word narrows down the next."""
    rng = random.Random(seed)
    follow = {a: rng.sample(range(60), 4) for a in range(60)}
    texts = []
    for _ in range(n):
        at, words = rng.randrange(60), []
        for _ in range(rng.randint(0, 60)):
            words.append(f"W{at}{'xyz'[at % 3]}")
            at = rng.choice(follow[at])
        texts.append(" ".join(words))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    return maxent.fit(spark.createDataFrame([(t,) for t in made_up_texts(1, 400)] + [(None,)], "text string"))


def test_base_score_and_known_words_equal_a_plain_version(spark, model):
    seen = Counter(w for t in [*made_up_texts(1, 400), ""] for w in [*t.lower().split(), None])
    total, distinct = sum(seen.values()), len(seen)
    assert (model.words.tokens, model.words.words) == (total, distinct)
    odd = [None, "", " \n", "w1y never-seen never-seen É", "W2Z " * 500]
    rows = [(i % 50, t, "kept") for i, t in enumerate(made_up_texts(2, 60) + odd + ["w1y twice twice"] * 3)]
    rows += rows[-1:]
    got = maxent.scores(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    assert got.columns == ["doc_id", "score", "likelihood"]

    def plain(text):
        words = [*(text or "").encode().lower().split(), None]
        counts = [seen[w.decode() if w else None] for w in words]
        return len(words), sum(c > 0 for c in counts), total, round(sum(math.log10((c + 1) / (total + distinct + 1)) for c in counts), 6)

    found = sorted((r.doc_id, r.likelihood.n_tokens, r.likelihood.n_known, r.likelihood.train_tokens, round(r.likelihood.base_score, 6)) for r in got.collect())
    assert found == sorted((i, *plain(t)) for i, t, _ in rows)


def test_rare_words_come_from_the_table(spark, monkeypatch):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(made_up_texts(1, 50))], "doc_id long, text string")
    whole = maxent.fit(texts.select("text"))
    monkeypatch.setattr(maxent.words_from, "__defaults__", (5,))
    few = maxent.fit(texts.select("text"))
    assert len(few.words.numbers) <= 6
    known = {r.doc_id: r.likelihood for r in maxent.scores(texts, few).collect()}
    for r in maxent.scores(texts, whole).collect():
        assert known[r.doc_id].n_known == r.likelihood.n_known == r.likelihood.n_tokens
        assert known[r.doc_id].base_score == pytest.approx(r.likelihood.base_score)


def test_probabilities_of_all_words_add_up_to_one(model):
    words, kinds = model.words, len(model.words.sizes)
    before = np.array([kinds, 3, 0])
    classes = np.exp(maxent.log_softmax(model.weights, model.bias, maxent.rows_of(before, before[::-1].copy())))
    inside = np.bincount(words.classes, (words.counts + 1) / words.sizes[words.classes], kinds)
    unknown = np.zeros(kinds)
    unknown[[*words.endings.values(), kinds - 1]] = 1 / words.sizes[[*words.endings.values(), kinds - 1]]
    assert classes @ (inside + unknown) == pytest.approx([1, 1, 1])


def test_unseen_texts_are_likelier_than_by_single_words_and_than_shuffled(spark, model):
    texts = [t for t in made_up_texts(1, 500)[400:] if len(t.split()) > 5]
    rng = random.Random(5)
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, t) for i, t in enumerate(shuffled)]
    got = {r.doc_id: r.likelihood for r in maxent.scores(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert sum(got[i].score > got[i].base_score for i in range(len(texts))) > 0.95 * len(texts)
    assert sum(got[i].score > got[1000 + i].score for i in range(len(texts))) > 0.95 * len(texts)


def test_no_training_texts_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    empty = maxent.fit(none)
    assert maxent.scores(none, empty).count() == 0
    (r,) = maxent.scores(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), empty).collect()
    assert (r.likelihood.n_tokens, r.likelihood.n_known, r.likelihood.train_tokens, r.likelihood.base_score) == (3, 0, 0, 0.0)


def test_long_texts_pass_in_portions(monkeypatch):
    words = maxent.Words({b"": 0, b"a": 1, b"b": 2}, np.array([1, 5, 4]), np.array([0, 1, 2], np.int32), {b"xx": 3}, np.ones(5), 10, 3)
    text = "a b  xx yy " * 30
    whole = list(words.encoded([text, None, "b"]))
    monkeypatch.setattr(maxent, "portioned", lambda group: portioned(group, 9))
    for a, b in zip(whole[0], list(words.encoded([text, None, "b"]))[0], strict=True):
        assert list(a) == list(b)
