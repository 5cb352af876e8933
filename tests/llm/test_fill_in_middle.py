"""Fill-in-middle examples against a plain Python version.  Texts are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from fhirlake.llm import fill_in_middle as fim

TEXTS = ["", None, "a", "ab", "été — 日本語 😀 text", "holds <S> itself", "ends in <", "<P", "word " * 900, "ñ😀" * 1500, " \n\t "]


def expected(doc_id, text) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_equal_a_plain_version_and_restore_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(300)] + [(None, "no key", "extra"), (7, "same key", "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fim.fill_in_middle(docs)
    assert found.columns == ["doc_id", "text", "output", "example"]
    got = found.select("doc_id", "text", "example.*", fim.restored(F.col("example.output"), F.col("example.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_long_texts_pass_in_portions(spark, monkeypatch):
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(fim, "PORTION", 7)
    texts = ["日本語 text that spans many portions 😀😀", "", "b", "éé" * 20, ""]
    first, second = np.array([3, 0, 0, 11, 0]), np.array([30, 0, 1, 39, 0])
    for start in range(len(texts)):
        array = pa.array(texts)[start:]
        parts = fim.three_parts(array, first[start:], second[start:])
        want = [(t[:a], t[a:b], t[b:]) for t, a, b in zip(texts, first, second, strict=True)][start:]
        assert list(zip(*[p.to_pylist() for p in parts], strict=True)) == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(docs).count() == 0
