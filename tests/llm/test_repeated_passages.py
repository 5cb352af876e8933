"""Removal of repeated passages against a plain scan of all stretches."""

from __future__ import annotations

import os
import random

import pytest
from fhirlake.llm import repeated_passages as R
from pyspark.sql import functions as F


def plain(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, found = set(), {}
    for i in sorted(texts):
        text = (texts[i] or "").encode()
        gone = bytearray(len(text))
        for a in range(len(text) - length + 1):
            stretch = text[a : a + length]
            if stretch in seen:
                gone[a : a + length] = b"\1" * length
            seen.add(stretch)
        spans = sum(1 for a in range(len(text)) if gone[a] and (a == 0 or not gone[a - 1]))
        found[i] = (bytes(c for c, g in zip(text, gone, strict=True) if not g), len(text), sum(gone), spans)
    return found


@pytest.mark.parametrize("group_bytes", [R.GROUP_BYTES, 700])
def test_equals_plain_scan(spark, monkeypatch, group_bytes):
    """The texts are made up for the test."""
    monkeypatch.setattr(R, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(R, "BUCKET_BYTES", 3000)
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdé ", k=n)) for n in (29, 30, 31, 60, 200)]
    texts: dict[int, str | None] = {9: None, 1: "", 2: "short", 3: "a" * 500, 4: "ab" * 200, 5: "a" * 30}
    for i in range(10, 60):
        texts[i] = "".join(rng.choice([*passages, "".join(rng.choices("abcdefgh", k=rng.randint(1, 40)))]) for _ in range(rng.randint(0, 9)))
    texts[70] = texts[20]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in R.without_repeats(df, 30).collect()}
    assert got == plain(texts, 30)
    assert R.without_repeats(df.limit(0)).count() == 0


def test_rows_that_share_an_id_keep_their_first_text(spark):
    """The texts are made up for the test."""
    rng = random.Random(9)
    one, other, third = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(1, one), (1, one), (1, other), (2, other), (None, third), (None, third), (3, None)]
    got = R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode(), r.n_removed) for r in got)
    assert kept == sorted([(0, "", 300), (0, third, 0), (1, "", 300), (1, one, 0), (1, other, 0), (2, "", 300), (3, "", 0)])


def test_given_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = R.documents_without_repeats(spark, folder)
    want = spark.createDataFrame([(i, *x) for i, x in plain(texts, 100).items()], "doc_id long, kept binary, b long, r long, s long")
    want = want.select("doc_id", "b", "r", "s", F.sha2("kept", 256))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
