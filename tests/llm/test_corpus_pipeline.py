"""The stages in a row: what each one keeps and returns."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = docs.count()
    docs = docs.union(docs.limit(1)).union(spark.createDataFrame([(10**6, "12 34 !", "en", None, 7), (10**6 + 1, None, None, None, None)], docs.schema)).cache()
    counts, columns = [], []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).cache()
        counts.append(docs.count())
        columns.append(docs.columns)
    assert all(c == corpus_pipeline.COLUMNS for c in columns[:-1]) and "ids" in columns[-1]
    assert counts[0] == given + 1 and 0.7 * given < counts[1] < given
    assert counts[2] == counts[1] and counts[3] == counts[4] > 0


def test_near_duplicates_without_or_with_shared_ids(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in ("oak", "elm", "fir"))
    rows = [(None, one), (None, one), (None, two), (7, two), (5, two), (7, three), (9, three)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, one), (5, two), (7, three)]


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert corpus_pipeline.run(spark, folder).count() > 0
