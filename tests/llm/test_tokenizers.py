"""Token counts and encodings against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from fhirlake.llm import bpe_codec, token_counts
from tokenizers import Tokenizer

PARTS = ["the", " ", "  ", "\n", " \n ", "\t", "'s", "'re", "'", "É", "é", "é", "ΑΣ", "Σ", "İ", "ß", "12", "½", "中文字", "ा", "🙂", "!!!", "don't", " ", " ", "\x1c", "\x85", "　", "|", "<|endoftext|>", "<|startoftext|>", "aaaa", "Ing", "tion", "\x00", "​"]


def odd_texts() -> list[str | None]:
    """Made up for the test."""
    rng = random.Random(4)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(3000)]
    return [*made, None, "", " ", "a" * 3000, "the cat " * 30_000, "xyz" * 1000, made[0]]


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
    texts = odd_texts() + given
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n", token_counts.F.lit(0))


def test_counts(tables):
    texts, df = tables
    file = token_counts.tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(df, file).select("doc_id", "n_tokens").collect()}
    for i, text in enumerate(texts):
        assert got[i] == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)[:200]


def test_encodings(tables):
    texts, df = tables
    file = bpe_codec.tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    library.no_truncation()
    done = bpe_codec.with_digests(bpe_codec.encoded(df, file), file).select("doc_id", "ids", "encoding.*").collect()
    assert len(done) == len(texts)
    for r in done:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids, repr(texts[r.doc_id])[:200]
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_small_memories_and_empty_table(spark, monkeypatch):
    file = token_counts.tokenizer_path("byte_bpe_50k.json")
    texts = odd_texts()[:400]
    whole = list(token_counts.TokenCounter(file).count(texts))
    monkeypatch.setattr(token_counts, "CHUNKS_HELD", 5)
    counter = token_counts.TokenCounter(file)
    counter._open()
    counter.transducer.held = 20
    assert list(counter.count(texts)) == whole
    library = Tokenizer.from_file(bpe_codec.tokenizer_path("word_bpe_49k.json"))
    monkeypatch.setattr(bpe_codec, "BYTES_HELD", 500)
    encoder = bpe_codec.Encoder(bpe_codec.tokenizer_path("word_bpe_49k.json"))
    ids = [[t for tokens in found for t in tokens] for text in texts for _, found in encoder.encode([text])]
    assert ids == [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.with_token_counts(none, file).count() == bpe_codec.encoded(none, file).count() == 0
