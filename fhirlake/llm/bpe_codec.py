"""BPE encoding by speculation: propose tokens greedily, check the seams, merge only what fails.

For each new word the longest tokens are taken from the left.  They are the right
encoding exactly if every two neighbours can stand side by side, which numpy checks
for all words of a batch at once.  Only words with a seam that fails go through the
merge rules one by one.

Defined results: a null text counts as empty; it has no tokens and decodes to an
empty text.  A special token's string inside a text is that one token, as in the
tokenizers library.  Texts are composed (NFC) and lower-cased, as that tokenizer asks.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.bpe import Merges, spelled
from fhirlake.llm.texts import grouped, in_small_batches, portioned, tokenizer_path

BYTES_HELD = 48 << 20
"""About the memory that a worker may fill with chunks whose tokens it knows."""
ENTRY_BYTES = 200
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNKS = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class Encoder:
    """Encodes texts for a lower-casing BPE tokenizer with word ends; remembers chunks that come back."""

    def __init__(self, file: str):
        self.file, self.merges = file, None

    def __reduce__(self) -> tuple:
        return encoder_of, (self.file,)

    def _open(self) -> None:
        self.merges = Merges(self.file)
        self.tokens = {i: t for t, i in self.merges.ids.items()} | {i: t for t, i in self.merges.special.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, self.merges.special)) + ")") if self.merges.special else None
        self._forget()

    def _forget(self) -> None:
        self.known, self.held = {text: [i] for text, i in self.merges.special.items()}, 0

    def propose(self, word: str) -> list[int]:
        """The longest tokens from the left."""
        ids, longest, end = self.merges.ids, self.merges.longest, self.merges.word_end
        found, start, n = [], 0, len(word)
        while start < n:
            token = ids.get(word[start:] + end) if n - start <= longest else None
            stop = min(n - 1, start + longest)
            if token is not None:
                stop = n
            else:
                while (token := ids.get(word[start:stop])) is None:
                    stop -= 1
            found.append(token)
            start = stop
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word, spelled in byte letters."""
        proposed = [self.propose(w) for w in words]
        flat = np.array([t for tokens in proposed for t in tokens], np.int64)
        of = np.repeat(np.arange(len(words)), [len(t) for t in proposed])
        seams = np.flatnonzero(of[1:] == of[:-1])
        pairs, back = np.unique(flat[seams] * self.merges.size + flat[seams + 1], return_inverse=True)
        fits = self.merges.side_by_side(pairs // self.merges.size, pairs % self.merges.size)
        for i in np.unique(of[seams[~fits[back]]]).tolist():
            letters = [*words[i][:-1], words[i][-1] + self.merges.word_end]
            proposed[i] = self.merges.merge([self.merges.ids[c] for c in letters])
        return proposed

    def _learn(self, chunks: list[str]) -> None:
        split = [WORDS.findall(unicodedata.normalize("NFC", c).replace("Σ", "σ").lower()) for c in chunks]
        words = sorted({w for found in split for w in found})
        tokens = dict(zip(words, self.encode_words([spelled(w) for w in words]), strict=True))
        for c, found in zip(chunks, split, strict=True):
            self.known[c] = [t for w in found for t in tokens[w]]
            self.held += ENTRY_BYTES + len(c) + 8 * len(self.known[c])

    def _chunks(self, text: str) -> list[str]:
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        found: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(part)
            else:
                found += CHUNKS.findall(part) if SEPARATORS.search(part) else part.split()
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[list[int]]]]:
        """Per portion of a text the text's position and the tokens of its chunks, in order."""
        if self.merges is None:
            self._open()
        base = 0
        for group in grouped(texts):
            for held in portioned(group):
                chunks = [(base + of, self._chunks(text)) for of, text in held]
                if self.held > BYTES_HELD:
                    self._forget()
                new = {c for _, found in chunks for c in found if c not in self.known}
                if new:
                    self._learn(sorted(new))
                for of, found in chunks:
                    yield of, [self.known[c] for c in found]
            base += len(group)


@functools.cache
def encoder_of(file: str) -> Encoder:
    """One encoder per Python worker, so that later tasks find its words encoded."""
    return Encoder(file)


def encoded(documents: DataFrame, file: str, text: str = "text") -> DataFrame:
    """``documents`` with an array column ``ids``; no shuffle."""
    encoder = Encoder(file)

    @F.pandas_udf("array<int>")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            ids: list[list[np.ndarray]] = [[] for _ in batch]
            for of, found in encoder.encode(batch):
                ids[of].append(np.fromiter((t for tokens in found for t in tokens), np.int32))
            yield pd.Series([np.concatenate(x) if x else np.zeros(0, np.int32) for x in ids], dtype=object)

    return in_small_batches(documents).withColumn("ids", encode(F.col(text)))


def with_digests(documents: DataFrame, file: str, text: str = "text") -> DataFrame:
    """``documents`` with ``encoding``: n_tokens, and SHA-256 of the ids in decimal and of the text that they decode to.

    Tokens go into the digests portion by portion; they are never held for a whole text.
    """
    encoder = Encoder(file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if encoder.merges is None:
            encoder._open()
        written = {i: str(i) for i in encoder.tokens}
        for batch in texts:
            counts, digests = [0] * len(batch), [(hashlib.sha256(), hashlib.sha256()) for _ in batch]
            for of, found in encoder.encode(batch):
                ids = [t for tokens in found for t in tokens]
                for sha, names in zip(digests[of], (written, encoder.tokens), strict=True):
                    sha.update(((" " if counts[of] and ids else "") + " ".join(map(names.__getitem__, ids))).encode())
                counts[of] += len(ids)
            yield pd.DataFrame([(n, a.hexdigest(), b.hexdigest()) for n, (a, b) in zip(counts, digests, strict=True)], columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return in_small_batches(documents).withColumn("encoding", digest(F.col(text)))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 and decoded_sha256 for every row of ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return with_digests(documents, tokenizer_path("word_bpe_49k.json")).select("doc_id", "encoding.*")
