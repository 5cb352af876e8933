"""Token counts from a byte-level BPE tokenizer compiled into a finite-state transducer.

After some letters of a word, all that matters for the rest is which tokens are
still being spelled, the token before each, and how many tokens lie between.
That is a state.  Reading a letter leads to the next state and adds a known number
of tokens, so a word is counted in one pass without merging anything.  States are
compiled when they are first met.

A text falls into chunks in front of every space that begins a word.  There the
transducer is always in its start state, so each chunk's state map is a constant
and the maps compose by adding up their counts, in any order.

Defined results: a null text counts as empty and has no tokens; a special token's
string inside a text is that one token, as in the tokenizers library.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.bpe import Merges, spelled
from fhirlake.llm.texts import grouped, portioned, tokenizer_path

TOKEN_LIMIT = 1024
STATES_HELD = 400_000
CHUNKS_HELD = 600_000
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNKS = re.compile(r"(?s).(?:[^ ]+| (?=[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]|\Z))*")
"""Cut in front of each space that is followed by anything but white space."""


class Transducer:
    """States, and for each state and letter the next state and the number of tokens added."""

    def __init__(self, merges: Merges, held: int = STATES_HELD):
        self.merges, self.held = merges, held
        self.begun = {t[:n] for t in merges.ids for n in range(1, len(t))}
        self._restart()

    def _restart(self) -> None:
        start = (("", None, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}

    def _compile(self, state: int, letter: str) -> tuple[int, int]:
        spelling, last, added = [], None, 0
        for begun, before, tokens in self.states[state]:
            text = begun + letter
            token = self.merges.ids.get(text)
            if token is not None and (before is None or self.merges.fits(before, token)):
                last, added = token, tokens + 1
            if text in self.begun:
                spelling.append((text, before, tokens))
        reached = (*((text, before, tokens - added) for text, before, tokens in spelling), ("", last, 0))
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
        self.moves[state, letter] = move = (self.numbers[reached], added)
        return move

    def count(self, letters: str) -> int:
        """The number of tokens in one word."""
        if len(self.states) > self.held:
            self._restart()
        state = total = 0
        for letter in letters:
            state, added = self.moves.get((state, letter)) or self._compile(state, letter)
            total += added
        return total


class TokenCounter:
    """Counts tokens of texts; remembers the counts of chunks that come back."""

    def __init__(self, file: str):
        self.file, self.transducer, self.chunks = file, None, {}

    def __reduce__(self) -> tuple:
        return counter_of, (self.file,)

    def _open(self) -> None:
        merges = Merges(self.file)
        self.transducer = Transducer(merges)
        self.special = re.compile("(" + "|".join(map(re.escape, merges.special)) + ")") if merges.special else None

    def _chunk(self, chunk: str) -> int:
        if len(self.chunks) >= CHUNKS_HELD:
            self.chunks.clear()
        n = sum(self.transducer.count(spelled(word)) for word in PRE_TOKENS.findall(chunk))
        if len(chunk) < 64:
            self.chunks[chunk] = n
        return n

    def count(self, texts: Iterator[str | None]) -> Iterator[int]:
        """The number of tokens of each text."""
        if self.transducer is None:
            self._open()
        known, new = self.chunks.get, self._chunk
        for group in grouped(texts):
            total = np.zeros(len(group), np.int64)
            for held in portioned(group):
                for of, text in held:
                    parts = [text]
                    if self.special and self.special.search(text):
                        parts = self.special.split(text)
                        total[of] += len(parts) // 2
                        parts = parts[::2]
                    for part in parts:
                        for chunk in CHUNKS.findall(part):
                            n = known(chunk)
                            total[of] += new(chunk) if n is None else n
            yield from total.tolist()


@functools.cache
def counter_of(file: str) -> TokenCounter:
    """One counter per Python worker, so that later tasks find its states compiled."""
    return TokenCounter(file)


def with_token_counts(documents: DataFrame, file: str, text: str = "text") -> DataFrame:
    """``documents`` with a column ``n_tokens``; no shuffle."""
    counter = TokenCounter(file)

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(list(counter.count(batch)), dtype="int64")

    return documents.withColumn("n_tokens", count(F.col(text)))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(documents, tokenizer_path("byte_bpe_50k.json"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
