"""Language identification that sums over all segmentations of a word.

Each language has one probability for every piece of a fixed public vocabulary.
The likelihood of a word is the total over every way of cutting it into pieces,
found with the forward algorithm; a text's is the product over its words.  The
probabilities are fitted by expectation maximisation on word counts of labelled
texts: Spark counts the words and sums the expected pieces, and the driver holds
only one number per language and piece of the vocabulary.

Defined results: a null text or one without a letter is ``und`` with score 0.
Without any labelled text, so is every text.  Equal texts get equal answers.
Of languages with equal likelihood, the first by name wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fhirlake.llm.texts import grouped, portioned, tokenizer_path

UNDETERMINED = "und"
TRAINING_TEXTS = 10_000
ROUNDS = 3
LONGEST_PIECE = 12
UNKNOWN = 1e-5
REMEMBERED = 300_000
LETTERS = re.compile(r"[^\W\d_]{1,48}")
"""A word; a longer run of letters is taken as several, which keeps the totals in range."""
TYPICAL = 20.0
"""Weights are probabilities times this for each character; it is the same for all languages and so cancels out."""
BLOCK = 8192
MULTIPLIER = 0x9E3779B97F4A7C15


def read_pieces(model_file: str) -> list[str]:
    """The lower-cased pieces of a sentencepiece vocabulary that hold letters only, ``▁`` marking a word's start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if len(p) <= LONGEST_PIECE and LETTERS.fullmatch(p.removeprefix("▁") or "a"))


class Vocabulary:
    """Finds pieces in many words at once, by a rolling hash of their characters."""

    def __init__(self, pieces: list[str]):
        number = {p[:n]: -1 for p in pieces for n in range(1, len(p))} | {p: i for i, p in enumerate(pieces)}
        hashes = np.zeros(len(number), np.uint64)
        for n, text in enumerate(number):
            value = 0
            for c in text:
                value = (value * MULTIPLIER + ord(c)) % 2**64
            hashes[n] = value
        order = np.argsort(hashes)
        self.hashes, self.size = hashes[order], len(pieces)
        self.numbers = np.array(list(number.values()), np.int32)[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes belong to a piece or a piece's beginning, and for those the piece's number or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes
        return hit, self.numbers[at[hit]]


class Lattice:
    """All pieces in a block of words, arranged so that numpy handles one place of every word at a time."""

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        marked = np.array(["▁" + w for w in words])
        self.ends = np.char.str_len(marked)
        width = int(self.ends.max())
        letters = marked.view(np.uint32).reshape(len(words), -1).T.astype(np.uint64)
        self.steps: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        for start in range(width):
            of = np.flatnonzero(self.ends > start)
            hashes = np.zeros(len(of), np.uint64)
            for end in range(start + 1, min(width, start + LONGEST_PIECE) + 1):
                hit, which = vocabulary.find(hashes * np.uint64(MULTIPLIER) + letters[end - 1, of])
                if end == start + 1:
                    single = np.full(len(of), vocabulary.size, np.int32)
                    single[hit] = np.where(which < 0, vocabulary.size, which)
                    self.steps.append((end, start, of, single))
                elif (whole := which >= 0).any():
                    self.steps.append((end, start, of[hit][whole], which[whole]))
                hashes = (hashes * np.uint64(MULTIPLIER) + letters[end - 1, of])[hit]
                of = of[hit]
                inside = self.ends[of] > end
                of, hashes = of[inside], hashes[inside]
                if not len(of):
                    break
        self.steps.sort(key=lambda step: step[:2])

    def forward(self, weight: np.ndarray) -> np.ndarray:
        """Per place, word and language the total weight of all ways to get there."""
        total = np.zeros((int(self.ends.max()) + 1, len(self.ends), weight.shape[1]))
        total[0] = 1
        for end, start, of, which in self.steps:
            total[end, of] += total[start, of] * weight[which]
        return total

    def log_likelihood(self, weight: np.ndarray) -> np.ndarray:
        """One row per word, one column per language."""
        return np.log(self.forward(weight)[self.ends, np.arange(len(self.ends))])

    def expected(self, weight: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words seen ``counts`` times per language."""
        total, of = self.forward(weight), np.arange(len(self.ends))
        behind = np.zeros_like(total)
        behind[self.ends, of] = counts / total[self.ends, of]
        seen = np.zeros_like(weight)
        for end, start, of, which in reversed(self.steps):
            onward = weight[which] * behind[end, of]
            for k in range(weight.shape[1]):
                seen[:, k] += np.bincount(which, total[start, of, k] * onward[:, k], len(weight))
            behind[start, of] += onward
        return seen


def blocks(words: list[str]) -> Iterator[np.ndarray]:
    """Positions of ``words`` in blocks of similar length, so that few places stay empty."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for start in range(0, len(order), BLOCK):
        yield order[start : start + BLOCK]


@dataclass
class LanguageModel:
    """Fitted weights: a row per piece and one for unknown characters, a column per language."""

    languages: list[str]
    vocabulary: Vocabulary | None = None
    weight: np.ndarray | None = None
    known: dict[str, int] = field(default_factory=dict)
    likelihood: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "likelihood": None}

    def learn_words(self, words: list[str]) -> None:
        """Score words not met before; the memory of scores starts anew once it is full."""
        if self.likelihood is None or len(self.known) + len(words) > len(self.likelihood):
            self.known = {}
            self.likelihood = np.zeros((max(REMEMBERED, len(words)), len(self.languages)), np.float32)
        start = len(self.known)
        for rows in blocks(words):
            block = Lattice([words[i] for i in rows], self.vocabulary)
            self.likelihood[start + rows] = block.log_likelihood(self.weight)
        self.known.update(zip(words, range(start, start + len(words)), strict=True))

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Per text the likeliest language and its share of the likelihood, all languages being equally likely beforehand."""
        for group in grouped(texts):
            total, found = np.zeros((len(group), len(self.languages))), np.zeros(len(group), bool)
            for held in portioned(group if self.languages else []):
                words = [(of, LETTERS.findall(text.lower())) for of, text in held]
                new = {w for _, found_words in words for w in found_words if w not in self.known}
                if len(self.known) + len(new) > REMEMBERED:
                    new = {w for _, found_words in words for w in found_words}
                if new:
                    self.learn_words(sorted(new))
                for of, found_words in words:
                    if found_words:
                        found[of] = found[of] or any(map(str.isalpha, group[of]))
                        total[of] += self.likelihood[[self.known[w] for w in found_words]].sum(axis=0, dtype=np.float64)
            for of in range(len(group)):
                if found[of]:
                    best = int(total[of].argmax())
                    yield self.languages[best], float(1 / np.exp(total[of] - total[of, best]).sum())
                else:
                    yield UNDETERMINED, 0.0


def bounded_sample(labelled: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``, so that a rerun takes the same ones.

    Each language has an equal share of them; what a rare one leaves over goes to the others.
    """
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if sum(sizes.values()) <= most:
        return labelled
    left, chance = most, {}
    for at, (lang, n) in enumerate(sorted(sizes.items(), key=lambda x: (x[1], x[0]))):
        taken = min(n, max(1, left // (len(sizes) - at)))
        left, chance[lang] = left - taken, taken / n
    share = F.create_map(*[F.lit(x) for pair in chance.items() for x in pair])[F.col("lang")]
    return labelled.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 40)) < share * float(1 << 40))


def word_counts(labelled: DataFrame) -> DataFrame:
    """lang, word, n: how often each lower-cased word occurs in the labelled texts."""

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([LETTERS.findall((t or "").lower()) for t in texts])

    return labelled.select("lang", F.explode(words("text")).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))


def fit(labelled: DataFrame, pieces: list[str], key: str = "doc_id", most: int = TRAINING_TEXTS, rounds: int = ROUNDS) -> LanguageModel:
    """Fit a model on columns ``text`` and ``lang`` of at most about ``most`` labelled rows."""
    labelled = labelled.where("lang is not null and text is not null")
    languages = sorted(r.lang for r in labelled.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([])
    vocabulary = Vocabulary(pieces)
    scale = TYPICAL ** np.array([*map(len, pieces), 1])[:, None]
    probability = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    column = {lang: i for i, lang in enumerate(languages)}
    counted = word_counts(bounded_sample(labelled, key, most).select("text", "lang"))
    counted = counted.repartition(labelled.sparkSession.sparkContext.defaultParallelism, "word").persist()

    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], now: np.ndarray = probability * scale) -> Iterator[pd.DataFrame]:
            seen = np.zeros_like(now)
            for batch in batches:
                words = batch["word"].tolist()
                counts = np.zeros((len(words), now.shape[1]))
                counts[np.arange(len(words)), batch["lang"].map(column).to_numpy()] = batch["n"]
                for rows in blocks(words):
                    seen += Lattice([words[i] for i in rows], vocabulary).expected(now, counts[rows])
            piece, lang = np.nonzero(seen)
            yield pd.DataFrame({"piece": piece, "lang": lang, "n": seen[piece, lang]})

        sums = counted.mapInPandas(expect, "piece long, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n"))
        got = sums.toPandas()
        seen = np.zeros_like(probability)
        seen[got["piece"], got["lang"]] = got["n"]
        probability = np.maximum(seen / np.maximum(seen.sum(axis=0), 1), UNKNOWN)
    counted.unpersist()
    probability[-1] = UNKNOWN
    return LanguageModel(languages, vocabulary, probability * scale)


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``documents`` with a struct ``identified`` of ``lang_pred`` and ``score``; no shuffle, every text read whole."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame(list(shared.value.predict(batch)), columns=["lang_pred", "score"])

    return documents.withColumn("identified", predict(F.col(text)))


def held_out() -> F.Column:
    """True for the third of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def model_for(documents: DataFrame, model_file: str | None = None) -> LanguageModel:
    """A model learnt from the labelled documents that aren't held out."""
    return fit(documents.where(~held_out()), read_pieces(model_file or tokenizer_path("piece_bpe_32k.model")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred, score for every row of ``documents``, learnt from its labelled rows."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(documents.select("doc_id", "text"), model_for(documents))
    return found.select("doc_id", held_out().alias("held_out"), "identified.lang_pred", "identified.score")
