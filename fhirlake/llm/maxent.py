"""A language model that scores texts: maximum entropy over classes of words.

The probability of a word is that of its class, given the words before, times its own
within the class.  The commonest words are classes of their own; any other shares one with
the words that end alike.  The class comes from a softmax.  Its weights belong to the class
before, to the two before, and to the one before the last alone (a skip), each hashed to a
row of one table.  Within a class, words go by their counts plus one.

Spark counts every word, and every three classes in a row, over all training texts.  The
weights follow from these counts by gradient updates: tasks compare expected with observed
counts, each for its share of the contexts, and the driver adds up one table of fixed size.
The counts of the commonest words travel with the model.  Those of all others grow with the
corpus; they stay in Spark and are joined to the rare words of each text.

Defined results: a null text is empty and scores as its end alone.  Without training texts
no word is known.  Repeated rows are kept, each with its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.texts import grouped, portioned
from fhirlake.session import checkpointed

COMMON_WORDS = 200_000
WORD_CLASSES = 63
ENDING_CLASSES = 64
ENDING = 2
"""Bytes at the end of a word that choose its class."""
END = b""
"""Stands for the end of a text; no word is empty."""
TABLE_ROWS = 1 << 14
PARTS = 12
ROUNDS = 10
STEP = 0.5
"""Share of the logarithm of observed over expected that an update adds; three weights share each context."""
HOLD = 2.0
"""Counts added on both sides of an update, so that rare contexts stay close to what their parts say."""
GROUP_CHARS = 4 << 20
UNKNOWN = -1


def split(text: str) -> list[bytes]:
    """Words in lower case (A to Z only), cut at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split()


@dataclass
class Words:
    """The commonest words with their counts, and every word's class.

    Class 0 is the end of a text; then come the word classes, those of frequent
    endings, and one for all other words.
    """

    numbers: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    endings: dict[bytes, int]
    sizes: np.ndarray
    """Per class the training tokens and words in it, plus one for an unknown word if one can fall into it."""
    tokens: int
    words: int

    def encoded(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
        """Per group of texts: how many words each has with its end, all numbers and classes in order, and the unknown words."""
        for group in grouped(texts, GROUP_CHARS):
            of, numbers, classes, unknown = [], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], []
            for held in portioned(group):
                split_up = [split(portion) for _, portion in held]
                of.append(np.repeat([text for text, _ in held], [len(w) for w in split_up]))
                words = [w for own in split_up for w in own]
                found = np.fromiter(map(self.numbers.get, words, repeat(UNKNOWN)), np.int32, len(words))
                rare = [words[i] for i in np.flatnonzero(found == UNKNOWN).tolist()]
                kind = self.classes[found]
                kind[found == UNKNOWN] = [self.endings.get(w[-ENDING:], len(self.sizes) - 1) for w in rare]
                numbers.append(found)
                classes.append(kind)
                unknown += rare
            length = np.bincount(np.concatenate(of), minlength=len(group)) if of else np.zeros(len(group), np.int64)
            ends = np.cumsum(length)
            yield length + 1, np.insert(np.concatenate(numbers), ends, self.numbers[END]), np.insert(np.concatenate(classes), ends, 0), unknown


def histories(lengths: np.ndarray, classes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before each word and the one before that; ``start`` stands ahead of a text."""
    first = np.cumsum(lengths) - lengths
    before = np.roll(classes, 1)
    before[first] = start
    earlier = np.roll(before, 1)
    earlier[first] = start
    return before, earlier


def rows_of(before: np.ndarray, earlier: np.ndarray) -> list[np.ndarray]:
    """The table rows whose weights count in a context: its bigram, trigram and skip features, hashed."""
    a, b = before.astype(np.uint64), earlier.astype(np.uint64)
    keys = (a << np.uint64(2)) + np.uint64(1), (a << np.uint64(34)) + (b << np.uint64(2)) + np.uint64(2), (b << np.uint64(2)) + np.uint64(3)
    return [((k * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)).astype(np.int64) % TABLE_ROWS for k in keys]


def log_softmax(weights: np.ndarray, bias: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    """Log probability of every class in each context."""
    scores = bias + sum(weights[r] for r in rows)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


@dataclass
class Model:
    """Words and classes, the fitted weights, and the count of every training word as a Spark table."""

    words: Words
    bias: np.ndarray
    weights: np.ndarray
    counts: DataFrame


def word_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """word, n over all rows; the end of a text counts as a word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in grouped(batch["text"], GROUP_CHARS):
                seen = Counter({END: len(group)})
                for held in portioned(group):
                    for _, portion in held:
                        seen.update(split(portion))
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def words_from(counts: DataFrame, common: int = COMMON_WORDS) -> Words:
    """Choose the common words and the classes; at most ``common`` words and all endings of two bytes reach the driver."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Counts are taken in steps of about a hundredth, of which there are few, to find how far the common words reach.
    step, real = F.floor(F.log("n") * 100), F.octet_length("word") > 0
    steps = sorted(((r.step, r.words) for r in counts.where(real).groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect()), reverse=True)
    reached = np.cumsum([0, *(w for _, w in steps)])[1:] <= common
    least = min((s for (s, _), inside in zip(steps, reached, strict=True) if inside), default=None)
    top = counts.where(real & (step >= least if least is not None else F.lit(False))).toPandas()
    top["word"] = top["word"].map(bytes)
    top = top.sort_values(["n", "word"], ascending=[False, True])
    ends = counts.where(F.octet_length("word") == 0).agg(F.sum("n")).first()[0] or 0
    words, n = [END, *top["word"]], np.array([ends, *top["n"]], np.int64)
    own = min(WORD_CLASSES, len(words) - 1)

    by_ending = counts.where(F.octet_length("word") > 0).groupBy(F.substring("word", -ENDING, ENDING).alias("ending"))
    kinds = {bytes(r.ending): [r.tokens, r.words] for r in by_ending.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).collect()}
    for word, times in zip(words[1 : own + 1], n[1 : own + 1].tolist(), strict=True):
        kinds[word[-ENDING:]][0] -= times
        kinds[word[-ENDING:]][1] -= 1
    ranked = sorted(kinds, key=lambda e: (-kinds[e][0], e))
    endings = {e: own + 1 + i for i, e in enumerate(ranked[:ENDING_CLASSES])}
    other = own + 1 + len(endings)
    sizes = np.ones(other + 1)
    sizes[: own + 1] += n[: own + 1]
    for ending, (tokens, different) in kinds.items():
        sizes[endings.get(ending, other)] += tokens + different
    classes = np.array([*range(own + 1), *(endings.get(w[-ENDING:], other) for w in words[own + 1 :])], np.int32)
    return Words(dict(zip(words, range(len(words)), strict=True)), n, classes, endings, sizes, int(total), int(distinct))


def class_trigrams(texts: DataFrame, words: Words, text: str = "text") -> DataFrame:
    """earlier, before, class, n: how often classes follow each other; the classes are few, so the table is bounded."""
    kinds = len(words.sizes)
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((kinds + 1) ** 2 * kinds, np.int64)
        for batch in batches:
            for lengths, _, classes, _ in shared.value.encoded(batch["text"]):
                before, earlier = histories(lengths, classes, kinds)
                codes = (earlier.astype(np.int64) * (kinds + 1) + before) * kinds + classes
                seen += np.bincount(codes, minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pd.DataFrame({"earlier": at // kinds // (kinds + 1), "before": at // kinds % (kinds + 1), "class": at % kinds, "n": seen[at]})

    found = texts.select(F.col(text).alias("text")).mapInPandas(count, "earlier int, before int, class int, n long")
    return found.groupBy("earlier", "before", "class").agg(F.sum("n").alias("n"))


def fit_weights(trigrams: DataFrame, kinds: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Bias per class and the table of weights, improved ``rounds`` times over all contexts."""
    trigrams = checkpointed(trigrams.repartition(PARTS, "before"))
    bias = np.zeros(kinds)
    for r in trigrams.groupBy("class").agg(F.sum("n").alias("n")).collect():
        bias[r["class"]] = r.n
    bias = np.log((bias + 0.1) / (bias + 0.1).sum())

    def sums(weights: np.ndarray | None) -> np.ndarray:
        """Per row and class the observed count, or the one expected with ``weights``."""
        # Half precision is enough for a step, and keeps what each round leaves on the executors small.
        shared = None if weights is None else trigrams.sparkSession.sparkContext.broadcast(weights.astype(np.float16))

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            got = pd.concat([pd.DataFrame({"earlier": [], "before": [], "class": [], "n": []}, dtype=np.int64), *batches])
            contexts, of = np.unique(got["before"].to_numpy(np.int64) * (kinds + 1) + got["earlier"].to_numpy(np.int64), return_inverse=True)
            seen = np.zeros((len(contexts), kinds))
            seen[of, got["class"].to_numpy(np.int64)] = got["n"]
            rows = rows_of(contexts // (kinds + 1), contexts % (kinds + 1))
            if shared:
                seen = np.exp(log_softmax(shared.value.astype(np.float32), bias, rows)) * seen.sum(axis=1, keepdims=True)
            touched, to = np.unique(np.concatenate(rows), return_inverse=True)
            total = np.zeros((len(touched), kinds))
            np.add.at(total, to, np.concatenate([seen] * len(rows)))
            yield pd.DataFrame({"row": touched, "total": [t.tobytes() for t in total.astype(np.float32)]})

        found = trigrams.mapInPandas(part, "row int, total binary").toPandas()
        if shared:
            shared.destroy()
        total = np.zeros((TABLE_ROWS, kinds))
        if len(found):
            np.add.at(total, found["row"].to_numpy(), np.frombuffer(b"".join(found["total"]), np.float32).reshape(-1, kinds))
        return total

    weights, observed = np.zeros((TABLE_ROWS, kinds), np.float32), sums(None)
    for _ in range(rounds):
        weights += (STEP * np.log((observed + HOLD) / (sums(weights) + HOLD))).astype(np.float32)
    return bias, weights


def fit(texts: DataFrame, text: str = "text") -> Model:
    """Learn from all rows of ``texts``."""
    counts = checkpointed(word_counts(texts, text))
    words = words_from(counts)
    return Model(words, *fit_weights(class_trigrams(texts, words, text), len(words.sizes)), counts)


class Scorer:
    """Sums up what a text's words add to its score, apart from the counts of rare words."""

    def __init__(self, words: Words, bias: np.ndarray, weights: np.ndarray):
        self.words, self.bias, self.weights, self.total = words, bias, weights, None

    def _normalisers(self) -> np.ndarray:
        """Per context the log of what its softmax divides by."""
        kinds = len(self.bias)
        context = np.arange((kinds + 1) ** 2)
        rows = rows_of(context // (kinds + 1), context % (kinds + 1))
        return (self.bias + sum(self.weights[r] for r in rows))[:, 0] - log_softmax(self.weights, self.bias, rows)[:, 0]

    def score(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """Per text: tokens, known common ones, sum of log10 of their counts plus one, log10 probability
        of its classes less their sizes, and the hashes of its rare words with how often each occurs."""
        if self.total is None:
            self.total = self._normalisers()
        kinds, log_counts, log_sizes = len(self.bias), np.log10(self.words.counts + 1), np.log10(self.words.sizes)
        for lengths, numbers, classes, unknown in self.words.encoded(texts):
            before, earlier = histories(lengths, classes, kinds)
            logit = self.bias[classes] - self.total[before.astype(np.int64) * (kinds + 1) + earlier]
            for row in rows_of(before, earlier):
                logit += self.weights[row, classes]
            first, common = np.cumsum(lengths) - lengths, numbers != UNKNOWN
            known = np.add.reduceat((common & (self.words.counts[numbers] > 0)).astype(np.int64), first)
            counted = np.add.reduceat(np.where(common, log_counts[numbers], 0), first)
            inside = np.add.reduceat(logit / np.log(10) - log_sizes[classes], first)
            hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in unknown), np.uint64, len(unknown)).view(np.int64)
            rare = np.split(hashes, np.cumsum(np.add.reduceat((~common).astype(np.int64), first))[:-1])
            for row in zip(lengths.tolist(), known.tolist(), counted.tolist(), inside.tolist(), rare, strict=True):
                yield (*row[:4], *np.unique(row[4], return_counts=True))


def scores(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text", into: str = "likelihood") -> DataFrame:
    """``documents`` without their text, and a struct ``into`` of n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities; ``base_score`` goes by the counts of single words alone.
    Rare words are shuffled by word, and their sums by document; texts aren't shuffled.
    """
    words = model.words
    shared = documents.sparkSession.sparkContext.broadcast(Scorer(words, model.bias, model.weights))
    columns = ["n_tokens", "n_common", "counted", "inside", "rare", "times"]

    @F.pandas_udf("n_tokens long, n_common long, counted double, inside double, rare array<long>, times array<long>")
    def add_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(list(shared.value.score(batch)), columns=columns)

    others = [F.col(c) for c in documents.columns if c != text]
    row = F.xxhash64(*documents.columns)
    summed = documents.select(F.col(key).alias("_key"), row.alias("_row"), F.struct(*others).alias("_own"), add_up(text).alias("_sum"))
    summed = summed.withColumn("_head", F.struct("_own", *[f"_sum.{c}" for c in columns[:4]]))
    # One entry for the row itself, under a key that spreads and with no word to count, and one for each rare word.
    nothing = F.lit(None).cast(summed.schema["_head"].dataType)
    head = F.struct(F.col("_row").alias("word"), F.lit(0).cast("long").alias("times"), F.col("_head").alias("head"))
    rare = F.transform(F.arrays_zip("_sum.rare", "_sum.times"), lambda x: F.struct(x["rare"].alias("word"), x["times"].alias("times"), nothing.alias("head")))
    entries = summed.select("_key", "_row", F.inline(F.concat(F.array(head), rare)))
    counts = model.counts.select(F.xxhash64("word").alias("word"), "n")
    added = F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("counted")
    found = entries.join(counts, "word", "left").groupBy("_key", "_row").agg(
        F.first("head", ignorenulls=True).alias("head"), F.count("head").alias("copies"), added, F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known")
    )
    # Equal rows met in one group: its sums hold each of them once.
    counted = F.col("head.counted") + F.col("counted") / F.col("copies")
    result = F.struct(
        F.col("head.n_tokens"),
        (F.col("head.n_common") + F.floor(F.col("known") / F.col("copies"))).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("head.n_tokens") * float(np.log10(words.tokens + words.words + 1))).alias("base_score"),
        (counted + F.col("head.inside")).alias("score"),
    )
    each = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return each.select("head._own.*", result.alias(into))


def held_out() -> Column:
    """True for the seventh of the documents that the model doesn't learn from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, token counts and both scores for every row of ``documents``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scores(documents, fit(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "likelihood.*")
