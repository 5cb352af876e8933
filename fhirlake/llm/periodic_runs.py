"""Stretches of words that repeat with a period, as lists, boilerplate and looping generators leave them.

A run is a stretch of words in which words ``period`` apart are equal, at least two
periods long and as long as it can be.  Periods are taken an octave at a time, from some
length to twice that length.  A run of an octave's period holds one of the octave's
boundaries, which lie half its length apart, and the words behind that boundary come back
one period later.  From such a pair the run is followed to both sides.

A text of up to ``TILE`` words is one tile and is solved where it is read; nothing of it is
shuffled.  A longer one is exploded into overlapping tiles, one set for the short periods
and one for each octave above, with tiles as long as the octave asks.  They are dealt out
and solved one by one, and what they find is shuffled by document and period and stitched.

Defined results: a null text has no words.  Repeated rows are kept, each with its result.
Words are compared by a 64-bit hash.  Result columns come in one struct, whatever the
other columns' names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fhirlake.llm.texts import grouped, portions

SHORTEST = 12
TILE = 1 << 18
RUNS = "array<struct<start: long, length: long, period: long>>"
FACTORS = np.random.default_rng(21).integers(1, 2**62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def octaves(longest: int) -> Iterator[tuple[int, int, int, int]]:
    """Shortest period, period behind the longest, words compared at a boundary, and boundaries' distance."""
    yield 1, 8, 3, 4
    size = 8
    while size <= longest:
        yield size, 2 * size, size // 2, size // 2
        size *= 2


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of longer stretches from those of their two parts."""
    return (first ^ (first >> np.uint64(31))) * FACTORS[0] + (second ^ (second >> np.uint64(29))) * FACTORS[1]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """The number of equal values that both begin with."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        differ = a[at : min(n, at + step)] != b[at : min(n, at + step)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return n


def recurring(blocks: np.ndarray, boundaries: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries and distances from ``low`` up to ``high`` at which their blocks come back."""
    at, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    if high - low <= len(boundaries):
        for p in range(low, high):
            inside = boundaries[: np.searchsorted(boundaries, len(blocks) - p)]
            hits = inside[blocks[inside] == blocks[inside + p]]
            at.append(hits)
            distance.append(np.full(len(hits), p))
    else:
        for c in boundaries.tolist():
            hits = np.flatnonzero(blocks[c + low : c + high] == blocks[c]) + low
            at.append(np.full(len(hits), c))
            distance.append(hits)
    return np.concatenate(at), np.concatenate(distance)


def runs_of(words: np.ndarray, room: np.ndarray, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run.  ``room``: words from each place to its text's end.

    A multiple of a run's period leads to the same run.  Pairs that lie in a known run
    whose period divides their distance are therefore left out.
    """
    found: set[tuple[int, int, int]] = set()
    reach, period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    blocks = {1: words}
    for low, high, width, step in octaves(int(room.max(initial=0)) // 2):
        if width == 3:
            blocks[2] = joined(words[:-1], words[1:])
            now = joined(blocks[2][:-1], words[2:])
        else:
            half = blocks.pop(width // 2)
            now = blocks[width] = joined(half[: -(width // 2)], half[width // 2 :])
        boundaries = np.arange(0, len(now), step)
        at, distance = recurring(now, boundaries[room[boundaries] >= low + width], low, high)
        new = (reach[at] < at + distance + width) | (distance % period[at] > 0)
        order = np.lexsort((at[new], distance[new]))
        for c, p in zip(at[new][order].tolist(), distance[new][order].tolist(), strict=True):
            if reach[c] >= c + p + width and p % period[c] == 0:
                continue
            start, end = c - common(words[:c][::-1], words[: c + p][::-1]), c + p + common(words[c:], words[c + p :])
            if end - start >= max(shortest, 2 * p):
                found.add((start, end, p))
                further = reach[start:end] < end
                reach[start:end][further], period[start:end][further] = end, p
    return sorted(found)


def split(text: str) -> list[bytes]:
    """The words of a text: runs of anything but ASCII white space."""
    return text.encode("utf-8", "surrogatepass").split()


def solved(texts: list[np.ndarray], shortest: int = SHORTEST) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of each text's runs, for texts given as word hashes; short texts share one pass."""
    # A value of its own between two texts keeps runs from crossing over.
    marks = np.random.default_rng(22).integers(0, 2**63, len(texts), dtype=np.uint64)
    words = np.concatenate([np.zeros(0, np.uint64), *[part for text, mark in zip(texts, marks, strict=True) for part in (text, [mark])]]).astype(np.uint64)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    room = np.repeat(ends, [len(t) + 1 for t in texts]) - np.arange(len(words))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, end, p in runs_of(words, room, shortest) if len(words) > shortest else []:
        of = int(np.searchsorted(ends, start, "right"))
        found[of].append((start - (int(ends[of - 1]) + 1 if of else 0), end - start, p))
    return found


def hashed(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def without_repeats(text: str, runs: Iterable[tuple[int, int, int]]) -> str:
    """The words joined by one space, each run's after its first period left out."""
    drop = sorted((start + p, start + length) for start, length, p in runs)
    kept, first, at, behind = [], 0, 0, 0
    for portion in portions(text):
        words = split(portion)
        keep = np.ones(len(words), bool)
        keep[: max(0, behind - first)] = False
        while at < len(drop) and drop[at][0] < first + len(words):
            keep[max(0, drop[at][0] - first) : max(0, drop[at][1] - first)] = False
            behind, at = max(behind, drop[at][1]), at + 1
        kept += [b" ".join(w for w, k in zip(words, keep.tolist(), strict=True) if k)] if keep.any() else []
        first += len(words)
    return b" ".join(kept).decode("utf-8", "surrogatepass")


def solve_short(documents: DataFrame, text: str, into: str, shortest: int) -> DataFrame:
    """Runs and remaining words of texts that are one tile each."""

    @F.pandas_udf(f"runs {RUNS}, n_words long, collapsed string")
    def solve(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for texts in grouped(batch):
                words = [split(t) for t in texts]
                for own, runs in zip(words, solved([hashed(w) for w in words], shortest), strict=True):
                    keep = np.ones(len(own), bool)
                    for start, length, p in runs:
                        keep[start + p : start + length] = False
                    left = own if not runs else [own[i] for i in np.flatnonzero(keep).tolist()]
                    rows.append((sorted(runs), len(own), b" ".join(left).decode("utf-8", "surrogatepass")))
            yield pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    return documents.withColumn(into, solve(F.col(text)))


def tiles(n: int, tile: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, shortest period and period behind the longest, for overlapping tiles of ``n`` words.

    Two neighbours share twice the longest period at least, so each run of these
    periods is found in both, or lies whole in one.
    """
    size, low = tile, 1
    while low <= n // 2:
        for start in range(0, max(1, n - size // 2), size // 2):
            yield start, min(n, start + size), low, size // 4
        size, low = 2 * size, size // 4


def stitched(pieces: DataFrame) -> DataFrame:
    """Pieces (_row, start, stop, period) of runs put together: one shuffle by text and period.

    Two pieces belong to one run if they share a period's length at least.
    """
    own = Window.partitionBy("_row", "period")
    order = own.orderBy("start", "stop")
    earlier = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce(earlier < F.col("start") + F.col("period"), F.lit(True)).cast("int")
    numbered = pieces.withColumn("new", new).withColumn("run", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = numbered.groupBy("_row", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return whole.groupBy("_row", "start", "stop").agg(F.min("period").alias("period"))


def solve_long(documents: DataFrame, text: str, into: str, shortest: int, tile: int) -> DataFrame:
    """The same for texts of many tiles, dealt out over all tasks."""
    keyed = documents.withColumn("_row", F.xxhash64(text))

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, whole in zip(batch["_row"], batch["text"], strict=True):
                words = np.concatenate([hashed(split(part)) for part in portions(whole)])
                for start, end, low, high in tiles(len(words), tile):
                    yield pd.DataFrame({"_row": [row], "first": [start], "low": [low], "high": [high], "words": [words[start:end].tobytes()]})

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, first, low, high, words in batch[["_row", "first", "low", "high", "words"]].itertuples(index=False):
                runs = [(row, first + s, first + s + n, p) for s, n, p in solved([np.frombuffer(words, np.uint64)], shortest)[0] if low <= p < high]
                yield pd.DataFrame(runs, columns=["_row", "start", "stop", "period"], dtype="int64")

    # Equal texts have equal runs, so each is solved once.
    texts = keyed.select("_row", F.col(text).alias("text")).dropDuplicates(["_row"])
    exploded = texts.mapInPandas(explode, "_row long, first long, low long, high long, words binary")
    dealt = exploded.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_row", "first", "low")
    runs = stitched(dealt.mapInPandas(solve, "_row long, start long, stop long, period long"))
    each = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    listed = runs.groupBy("_row").agg(F.array_sort(F.collect_list(each)).alias("_runs"))

    @F.pandas_udf(f"runs {RUNS}, n_words long, collapsed string")
    def collapse(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, own in zip(texts, runs, strict=True):
            found = [] if own is None else [(r["start"], r["length"], r["period"]) for r in own]
            rows.append((found, sum(len(split(part)) for part in portions(whole)), without_repeats(whole, found)))
        return pd.DataFrame(rows, columns=["runs", "n_words", "collapsed"])

    return keyed.join(listed, "_row", "left").withColumn(into, collapse(text, "_runs")).drop("_row", "_runs")


def with_periodic_runs(documents: DataFrame, text: str = "text", into: str = "periodic", shortest: int = SHORTEST, tile: int = TILE) -> DataFrame:
    """``documents`` with a struct ``into`` of ``runs`` (by start, then period), ``n_words`` and ``collapsed``.

    ``collapsed`` is the text's words joined by one space, without those of a run after its first period.
    """
    long = F.coalesce(F.octet_length(text) > 2 * tile, F.lit(False))  # a word and its space take two bytes or more
    short = solve_short(documents.where(~long), text, into, shortest)
    return short.unionByName(solve_long(documents.where(long), text, into, shortest, tile).select(short.columns))
