"""Passages that repeat across or within texts, found by sorting suffixes one bucket at a time.

A suffix counts by its first ``LENGTH`` bytes.  A cover sample of positions makes the
buckets: of every stretch of that length, the position whose next ``GRAM`` bytes hash
lowest.  Equal stretches contain the same sample at the same place, as with a difference
cover, but it depends on content and so lines up across texts.  A sample seen once in the
whole table can't lie in a repeat, and its suffixes are dropped before they are shuffled.
The others go to the bucket of their sample, with just the bytes around it.  There they
are put in order, ties beyond the sample being settled by 128 bits of hash rather than by
comparing bytes, and all but the earliest of equal suffixes are marked.  A batch of texts
marks its own repeats first, so a passage in very many texts is sent once per batch.

Defined results: a null text is empty.  Texts shorter than ``LENGTH`` bytes keep all of
them.  Texts count in the order of their ``doc_id``, null last.  Of rows that share one,
each counts as a text of its own, so the first of two equal rows keeps its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirlake.llm.texts import in_small_batches

LENGTH = 100
GRAM = 16
BUCKET_BYTES = 1 << 20
GROUP_BYTES = 2 << 20
"""Text hashed at once; the arrays for it take about seventy times as much."""
LAST = 2**63 - 1
FACTORS = np.random.default_rng(11).integers(1, 2**62, (2, 8), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LETTERS = np.random.default_rng(12).integers(0, 2**64, (2, 256), dtype=np.uint64)
PLACE = np.uint64(2**32 - 1)
SPAN = ["doc_id", "copy", "start", "stop"]


def window_hashes(data: np.ndarray, length: int, kind: int = 0) -> np.ndarray:
    """A hash of the ``length`` bytes from each position, by joining hashes of 1, 2, 4, ... bytes."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    part, size, step = LETTERS[kind][data], 1, 0
    found, done = np.zeros(n, np.uint64), 0
    while True:
        if length & size:
            found = (found ^ (found >> np.uint64(29))) * FACTORS[kind][7] + part[done : done + n]
            done += size
        if done == length:
            return found ^ (found >> np.uint64(32))
        part = part[:-size] * FACTORS[kind][step] + (part[size:] ^ (part[size:] >> np.uint64(31)))
        size, step = 2 * size, step + 1


def samples(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For the stretch from each position its sample's position, and the hash of the sample's bytes."""
    grams = window_hashes(data, GRAM)
    width = length - GRAM + 1
    least = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(data) - length + 1
    at = (np.minimum(least[:n], least[width - size : width - size + n]) & PLACE).astype(np.int64)
    return at, grams[at].view(np.int64)


def groups(batch: pd.DataFrame, length: int) -> Iterator[pd.DataFrame]:
    """Rows in groups of about ``GROUP_BYTES`` of text, in order; ``offset`` is where a row's text begins in its document.

    A longer text comes in slices.  They overlap, so that each stretch of ``length`` bytes lies in just one.
    """
    held, size = [], 0
    for row in batch.sort_values(["doc_id", "copy"]).to_dict("records"):
        whole = row["text"]
        for offset in range(0, max(1, len(whole) - length + 1), GROUP_BYTES):
            held.append(row | {"text": whole[offset : offset + GROUP_BYTES + length - 1], "offset": offset})
            size += len(held[-1]["text"])
            if size >= GROUP_BYTES:
                yield pd.DataFrame(held)
                held, size = [], 0
    if held:
        yield pd.DataFrame(held)


def windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts as one array, each one's start in it, and the positions from which ``length`` bytes lie in one text."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.ones(max(0, int(starts[-1]) - length + 1), bool)
    for end in starts[1:-1].tolist():
        inside[max(0, end - length + 1) : end] = False
    return np.frombuffer(b"".join(texts), np.uint8), starts, np.flatnonzero(inside)


def repeats(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Which of ``places``, given in order of first appearance, start a stretch that an earlier place also starts."""
    first, second = (window_hashes(data, length, kind)[places] for kind in (0, 1))
    order = np.argsort(first, kind="stable")
    same = (first[order][1:] == first[order][:-1]) & (second[order][1:] == second[order][:-1])
    found = np.zeros(len(places), bool)
    found[order[1:][same]] = True
    return found


def runs(places: np.ndarray, *alike: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of each run of neighbouring places for which all of ``alike`` stay equal."""
    if len(places):
        new = np.diff(places) != 1
        for values in alike:
            new |= values[1:] != values[:-1]
        cuts = np.flatnonzero(new)
        yield from zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(places) - 1], strict=True)


def repeated_spans(documents: DataFrame, length: int = LENGTH, buckets: int = 1) -> DataFrame:
    """doc_id, copy, start, stop of stretches that start earlier too; they may overlap.

    ``documents``: doc_id, copy (a number among rows of one doc_id) and text (bytes).
    """

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in groups(batch, length):
                data, starts, places = windows(group["text"].tolist(), length)
                if len(places):
                    at, keys = samples(data, length)
                    at, first = np.unique(at[places], return_index=True)
                    of = np.searchsorted(starts, at, side="right") - 1
                    found = pd.DataFrame({"key": keys[places][first], "doc_id": group["doc_id"].to_numpy()[of]})
                    yield found.value_counts().reset_index(name="n")

    sampled = documents.mapInPandas(sample, "key long, doc_id long, n long")
    seen_again = sampled.withColumn("n", F.sum("n").over(Window.partitionBy("key"))).where("n > 1")
    asked = seen_again.groupBy("doc_id").agg(F.collect_list("key").alias("keys"))

    def around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in groups(batch[batch["keys"].notna()], length):
                data, starts, places = windows(group["text"].tolist(), length)
                if not len(places):
                    continue
                at, keys = samples(data, length)
                places = places[np.isin(keys[places], np.concatenate(group["keys"].tolist()))]
                seen, keys, at = repeats(data, places, length), keys[places], at[places]
                of = np.searchsorted(starts, places, side="right") - 1
                ids, copies, rows = group["doc_id"].to_numpy(), group["copy"].to_numpy(), []
                shift = group["offset"].to_numpy() - starts[:-1]
                for a, b in runs(places, seen, at, of):
                    start, stop, own = int(places[a]), int(places[b]) + length, of[a]
                    # Stretches already marked need no bucket: they spread by document.
                    bucket, context = (ids[own], None) if seen[a] else (int(keys[a]), data[start:stop].tobytes())
                    rows.append((bucket % buckets, ids[own], copies[own], start + shift[own], stop + shift[own], context))
                yield pd.DataFrame(rows, columns=["bucket", *SPAN, "context"])

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        done = rows[rows["context"].isna()]
        rows = rows[rows["context"].notna()].sort_values(["doc_id", "copy", "start"])
        data, starts, places = windows(rows["context"].tolist(), length)
        places = places[repeats(data, places, length)]
        of = np.searchsorted(starts, places, side="right") - 1
        ids, copies, shift = rows["doc_id"].to_numpy(), rows["copy"].to_numpy(), rows["start"].to_numpy() - starts[:-1]
        found = [(ids[of[a]], copies[of[a]], places[a] + shift[of[a]], places[b] + shift[of[a]] + length) for a, b in runs(places, of)]
        return pd.concat([done[SPAN], pd.DataFrame(found, columns=SPAN, dtype="int64")])

    # A left join, so that all uses of the texts share one exchange.
    contexts = documents.join(asked, "doc_id", "left").mapInPandas(around, "bucket long, doc_id long, copy long, start long, stop long, context binary")
    return contexts.groupBy("bucket").applyInPandas(mark, "doc_id long, copy long, start long, stop long")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans for every row of ``documents``."""
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // (256 << 20))
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    # One exchange of the texts serves their numbering, the sampling and both joins.
    texts = in_small_batches(documents).select(F.coalesce("doc_id", F.lit(LAST)).cast("long").alias("doc_id"), text).repartition(parts, "doc_id")
    number = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text")))
    texts = texts.withColumn("copy", number.cast("long"))
    spans = repeated_spans(texts, length, max(1, size // BUCKET_BYTES))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("copy", "start", "stop")).alias("spans"))
    mine = F.transform(F.array_sort(F.filter("spans", lambda s: s["copy"] == F.col("copy"))), lambda s: F.array(s["start"], s["stop"]))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in batch[["doc_id", "text", "spans"]].itertuples(index=False):
                kept, at, removed, n = [], 0, 0, 0
                for start, stop in spans if spans is not None else []:
                    if start > at or not n:
                        kept.append(text[at:start])
                        n += 1
                        at = start
                    removed += max(0, stop - at)
                    at = max(at, stop)
                rows.append((doc_id, b"".join([*kept, text[at:]]), len(text), removed, n))
            yield pd.DataFrame(rows, columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = texts.join(spans, "doc_id", "left").select("doc_id", "text", mine.alias("spans"))
    found = found.mapInPandas(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the remaining bytes' SHA-256 for every row of ``documents``."""
    found = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
