"""Near-duplicate texts: SimHash fingerprints linked by meet-in-the-middle ball hashing.

Two fingerprints differ in at most ``2 r`` bits exactly if some value lies within
``r`` bits of both.  So each fingerprint stands for all values within half the
distance, and those that share a value are linked.  Rather than shuffle thousands
of values per fingerprint, a fingerprint is sent once to every range of values its
ball touches, and the task that owns the range writes out the values in it.  A
range too full for memory is halved, bit by bit.

Defined results: a null text, or one without a word, has fingerprint zero and is
linked like any other.  A text shorter than a shingle is one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.components import connected_components
from fhirlake.session import checkpointed

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
PER_RANGE = 2000
VALUES_HELD = 4_000_000
PORTION = 1 << 20


def shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    """XXH64 of every run of ``words`` words, joined by spaces, a portion of the text at a time."""
    text, digest = text.lower(), xxhash.xxh64_intdigest
    held: list[bytes] = []
    start, seen = 0, False
    while start < len(text):
        cut = text.find(b" ", start + PORTION)
        end = len(text) if cut < 0 else cut
        held += text[start:end].split()
        start = end
        if len(held) >= words:
            joined = b" ".join(held)
            stops = np.cumsum([len(w) + 1 for w in held])
            starts = [0, *stops[: len(held) - words].tolist()]
            ends = (stops[words - 1 :] - 1).tolist()
            yield np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], np.uint64)
            seen = True
            held = held[len(held) - words + 1 :]
    if held and not seen:
        yield np.array([digest(b" ".join(held), SEED)], np.uint64)


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """A bit is one if it is one in over half of the shingles' hashes."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text or b"", words):
        n += len(hashes)
        for at in range(0, len(hashes), 1 << 16):
            some = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """``documents`` with a column ``simhash`` (the 64 bits as a long)."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return documents.withColumn("simhash", simhash(F.col(text).cast("binary")))


def masks(bits: int, most: int) -> np.ndarray:
    """Every value of ``bits`` bits with at most ``most`` ones."""
    return np.array([sum(1 << i for i in on) for n in range(most + 1) for on in combinations(range(bits), n)], np.uint64)


def links_in_range(prints: np.ndarray, left: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Pairs of positions in ``prints`` whose balls share a value, enough of them to connect all that do.

    The range fixes all but the lowest ``bits`` bits; ``left`` is how many more
    bits each fingerprint may change.
    """
    most = int(left.max(initial=0))
    ball = {r: masks(bits, r) for r in range(most + 1)}
    if bits and len(prints) > 1 and sum(int((left == r).sum()) * len(m) for r, m in ball.items()) > VALUES_HELD:
        bit = (prints >> np.uint64(bits - 1)) & np.uint64(1)
        for side in (0, 1):
            rest = left - (bit != side)
            inside = np.flatnonzero(rest >= 0)
            for pairs in links_in_range(prints[inside], rest[inside], bits - 1):
                yield inside[pairs]
        return
    low = prints & np.uint64((1 << bits) - 1)
    owners = [np.repeat(np.flatnonzero(left == r), len(m)) for r, m in ball.items()]
    values = np.concatenate([(low[left == r][:, None] ^ m).ravel() for r, m in ball.items()])
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    owner = np.concatenate(owners)[order]
    pairs = np.stack([owner[1:][same], owner[:-1][same]], axis=1)
    yield np.unique(np.sort(pairs, axis=1), axis=0) if len(pairs) else pairs.reshape(0, 2)


def forest(pairs: np.ndarray, n: int) -> np.ndarray:
    """As few of ``pairs`` as connect the same of ``n`` things."""
    root = list(range(n))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = top(a), top(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def near_links(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of distinct fingerprints (``simhash``, ``id``) that connect all within ``most_bits``.

    ``most_bits`` must be even: fingerprints that share a value within half of it are then never farther apart.
    """
    if most_bits % 2:
        raise ValueError("the distance must be an even number of bits")
    radius, n = most_bits // 2, prints.count()
    fixed = max(0, int(np.ceil(np.log2(max(1, n / PER_RANGE)))))
    top = F.shiftrightunsigned("simhash", 64 - fixed) if fixed else F.lit(0).cast("long")
    near = F.array(*[F.lit(int(m)) for m in masks(fixed, min(radius, fixed))])
    sent = prints.select("simhash", "id", F.explode(F.transform(near, lambda m: top.bitwiseXOR(m))).alias("range"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["simhash"].to_numpy().view(np.uint64)
        own = values >> np.uint64(64 - fixed) if fixed else np.zeros_like(values)
        left = radius - np.bitwise_count(own ^ rows["range"].to_numpy().astype(np.uint64)).astype(np.int64)
        found = [forest(pairs, len(rows)) for pairs in links_in_range(values, left, 64 - fixed)]
        pairs = forest(np.concatenate(found), len(rows))
        if (np.bitwise_count(values[pairs[:, 0]] ^ values[pairs[:, 1]]) > most_bits).any():
            raise AssertionError("a link is longer than the distance")
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})

    return sent.groupBy("range").applyInPandas(link, "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """doc_id, simhash and component_id (the smallest doc_id reachable over links) for every row of ``documents``."""
    of_each = checkpointed(with_fingerprints(documents.select("doc_id", "text"), words).select("doc_id", "simhash"))
    prints = checkpointed(of_each.groupBy("simhash").agg(F.min("doc_id").alias("id")))
    found = connected_components(near_links(prints, most_bits)).withColumnRenamed("node", "id")
    group = prints.join(found, "id", "left").select("simhash", F.coalesce("component", "id").alias("component_id"))
    return of_each.join(group, "simhash")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, fingerprint (hexadecimal) and component_id for all of ``documents``."""
    found = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
