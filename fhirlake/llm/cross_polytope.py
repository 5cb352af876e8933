"""Approximate nearest neighbours by cross-polytope hashing.

Each table turns the unit vectors by three rounds of random signs and a fast Hadamard
transform; a vector belongs to the signed axis it then lies closest to.  A query looks
into its ``PROBES`` closest axes of every table, and what it finds there is ranked by
the exact inner product of the original vectors.  All rows are indexed.  A query that finds
too few neighbours so goes on to all axes of one table, which together hold every row.  A bucket with
many vectors is dealt out in parts by a hash of the id, and its queries go to each part;
the sizes that decide this are one number per table and axis.

Defined results: vectors that are null, zero, or hold null or non-finite components take
no part.  A vector shorter than the longest counts as ending in zeros.  Ties go to the
smaller vec_id; repeated rows of one vec_id count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.vectors import best, finite, leading, matrix, ranked
from fhirlake.session import checkpointed

TABLES = 12
PROBES = 12
NEIGHBOURS = 20
PART_ROWS = 10_000
PAIRS = 100_000
SEED = 7


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row, in n log n steps; the width is a power of two."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), n // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        half *= 2
    return rows / np.sqrt(n)


def closest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes closest to each row after the table's rotation, closest first."""
    width = 1 << max(0, int(rows.shape[1] - 1).bit_length())
    turned = np.zeros((len(rows), width))
    turned[:, : rows.shape[1]] = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rng = np.random.default_rng([SEED, table])
    for _ in range(3):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def best_held(asking: pd.DataFrame, held: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """query_id, vec_id, score: the ``k`` best of ``held`` for each row of ``asking``, itself left out.

    Equal vectors tie, and ties go to the smaller vec_id, so only the first ``k`` of them
    and one more, in case a query is among them, can be in a result.
    """
    found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    held = held.drop_duplicates("vec_id").sort_values("vec_id")
    rows, ids = matrix(held["embedding"], width) + 0.0, held["vec_id"].to_numpy()
    copies = pd.Series([r.tobytes() for r in rows], dtype=object)
    first = copies.groupby(copies).cumcount().to_numpy() <= k
    rows, ids = rows[first], ids[first]
    for at in range(0, len(asking) if len(ids) else 0, 500):
        some = asking[at : at + 500]
        own, own_ids = matrix(some["embedding"], width), some["vec_id"].to_numpy()
        scores = own @ rows.T
        scores[own_ids[:, None] == ids[None]] = -np.inf
        q, v = leading(scores, k, 1e-9 * max(1.0, float(np.abs(scores[np.isfinite(scores)]).max(initial=0))))
        exact = [np.einsum("ij,ij->i", own[q[i : i + PAIRS]], rows[v[i : i + PAIRS]]) for i in range(0, len(q), PAIRS)]
        found.append(best(own_ids[q], ids[v], np.concatenate([np.zeros(0), *exact]), k))
    return pd.concat(found)


def probed(usable: DataFrame, asking: DataFrame, width: int, k: int, tables: int, probes: int) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest rows of ``usable`` in the buckets that each row of ``asking`` looks into."""

    def hashed(rows: DataFrame, n: int) -> DataFrame:
        def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), 2000):
                    some = batch[at : at + 2000]
                    axes = [closest_axes(matrix(some["embedding"], width), t, n) for t in range(tables)]
                    yield some[["vec_id", "embedding"]].assign(buckets=[[t << 32 | int(a) for t in range(tables) for a in axes[t][i]] for i in range(len(some))])

        found = rows.select("vec_id", "embedding").mapInPandas(spread, "vec_id long, embedding array<double>, buckets array<long>")
        return found.select("vec_id", "embedding", F.explode("buckets").alias("bucket"))

    index = hashed(usable, 1)
    parts = index.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / PART_ROWS).alias("parts"))
    parts = F.broadcast(parts)  # a row per table and signed axis, however many vectors there are
    stored = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts"))).drop("parts")
    asked = hashed(asking, probes).join(parts, "bucket")
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def rerank(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        return best_held(asking, held, width, k)

    by = ["bucket", "part"]
    found = asked.groupBy(by).cogroup(stored.groupBy(by)).applyInPandas(rerank, "query_id long, vec_id long, score double")
    return ranked(found, k)


def nearest(vectors: DataFrame, queries: Column, k: int = NEIGHBOURS, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id, score: for rows where ``queries`` holds, their ``k`` nearest of all other rows found."""
    usable = vectors.where(finite("embedding") & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding", queries.alias("asks"))
    width, n = usable.agg(F.coalesce(F.max(F.size("embedding")), F.lit(1)), F.count_distinct("vec_id")).first()
    found = checkpointed(probed(usable, usable.where("asks"), width, k, tables, probes))
    whole = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("vec_id"))
    short = usable.where("asks").join(whole, "vec_id", "left_anti")
    if n < 2 or short.isEmpty():
        return found
    return found.join(whole, found["query_id"] == whole["vec_id"], "left_semi").union(probed(usable, short, width, k, 1, 4 * width))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` found for each whose vec_id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
