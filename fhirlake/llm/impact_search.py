"""Exact top-k search by inner product over an impact-ordered index of integer vectors.

A vector's components are postings, grouped in segments by the size of their impact.
Scores build up a segment at a time, from the largest impacts down.  After each one,
the part of a vector not yet read bounds how far its score can still move.  Reading
stops only where that bound proves that few vectors can still be among the best;
exactly these are scored in full.  Queries and vectors meet in blocks of bounded size.

Defined results: vectors that are null or hold null or non-finite components take no
part.  Ties go to the smaller vec_id; repeated rows of one vec_id count once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.vectors import best, finite, leading, matrix, ranked

BEST = 5
SCALE = 256
BLOCK_VECTORS = 8_000
BLOCK_QUERIES = 2_000
FEW = 0.02


def search_block(asked: np.ndarray, held: np.ndarray, same: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and ``held`` that hold every pair among the ``k`` best of a query; ``same`` pairs don't count."""
    level = np.frexp(np.abs(held))[1]
    rest, length = held.copy(), np.linalg.norm(asked, axis=1)[:, None]
    scores = np.where(same, -np.inf, 0.0)
    for impact in sorted(set(np.unique(level).tolist()) - {0}, reverse=True):
        segment = level == impact
        scores += asked @ np.where(segment, held, 0.0).T
        rest[segment] = 0
        reach = length * np.linalg.norm(rest, axis=1)[None] * (1 + 1e-9)
        least = scores - reach
        proven = np.partition(least, -k, axis=1)[:, -k, None] if held.shape[0] > k else -np.inf
        possible = (scores + reach >= proven) & ~same
        if possible.mean() <= FEW:
            return np.nonzero(possible)
    return leading(scores, k)


def top_inner_products(vectors: DataFrame, queries: Column, k: int = BEST, scale: int = SCALE) -> DataFrame:
    """query_id, rank, vec_id, score: for rows where ``queries`` holds, the ``k`` highest of all other rows."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    usable = vectors.where(finite("embedding")).select("vec_id", whole.alias("embedding"), queries.alias("asks"))
    n, asking, width = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("embedding"))).first()
    rows, columns = max(1, -(-n // BLOCK_VECTORS)), max(1, -(-asking // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return df.select("vec_id", "embedding", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    stored, asked = dealt(usable, "v", rows, "q", columns), dealt(usable.where("asks"), "q", columns, "v", rows)

    def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        asking, held = asking.drop_duplicates("vec_id"), held.drop_duplicates("vec_id")
        ids, own_ids = held["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        if not len(ids) or not len(own_ids):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found, table = [], matrix(held["embedding"], width)
        for at in range(0, len(asking), 250):
            some = matrix(asking["embedding"][at : at + 250], width)
            q, v = search_block(some, table, own_ids[at : at + 250, None] == ids[None], k)
            scores = np.einsum("ij,ij->i", some[q].astype(np.int64), table[v].astype(np.int64))
            found.append(best(own_ids[at : at + 250][q], ids[v], scores, k))
        return pd.concat(found)

    by = ["v", "q"]
    found = asked.groupBy(by).cogroup(stored.groupBy(by)).applyInPandas(search, "query_id long, vec_id long, score long")
    return ranked(found, k)


def best_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer inner products with all other ``embeddings`` for each whose vec_id is divisible by 50."""
    return top_inner_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
