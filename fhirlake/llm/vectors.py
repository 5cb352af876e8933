"""What the vector searches share: which rows take part, matrices, and the best of many scores."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for a vector without null, NaN or infinite components."""
    bad = F.exists(vector, lambda x: ~F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(~bad, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row per vector in double precision; a vector shorter than ``width`` ends in zeros."""
    rows = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        rows[i, : len(v)] = v
    return rows


def leading(scores: np.ndarray, k: int, slack: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every score among its row's ``k`` highest, ties with the last included."""
    if scores.shape[1] <= k:
        return np.nonzero(scores > -np.inf)
    least = np.partition(scores, -k, axis=1)[:, -k, None]
    return np.nonzero((scores >= least - slack) & (scores > -np.inf))


def best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of each query; ties go to the smaller vec_id."""
    order = np.lexsort((vec, -score, query))
    found = pd.DataFrame({"query_id": query[order], "vec_id": vec[order], "score": score[order]})
    return found[found.groupby("query_id").cumcount() < k]


def ranked(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id, score: each query's ``k`` best of all blocks."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    numbered = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return numbered.select("query_id", "rank", "vec_id", "score")
