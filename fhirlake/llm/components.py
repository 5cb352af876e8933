"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirlake.session import checkpointed


def _star(edges: DataFrame, keep: str) -> DataFrame:
    """Point the neighbours ``b`` of each node ``a`` that satisfy ``keep`` at the least of ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` (its least node) for every node of ``edges`` (``a``, ``b``).

    Alternates between hanging larger neighbours and smaller neighbours onto a
    node's least neighbour until nothing moves; the rounds grow with the
    logarithm of the longest chain.  No component is ever held by one task.
    Self-links and repeated edges change nothing; no edges give no rows.
    """
    now = checkpointed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while True:
        both = now.union(now.select("b", "a"))
        large = _star(both, "b > a")
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(small, "a")
        now = checkpointed(
            moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        )
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
