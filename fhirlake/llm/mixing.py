"""Mixing sources to target weights, dealt exactly to output shards.

Every source gets a share of the whole mix by weight, at most three times its own
size.  What a source must give beyond whole passes over its texts is drawn in
blocks: its texts fall into blocks by a hash, a splitting tree divides the source's
exact quota of blocks among the output shards (at each node a multivariate
hypergeometric draw says how many blocks of each source go left), and each shard
takes its own blocks from one permutation of the source.  Inside a shard the order
is a hash, so shards are shuffled on their own.

The driver sees one row per source and at most ``MOST_BLOCKS`` per source.  A block
holds about ``BLOCK_TEXTS`` texts, or more in a source with very many; only the last
block drawn from each source is opened, to come close to the target.

Defined results: a text's size is its number of words, null counts as 0.  A null
source is one source, ordered last.  Texts without words are never taken again for
their size, but pass through with each whole pass.  Rows with the same doc_id are
taken together; a row without one goes by its text.  Reruns agree.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm.texts import WORD
from fhirlake.session import checkpointed

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
BLOCK_TEXTS = 200
MOST_BLOCKS = 4096
SHARDS = 64
PART_WORDS = 50_000_000
SEED = 20


def source_targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Shares of the total by weight; what exceeds ``most`` times a source's size goes to the others by weight."""
    left, target, open_ = float(sum(sizes)), [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if left * weights[i] / weight > most * sizes[i]}
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(target[i] for i in full)
        open_ -= full
    return target


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks per shard and source: a tree of hypergeometric draws that uses up every quota exactly."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    total = int(quotas.sum())
    left = rng.multivariate_hypergeometric(quotas, total * half // shards, method="marginals") if total else quotas
    return np.concatenate([split_quotas(left, half, rng), split_quotas(quotas - left, shards - half, rng)])


def measured(documents: DataFrame, columns: list[str], seed: int) -> DataFrame:
    """``columns`` as ``row``, with the source, the size and two hashes: ``place`` picks the block, ``order`` the order in it."""
    who = ["doc_id", F.when(F.isnull("doc_id"), F.col("text"))]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place, order = (F.xxhash64(F.lit(seed + i), *who) for i in range(2))
    return documents.select(F.struct(*columns).alias("row"), "source", size.alias("size"), place.alias("place"), order.alias("order"))


def draw(sized: DataFrame, weights: tuple[float, ...], shards: int, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """What each source gives, which blocks are taken once more (``upto`` which text, and to which shard), and the words in all."""
    spark = sized.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    targets = source_targets([r.source_size for r in sources], [weights[i % len(weights)] for i in range(len(sources))])
    told = [
        (i, r.source, r.source_size, t, int(t // max(r.source_size, 1)), min(-(-r.n // BLOCK_TEXTS), MOST_BLOCKS))
        for i, (r, t) in enumerate(zip(sources, targets, strict=True))
    ]
    shares = spark.createDataFrame(told, "k int, of string, source_size long, target double, passes long, n_blocks long")
    placed = in_blocks(sized, shares)

    blocks = placed.groupBy("k", "block").agg(F.sum("size").alias("words")).orderBy("k", "block").toPandas()
    rng = np.random.default_rng(seed)
    drawn, quotas, edges = [], np.zeros(len(told), np.int64), []
    for k, _, source_size, target, *_ in told:
        own = blocks[blocks["k"] == k]
        order = rng.permutation(len(own))
        words, rest = own["words"].to_numpy()[order], target % max(source_size, 1)
        quotas[k] = np.searchsorted(np.cumsum(words), rest, side="right")
        drawn.append(own["block"].to_numpy()[order[: quotas[k]]])
        if quotas[k] < len(own):
            edges.append((k, int(own["block"].to_numpy()[order[quotas[k]]]), float(rest - words[: quotas[k]].sum())))
    dealt = split_quotas(quotas, shards, rng)
    rows = [(k, int(b), int(s), 2**63 - 1) for k, of_source in enumerate(drawn) for b, s in zip(of_source, np.repeat(np.arange(shards), dealt[:, k]), strict=True)]

    opened = placed.join(F.broadcast(spark.createDataFrame(edges, "k int, block long, room double")), ["k", "block"])
    steps = opened.groupBy("k", F.shiftright("order", 52).alias("step")).agg(F.sum("size").alias("words")).orderBy("k", "step").toPandas()
    for k, block, room in edges:
        own = steps[steps["k"] == k]
        n = int(np.abs(np.concatenate([[0], np.cumsum(own["words"])]) - room).argmin())
        if n:
            rows.append((k, block, int(rng.integers(shards)), ((int(own["step"].iloc[n - 1]) + 1) << 52) - 1))
    return shares, spark.createDataFrame(rows, "k int, block long, shard int, upto long"), sum(r.source_size for r in sources)


def in_blocks(sized: DataFrame, shares: DataFrame) -> DataFrame:
    """``sized`` with what its source gives, and its block there."""
    found = sized.join(F.broadcast(shares), F.col("of").eqNullSafe(F.col("source")))
    return found.withColumn("block", F.pmod("place", "n_blocks"))


def taken(sized: DataFrame, shares: DataFrame, chosen: DataFrame) -> DataFrame:
    """``sized`` with ``copies``, how often the mix takes each row, and the ``shard`` of its extra copy (null without one)."""
    found = in_blocks(sized, shares).join(F.broadcast(chosen), ["k", "block"], "left")
    extra = F.coalesce(F.col("order") <= F.col("upto"), F.lit(False))
    return found.withColumn("copies", F.col("passes") + extra.cast("long")).withColumn("shard", F.when(extra, F.col("shard")))


def mixture(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """doc_id, source, size, source_size, target, copies, taken (words) and shard for every row of ``documents``.

    ``weights`` repeat over the sources by name.
    """
    sized = checkpointed(measured(documents, ["doc_id"], seed))
    shares, chosen, _ = draw(sized, weights, shards, seed)
    words = (F.col("copies") * F.col("size")).alias("taken")
    return taken(sized, shares, chosen).select("row.doc_id", "source", "size", "source_size", "target", "copies", words, "shard")


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """The mix itself: each text as often as it is taken, dealt to shards and shuffled inside each.

    Only small tables meet the texts, which move once, to their shard.  A large shard
    has several parts of about ``PART_WORDS`` words, each written by a task of its own.
    """
    sized = measured(documents, documents.columns, seed)
    shares, chosen, words = draw(checkpointed(sized.drop("row")), weights, shards, seed)
    parts = max(1, -(-words // (shards * PART_WORDS)))
    rows = taken(sized, shares, chosen).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    order = F.xxhash64("order", "copy")
    spot = F.when(F.col("copy") == F.col("copies"), F.col("shard"))
    part = F.coalesce(spot, F.pmod(order, F.lit(shards))) * parts + F.pmod(F.xxhash64("copy", "place"), F.lit(parts))
    dealt = rows.select("row", part.cast("int").alias("part"), order.alias("order"))
    return dealt.repartitionById(shards * parts, F.col("part")).sortWithinPartitions("part", "order").select("row.*")


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, size, source_size, target and taken for every row of ``documents``."""
    return mixture(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "size", "source_size", "target", "taken")
