"""Turns raw documents into a mix of encoded training texts, in five stages.

Texts without a language go; of each group of near-duplicates one document stays;
personal data gets surrogates; sources are mixed to their target weights, which may
repeat a document; and the mix is encoded as token ids.  Every stage but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.llm import bpe_codec, language_id, mixing, simhash, surrogates
from fhirlake.llm.texts import in_small_batches, tokenizer_path
from fhirlake.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language, with the one found as ``lang``."""
    docs = in_small_batches(docs)
    found = language_id.identify(docs.select(COLUMNS), language_id.model_for(docs)).withColumn("lang", F.col("identified.lang_pred"))
    return found.where(F.col("lang") != language_id.UNDETERMINED).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has any.

    Different texts that share an id, or have none, count as documents of their own.
    """
    keyed = docs.select(COLUMNS).withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.isnull("doc_id").alias("late"), "doc_id", "_row")
    first = groups.join(keyed.select("_row", "doc_id").distinct(), "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return keyed.join(first, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(COLUMNS)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    replaced = surrogates.replace_personal_data(docs.select(COLUMNS))
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, shuffled."""
    return mixing.mixed(docs.select(COLUMNS))


def encoded_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, ids and n_tokens of every document of the mix."""
    found = bpe_codec.encoded(docs.select(COLUMNS), tokenizer_path("word_bpe_49k.json"))
    return found.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("mixing", mixed_sources),
    ("encoding", encoded_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is stored in the shared work folder and read by the next."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
