"""Erasing patients from the stored tables and the raw bundle lines.

A text mentions an id if it equals it, or if the id is one of the text's longest unbroken
runs of ASCII letters, digits and ``-``; so ``urn:uuid:<id>`` mentions it and a longer id
doesn't.  A row goes if its patient id, or a bundle line's body, mentions an erased id.

The rows to keep are first written beside the stored tables, with the report last.  Only then
are the tables overwritten, which also removes their older files.  A run that finds such a
report finishes that erasure before its own, so a stop at any point loses no row.

The erased keys are few next to the stored rows.  Up to ``FEW`` of them go to every task, so
that the stored rows stay where they are read; more are joined by shuffling both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.operators.joins import splittable_keys
from fhirlake.sources.schemas import FLAT_TABLES
from fhirlake.sources.tables import union_all
from fhirlake.sources.warehouse import qualified

STORED = (*FLAT_TABLES, "bundles")
REPORT = "erasure_report"
FEW = 1_000_000


def lookup(keys: DataFrame, held: list[DataFrame]) -> DataFrame:
    """The distinct values of the only column of ``keys``, for joins with stored rows.  They are cached and added to ``held``."""
    held.append(keys.distinct().persist())
    return F.broadcast(held[-1]) if held[-1].count() <= FEW else splittable_keys(held[-1], *keys.columns)


def mentioning(texts: DataFrame, key: Column, text: Column, ids: DataFrame) -> DataFrame:
    """``key`` of the rows whose ``text`` mentions one of ``ids`` (column ``patient_id``)."""
    parts = F.array_distinct(F.concat(F.array(text), F.array_remove(F.split(text, "[^A-Za-z0-9-]+"), "")))
    # A plain explode would also split every text before it is de-duplicated, to leave out empty lists.
    named = texts.select(key.alias("key"), parts.alias("parts")).select("key", F.explode_outer("parts").alias("patient_id"))
    return named.join(ids, "patient_id", "left_semi").select("key")


def row_key(table: DataFrame) -> Column:
    """Bundle lines are told apart by a digest of their body, other rows by patient id."""
    return F.sha2("body", 256) if "body" in table.columns else F.col("patient_id")


def with_erased(table: DataFrame, erased: DataFrame) -> DataFrame:
    """``table`` with a flag ``_erased`` for the rows whose key is in ``erased``."""
    marked = table.withColumn("key", row_key(table)).join(erased.withColumn("_found", F.lit(True)), "key", "left")
    return marked.select(*table.columns, F.isnotnull("_found").alias("_erased"))


def lost_encounters(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Encounters of which only erased rows exist, if a kept observation names them."""
    lost = encounters.where("encounter_id is not null").groupBy("encounter_id").agg(F.every("_erased").alias("_lost")).where("_lost")
    named = observations.where("not _erased and encounter_id is not null").select("encounter_id").distinct()
    return lost.join(named.hint("merge"), "encounter_id", "left_semi").select("encounter_id")


def unlink(observations: DataFrame, lost: DataFrame) -> DataFrame:
    """``observations`` without links to ``lost`` encounters, and a flag ``_unlinked``."""
    linked = observations.join(lost.withColumn("_lost", F.lit(True)), "encounter_id", "left").withColumn("_unlinked", F.isnotnull("_lost"))
    kept_link = F.when(~F.col("_unlinked"), F.col("encounter_id")).alias("encounter_id")
    return linked.select(*[kept_link if c == "encounter_id" else c for c in observations.columns], "_unlinked")


def _overwrite(spark: SparkSession, database: str) -> None:
    """Replace the stored tables with the rows to keep, and forget that an erasure was under way."""
    for table in STORED:
        name = qualified(database, table)
        spark.table(qualified(database, f"{table}_kept")).select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    spark.sql(f"DROP TABLE {qualified(database, REPORT)}")


def erase_patients(spark: SparkSession, ids: DataFrame, database: str) -> DataFrame:
    """Erase ``ids`` (column ``patient_id``) from the five tables stored in ``database``.

    Returns per table the rows before, those erased, and the kept ones that lost their
    encounter.  Erasing the same ids again changes nothing.  ``ids`` must not be read from
    the stored tables themselves.
    """
    if spark.catalog.tableExists(qualified(database, REPORT)):
        _overwrite(spark, database)
    stored, held = {t: spark.table(qualified(database, t)) for t in STORED}, []
    ids = lookup(ids.where("patient_id is not null").select("patient_id"), held)
    owners = union_all(stored[t].select("patient_id") for t in FLAT_TABLES).distinct()
    patients = lookup(mentioning(owners, row_key(owners), F.col("patient_id"), ids), held)
    lines = lookup(mentioning(stored["bundles"], row_key(stored["bundles"]), F.col("body"), ids), held)
    flagged = {t: with_erased(stored[t], lines if t == "bundles" else patients) for t in STORED}
    lost = lookup(lost_encounters(flagged["encounters"], flagged["observations"]), held)
    counts = []
    for table in STORED:
        kept = flagged[table].where("not _erased").drop("_erased")
        kept = unlink(kept, lost) if table == "observations" else kept.withColumn("_unlinked", F.lit(False))
        kept.write.mode("overwrite").saveAsTable(qualified(database, f"{table}_kept"))
        n_rows = spark.table(qualified(database, table)).count()
        left = spark.table(qualified(database, f"{table}_kept")).agg(F.count("*").alias("n_kept"), F.count_if("_unlinked").alias("n_unlinked"))
        counts.append(left.select(F.lit(table).alias("table_name"), F.lit(n_rows).cast("long").alias("n_rows"), (n_rows - F.col("n_kept")).alias("n_erased"), "n_unlinked"))
    for keys in held:
        keys.unpersist()
    union_all(counts).write.saveAsTable(qualified(database, REPORT))
    report = spark.table(qualified(database, REPORT))
    report = spark.createDataFrame(report.collect(), report.schema)
    _overwrite(spark, database)
    for table in STORED:
        spark.sql(f"DROP TABLE {qualified(database, f'{table}_kept')}")
    return report
