"""Structured Streaming jobs over bundle lines arriving in a landing folder.

Source: Parquet files of bundle lines (the declared line schema) dropped into
a landing folder; each job reads them with ``readStream`` and keeps its
progress in a checkpoint folder, so a stopped job resumes where it stopped.

Exactly-once output without a transactional table format:

* append-only results use Spark's file sink, which commits each micro-batch
  in its own metadata log;
* ``foreachBatch`` sinks write each micro-batch into a folder named after the
  batch id and overwrite it, so a batch replayed after a crash replaces its
  own earlier, partial output instead of adding to it;
* running counts are stateful aggregations in ``update`` mode: every batch
  writes only the groups it changed, with their full current value, and the
  current answer is the newest row per group.

Late lines are never dropped: no watermark is set, and state is keyed by day
and class (or by arrival day), which stays small however long the stream
runs.  Patient upserts need no state: the stored table knows when each record arrived.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fhirlake.functions import pct_half_up
from fhirlake.operators import bundles as bundle_ops
from fhirlake.operators.flatten import (
    RESOURCE_TABLES,
    allow_duplicate_keys,
    entries,
    flatten_all,
    flatten_wide,
    get,
    project_table,
    wide_rows,
)
from fhirlake.sources.schemas import BUNDLE_LINES, FLAT_TABLES, PATIENTS
from fhirlake.sources.tables import union_all

BATCH_COL = "batch_id"


def read_bundle_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Bundle lines as a stream, with the declared schema (no inference)."""
    r = spark.readStream.schema(BUNDLE_LINES)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(landing)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COL}={batch_id}"


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- ingest ----------------------------------------------------------------


def ingest_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Flatten one micro-batch into the four tables and the quarantine table."""
    lines = bundle_ops.annotate_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (
            lines.where(F.col("reason").isNotNull())
            .select("line_id", "source_file", "received_at", "reason", "body")
            .write.mode("overwrite")
            .parquet(_batch_path(f"{out_root}/quarantine", batch_id))
        )
        res = entries(lines.select("line_id", "source_file", "received_at", "doc")).where(
            F.col("resource_type").isin(*RESOURCE_TABLES)
        )
        for table, df in flatten_all(wide_rows(res)).items():
            df.write.mode("overwrite").parquet(_batch_path(f"{out_root}/{table}", batch_id))
    finally:
        lines.unpersist()


def start_ingest(
    stream: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving line's rows to the four tables, exactly once."""
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, batch_id, out_root)
    )
    return _run(writer, checkpoint, available_now)


def read_ingested(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """One appended table, all micro-batches together."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{table}").drop(BATCH_COL)


def ingested_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows per appended flat table."""
    parts = [
        read_ingested(spark, out_root, t).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(t).alias("table_name"), "n_rows"
        )
        for t in FLAT_TABLES
    ]
    return union_all(parts)


# --- running aggregates ------------------------------------------------------


def _write_updates(batch: DataFrame, batch_id: int, root: str) -> None:
    batch.write.mode("overwrite").parquet(_batch_path(root, batch_id))


def start_updates(
    aggregated: DataFrame, out_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation, logging changed groups per micro-batch."""
    writer = aggregated.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _write_updates(df, batch_id, out_root)
    )
    return _run(writer, checkpoint, available_now)


def current_values(spark: SparkSession, out_root: str, keys: list[str]) -> DataFrame:
    """Newest logged row per group: the aggregate's current answer."""
    log = spark.read.parquet(out_root)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    newest = F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COL))
    return log.groupBy(*keys).agg(newest.alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )


def daily_encounter_counts(stream: DataFrame) -> DataFrame:
    """Streaming count of encounters per start day and class.

    Late lines update the count of the day they belong to.
    """
    enc = project_table(flatten_wide(stream), "encounters")
    return (
        enc.where(F.col("encounter_start").isNotNull())
        .groupBy(F.col("encounter_start").alias("encounter_day"), "encounter_class")
        .agg(F.count(F.lit(1)).alias("n_encounters"))
    )


def _observation_stats(doc: Column) -> tuple[Column, Column]:
    """Observation entries of a line and how many have no numeric value."""
    items = get(doc, "$.entry", "array<variant>")
    obs = F.filter(
        items,
        lambda e: F.coalesce(get(e, "$.resource.resourceType") == "Observation", F.lit(False)),
    )
    no_value = F.filter(obs, lambda e: get(e, "$.resource.valueQuantity.value", "double").isNull())
    return F.coalesce(F.size(obs), F.lit(0)), F.coalesce(F.size(no_value), F.lit(0))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a time stamp as 'YYYY-MM-DD', whatever the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), days), "yyyy-MM-dd")


def line_quality(stream: DataFrame) -> DataFrame:
    """Streaming per arrival day: lines, unusable lines, labs, labs without value."""
    lines = bundle_ops.annotate_lines(stream)
    n_obs, n_null = _observation_stats(F.col("doc"))
    per_line = lines.select(
        utc_day(F.col("received_at")).alias("arrival_day"),
        F.col("reason").isNotNull().cast("long").alias("bad"),
        n_obs.cast("long").alias("n_obs"),
        n_null.cast("long").alias("n_null"),
    )
    return per_line.groupBy("arrival_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("bad").alias("n_bad_lines"),
        F.sum("n_obs").alias("n_observations"),
        F.sum("n_null").alias("n_null_value"),
    )


def quality_monitor_view(current: DataFrame) -> DataFrame:
    """Final columns of the quality monitor from the current daily totals."""
    return current.select(
        "arrival_day",
        "n_lines",
        "n_bad_lines",
        "n_observations",
        "n_null_value",
        pct_half_up(
            F.col("n_null_value"), F.greatest(F.col("n_observations"), F.lit(1)), 2
        ).alias("null_value_pct"),
    )


# --- late arrivals -----------------------------------------------------------

# ISO 8601 date-time with a zone designator ('Z' or an offset).
ZONED_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$"


def late_lines(stream: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Lines whose arrival trails their ``meta.lastUpdated`` by over ``max_lag_hours``."""
    stamp = get(F.try_parse_json("body"), "$.meta.lastUpdated")
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(3_600_000_000.0)
    return (
        allow_duplicate_keys(stream)
        .select("line_id", "source_file", "received_at", stamp.alias("stamp"))
        .where(F.col("stamp").rlike(ZONED_TIMESTAMP))
        .withColumn("event_time", F.try_to_timestamp(F.col("stamp")))
        .select("line_id", "source_file", "event_time", lag.alias("lag_hours"))
        .where(F.col("event_time").isNotNull() & (F.col("lag_hours") > F.lit(max_lag_hours)))
    )


def start_file_sink(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append a stateless stream to Parquet with the exactly-once file sink."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path)
    return _run(writer, checkpoint, available_now)


# --- patient upserts ---------------------------------------------------------


RECORD = ["arrived", *[f.name for f in PATIENTS.fields if f.name != "patient_id"]]
"""A stored record without its id: when it arrived (null for a row of the starting table), then its fields."""


def _publish_patients(rows: DataFrame, table: str) -> str:
    """Store ``rows`` as a table of their own and switch the view ``table`` to it."""
    stored = f"{table}_{uuid.uuid4().hex[:12]}"
    rows.select("patient_id", *RECORD).write.format("parquet").saveAsTable(stored)
    rows.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {stored}")
    return stored


def store_patients(patients: DataFrame, table: str) -> None:
    """Store the patients that arriving records will be merged into; ``table`` is ``database.name``."""
    _publish_patients(patients.withColumn("arrived", F.lit(None).cast("struct<received_at:timestamp,line_id:bigint,entry_index:int>")), table)


def merge_patients(lines: DataFrame, table: str) -> str:
    """Merge the Patient records of ``lines`` into the stored table; returns the name of what now holds its rows.

    A record replaces all stored rows of its id unless a newer record is stored already.
    Lines may therefore come in any order, and merging them again changes nothing.
    Readers see the table before the merge or after it.
    """
    stored = lines.sparkSession.table(table)
    records = bundle_ops.patient_records(lines).withColumn("arrived", F.struct(*bundle_ops.ARRIVAL))
    newest = records.groupBy("patient_id").agg(F.max(F.struct(*RECORD)).alias("record"))
    held = stored.where("arrived is not null").select("patient_id", F.struct(*RECORD).alias("held"))
    newer = newest.join(held, "patient_id", "left").where(F.isnull("held") | (F.col("held") < F.col("record")))
    newer = newer.select("patient_id", "record.*").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _publish_patients(stored.join(newer.select("patient_id"), "patient_id", "left_anti").unionByName(newer), table)
    finally:
        newer.unpersist()


def start_patient_upserts(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge arriving Patient records into the stored table, once per micro-batch.

    Each merge writes the patients anew, so the trigger sets how often that happens.  The
    rows before the last merge stay for running readers; older ones of this run are dropped.
    """
    made: list[str] = []

    def merge(lines: DataFrame, batch_id: int) -> None:
        made.append(merge_patients(lines, table))
        if len(made) > 2:
            lines.sparkSession.sql(f"DROP TABLE {made.pop(0)}")

    return _run(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def stored_patients(spark: SparkSession, table: str) -> DataFrame:
    """The stored patients as they are now."""
    return spark.table(table).select(*PATIENTS.names)
