"""Batch jobs: ingest, quality report, warehouse load, analyses, the whole run.

Every job takes its inputs as DataFrames or paths and its output location as
an argument.  Output is replaced in full on each run, so re-running a job on
the same input leaves the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fhirlake.operators import analytics, bundles as bundle_ops, care, quality, quality_loads, release
from fhirlake.operators.assemble import assemble_bundles, write_bundles
from fhirlake.operators.constraints import LOADED, enforce_keys
from fhirlake.operators.flatten import RESOURCE_TABLES, entries, flatten_all, flatten_wide, get, project_table, wide_rows
from fhirlake.session import checkpointed
from fhirlake.sources import warehouse
from fhirlake.sources.report import write_report
from fhirlake.sources.schemas import BUNDLE_LINES, FLAT_SCHEMAS, FLAT_TABLES
from fhirlake.sources.tables import read_tables, table_path, union_all, write_tables


def read_bundle_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bundle lines stored as Parquet, read with the declared line schema."""
    return spread(spark.read.schema(BUNDLE_LINES).parquet(path))


def spread(lines: DataFrame) -> DataFrame:
    """Spread lines over at least the cluster's default parallelism.

    Parsing JSON is the expensive step and runs where the lines are.  A large
    input already arrives in many file splits and is left alone; a few large
    files (a single Parquet row group is one split) are redistributed
    round-robin so every core parses a share.
    """
    target = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < target:
        return lines.repartition(target)
    return lines


def _text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (ended by a line feed alone), in the shape of bundle lines.

    ``line_id`` rises along each file.  ``block`` is where the part of the file begins that was read with the line.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def read_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw NDJSON files as bundle lines, one row per text line.

    ``source_file`` is the file, ``received_at`` its modification time and
    ``line_id`` a number that rises along each file, so equal lines stay
    apart and the later of two lines has the larger number.
    """
    return _text_lines(spark, path).drop("block")


def ingest_folder(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Flatten every NDJSON file under ``folder`` into four Parquet tables, and give an account of every file.

    Blank and malformed lines stop nothing.  They go to the table ``rejected``, with their file and
    their number in it.  Numbers and results don't depend on how the files are split or in which order
    they are read.  Earlier output is replaced.  The account has one row per file with at least one line.
    """
    lines = bundle_ops.annotate_lines(_text_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    rejected = F.col("reason").isin(bundle_ops.BLANK, bundle_ops.MALFORMED)
    kinds = F.transform(get("doc", "$.entry", "array<variant>"), lambda e: get(e, "$.resource.resourceType"))
    # Removing a kind from the list leaves as many fewer as there are of it; a null kind is none of ours.
    listed = F.array_compact(kinds)
    of_kind = {t: F.coalesce(F.size(listed) - F.size(F.array_remove(listed, kind)), F.lit(0)) for kind, t in RESOURCE_TABLES.items()}
    try:
        numbers = [F.count("*").alias("n_lines"), F.count_if(F.coalesce(rejected, F.lit(False))).alias("n_rejected"), *[F.sum(n).alias(f"n_{t}") for t, n in of_kind.items()]]
        blocks = checkpointed(lines.groupBy("source_file", "block").agg(F.min("line_id").alias("first"), *numbers))
        earlier = F.sum("n_lines").over(Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        starts = blocks.select("source_file", "block", "first", F.coalesce(earlier, F.lit(0)).alias("before"))
        line_number = (F.col("before") + F.col("line_id") - F.col("first") + 1).alias("line_number")
        bad = lines.where(rejected).join(starts, ["source_file", "block"]).select("source_file", line_number, "reason", "body")
        wide = wide_rows(entries(lines).where(F.col("resource_type").isin(*RESOURCE_TABLES)))
        write_tables({**flatten_all(wide), "rejected": bad}, out_folder)
    finally:
        lines.unpersist()
    columns = ["n_lines", "n_rejected", *[f"n_{t}" for t in FLAT_TABLES]]
    return blocks.groupBy("source_file").agg(*[F.sum(c).cast("long").alias(c) for c in columns])


def read_bundle_files(spark: SparkSession, path: str) -> DataFrame:
    """One bundle per file (pretty-printed JSON), as bundle lines.

    The whole file is the body; ``source_file`` and ``received_at`` come
    from the file, ``line_id`` is a hash of its path.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("received_at"),
    )
    return raw.select(F.xxhash64("source_file").alias("line_id"), "source_file", "received_at", "body")


class MalformedLineError(ValueError):
    """A strict ingest met a line that is not one JSON object."""


def ingest_bundles(
    bundles: DataFrame,
    out_folder: str,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Flatten bundle lines into four Parquet tables under ``out_folder``.

    Each line is parsed once.  The parsed lines (the variant document, plus
    the raw body only for unusable lines) are persisted, memory first and
    spilling to disk; the quarantine table and the four flat tables are all
    projected from them.  A JSON object that is not a Bundle is quarantined,
    but the resources of its entries are kept.  Malformed lines never stop the job; they go to the
    quarantine table when a path is given.  ``strict=True`` instead stops
    before writing anything when a line is malformed (blank lines are still
    skipped).  Returns per table the rows written and the number of lines
    that gave at least one row.
    """
    spark = bundles.sparkSession
    lines = (
        bundle_ops.annotate_lines(bundles)
        .select(
            "line_id",
            "source_file",
            "received_at",
            "reason",
            "doc",
            F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        if strict:
            bad = lines.where(F.col("reason") == bundle_ops.MALFORMED).select("line_id").limit(1)
            first = bad.collect()
            if first:
                raise MalformedLineError(f"line {first[0].line_id} is not a JSON object")
        if quarantine_path:
            (
                lines.where(F.col("reason").isNotNull())
                .select("line_id", "source_file", "received_at", "reason", "body")
                .write.mode("overwrite")
                .parquet(quarantine_path)
            )
        res = entries(lines).where(
            F.col("resource_type").isin(*RESOURCE_TABLES)
        )
        wide = wide_rows(res)
        write_tables(flatten_all(wide), out_folder)
        used_n = wide.select(F.count_distinct("line_id")).scalar()
        written = read_tables(spark, out_folder)
        parts = [
            written[t].agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(t).alias("table_name"), "n_rows"
            )
            for t in FLAT_TABLES
        ]
        counts = union_all(parts)
        # Evaluated now, while the parsed lines are still cached.
        return checkpointed(counts.select("table_name", "n_rows", used_n.alias("n_lines_used")))
    finally:
        lines.unpersist()


def quality_report(
    spark: SparkSession, folder: str, report_path: str, generated_at: str
) -> tuple[DataFrame, DataFrame]:
    """Grade every flat table found in ``folder`` and write the JSON report.

    Fails when the folder holds no table.  The report is computed once
    (checkpointed to the shared checkpoint folder), then written and
    returned with its FAIL / WARN / PASS tally.
    """
    tables = read_tables(spark, folder)
    report = checkpointed(quality.dq_report(tables))
    write_report(report, report_path, generated_at)
    tally = quality.dq_status_tally(report)
    tally.write.mode("overwrite").parquet(f"{report_path.rstrip('/')}_tally")
    return report, tally


def quality_by_load(spark: SparkSession, tables: Mapping[str, DataFrame], bundles: DataFrame, folder: str) -> DataFrame:
    """The quality report after the stored tables, and after each day's bundle lines that were added to them.

    The tables are load 0; each day on which lines arrived is one more.  State is kept under ``folder``,
    so the later loads are read alone.  Each report is also written there as a JSON document.
    """
    state = f"{folder.rstrip('/')}/state"
    quality_loads.add_loads(spark, state, {t: tables[t].withColumn("load_no", F.lit(0)) for t in FLAT_TABLES})
    day = F.to_date("received_at").cast("string")
    days = bundles.select(day.alias("load_date")).distinct()
    numbered = days.withColumn("load_no", F.row_number().over(Window.orderBy("load_date")))
    loads = checkpointed(numbered.select("load_no", "load_date"))
    wide = flatten_wide(bundles).withColumn("load_date", day).join(F.broadcast(loads), "load_date").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quality_loads.add_loads(spark, state, {t: project_table(wide, t, "load_no") for t in FLAT_TABLES})
    finally:
        wide.unpersist()
    first = spark.range(1).select(F.lit(0).alias("load_no"), F.lit(None).cast("string").alias("load_date"))
    report = checkpointed(quality_loads.reports(spark, state, first.unionByName(loads)))
    quality_loads.write_reports(report, f"{folder.rstrip('/')}/reports")
    return report


def load_and_describe(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    database: str | None = None,
) -> DataFrame:
    """Load the warehouse, create its views, and list objects with row counts."""
    warehouse.load_warehouse(spark, tables, location, database)
    warehouse.create_views(spark, database)
    return warehouse.warehouse_objects(spark, database)


def load_with_keys(spark: SparkSession, tables: Mapping[str, DataFrame], location: str, database: str | None = None) -> DataFrame:
    """Load only rows that keep the declared keys; rejected rows stay beside them, each with its outcome.

    Every table is written once, into one folder per outcome under ``location``, which must be new.
    The catalog table is then pointed at the folder of loaded rows.  Returns rows per table and outcome.
    """
    checked = {t: (df, f"{location.rstrip('/')}/{t}") for t, df in enforce_keys(tables).items()}
    with ThreadPoolExecutor(max_workers=len(checked)) as pool:
        for job in [pool.submit(df.write.partitionBy("outcome").parquet, path) for df, path in checked.values()]:
            job.result()
    warehouse.point_tables(spark, {t: f"{path}/outcome={LOADED}" for t, (_, path) in checked.items()}, database)
    parts = []
    for t, (df, path) in checked.items():
        written = spark.read.schema(df.schema).parquet(path)
        parts.append(written.groupBy("outcome").agg(F.count("*").alias("n_rows")).select(F.lit(t).alias("table_name"), "outcome", "n_rows"))
    return union_all(parts)


def rejected_rows(spark: SparkSession, location: str, table: str) -> DataFrame:
    """The rows of one table that ``load_with_keys`` left out, with their outcomes."""
    schema = StructType([*FLAT_SCHEMAS[table].fields, StructField("outcome", StringType())])
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{table}").where(F.col("outcome") != LOADED)


def release_tables(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, secret: str, release_year: int) -> DataFrame:
    """Write the four tables without direct identifiers; return the released patients with their numbers of records."""
    write_tables(release.deidentified(tables, secret, release_year), folder)
    return release.released_patients(read_tables(spark, folder))


def analyses(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The standard analysis set over a table set."""
    p, c, e, o = (tables[n] for n in FLAT_TABLES)
    return {
        "condition_prevalence": analytics.condition_prevalence(p, c),
        "encounter_volume_by_year": analytics.encounter_volume_by_year(e),
        "encounter_volume_pivot": analytics.encounter_volume_pivot(e),
        "avg_labs_by_condition": analytics.avg_labs_by_condition(o, c),
        "encounter_rate_by_condition": analytics.encounter_rate_by_condition(c, e),
        "demographic_breakdown": analytics.demographic_breakdown(p),
    }


def run_analyses(tables: Mapping[str, DataFrame], out_folder: str) -> DataFrame:
    """Run the analysis set, write each result, and list rows per analysis."""
    spark = next(iter(tables.values())).sparkSession
    results = analyses(tables)
    write_tables(results, out_folder)
    written = read_tables(spark, out_folder, names=list(results))
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("analysis"), "n_rows")
        for n, df in written.items()
    ]
    return union_all(parts)


def batch_run(
    spark: SparkSession,
    bundles: DataFrame,
    out_root: str,
    generated_at: str,
    database: str | None = None,
) -> DataFrame:
    """The whole batch job over a set of bundle lines; returns the report.

    Ingest (quarantining bad lines) -> four Parquet tables -> quality report
    (JSON) -> warehouse load and views -> analyses.  A FAIL grade never stops
    the run.
    """
    root = out_root.rstrip("/")
    tables_dir = f"{root}/tables"
    ingest_bundles(bundles, tables_dir, quarantine_path=f"{root}/quarantine")
    report, _ = quality_report(spark, tables_dir, f"{root}/quality_report", generated_at)
    # The catalog takes the written files as its tables; they aren't written again.
    warehouse.point_tables(spark, {t: table_path(tables_dir, t) for t in FLAT_TABLES}, database)
    warehouse.create_views(spark, database)
    run_analyses(warehouse.catalog_tables(spark, database), f"{root}/analytics")
    return report


def export_bundles(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write one NDJSON bundle line per patient (per part); return the lines.

    The returned DataFrame is the export's plan, not a second copy of it: it
    is recomputed if used, instead of storing the whole export twice.
    """
    lines = assemble_bundles(*(tables[n] for n in FLAT_TABLES))
    write_bundles(lines, folder)
    return lines


def repair_lab_links(encounters: DataFrame, observations: DataFrame, path: str, max_days: int = 7) -> DataFrame:
    """Write ``observations`` with lost encounter links filled in; return the unlinked rows and what was found."""
    found = checkpointed(care.likely_encounters(encounters, observations, max_days))
    filled = found.withColumn("encounter_id", F.coalesce("new_encounter_id", "encounter_id")).select(*observations.columns)
    care.linked_results(encounters, observations).unionByName(filled).write.mode("overwrite").parquet(path)
    return found.select("observation_id", "patient_id", "new_encounter_id", "days_after")


def replace_patients(
    spark: SparkSession, patients_path: str, bundles: DataFrame
) -> DataFrame:
    """Merge a batch's Patient resources into the stored patients table.

    The merged table is checkpointed first, which cuts its lineage to the
    stored table, so the same path can then be overwritten safely.
    """
    current = spark.read.parquet(patients_path)
    merged = checkpointed(bundle_ops.upsert_patient_batch(current, bundles))
    merged.write.mode("overwrite").parquet(patients_path)
    return spark.read.parquet(patients_path)


def replace_patients_table(
    spark: SparkSession, table: str, bundles: DataFrame, location_root: str
) -> str:
    """Merge a batch into a catalog patients table by switching its location.

    The merged table is written to a new folder under ``location_root`` and
    the table is then pointed at it in one catalog step, so readers see the
    old table or the new one, never a partial write, and a job that dies
    half-way leaves the old table intact.  Earlier folders are kept.
    Returns the new location.
    """
    merged = bundle_ops.upsert_patient_batch(spark.table(table), bundles)
    location = f"{location_root.rstrip('/')}/patients-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)
    return location


def cluster_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    buckets: int,
    database: str | None = None,
) -> DataFrame:
    """Store the tables bucketed by patient and profile stored versus input."""
    names = warehouse.cluster_by_patient(spark, tables, location, buckets, database)
    parts = []
    for t, qualified_name in names.items():
        stored = warehouse.table_profile(spark.table(qualified_name), t)
        source = warehouse.table_profile(tables[t], t).select(
            "table_name",
            F.col("n_rows").alias("src_rows"),
            F.col("n_patient_ids").alias("src_ids"),
        )
        parts.append(stored.join(source, "table_name"))
    return union_all(parts)


__all__ = [
    "analyses",
    "batch_run",
    "cluster_tables",
    "export_bundles",
    "ingest_bundles",
    "ingest_folder",
    "load_and_describe",
    "load_with_keys",
    "quality_by_load",
    "quality_report",
    "MalformedLineError",
    "read_bundle_files",
    "read_bundle_lines",
    "read_ndjson_lines",
    "rejected_rows",
    "release_tables",
    "repair_lab_links",
    "replace_patients",
    "replace_patients_table",
    "run_analyses",
    "spread",
]
