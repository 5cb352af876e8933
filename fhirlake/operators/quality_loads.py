"""The quality report, kept current load by load without reading earlier loads again.

A finding over all rows so far is a running total of what each load adds to it.  Row,
null and range counts simply add up.  A key counts as distinct in the load that brings it
first.  An orphan adds to its own load, and is taken back in the load that brings its
patient.  So a new load needs three things of the earlier ones: the keys seen, the patient
ids still waited for, and the totals' changes.  These are saved after each step.

A step may take in one load or several.  It counts once its changes are written, which
comes last, so a step that stops half-way changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fhirlake.functions import grade_completeness, grade_duplicates, grade_orphans, grade_ranges, pct_half_up
from fhirlake.operators import quality
from fhirlake.session import checkpointed
from fhirlake.sources.schemas import FLAT_TABLES, PRIMARY_KEYS
from fhirlake.sources.tables import list_folder, path_exists, union_all

SUBJECT = ["section", "table_name", "subject"]
CHANGES = "load_no int, section string, table_name string, subject string, d_rows long, d_bad long"
KEYS = "table_name string, k string, first_load int"
WAITING = "table_name string, k string, load_no int, n long"


def _key(column: str) -> Column:
    """A key as text that is never null, so that null keys match each other alone."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit("")).alias("k")


def finished_steps(spark: SparkSession, folder: str) -> list[str]:
    """Folders of the steps that count, oldest first."""
    steps = list_folder(spark, folder) if path_exists(spark, folder) else []
    return sorted(s for s in steps if path_exists(spark, f"{s}/changes/_SUCCESS"))


def _saved(spark: SparkSession, steps: list[str], name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{s}/{name}" for s in steps]) if steps else spark.createDataFrame([], schema)


def _counted(table: str, rows: DataFrame) -> DataFrame:
    """What each load adds to a table's row, null, range and key counts, in one pass."""
    missing = {c: F.count_if(quality._is_missing(rows, c)) for c in quality.COMPLETENESS_TARGETS[table]}
    found = [("row_counts", None, F.count("*"), F.lit(0)), ("duplicate_keys", PRIMARY_KEYS[table], F.count("*"), F.count("*"))]
    found += [("completeness", c, F.count("*"), n) for c, n in missing.items()]
    if table == "observations":
        for rule in quality.RANGE_RULES:
            covered = quality._rule_match(rule)
            found.append(("value_ranges", rule.lab, F.count_if(covered), F.count_if(covered & quality._out_of_range(rule))))
    if table != "patients":
        found.append(("referential_integrity", "patient_id", F.count("*"), F.count("*")))
    entries = [F.struct(F.lit(s).alias("section"), F.lit(table).alias("table_name"), F.lit(c).cast("string").alias("subject"),
                        n.cast("long").alias("d_rows"), bad.cast("long").alias("d_bad")) for s, c, n, bad in found]
    return rows.groupBy("load_no").agg(F.array(*entries).alias("found")).select("load_no", F.inline("found"))


def _taken_back(found: DataFrame, load: Column | str, section: str, subject: Column) -> DataFrame:
    """Changes that lower the bad rows counted so far by ``n``."""
    return found.groupBy(F.col(load).alias("load_no") if isinstance(load, str) else load.alias("load_no"), "table_name").agg((-F.sum("n")).alias("d_bad")).select(
        "load_no", F.lit(section).alias("section"), "table_name", subject.alias("subject"), F.lit(0).cast("long").alias("d_rows"), "d_bad")


def add_loads(spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]) -> None:
    """Take in the rows of new loads: the four tables, each with a column ``load_no`` above those of earlier steps."""
    steps = finished_steps(spark, folder)
    step = f"{folder.rstrip('/')}/{len(steps):06d}-{uuid.uuid4().hex[:12]}"
    seen = _saved(spark, steps, "keys", KEYS)

    keys = union_all(tables[t].select(F.lit(t).alias("table_name"), _key(PRIMARY_KEYS[t]), "load_no") for t in FLAT_TABLES)
    fresh = keys.groupBy("table_name", "k").agg(F.min("load_no").alias("first_load")).join(seen, ["table_name", "k"], "left_anti")
    fresh.write.parquet(f"{step}/keys")
    fresh = _saved(spark, [step], "keys", KEYS)

    # A patient with very many rows is one row per load from here on.
    children = union_all(tables[t].select(F.lit(t).alias("table_name"), _key("patient_id"), "load_no") for t in FLAT_TABLES[1:])
    waiting = children.groupBy("table_name", "k", "load_no").agg(F.count("*").alias("n")).unionByName(_saved(spark, steps[-1:], "waiting", WAITING))
    patients = seen.unionByName(fresh).where("table_name = 'patients'").select("k", "first_load")
    matched = checkpointed(waiting.join(patients, "k", "left"))
    matched.where("first_load is null").select("table_name", "k", "load_no", "n").write.parquet(f"{step}/waiting")

    key_column = F.create_map(*[F.lit(x) for pair in PRIMARY_KEYS.items() for x in pair])[F.col("table_name")]
    changes = [_counted(t, tables[t]) for t in FLAT_TABLES]
    changes.append(_taken_back(fresh.withColumn("n", F.lit(1)), "first_load", "duplicate_keys", key_column))
    changes.append(_taken_back(matched.where("first_load is not null"), F.greatest("load_no", "first_load"), "referential_integrity", F.lit("patient_id")))
    union_all(changes).groupBy("load_no", *SUBJECT).agg(F.sum("d_rows").alias("d_rows"), F.sum("d_bad").alias("d_bad")).coalesce(1).write.parquet(f"{step}/changes")


def reports(spark: SparkSession, folder: str, loads: DataFrame) -> DataFrame:
    """The report after each of ``loads`` (load_no, load_date), from the saved changes alone."""
    changes = _saved(spark, finished_steps(spark, folder), "changes", CHANGES)
    every = changes.select(*SUBJECT).distinct().join(F.broadcast(loads.select("load_no")))  # a few dozen findings per load
    points = every.select("load_no", *SUBJECT, F.lit(0).alias("d_rows"), F.lit(0).alias("d_bad"), F.lit(True).alias("asked"))
    so_far = Window.partitionBy(*SUBJECT).orderBy("load_no")
    totals = points.unionByName(changes.withColumn("asked", F.lit(False))).select(
        "load_no", *SUBJECT, "asked", F.sum("d_rows").over(so_far).alias("n_rows"), F.sum("d_bad").over(so_far).alias("n_bad"))
    section, plain = F.col("section"), F.col("section").isin("row_counts", "duplicate_keys")
    pct = pct_half_up(F.col("n_bad"), F.greatest("n_rows", F.lit(1)), 2)
    expected = F.create_map(*[F.lit(x) for r in quality.RANGE_RULES for x in (r.lab, r.expected_range)])
    grade = (
        F.when(section == "completeness", grade_completeness(pct))
        .when(section == "referential_integrity", grade_orphans(pct))
        .when(section == "value_ranges", grade_ranges(pct))
        .when(section == "duplicate_keys", grade_duplicates(F.col("n_bad")))
    )
    shown = totals.where("asked and (section <> 'value_ranges' or n_rows > 0)").join(F.broadcast(loads), "load_no")
    return shown.select(
        "load_no", "load_date", *SUBJECT, "n_rows",
        F.when(section != "row_counts", F.col("n_bad")).alias("n_bad"),
        F.when(~plain, pct).alias("pct"),
        F.when(section == "value_ranges", expected[F.col("subject")]).alias("expected_range"),
        grade.alias("status"),
    )


def write_reports(report: DataFrame, folder: str) -> None:
    """One JSON document per load, each in a folder named for it."""
    result = F.struct(*quality.REPORT_COLUMNS)
    documents = report.groupBy("load_no", "load_date").agg(F.array_sort(F.collect_list(result)).alias("results"))
    text = F.to_json(F.struct("load_no", "load_date", "results")).alias("value")
    documents.select("load_no", text).repartition("load_no").write.partitionBy("load_no").text(folder)
