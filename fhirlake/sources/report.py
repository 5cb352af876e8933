"""The quality report as one nested JSON document.

The long report (one row per result) is folded into maps keyed by section,
then table or lab, entirely in Spark: one grouping builds the per-table maps
of the completeness section, and one global aggregate builds the document.
The report has one row per rule, not per data row, so the fold stays small
whatever the table sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMPLETENESS = ["n_rows", "null_count", "null_pct", "status"]
_INTEGRITY = ["n_rows", "orphan_records", "orphan_pct", "status"]
_RANGES = ["expected_range", "n_checked", "out_of_range", "oor_pct", "status"]
_DUPLICATES = ["n_rows", "duplicate_ids", "status"]


def _metrics(names: list[str]):
    source = {
        "null_count": "n_bad",
        "null_pct": "pct",
        "orphan_records": "n_bad",
        "orphan_pct": "pct",
        "n_checked": "n_rows",
        "out_of_range": "n_bad",
        "oor_pct": "pct",
        "duplicate_ids": "n_bad",
    }
    return F.struct(*[F.col(source.get(n, n)).alias(n) for n in names])


def _entries(section: str, key: str, value):
    return F.map_from_entries(
        F.collect_list(F.when(F.col("section") == section, F.struct(F.col(key), value)))
    )


def report_document(report: DataFrame, generated_at: str) -> DataFrame:
    """One row, one string column ``json``: the nested report document."""
    comp_tables = (
        report.where(F.col("section") == "completeness")
        .groupBy("table_name")
        .agg(F.map_from_entries(F.collect_list(F.struct("subject", _metrics(_COMPLETENESS)))).alias("cols"))
        .select(F.lit("completeness_tables").alias("section"), "table_name", "cols")
    )
    flat = report.withColumn("cols", F.lit(None).cast(comp_tables.schema["cols"].dataType))
    rows = flat.unionByName(comp_tables, allowMissingColumns=True)
    doc = rows.agg(
        _entries("row_counts", "table_name", F.col("n_rows")).alias("row_counts"),
        _entries("completeness_tables", "table_name", F.col("cols")).alias("completeness"),
        _entries("referential_integrity", "table_name", _metrics(_INTEGRITY)).alias(
            "referential_integrity"
        ),
        _entries("value_ranges", "subject", _metrics(_RANGES)).alias("value_ranges"),
        _entries("duplicate_keys", "table_name", _metrics(_DUPLICATES)).alias("duplicate_keys"),
    )
    return doc.select(
        F.to_json(
            F.struct(
                F.lit(generated_at).alias("generated_at"),
                "row_counts",
                "completeness",
                "referential_integrity",
                "value_ranges",
                "duplicate_keys",
            ),
            {"ignoreNullFields": "false"},
        ).alias("json")
    )


def write_report(report: DataFrame, path: str, generated_at: str) -> None:
    """Write the report document as a single JSON text file under ``path``."""
    report_document(report, generated_at).coalesce(1).write.mode("overwrite").text(path)
