"""Data-quality grading of the flat tables.

Rules are plain dataclasses with the warehouse's defaults; each check compiles
its rules into aggregate expressions so that one pass over a table evaluates
all of them.  Results are small long-form DataFrames; no table is collected.

Grades are taken from the *rounded* percentage, so a single defect in more
than 20,000 rows rounds to 0.00 and passes.  Raw counts are always returned
next to the grade.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fhirlake.functions import (
    grade_completeness,
    grade_duplicates,
    grade_orphans,
    grade_ranges,
    pct_half_up,
)
from fhirlake.operators.joins import splittable_keys
from fhirlake.sources.schemas import FLAT_TABLES, PRIMARY_KEYS

MISSING = "MISSING_COLUMN"

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RangeRule:
    """A plausible range for labs whose display contains ``lab`` (any case)."""

    lab: str
    low: float
    high: float
    expected_range: str


@dataclass(frozen=True)
class LinkRule:
    """``child.column`` must name an existing ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


# Columns that should be filled, per table.
COMPLETENESS_TARGETS: Mapping[str, tuple[str, ...]] = {
    "patients": ("patient_id", "gender", "birth_date"),
    "conditions": ("patient_id", "snomed_code", "onset_date"),
    "encounters": ("patient_id", "encounter_class", "encounter_start"),
    "observations": ("patient_id", "loinc_code", "value", "effective_date"),
}

# Plausible lab ranges, bounds inclusive; the labels use an en dash.
RANGE_RULES: tuple[RangeRule, ...] = (
    RangeRule("Hemoglobin A1c", 4.0, 14.0, "4.0–14.0"),
    RangeRule("Glucose", 60, 400, "60–400"),
    RangeRule("Creatinine", 0.4, 5.0, "0.4–5.0"),
    RangeRule("Hemoglobin", 7.0, 18.0, "7.0–18.0"),
    RangeRule("BUN", 5, 80, "5–80"),
)

PATIENT_LINKS: tuple[LinkRule, ...] = tuple(
    LinkRule(child, "patient_id", "patients", "patient_id")
    for child in ("conditions", "encounters", "observations")
)

ENCOUNTER_LINK = LinkRule("observations", "encounter_id", "encounters", "encounter_id")

REPORT_COLUMNS = (
    "section",
    "table_name",
    "subject",
    "n_rows",
    "n_bad",
    "pct",
    "expected_range",
    "status",
)


def _spark(tables: Tables) -> SparkSession:
    for df in tables.values():
        return df.sparkSession
    return SparkSession.getActiveSession()


def _is_missing(df: DataFrame, column: str) -> Column:
    """Null test for a column; NaN counts as missing in floating columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def exact_pct(bad: Column, rows: Column) -> Column:
    """Unrounded percentage, for grading in strict mode."""
    return bad.cast("double") * F.lit(100.0) / F.greatest(rows, F.lit(1)).cast("double")


def _literal_rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


COMPLETENESS_DDL = (
    "table_name string, column_name string, n_rows bigint, null_count bigint,"
    " null_pct double, status string"
)


def table_stats(
    tables: Tables, targets: Mapping[str, Sequence[str]] = COMPLETENESS_TARGETS
) -> dict[str, DataFrame]:
    """One aggregate per present table: its rows and each target column's nulls."""
    out = {}
    for table, df in tables.items():
        present = [c for c in targets.get(table, ()) if c in df.columns]
        aggs = [F.count(F.lit(1)).alias("n_rows")] + [
            F.count_if(_is_missing(df, c)).alias(f"null_{c}") for c in present
        ]
        out[table] = df.agg(*aggs)
    return out


def _null_counts(stats: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Long form of one table's statistics: a row per target column."""
    present = [c for c in columns if f"null_{c}" in stats.columns]
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.col("n_rows"),
            F.col(f"null_{c}").alias("null_count"),
        )
        for c in present
    ]
    if not entries:
        return stats.select(F.lit(table).alias("table_name"), "n_rows").limit(0)
    return stats.select(F.inline(F.array(*entries)))


def dq_completeness(
    tables: Tables,
    targets: Mapping[str, Sequence[str]] = COMPLETENESS_TARGETS,
    strict: bool = False,
) -> DataFrame:
    """Null share of each required column, graded PASS/WARN/FAIL.

    A NaN value counts as null; an empty string does not.  An absent table or
    column gives ``MISSING_COLUMN`` with null metrics.  ``strict=True``
    grades the unrounded share instead of the rounded one.
    """
    spark = _spark(tables)
    stats = table_stats(tables, targets)
    parts: list[DataFrame] = []
    missing: list[tuple] = []
    for table, columns in targets.items():
        df = tables.get(table)
        for c in columns:
            if df is None or c not in df.columns:
                missing.append((table, c, None, None, None, MISSING))
        if df is not None and any(c in df.columns for c in columns):
            counts = _null_counts(stats[table], table, columns)
            pct = pct_half_up(F.col("null_count"), F.greatest(F.col("n_rows"), F.lit(1)), 2)
            parts.append(
                counts.select(
                    "table_name",
                    "column_name",
                    "n_rows",
                    "null_count",
                    pct.alias("null_pct"),
                    grade_completeness(
                        exact_pct(F.col("null_count"), F.col("n_rows")) if strict else pct
                    ).alias("status"),
                )
            )
    if missing:
        parts.append(_literal_rows(spark, missing, COMPLETENESS_DDL))
    return _union(parts, spark, COMPLETENESS_DDL)


def _union(parts: list[DataFrame], spark: SparkSession, ddl: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per key value, the first step of every key check.

    Partial aggregation folds a key holding many rows into one row per task
    before the shuffle, so a hot or null key cannot overload one reducer.
    """
    return df.groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("cnt"))


def orphan_summary(child: DataFrame, column: str, parent: DataFrame | None, parent_column: str) -> DataFrame:
    """One row: child rows, rows whose key matches no parent key, and null keys.

    Keys are compared as exact text; a null child key is an orphan unless the
    parent also holds a null key.  Without a parent every row is an orphan.
    """
    counts = _key_counts(child, column)
    if parent is None:
        marked = counts.withColumn("_found", F.lit(None).cast("int"))
    else:
        keys = parent.select(F.col(parent_column).alias("pk")).distinct().withColumn(
            "_found", F.lit(1)
        )
        marked = counts.join(keys, counts["k"].eqNullSafe(keys["pk"]), "left").drop("pk")
    return marked.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("cnt"))), F.lit(0))
        .cast("long")
        .alias("orphan_records"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("cnt"))), F.lit(0))
        .cast("long")
        .alias("n_null"),
    )


INTEGRITY_DDL = (
    "table_name string, n_rows bigint, orphan_records bigint, orphan_pct double, status string"
)


def dq_referential_integrity(
    tables: Tables, rules: Sequence[LinkRule] = PATIENT_LINKS, strict: bool = False
) -> DataFrame:
    """Orphan rows of each child table, graded PASS (0), WARN (<1 %) or FAIL.

    ``strict=True`` grades the unrounded share, so one orphan never passes.
    """
    spark = _spark(tables)
    parts: list[DataFrame] = []
    missing: list[tuple] = []
    for rule in rules:
        child = tables.get(rule.child)
        if child is None or rule.column not in child.columns:
            missing.append((rule.child, None, None, None, MISSING))
            continue
        parent = tables.get(rule.parent)
        if parent is not None and rule.parent_column not in parent.columns:
            parent = None
        s = orphan_summary(child, rule.column, parent, rule.parent_column)
        pct = pct_half_up(F.col("orphan_records"), F.greatest(F.col("n_rows"), F.lit(1)), 2)
        parts.append(
            s.select(
                F.lit(rule.child).alias("table_name"),
                "n_rows",
                "orphan_records",
                pct.alias("orphan_pct"),
                grade_orphans(
                    exact_pct(F.col("orphan_records"), F.col("n_rows")) if strict else pct
                ).alias("status"),
            )
        )
    if missing:
        parts.append(_literal_rows(spark, missing, INTEGRITY_DDL))
    return _union(parts, spark, INTEGRITY_DDL)


def dq_encounter_links(tables: Tables, rule: LinkRule = ENCOUNTER_LINK) -> DataFrame:
    """Observations whose encounter id matches no encounter, graded like orphans."""
    child = tables[rule.child]
    parent = tables.get(rule.parent)
    s = orphan_summary(child, rule.column, parent, rule.parent_column)
    pct = pct_half_up(F.col("orphan_records"), F.greatest(F.col("n_rows"), F.lit(1)), 2)
    return s.select(
        "n_rows", "orphan_records", "n_null", pct.alias("orphan_pct"), grade_orphans(pct).alias("status")
    )


def _rule_match(rule: RangeRule, match: str = "contains") -> Column:
    """Rows a rule covers: display containing the lab name (any case), or equal to it."""
    if match == "exact":
        return F.col("lab_display") == rule.lab
    if match != "contains":
        raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")
    return F.lower(F.col("lab_display")).contains(rule.lab.lower())


def _out_of_range(rule: RangeRule) -> Column:
    v = F.col("value")
    return v.isNotNull() & ~F.isnan(v) & ((v < F.lit(rule.low)) | (v > F.lit(rule.high)))


RANGES_DDL = (
    "lab string, expected_range string, n_checked bigint, out_of_range bigint,"
    " oor_pct double, status string"
)


def dq_value_ranges(
    tables: Tables,
    rules: Sequence[RangeRule] = RANGE_RULES,
    match: str = "contains",
    strict: bool = False,
) -> DataFrame:
    """Share of lab results outside each plausible range.

    A row falls under every rule whose name its display contains, ignoring
    case, so ``Hemoglobin`` also checks A1c rows.  Null and NaN values count
    as checked but never out of range; units are ignored.  Rules matching no
    row give no row.  All rules are evaluated in one pass.  ``match="exact"``
    makes a rule cover only displays equal to its name; ``strict=True``
    grades the unrounded share.
    """
    spark = _spark(tables)
    obs = tables.get("observations")
    if obs is None or "lab_display" not in obs.columns:
        return spark.createDataFrame([], RANGES_DDL)
    has_value = "value" in obs.columns
    aggs = []
    for i, r in enumerate(rules):
        aggs.append(F.count_if(_rule_match(r, match)).alias(f"n_{i}"))
        if has_value:
            aggs.append(F.count_if(_rule_match(r, match) & _out_of_range(r)).alias(f"o_{i}"))
    stats = obs.agg(*aggs)
    entries = [
        F.struct(
            F.lit(r.lab).alias("lab"),
            F.lit(r.expected_range).alias("expected_range"),
            F.col(f"n_{i}").alias("n_checked"),
            (F.col(f"o_{i}") if has_value else F.lit(None).cast("long")).alias("out_of_range"),
        )
        for i, r in enumerate(rules)
    ]
    long_form = stats.select(F.inline(F.array(*entries))).where(F.col("n_checked") > 0)
    pct = pct_half_up(F.col("out_of_range"), F.col("n_checked"), 2)
    graded = exact_pct(F.col("out_of_range"), F.col("n_checked")) if strict else pct
    status = grade_ranges(graded) if has_value else F.lit(MISSING)
    return long_form.select(
        "lab",
        "expected_range",
        "n_checked",
        "out_of_range",
        pct.alias("oor_pct"),
        status.alias("status"),
    )


DUPLICATES_DDL = (
    "table_name string, key_column string, n_rows bigint, duplicate_ids bigint, status string"
)


def dq_duplicate_keys(tables: Tables, keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Rows beyond the first per key value; any duplicate fails the table.

    All null keys count as one value.
    """
    spark = _spark(tables)
    parts: list[DataFrame] = []
    missing: list[tuple] = []
    for table, key in keys.items():
        df = tables.get(table)
        if df is None or key not in df.columns:
            missing.append((table, key, None, None, MISSING))
            continue
        s = _key_counts(df, key).agg(
            F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_keys"),
        )
        dup = (F.col("n_rows") - F.col("n_keys")).cast("long")
        parts.append(
            s.select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_column"),
                "n_rows",
                dup.alias("duplicate_ids"),
                grade_duplicates(dup).alias("status"),
            )
        )
    if missing:
        parts.append(_literal_rows(spark, missing, DUPLICATES_DDL))
    return _union(parts, spark, DUPLICATES_DDL)


def dq_row_counts(tables: Tables, names: Sequence[str] = FLAT_TABLES) -> DataFrame:
    """Rows of every present flat table."""
    spark = _spark(tables)
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows")
        for n in names
        if n in tables
    ]
    return _union(parts, spark, "table_name string, n_rows bigint")


def _section(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    exprs = []
    for name in REPORT_COLUMNS:
        if name == "section":
            exprs.append(F.lit(section).alias(name))
        elif name in cols:
            exprs.append(cols[name].alias(name))
        else:
            exprs.append(F.lit(None).alias(name))
    types = {
        "section": "string",
        "table_name": "string",
        "subject": "string",
        "n_rows": "bigint",
        "n_bad": "bigint",
        "pct": "double",
        "expected_range": "string",
        "status": "string",
    }
    return df.select(*[e.cast(types[n]).alias(n) for e, n in zip(exprs, REPORT_COLUMNS)])


MEASURES_DDL = (
    "section string, table_name string, subject string, n_rows bigint, n_bad bigint,"
    " expected_range string"
)


def _measures(df: DataFrame, table: str) -> DataFrame:
    """Rows, missing values and implausible lab values of one table as report rows, from one scan."""
    n = F.count(F.lit(1))
    found = [("row_counts", None, n, None, None)]
    found += [("completeness", c, n, F.count_if(_is_missing(df, c)), None) for c in COMPLETENESS_TARGETS.get(table, ()) if c in df.columns]
    if table == "observations" and "lab_display" in df.columns:
        for r in RANGE_RULES:
            bad = F.count_if(_rule_match(r) & _out_of_range(r)) if "value" in df.columns else None
            found.append(("value_ranges", r.lab, F.count_if(_rule_match(r)), bad, r.expected_range))
    none = F.lit(None).cast("long")
    counts = df.agg(*[c.alias(f"{name}_{i}") for i, row in enumerate(found) for name, c in (("rows", row[2]), ("bad", none if row[3] is None else row[3]))])
    rows = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(table).alias("table_name"),
            F.lit(subject).cast("string").alias("subject"),
            F.col(f"rows_{i}").alias("n_rows"),
            F.col(f"bad_{i}").alias("n_bad"),
            F.lit(expected).cast("string").alias("expected_range"),
        )
        for i, (section, subject, _, _, expected) in enumerate(found)
    ]
    return counts.select(F.inline(F.array(*rows))).where("section != 'value_ranges' or n_rows > 0")


def dq_report(tables: Tables) -> DataFrame:
    """Row counts and the four checks as one long table, one row per result.

    One scan per table gives its row count, missing values and implausible values.
    Repeated keys and orphans need the rows grouped by key, so each of these checks
    reads its one key column besides.
    """
    c = F.col
    counted = _union([_measures(tables[t], t) for t in FLAT_TABLES if t in tables], _spark(tables), MEASURES_DDL)
    pct = pct_half_up(c("n_bad"), F.greatest(c("n_rows"), F.lit(1)), 2)
    grade = F.when(F.isnull("n_bad"), MISSING).when(c("section") == "completeness", grade_completeness(pct)).otherwise(grade_ranges(pct))
    counted = counted.withColumns({"pct": pct, "status": F.when(c("section") != "row_counts", grade)}).select(*REPORT_COLUMNS)
    absent = [(t, x) for t, columns in COMPLETENESS_TARGETS.items() for x in columns if t not in tables or x not in tables[t].columns]
    ri = dq_referential_integrity(tables)
    dk = dq_duplicate_keys(tables)
    sections = [
        counted,
        _section(
            ri,
            "referential_integrity",
            table_name=c("table_name"),
            subject=F.lit("patient_id"),
            n_rows=c("n_rows"),
            n_bad=c("orphan_records"),
            pct=c("orphan_pct"),
            status=c("status"),
        ),
        _section(
            dk,
            "duplicate_keys",
            table_name=c("table_name"),
            subject=c("key_column"),
            n_rows=c("n_rows"),
            n_bad=c("duplicate_ids"),
            status=c("status"),
        ),
    ]
    if absent:
        rows = _literal_rows(_spark(tables), absent, "table_name string, subject string")
        sections.append(_section(rows, "completeness", table_name=c("table_name"), subject=c("subject"), status=F.lit(MISSING)))
    return _union(sections, _spark(tables), "")


# Sections whose grades the run summary tallies.  Completeness is not among
# them, matching the established summary, and MISSING_COLUMN is never counted.
TALLY_SECTIONS = ("referential_integrity", "value_ranges", "duplicate_keys")


def dq_status_tally(
    report: DataFrame, sections: Sequence[str] = TALLY_SECTIONS, include_completeness: bool = False
) -> DataFrame:
    """FAIL, WARN and PASS counts over the tallied report sections (3 rows).

    ``include_completeness=True`` also counts the completeness grades.
    """
    chosen = list(sections) + (["completeness"] if include_completeness else [])
    graded = report.where(F.col("section").isin(*chosen))
    stats = graded.agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in ("FAIL", "WARN", "PASS")]
    )
    return stats.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(s).alias("n"))
                    for s in ("FAIL", "WARN", "PASS")
                ]
            )
        )
    )


def orphan_rows(tables: Tables, rules: Sequence[LinkRule] = PATIENT_LINKS) -> DataFrame:
    """Every child row counted as an orphan, with its table and row id.

    A null-safe anti join against the distinct parent keys, shaped so that
    runtime skew handling can split a hot key of the child side.
    """
    spark = _spark(tables)
    parts = []
    for rule in rules:
        child = tables.get(rule.child)
        if child is None or rule.column not in child.columns:
            continue
        row_id = PRIMARY_KEYS[rule.child]
        rows = child.select(
            F.lit(rule.child).alias("table_name"),
            F.col(row_id).alias("row_id"),
            F.col(rule.column).alias("patient_id"),
        )
        parent = tables.get(rule.parent)
        if parent is not None and rule.parent_column in parent.columns:
            keys = splittable_keys(parent.select(F.col(rule.parent_column).alias("pk")), "pk")
            rows = rows.join(keys, rows["patient_id"].eqNullSafe(keys["pk"]), "left_anti")
        parts.append(rows)
    return _union(parts, spark, "table_name string, row_id string, patient_id string")


def duplicate_key_rows(tables: Tables, keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """Key values held by two or more rows, with how many distinct versions.

    ``n_versions`` compares whole rows (nulls equal, NaN equal); 1 means exact
    copies.  The distinct count is planned as a grouping on (key, row), so a
    hot key is spread across tasks rather than gathered in one.
    """
    spark = _spark(tables)
    parts = []
    for table, key in keys.items():
        df = tables.get(table)
        if df is None or key not in df.columns:
            continue
        whole = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct(whole).alias("n_versions"),
            )
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.col("key_value").cast("string"),
                "n_rows",
                "n_versions",
            )
        )
    return _union(
        parts, spark, "table_name string, key_value string, n_rows bigint, n_versions bigint"
    )


def out_of_range_labs(
    observations: DataFrame, rules: Sequence[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Each lab result breaking a range rule, once per rule it breaks.

    One pass: each row carries an array of the rules it breaks, which is
    exploded; rows breaking none are filtered out first.
    """
    broken = [
        F.when(_rule_match(r) & _out_of_range(r), F.struct(
            F.lit(r.lab).alias("rule"), F.lit(r.expected_range).alias("expected_range")
        ))
        for r in rules
    ]
    any_broken = F.lit(False)
    for r in rules:
        any_broken = any_broken | (_rule_match(r) & _out_of_range(r))
    return (
        observations.where(any_broken)
        .select(
            "observation_id",
            "patient_id",
            "lab_display",
            "value",
            F.explode(F.array(*broken)).alias("b"),
        )
        .where(F.col("b").isNotNull())
        .select("observation_id", "patient_id", "lab_display", "value", "b.rule", "b.expected_range")
    )
