"""The warehouse catalog: full-refresh table loads, views, SQL, layout.

Tables are saved with an explicit ``path`` so they are external and survive
the session; a load replaces each table in full, so repeating it changes
nothing.  The three views are stored in the catalog as SQL, so sessions that
come later answer from them; they return what the DataFrame operators of
``fhirlake.operators.views`` return.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.sources.schemas import FLAT_SCHEMAS, FLAT_TABLES, conform
from fhirlake.sources.tables import make_folder, union_all

COHORT_SQL = """
    SELECT DISTINCT patient_id FROM {conditions}
    WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
"""

VIEWS = {
    "v_patient_summary": """
        SELECT p.patient_id, p.d.gender, p.d.birth_date, p.d.race, p.d.postal_code,
               coalesce(c.n, 0L) AS condition_count, coalesce(e.n, 0L) AS encounter_count, coalesce(o.n, 0L) AS lab_count
        FROM (SELECT patient_id, min(struct(gender, birth_date, race, postal_code)) AS d FROM {patients} GROUP BY patient_id) p
        LEFT JOIN (SELECT patient_id, count(DISTINCT condition_id) AS n FROM {conditions} GROUP BY patient_id) c ON c.patient_id = p.patient_id
        LEFT JOIN (SELECT patient_id, count(DISTINCT encounter_id) AS n FROM {encounters} GROUP BY patient_id) e ON e.patient_id = p.patient_id
        LEFT JOIN (SELECT patient_id, count(DISTINCT observation_id) AS n FROM {observations} GROUP BY patient_id) o ON o.patient_id = p.patient_id
    """,
    "v_diabetes_cohort": COHORT_SQL,
    "v_a1c_trend": f"""
        SELECT o.patient_id, o.effective_date, nullif(o.value, double('NaN')) AS a1c_value, int(m.patient_id IS NOT NULL) AS is_diabetic
        FROM {{observations}} o LEFT JOIN ({COHORT_SQL}) m ON m.patient_id = o.patient_id
        WHERE o.loinc_code = '4548-4'
        ORDER BY o.patient_id NULLS FIRST, o.effective_date NULLS FIRST
    """,
}
"""The analytical views over the loaded tables."""


def qualified(database: str | None, name: str, spark: SparkSession | None = None) -> str:
    """Catalog name of a table; without a database, the session's current one.

    Always qualified, so a temporary view of the same name never shadows it.
    """
    if not database:
        active = spark or SparkSession.getActiveSession()
        database = active.catalog.currentDatabase()
    return f"`{database}`.`{name}`"


def load_warehouse(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    database: str | None = None,
) -> dict[str, str]:
    """Cast each flat table to its declared schema and replace it in the catalog.

    Absent columns become typed nulls, and an absent table an empty one, so
    nothing of an earlier load remains.  No row is filtered or repaired.
    Returns the catalog name of each table.
    """
    tables = {name: tables[name] if name in tables else spark.createDataFrame([], FLAT_SCHEMAS[name]) for name in FLAT_TABLES}
    if database:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/_db'"
        )
    names = {name: qualified(database, name, spark) for name in FLAT_TABLES}

    def load(name: str) -> None:
        (
            conform(tables[name], FLAT_SCHEMAS[name])
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{location.rstrip('/')}/{name}")
            .saveAsTable(names[name])
        )

    # The loads are independent jobs; they are submitted together.
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        for done in [pool.submit(load, name) for name in names]:
            done.result()
    return names


def point_tables(spark: SparkSession, folders: Mapping[str, str], database: str | None = None) -> None:
    """Make each flat table the Parquet rows of a folder, replacing what the catalog had; earlier files stay."""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for table, folder in folders.items():
        make_folder(spark, folder)
        name = qualified(database, table, spark)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLAT_SCHEMAS[table].fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet LOCATION '{folder}'")


def catalog_tables(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """The loaded flat tables as DataFrames."""
    return {n: spark.table(qualified(database, n, spark)) for n in FLAT_TABLES}


def create_views(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """Store the three analytical views over the loaded tables in the catalog, replacing earlier ones."""
    names = {t: qualified(database, t, spark) for t in FLAT_TABLES}
    for view, sql in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, view, spark)} AS {sql.format(**names)}")
    return {view: spark.table(qualified(database, view, spark)) for view in VIEWS}


def warehouse_objects(spark: SparkSession, database: str | None = None) -> DataFrame:
    """One row per loaded table and view with its kind and row count."""
    parts = []
    for name, df in catalog_tables(spark, database).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("object_name"), F.lit("table").alias("kind"), "n_rows"
        ))
    for name in VIEWS:
        parts.append(spark.table(qualified(database, name, spark)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("object_name"), F.lit("view").alias("kind"), "n_rows"
        ))
    return union_all(parts)


def warehouse_sql(spark: SparkSession, sql: str, database: str | None = None) -> DataFrame:
    """Answer SQL over the loaded tables and the views."""
    if database:
        spark.catalog.setCurrentDatabase(database)
    return spark.sql(sql)


def cluster_by_patient(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    location: str,
    buckets: int,
    database: str | None = None,
    files_per_bucket: int = 4,
) -> dict[str, str]:
    """Store the flat tables bucketed by ``patient_id`` into the catalog.

    ``files_per_bucket`` tasks write each bucket, every one a file of its own, so that a
    patient with very many rows doesn't hold up the job.

    Every table uses the same bucket count, so joins on ``patient_id`` between
    them need no shuffle; observations are also sorted by ``loinc_code`` and
    ``encounter_id`` within each file.  Rows are stored unchanged.
    """
    if database:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}/_db'"
        )
    names = {}
    # The writer's own rule for buckets, and a share of each that depends on the whole row.
    bucket = F.pmod(F.hash("patient_id"), F.lit(buckets))
    for name, df in tables.items():
        target = qualified(database, name, spark)
        w = (
            df.repartition(buckets * files_per_bucket, bucket, F.pmod(F.xxhash64(*df.columns), F.lit(files_per_bucket)))
            .write.mode("overwrite")
            .format("parquet")
            .option("path", f"{location.rstrip('/')}/{name}")
            .bucketBy(buckets, "patient_id")
        )
        if name == "observations":
            w = w.sortBy("loinc_code", "encounter_id")
        w.saveAsTable(target)
        names[name] = target
    return names


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """Rows and distinct ``patient_id`` values (null counted as one value)."""
    per_key = df.groupBy("patient_id").agg(F.count(F.lit(1)).alias("c"))
    return per_key.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_patient_ids"),
    ).select(F.lit(name).alias("table_name"), "n_rows", "n_patient_ids")
