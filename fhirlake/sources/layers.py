"""A stored warehouse that takes in batches without being rewritten.

Each table is a stack of layers.  The first holds the tables as they were stored; every
merged batch adds a layer with one record for each id that it mentions.  Views named
like the tables show the stack as one: an id's rows give way to its record in a later
layer.  So a merge writes as much as the batch holds, however large the tables are.

One small table says which layers count.  A merge writes its layers first and switches
that table over last, in one catalog step, so readers see all four tables before the
batch or all four after it.  A merge that stops half-way leaves the warehouse as it was.
Everything is stored in the catalog, and later sessions answer from it.  One job may
merge at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.operators.bundles import latest_records
from fhirlake.operators.flatten import flatten_wide
from fhirlake.sources.schemas import FLAT_SCHEMAS, FLAT_TABLES, PRIMARY_KEYS, conform
from fhirlake.sources.warehouse import create_views, qualified

PUBLISHED = "published_layers"


def layers_name(table: str) -> str:
    return f"{table}_layers"


def _current_rows(database: str, table: str) -> str:
    """SQL of the view that shows a table's layers as one table."""
    key, layers, published = PRIMARY_KEYS[table], qualified(database, layers_name(table)), qualified(database, PUBLISHED)
    first, last = f"(SELECT first_layer FROM {published})", f"(SELECT last_layer FROM {published})"
    columns = ", ".join(f"stored.{f.name}" for f in FLAT_SCHEMAS[table].fields)
    return f"""
        SELECT {columns} FROM {layers} AS stored
        LEFT ANTI JOIN (
            SELECT {key}, max(layer) AS newest FROM {layers}
            WHERE layer > {first} AND layer <= {last} GROUP BY {key}
        ) AS later ON stored.{key} = later.{key} AND stored.layer < later.newest
        WHERE stored.layer BETWEEN {first} AND {last}"""


def _add_layer(spark: SparkSession, tables: Mapping[str, DataFrame], location: str, database: str, layer: int) -> None:
    """Write one layer of every table to new folders and make it known; no reader counts it yet."""

    def add(table: str) -> None:
        path = f"{location.rstrip('/')}/{table}/{layer}-{uuid.uuid4().hex[:12]}"
        tables[table].write.mode("errorifexists").parquet(path)
        name = qualified(database, layers_name(table))
        # What an interrupted merge left under this number was never published.
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (layer = {layer})")
        spark.sql(f"ALTER TABLE {name} ADD PARTITION (layer = {layer}) LOCATION '{path}'")

    with ThreadPoolExecutor(max_workers=len(FLAT_TABLES)) as pool:
        for done in [pool.submit(add, t) for t in FLAT_TABLES]:
            done.result()


def _publish(spark: SparkSession, location: str, database: str, first: int, last: int) -> None:
    """Switch all readers to the layers from ``first`` to ``last``."""
    path, name = f"{location.rstrip('/')}/published/{uuid.uuid4().hex[:12]}", qualified(database, PUBLISHED)
    spark.range(1).select(F.lit(first).alias("first_layer"), F.lit(last).alias("last_layer")).write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} (first_layer INT, last_layer INT) USING parquet LOCATION '{path}'")


def published_layers(spark: SparkSession, database: str) -> tuple[int, int]:
    """Numbers of the first and the last layer that count."""
    return tuple(spark.table(qualified(database, PUBLISHED)).first())


def store_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], location: str, database: str) -> None:
    """Store the four tables as the first layer of a new warehouse ``database``, with its views."""
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location.rstrip('/')}/_db'")
    for table in FLAT_TABLES:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLAT_SCHEMAS[table].fields)
        root = f"{location.rstrip('/')}/{table}/_new"
        spark.sql(f"CREATE TABLE {qualified(database, layers_name(table))} ({columns}, layer INT) USING parquet PARTITIONED BY (layer) LOCATION '{root}'")
    _add_layer(spark, {t: conform(tables[t], FLAT_SCHEMAS[t]) for t in FLAT_TABLES}, location, database, 0)
    _publish(spark, location, database, 0, 0)
    for table in FLAT_TABLES:
        spark.sql(f"CREATE VIEW {qualified(database, table)} AS {_current_rows(database, table)}")
    create_views(spark, database)


def merge_batch(spark: SparkSession, bundles: DataFrame, location: str, database: str) -> int:
    """Merge the resources of bundle lines into all four tables; returns the number of the new layer.

    An id's newest record replaces all its stored rows.  Merging a batch again leaves every table as it is.
    """
    first, last = published_layers(spark, database)
    wide = flatten_wide(bundles).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _add_layer(spark, {t: latest_records(wide, t) for t in FLAT_TABLES}, location, database, last + 1)
    finally:
        wide.unpersist()
    _publish(spark, location, database, first, last + 1)
    return last + 1


def compact(spark: SparkSession, location: str, database: str) -> int:
    """Fold all layers into one, so that reading stays fast after many merges; the tables' rows don't change."""
    layer = published_layers(spark, database)[1] + 1
    _add_layer(spark, {t: spark.table(qualified(database, t)) for t in FLAT_TABLES}, location, database, layer)
    _publish(spark, location, database, layer, layer)
    return layer


def patient_overview(spark: SparkSession, database: str) -> DataFrame:
    """The stored patient summary with cohort membership and the number of A1c results, from the stored views alone."""
    summary, cohort, trend = (spark.table(qualified(database, v)) for v in ("v_patient_summary", "v_diabetes_cohort", "v_a1c_trend"))
    members = cohort.select("patient_id", F.lit(1).alias("is_diabetic"))
    results = trend.groupBy("patient_id").agg(F.count("*").alias("a1c_count"))
    found = summary.join(members, "patient_id", "left").join(results, "patient_id", "left")
    return found.withColumns({"is_diabetic": F.coalesce("is_diabetic", F.lit(0)), "a1c_count": F.coalesce("a1c_count", F.lit(0).cast("long"))})
