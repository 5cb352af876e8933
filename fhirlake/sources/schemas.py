"""Declared schemas of the clinical warehouse and of incoming bundle lines.

Every flat column is text except ``observations.value``.  Dates stay text
(ISO prefixes), because partial dates and offsets must survive untouched.
Keys are documented here and checked by the quality operators; Spark does not
enforce them on write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


PATIENTS = StructType(_text("patient_id", "gender", "birth_date", "race", "postal_code"))

CONDITIONS = StructType(
    _text(
        "condition_id",
        "patient_id",
        "snomed_code",
        "condition_display",
        "onset_date",
        "clinical_status",
    )
)

ENCOUNTERS = StructType(
    _text("encounter_id", "patient_id", "encounter_class", "encounter_start", "status")
)

OBSERVATIONS = StructType(
    _text("observation_id", "patient_id", "encounter_id", "loinc_code", "lab_display")
    + [StructField("value", DoubleType(), True)]
    + _text("unit", "effective_date", "status")
)

FLAT_SCHEMAS: Mapping[str, StructType] = {
    "patients": PATIENTS,
    "conditions": CONDITIONS,
    "encounters": ENCOUNTERS,
    "observations": OBSERVATIONS,
}

FLAT_TABLES = tuple(FLAT_SCHEMAS)

# Primary key of each flat table.
PRIMARY_KEYS: Mapping[str, str] = {
    "patients": "patient_id",
    "conditions": "condition_id",
    "encounters": "encounter_id",
    "observations": "observation_id",
}

# One raw NDJSON line of an incoming batch.
BUNDLE_LINES = StructType(
    [
        StructField("line_id", LongType(), True),
        StructField("source_file", StringType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast a table to a declared schema, in the schema's column order.

    A column absent from ``df`` becomes a typed all-null column; extra columns
    are dropped.  No row is filtered or repaired.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def conform_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """``conform`` every known flat table of a table set."""
    return {
        name: conform(df, FLAT_SCHEMAS[name]) if name in FLAT_SCHEMAS else df
        for name, df in tables.items()
    }
