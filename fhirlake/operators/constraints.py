"""Declared keys, enforced: every row of the flat tables gets the outcome of loading it.

A table's own id is unique.  A child row names a patient who is loaded, and a lab result
without a null ``encounter_id`` names an encounter that is loaded.  The first rule that a
row breaks is its outcome, so a rejected encounter takes its lab results with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fhirlake.operators.joins import splittable_keys
from fhirlake.operators.views import DEMOGRAPHICS
from fhirlake.sources.schemas import FLAT_SCHEMAS, FLAT_TABLES, PRIMARY_KEYS, conform

LOADED = "loaded"
DUPLICATE = "duplicate_key"
NULL_PATIENT = "null_patient"
ORPHAN_PATIENT = "orphan_patient"
ORPHAN_ENCOUNTER = "orphan_encounter"


def _known(df: DataFrame, parents: DataFrame, key: str, flag: str) -> DataFrame:
    """``df`` with a flag that is true where ``key`` is among ``parents``; a frequent key's rows can be split up."""
    ids = splittable_keys(parents.where(F.col(key).isNotNull()), key).withColumn(flag, F.lit(True))
    return df.join(ids, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def _one_per_key(df: DataFrame, table: str, problem: Column) -> DataFrame:
    """``df`` with its ``outcome``: of the rows of one id without a ``problem``, the first in a fixed order is loaded."""
    columns = [f.name for f in FLAT_SCHEMAS[table].fields]
    order = [F.col(c).asc_nulls_first() for c in (DEMOGRAPHICS if table == "patients" else columns)]
    judged = df.withColumn("problem", problem)
    place = F.row_number().over(Window.partitionBy(PRIMARY_KEYS[table], "problem").orderBy(*order))
    return judged.select(*columns, F.coalesce("problem", F.when(place == 1, LOADED).otherwise(DUPLICATE)).alias("outcome"))


def enforce_keys(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All rows of the four tables, in their declared columns, each with its ``outcome``."""
    rows = {t: conform(tables[t], FLAT_SCHEMAS[t]) for t in FLAT_TABLES}
    patients, nothing = rows["patients"], F.lit(None).cast("string")

    def with_patient(table: str) -> tuple[DataFrame, Column]:
        found = _known(rows[table], patients, "patient_id", "has_patient")
        return found, F.when(F.col("patient_id").isNull(), NULL_PATIENT).when(~F.col("has_patient"), ORPHAN_PATIENT)

    conditions, encounters, (observations, lab_problem) = with_patient("conditions"), with_patient("encounters"), with_patient("observations")
    # An encounter id is loaded if any row of it has a loaded patient, whichever row that is.
    observations = _known(observations, encounters[0].where("has_patient"), "encounter_id", "has_encounter")
    return {
        "patients": _one_per_key(patients, "patients", nothing),
        "conditions": _one_per_key(conditions[0], "conditions", conditions[1]),
        "encounters": _one_per_key(encounters[0], "encounters", encounters[1]),
        "observations": _one_per_key(observations, "observations", lab_problem.when(F.col("encounter_id").isNotNull() & ~F.col("has_encounter"), ORPHAN_ENCOUNTER)),
    }
