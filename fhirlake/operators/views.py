"""The warehouse's analytical views, as DataFrame functions.

* ``dedupe_patients`` - one row per patient id, picked by a fixed rule.
* ``patient_summary`` - demographics plus distinct child counts per patient.
* ``diabetes_cohort`` - patients with any condition mentioning diabetes.
* ``a1c_trend``       - every A1c result flagged by cohort membership.

Child tables are aggregated per patient *before* they meet the patients
table, so a patient with many rows never multiplies across joins, and a hot
patient collapses to one row in the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fhirlake.functions import nan_to_null
from fhirlake.operators.joins import splittable_keys

A1C_LOINC = "4548-4"
COHORT_TERM = "diabetes"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

DEMOGRAPHICS = ("gender", "birth_date", "race", "postal_code")


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(text, _UPPER, _LOWER)


def dedupe_patients(patients: DataFrame) -> DataFrame:
    """One row per distinct ``patient_id``, with the number of source rows.

    The kept row is the one that sorts first by gender, birth date, race and
    postal code (ascending, null first); its columns stay together.
    """
    demo = F.struct(*[F.col(c) for c in DEMOGRAPHICS])
    return (
        patients.groupBy("patient_id")
        .agg(F.min(demo).alias("d"), F.count(F.lit(1)).alias("n_source_rows"))
        .select("patient_id", *[F.col(f"d.{c}").alias(c) for c in DEMOGRAPHICS], "n_source_rows")
    )


def _distinct_per_patient(df: DataFrame, id_col: str, out: str) -> DataFrame:
    return (
        df.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count_distinct(id_col).alias(out))
    )


def patient_summary(
    patients: DataFrame, conditions: DataFrame, encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """One row per patient id with distinct condition, encounter and lab counts.

    A patient without child rows gets zeros; orphan child rows appear nowhere.
    """
    base = dedupe_patients(patients).drop("n_source_rows")
    counts = [
        _distinct_per_patient(conditions, "condition_id", "condition_count"),
        _distinct_per_patient(encounters, "encounter_id", "encounter_count"),
        _distinct_per_patient(observations, "observation_id", "lab_count"),
    ]
    out = base
    for c in counts:
        out = out.join(c, "patient_id", "left")
    return out.select(
        "patient_id",
        *DEMOGRAPHICS,
        *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
          for n in ("condition_count", "encounter_count", "lab_count")],
    )


def diabetes_cohort(conditions: DataFrame, term: str = COHORT_TERM) -> DataFrame:
    """Distinct patients with a condition whose display mentions ``term``.

    Matching ignores ASCII letter case only, so ``Prediabetes`` and
    ``DIABETES MELLITUS TYPE 2`` qualify, in any clinical status.  Codes are
    not used: one code also names heart failure.
    """
    hit = ascii_lower(F.col("condition_display")).contains(term.lower())
    return conditions.where(hit).select("patient_id").distinct()


def cohort_flag(
    df: DataFrame, cohort: DataFrame, name: str = "is_diabetic", raw_rows: bool = False
) -> DataFrame:
    """Add an int 1/0 column: whether ``patient_id`` is a (non-null) cohort member.

    ``raw_rows=True`` when ``df`` keeps every source row (a patient may hold a
    large share of them): the members then reach the join so that runtime
    skew handling can split that patient.  Inputs already reduced to a few
    rows per patient need no such shaping.
    """
    members = cohort.where(F.col("patient_id").isNotNull())
    if raw_rows:
        members = splittable_keys(members, "patient_id")
    members = members.select("patient_id", F.lit(1).alias("_member"))
    return df.join(members, "patient_id", "left").withColumn(
        name, F.coalesce(F.col("_member"), F.lit(0)).cast("int")
    ).drop("_member")


def a1c_trend(observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every A1c result (LOINC 4548-4) with value and cohort flag, sorted.

    Repeated rows are kept; NaN values are given as null; ordered by patient
    and date, nulls first.  No slope is computed (see ``a1c_trend_slope``).
    """
    a1c = observations.where(F.col("loinc_code") == A1C_LOINC).select(
        "patient_id", "effective_date", nan_to_null(F.col("value")).alias("a1c_value")
    )
    flagged = cohort_flag(a1c, diabetes_cohort(conditions), raw_rows=True)
    return flagged.select("patient_id", "effective_date", "a1c_value", "is_diabetic").orderBy(
        F.col("patient_id").asc_nulls_first(), F.col("effective_date").asc_nulls_first()
    )
