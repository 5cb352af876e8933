"""Approximate analyses for populations too large for exact distinct counts.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1 %
relative standard deviation, and quantiles use Spark's mergeable quantile
sketch (``percentile_approx``) with rank error at most ``1/accuracy``.  Both
are partial aggregates: each task keeps a fixed-size sketch, so memory does
not grow with the data and a hot key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fhirlake.functions import year_of
from fhirlake.operators.analytics import encounters_per_patient

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_condition_prevalence(
    patients: DataFrame, conditions: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct patients per condition display, for every display."""
    n_rows = patients.select(F.count(F.lit(1))).scalar()
    est = F.approx_count_distinct("patient_id", rsd)
    return (
        conditions.where(F.col("condition_display").isNotNull())
        .groupBy("condition_display")
        .agg(est.alias("patients_affected_est"))
        .select(
            "condition_display",
            "patients_affected_est",
            n_rows.alias("n_patient_rows"),
            F.round(
                F.col("patients_affected_est") * F.lit(100.0) / F.nullif(n_rows, F.lit(0)), 1
            ).alias("prevalence_pct_est"),
        )
    )


def approx_lab_quantiles(
    observations: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each lab code's values."""
    v = F.col("value")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        observations.where(F.col("loinc_code").isNotNull() & v.isNotNull() & ~F.isnan(v))
        .groupBy("loinc_code")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "loinc_code",
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_high_utilizer_threshold(
    encounters: DataFrame, fraction: float = 0.9, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate percentile of encounters per patient id, and the id count."""
    per_patient = encounters_per_patient(encounters)
    return per_patient.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.percentile_approx("n_encounters", fraction, accuracy).cast("long").alias("threshold_est"),
    )


def approx_distinct_patients_by_year(
    encounters: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Exact encounters and estimated distinct patients per calendar year."""
    return (
        encounters.where(F.col("encounter_start").isNotNull())
        .groupBy(year_of(F.col("encounter_start")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_encounters"),
            F.approx_count_distinct("patient_id", rsd).alias("n_patients_est"),
        )
    )
