"""Clinical analyses over the flat tables.

Each function takes DataFrames and returns a DataFrame; nothing is collected.
Shares are rounded half up with exact integer arithmetic (see
``fhirlake.functions``).  Where a large child table meets the cohort or the
patients table, it is first aggregated per patient so that a patient holding
a large share of all rows arrives at the join as a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fhirlake.functions import (
    mean_half_up,
    nan_to_null,
    pct_half_up,
    ratio_half_up,
    year_of,
)
from fhirlake.functions.columns import MICRO_DIGITS, half_up_from_micro, to_micro
from fhirlake.operators.views import A1C_LOINC, cohort_flag, diabetes_cohort

# Encounter classes given their own column in the yearly pivot.
PIVOT_CLASSES = ("ambulatory", "emergency", "inpatient", "wellness")

# Labs compared between diabetic and non-diabetic patients, by exact display.
COMPARED_LABS = ("Hemoglobin A1c", "Glucose")

EMERGENCY = "emergency"


def _cohort_group(flag_col: str = "is_diabetic"):
    return F.when(F.col(flag_col) == 1, "Diabetic").otherwise("Non-diabetic")


def condition_prevalence(
    patients: DataFrame, conditions: DataFrame, limit: int | None = 10
) -> DataFrame:
    """Distinct patients per condition display and their share of patient rows.

    Displays are exact text; null displays are left out.  Ranked by patients
    descending then display; ``limit=None`` returns every display.
    """
    n_patients = patients.select(F.count(F.lit(1))).scalar()
    out = (
        conditions.where(F.col("condition_display").isNotNull())
        .groupBy("condition_display")
        .agg(F.count_distinct("patient_id").alias("patients_affected"))
        .select(
            "condition_display",
            "patients_affected",
            pct_half_up(F.col("patients_affected"), n_patients, 1).alias("prevalence_pct"),
        )
        .orderBy(F.desc("patients_affected"), F.asc("condition_display"))
    )
    return out.limit(limit) if limit is not None else out


def _dated_encounters(encounters: DataFrame) -> DataFrame:
    return encounters.where(F.col("encounter_start").isNotNull()).withColumn(
        "year", year_of(F.col("encounter_start"))
    )


def encounter_volume_by_year(encounters: DataFrame) -> DataFrame:
    """Encounters with a start date, per year and class (null class kept)."""
    return (
        _dated_encounters(encounters)
        .groupBy("year", "encounter_class")
        .agg(F.count(F.lit(1)).alias("encounter_count"))
        .orderBy(F.asc("year"), F.desc("encounter_count"))
    )


def encounter_volume_pivot(
    encounters: DataFrame, classes: Sequence[str] = PIVOT_CLASSES
) -> DataFrame:
    """Year by class matrix of encounter counts, zero where a class is absent.

    Written as conditional counts in one aggregate, which is what a pivot with
    known values compiles to, without a discovery pass over the classes.
    """
    rows = _dated_encounters(encounters).where(F.col("encounter_class").isNotNull())
    return (
        rows.groupBy("year")
        .agg(*[F.count_if(F.col("encounter_class") == c).alias(c) for c in classes])
        .orderBy("year")
    )


def _lab_partials(obs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per patient and ``keys``: row count, valued count, exact sum, min, max."""
    micro = to_micro(F.col("value"))
    return obs.groupBy("patient_id", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(micro).alias("n_values"),
        F.sum(micro).alias("sum_micro"),
        F.min(nan_to_null(F.col("value"))).alias("min_value"),
        F.max(nan_to_null(F.col("value"))).alias("max_value"),
    )


def avg_labs_by_condition(
    observations: DataFrame, conditions: DataFrame, labs: Sequence[str] = COMPARED_LABS
) -> DataFrame:
    """Mean A1c and glucose for diabetic versus non-diabetic patients.

    One row per group, lab display and unit; ``n`` counts every row including
    null values.  Means cover non-null, non-NaN values, 2 decimals half up.
    """
    obs = observations.where(F.col("lab_display").isin(*labs))
    partial = cohort_flag(_lab_partials(obs, ["lab_display", "unit"]), diabetes_cohort(conditions))
    return (
        partial.groupBy(_cohort_group().alias("group_"), "lab_display", "unit")
        .agg(F.sum("sum_micro").alias("s"), F.sum("n_values").alias("nv"), F.sum("n").alias("n"))
        .select(
            "group_",
            "lab_display",
            "unit",
            half_up_from_micro(F.col("s"), F.col("nv"), 2).alias("avg_value"),
            F.col("n").cast("long").alias("n"),
        )
        .orderBy("lab_display", "group_")
    )


def encounters_per_patient(encounters: DataFrame) -> DataFrame:
    """``n_encounters`` per ``patient_id`` value (orphans and null included)."""
    return encounters.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_encounters"))


def encounter_rate_by_condition(
    conditions: DataFrame, encounters: DataFrame, limit: int | None = 8
) -> DataFrame:
    """Conditions whose patients have the most encounters on average.

    The mean is over condition rows (a repeated condition weighs twice);
    patients without encounters are dropped; a null display is a group.
    """
    per_patient = encounters_per_patient(encounters).where(F.col("patient_id").isNotNull())
    cond = (
        conditions.where(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "condition_display")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    out = (
        cond.join(per_patient, "patient_id", "inner")
        .groupBy("condition_display")
        .agg(
            F.sum(F.col("rows") * F.col("n_encounters")).alias("total"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "condition_display",
            ratio_half_up(F.col("total"), F.col("rows"), 2).alias("avg_encounters_per_patient"),
        )
        .orderBy(F.desc("avg_encounters_per_patient"), F.asc_nulls_first("condition_display"))
    )
    return out.limit(limit) if limit is not None else out


def demographic_breakdown(patients: DataFrame) -> DataFrame:
    """Patient rows per race and gender with their share of all rows."""
    total = patients.select(F.count(F.lit(1))).scalar()
    return (
        patients.groupBy("race", "gender")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("race", "gender", "n", pct_half_up(F.col("n"), total, 1).alias("pct"))
        .orderBy(F.desc("n"))
    )


def emergency_rate_by_year(encounters: DataFrame) -> DataFrame:
    """Share of dated encounters with class exactly ``emergency``, per year."""
    return (
        _dated_encounters(encounters)
        .groupBy("year")
        .agg(
            F.count_if(F.col("encounter_class") == EMERGENCY).alias("ed_visits"),
            F.count(F.lit(1)).alias("total_encounters"),
        )
        .select(
            "year",
            "ed_visits",
            "total_encounters",
            pct_half_up(F.col("ed_visits"), F.col("total_encounters"), 1).alias("ed_rate_pct"),
        )
        .orderBy("year")
    )


def diabetic_a1c_stats(observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Mean, min and max A1c over cohort members, and how many have one.

    Always one row; statistics are null when no cohort member has a value.
    """
    a1c = observations.where(F.col("loinc_code") == A1C_LOINC)
    partial = _lab_partials(a1c, []).join(
        diabetes_cohort(conditions).where(F.col("patient_id").isNotNull()),
        "patient_id",
        "left_semi",
    )
    return partial.agg(
        half_up_from_micro(F.sum("sum_micro"), F.sum("n_values"), 2).alias("avg_a1c"),
        _round2(F.min("min_value")).alias("min_a1c"),
        _round2(F.max("max_value")).alias("max_a1c"),
        F.count_distinct("patient_id").alias("diabetic_patients_with_a1c"),
    )


def _round2(value):
    return half_up_from_micro(to_micro(value), F.lit(1), 2)


def encounter_count_distribution(encounters: DataFrame) -> DataFrame:
    """Number of patient ids having each encounter count (null id left out)."""
    return (
        encounters_per_patient(encounters.where(F.col("patient_id").isNotNull()))
        .groupBy("n_encounters")
        .agg(F.count(F.lit(1)).alias("n_patients"))
        .orderBy("n_encounters")
    )


def utilization_threshold(encounters: DataFrame, fraction: float = 0.9):
    """Continuous percentile of encounters per patient id, as a scalar column.

    Computed from the (small) distribution of counts with frequencies, so the
    aggregate state grows with the number of distinct counts, not patients.
    """
    dist = encounters_per_patient(encounters).groupBy("n_encounters").agg(
        F.count(F.lit(1)).alias("freq")
    )
    return dist.select(
        F.percentile(F.col("n_encounters"), F.lit(fraction), F.col("freq"))
    ).scalar()


def high_utilizers(
    patients: DataFrame, encounters: DataFrame, fraction: float = 0.9, limit: int | None = 20
) -> DataFrame:
    """Patients at or above the percentile of encounter count, most first.

    The percentile covers every patient id of encounters, orphans and the
    null id included; repeated patient rows repeat.
    """
    threshold = utilization_threshold(encounters, fraction)
    heavy = encounters_per_patient(encounters).where(F.col("n_encounters") >= threshold)
    out = (
        heavy.join(patients.select("patient_id", "gender", "race"), "patient_id", "inner")
        .select("patient_id", "n_encounters", "gender", "race")
        .orderBy(
            F.desc("n_encounters"),
            F.asc_nulls_first("patient_id"),
            F.asc_nulls_first("gender"),
            F.asc_nulls_first("race"),
        )
    )
    return out.limit(limit) if limit is not None else out


def labs_per_encounter(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Per class: distinct encounters, distinct linked labs and their ratio.

    The large join is an inner join of lab links to encounter ids, so runtime
    skew handling can split a busy encounter on either side; encounters
    without labs are counted separately and the two small results are merged.
    """
    enc = encounters.select("encounter_class", "encounter_id").distinct()
    links = observations.where(
        F.col("encounter_id").isNotNull() & F.col("observation_id").isNotNull()
    ).select("encounter_id", "observation_id")
    n_enc = enc.groupBy("encounter_class").agg(F.count("encounter_id").alias("encounters"))
    n_labs = (
        links.join(enc.where(F.col("encounter_id").isNotNull()), "encounter_id", "inner")
        .groupBy("encounter_class")
        .agg(F.count_distinct("observation_id").alias("labs_ordered"))
    )
    return (
        n_enc.join(n_labs, n_enc["encounter_class"].eqNullSafe(n_labs["encounter_class"]), "left")
        .select(
            n_enc["encounter_class"],
            F.col("encounters"),
            F.coalesce(F.col("labs_ordered"), F.lit(0)).alias("labs_ordered"),
        )
        .select(
            "encounter_class",
            "encounters",
            "labs_ordered",
            ratio_half_up(F.col("labs_ordered"), F.col("encounters"), 1).alias(
                "labs_per_encounter"
            ),
        )
        .orderBy(F.desc("labs_per_encounter"))
    )


def cohort_utilization(
    patients: DataFrame, conditions: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Encounters per patient by class, diabetic versus non-diabetic.

    The population is the distinct patient ids of patients; ``n_patients`` is
    the size of each group's population.
    """
    pop = patients.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    grouped = cohort_flag(pop, diabetes_cohort(conditions)).select(
        "patient_id", _cohort_group().alias("group_")
    )
    sizes = grouped.groupBy("group_").agg(F.count(F.lit(1)).alias("n_patients"))
    per_patient = encounters.groupBy("patient_id", "encounter_class").agg(
        F.count(F.lit(1)).alias("n")
    )
    counts = (
        per_patient.join(grouped, "patient_id", "inner")
        .groupBy("group_", "encounter_class")
        .agg(F.sum("n").alias("n_encounters"))
    )
    return counts.join(sizes, "group_", "inner").select(
        "group_",
        "encounter_class",
        F.col("n_encounters").cast("long").alias("n_encounters"),
        "n_patients",
        ratio_half_up(F.col("n_encounters"), F.col("n_patients"), 2).alias(
            "encounters_per_patient"
        ),
    )


def postal_area(postal_code):
    """First three characters of a trimmed postal code when they are digits."""
    trimmed = F.regexp_replace(postal_code, r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", "")
    area = F.substring(trimmed, 1, 3)
    return F.when(area.rlike("^[0-9]{3}$"), area)


def postal_area_diabetes_rate(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Share of distinct patients in the diabetes cohort per 3-digit postal area."""
    areas = (
        patients.select(postal_area(F.col("postal_code")).alias("postal_area"), "patient_id")
        .where(F.col("postal_area").isNotNull() & F.col("patient_id").isNotNull())
        .distinct()
    )
    flagged = cohort_flag(areas, diabetes_cohort(conditions))
    return (
        flagged.groupBy("postal_area")
        .agg(
            F.count(F.lit(1)).alias("n_patients"),
            F.sum("is_diabetic").cast("long").alias("n_diabetic"),
        )
        .select(
            "postal_area",
            "n_patients",
            "n_diabetic",
            pct_half_up(F.col("n_diabetic"), F.col("n_patients"), 1).alias("diabetic_pct"),
        )
    )


def _valid_a1c(observations: DataFrame) -> DataFrame:
    return observations.where(
        (F.col("loinc_code") == A1C_LOINC)
        & F.col("patient_id").isNotNull()
        & F.col("value").isNotNull()
        & ~F.isnan(F.col("value"))
    )


def latest_a1c_per_patient(observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Each patient's latest A1c date and value (largest value on that day)."""
    latest = (
        _valid_a1c(observations)
        .where(F.col("effective_date").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.max(F.struct("effective_date", "value")).alias("last"),
        )
        .select(
            "patient_id",
            "n_results",
            F.col("last.effective_date").alias("latest_date"),
            F.col("last.value").alias("latest_value"),
        )
    )
    return cohort_flag(latest, diabetes_cohort(conditions)).select(
        "patient_id", "n_results", "latest_date", "latest_value", "is_diabetic"
    )


def a1c_trend_slope(observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per patient, the least-squares yearly change of A1c over time.

    Only full, valid ``YYYY-MM-DD`` dates are used.  Sums are exact integers
    (days since 1970 and values in millionths), so the slope does not depend
    on how rows were split across tasks.
    """
    d = F.col("effective_date")
    day = F.try_to_date(d, "yyyy-MM-dd")
    rows = (
        _valid_a1c(observations)
        .where(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & day.isNotNull())
        .select(
            "patient_id",
            "effective_date",
            F.datediff(day, F.lit("1970-01-01").cast("date")).cast("decimal(38,0)").alias("x"),
            to_micro(F.col("value")).alias("y"),
        )
    )
    sums = rows.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.min("effective_date").alias("first_date"),
        F.max("effective_date").alias("last_date"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    n = F.col("n_results").cast("decimal(38,0)")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (
        num.cast("double") / den.cast("double") * F.lit(365.25) / F.lit(float(10**MICRO_DIGITS))
    )
    fitted = sums.where(F.col("first_date") != F.col("last_date")).select(
        "patient_id", "n_results", "first_date", "last_date", slope.alias("slope_per_year")
    )
    return cohort_flag(fitted, diabetes_cohort(conditions)).select(
        "patient_id", "n_results", "first_date", "last_date", "slope_per_year", "is_diabetic"
    )


def condition_onsets_by_year(conditions: DataFrame) -> DataFrame:
    """Condition rows and distinct patients per onset year and display."""
    return (
        conditions.where(F.col("onset_date").isNotNull())
        .groupBy(year_of(F.col("onset_date")).alias("year"), "condition_display")
        .agg(
            F.count(F.lit(1)).alias("n_conditions"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
    )


def lab_volume_by_month(observations: DataFrame) -> DataFrame:
    """Results, patients tested and results without value per month and code."""
    v = F.col("value")
    return (
        observations.where(F.length("effective_date") >= 7)
        .groupBy(F.substring("effective_date", 1, 7).alias("month"), "loinc_code")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count_distinct("patient_id").alias("n_patients"),
            F.count_if(v.isNull() | F.isnan(v)).alias("n_missing_value"),
        )
    )


def emergency_frequent_visitors(encounters: DataFrame, min_visits: int = 4) -> DataFrame:
    """Patient ids with at least ``min_visits`` emergency encounters in a year."""
    return (
        encounters.where(
            F.col("patient_id").isNotNull()
            & F.col("encounter_start").isNotNull()
            & (F.col("encounter_class") == EMERGENCY)
        )
        .groupBy("patient_id", year_of(F.col("encounter_start")).alias("year"))
        .agg(F.count(F.lit(1)).alias("ed_visits"))
        .where(F.col("ed_visits") >= min_visits)
    )


def lab_panel_by_cohort(observations: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every lab code and unit summarised for diabetic versus other patients."""
    partial = cohort_flag(
        _lab_partials(observations, ["loinc_code", "unit"]), diabetes_cohort(conditions)
    )
    return partial.groupBy(_cohort_group().alias("group_"), "loinc_code", "unit").agg(
        F.sum("n").cast("long").alias("n"),
        F.sum("n_values").cast("long").alias("n_values"),
        half_up_from_micro(F.sum("sum_micro"), F.sum("n_values"), 2).alias("avg_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


__all__ = [
    "a1c_trend_slope",
    "avg_labs_by_condition",
    "cohort_utilization",
    "condition_onsets_by_year",
    "condition_prevalence",
    "demographic_breakdown",
    "diabetic_a1c_stats",
    "emergency_frequent_visitors",
    "emergency_rate_by_year",
    "encounter_count_distribution",
    "encounter_rate_by_condition",
    "encounter_volume_by_year",
    "encounter_volume_pivot",
    "encounters_per_patient",
    "high_utilizers",
    "lab_panel_by_cohort",
    "lab_volume_by_month",
    "labs_per_encounter",
    "latest_a1c_per_patient",
    "mean_half_up",
    "postal_area_diabetes_rate",
    "utilization_threshold",
]


def lab_unit_mix(observations: DataFrame) -> DataFrame:
    """Results per lab code and unit, with each unit's share of the code.

    Averages over a lab code are only meaningful in one unit; this shows where
    a code is reported in several units or without one (null unit is a group).
    """
    per_unit = observations.groupBy("loinc_code", "unit").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_distinct("patient_id").alias("n_patients"),
    )
    code = Window.partitionBy("loinc_code")
    return per_unit.select(
        "loinc_code",
        "unit",
        "n_results",
        "n_patients",
        F.count(F.lit(1)).over(code).alias("n_units"),
        pct_half_up(F.col("n_results"), F.sum("n_results").over(code), 1).alias("share_pct"),
    )


def encounter_status_by_class(encounters: DataFrame) -> DataFrame:
    """Encounters per class and status, and the share that did not take place.

    Cancelled and entered-in-error encounters still count in the volume
    analyses; this puts a number on them.
    """
    return encounters.groupBy("encounter_class", "status").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.count_distinct("patient_id").alias("n_patients"),
    )


def observation_status_by_code(observations: DataFrame) -> DataFrame:
    """Lab results per code and status, with how many carry a value.

    Preliminary, cancelled and entered-in-error results still feed the lab
    averages; this shows how many there are per lab.
    """
    v = F.col("value")
    return observations.groupBy("loinc_code", "status").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.count_if(v.isNotNull() & ~F.isnan(v)).alias("n_valued"),
    )
