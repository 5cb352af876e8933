"""Analyses of care: A1c control, code use, readmissions, labs per visit, and lost lab links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fhirlake.functions import pct_half_up, year_of
from fhirlake.operators.analytics import latest_a1c_per_patient
from fhirlake.operators.joins import splittable_keys


def calendar_day(text: Column) -> Column:
    """The date in the first ten characters of ``text``; null unless they form a valid ``YYYY-MM-DD``."""
    day = F.substring(text, 1, 10)
    return F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd"))


def a1c_control_by_cohort(observations: DataFrame, conditions: DataFrame, limit: float = 7.0) -> DataFrame:
    """Share of patients whose latest A1c is below ``limit``, by cohort and year of that result."""
    group = F.when(F.col("is_diabetic") == 1, "Diabetic").otherwise("Non-diabetic")
    counted = (
        latest_a1c_per_patient(observations, conditions)
        .groupBy(group.alias("group_"), year_of(F.col("latest_date")).alias("year"))
        .agg(F.count(F.lit(1)).alias("n_patients"), F.count_if(F.col("latest_value") < limit).alias("n_controlled"))
    )
    return counted.withColumn("controlled_pct", pct_half_up(F.col("n_controlled"), F.col("n_patients"), 1))


def condition_prevalence_by_code(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Distinct patients per SNOMED code, their share of patient rows, and the displays the code goes by."""
    n_patients = patients.select(F.count(F.lit(1))).scalar()
    per_code = (
        conditions.where(F.col("snomed_code").isNotNull())
        .groupBy("snomed_code")
        .agg(F.count_distinct("patient_id").alias("patients_affected"), F.sort_array(F.collect_set("condition_display")).alias("displays"))
    )
    return per_code.select(
        "snomed_code",
        "patients_affected",
        pct_half_up(F.col("patients_affected"), n_patients, 1).alias("prevalence_pct"),
        F.size("displays").cast("long").alias("n_displays"),
        "displays",
    )


def inpatient_readmission_rate(encounters: DataFrame, max_days: int = 30) -> DataFrame:
    """Share of inpatient admissions that the same patient's next one follows within ``max_days``, per year.

    An admission is a patient and a day, so the window holds at most one row per day of a patient's life.
    """
    admissions = (
        encounters.where((F.col("encounter_class") == "inpatient") & F.col("patient_id").isNotNull())
        .select("patient_id", calendar_day(F.col("encounter_start")).alias("day"))
        .where("day is not null")
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("patient_id").orderBy("day"))
    counted = (
        admissions.withColumn("gap", F.datediff(following, "day"))
        .groupBy(F.date_format("day", "yyyy").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_admissions"), F.count_if(F.col("gap") <= max_days).alias("n_readmitted"))
    )
    return counted.withColumn("readmission_pct", pct_half_up(F.col("n_readmitted"), F.col("n_admissions"), 1))


def lab_results_per_encounter_class_and_code(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    """Distinct linked lab results per encounter class and lab code, against all encounters of the class.

    Results are reduced to distinct ids per encounter and code before they meet the encounters.
    """
    visits = encounters.where(F.col("encounter_id").isNotNull()).select("encounter_class", "encounter_id").distinct()
    sizes = visits.groupBy(F.col("encounter_class").alias("class")).agg(F.count(F.lit(1)).alias("encounters"))
    results = observations.where(F.col("encounter_id").isNotNull()).select("encounter_id", "loinc_code", "observation_id")
    ordered = results.join(visits, "encounter_id").groupBy("encounter_class", "loinc_code").agg(F.count_distinct("observation_id").alias("labs_ordered"))
    return ordered.join(sizes, F.col("encounter_class").eqNullSafe(F.col("class"))).select(
        "encounter_class", "loinc_code", "encounters", "labs_ordered", (F.col("labs_ordered") / F.col("encounters")).alias("labs_per_encounter")
    )


def linked_results(encounters: DataFrame, observations: DataFrame, linked: bool = True) -> DataFrame:
    """The ``observations`` whose encounter is in ``encounters``, or all others.

    Both sides grow with the tables and are much larger than their files, hence a merge join.
    """
    known = encounters.where(F.col("encounter_id").isNotNull()).select("encounter_id")
    return observations.join(known.hint("merge"), "encounter_id", "left_semi" if linked else "left_anti").select(*observations.columns)


def likely_encounters(encounters: DataFrame, observations: DataFrame, max_days: int = 7) -> DataFrame:
    """The ``observations`` without a valid encounter, with ``new_encounter_id`` and ``days_after``.

    Such a result most likely belongs to the patient's latest encounter of its day or up
    to ``max_days`` before; ties go to the smallest id.  A patient's encounter days become
    one row per calendar year that they can serve, so a result never meets more than about
    a year of them, nor is a row made for each day served.
    """
    starts = encounters.where("encounter_id is not null and patient_id is not null").select("patient_id", calendar_day(F.col("encounter_start")).alias("start"), "encounter_id")
    years = F.sequence(F.year("start"), F.year(F.date_add("start", max_days)))
    served = starts.where("start is not null").withColumn("_year", F.explode(years)).repartition("patient_id", "_year")
    days = served.groupBy("patient_id", "_year", "start").agg(F.min("encounter_id").alias("id"))
    visits = days.groupBy("patient_id", "_year").agg(F.collect_list(F.struct("start", "id")).alias("_visits"))
    # As in splittable_keys: one more shuffle of the small side lets the join split a busy patient.
    visits = visits.repartition("patient_id", "_year", F.substring("patient_id", 1, 1))
    lost = linked_results(encounters, observations, linked=False).withColumn("_day", calendar_day(F.col("effective_date")))
    found = lost.withColumn("_year", F.year("_day")).join(visits.hint("merge"), ["patient_id", "_year"], "left")
    # One entry per day, so the greatest is the latest day's.
    near = F.array_max(F.filter("_visits", lambda v: F.date_diff("_day", v["start"]).between(0, max_days)))
    found = found.withColumn("_near", near)
    return found.select(*observations.columns, F.col("_near.id").alias("new_encounter_id"), F.date_diff("_day", "_near.start").alias("days_after"))


def emergency_free_survival(conditions: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per condition and day since onset, the share of patients still without an emergency visit (Kaplan-Meier).

    A patient starts at the condition's earliest onset and counts until the first later emergency
    visit or, without one, until the last encounter.  Days without an event give no row.
    """
    starts = conditions.where("patient_id is not null and condition_display is not null").groupBy("condition_display", "patient_id").agg(F.min(calendar_day(F.col("onset_date"))).alias("start"))
    # A patient's visits become one row before the join; it holds each calendar day once at most.
    emergency = F.collect_set(F.when(F.col("encounter_class") == "emergency", F.col("day")))
    visits = encounters.withColumn("day", calendar_day(F.col("encounter_start"))).where("patient_id is not null and day is not null")
    visits = visits.groupBy("patient_id").agg(F.max("day").alias("last"), emergency.alias("emergencies"))
    event = F.array_min(F.filter("emergencies", lambda d: d > F.col("start")))
    followed = starts.join(visits, "patient_id").where("last > start").withColumn("event", event)
    durations = followed.groupBy("condition_display", F.date_diff(F.coalesce("event", "last"), "start").alias("day")).agg(F.count("*").alias("n"), F.count("event").alias("n_events"))
    condition = Window.partitionBy("condition_display")
    at_risk = durations.withColumn("n_at_risk", F.sum("n").over(condition.orderBy(F.desc("day")))).where("n_events > 0")
    free = F.product(1 - F.col("n_events") / F.col("n_at_risk")).over(condition.orderBy("day"))
    return at_risk.select("condition_display", "day", "n_at_risk", "n_events", free.alias("emergency_free"))
