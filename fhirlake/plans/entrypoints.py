"""Runnable jobs over a table-set folder: each takes ``(spark, folder)``.

``folder`` holds one Parquet dataset per table (``patients.parquet`` ...).
These are the functions a scheduler calls; they read the tables they need,
run one operator and return its DataFrame without collecting it.  Jobs that
write output put it under the session's checkpoint folder
(``spark.checkpoint.dir``), the shared location every executor can reach.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirlake.operators import analytics, approx, care, cooccurrence, flatten, history, matching, model, quality, views
from fhirlake.operators import bundles as bundle_ops
from fhirlake.plans import jobs
from fhirlake.session import checkpointed, configure, fresh_dir
from fhirlake.sources import erasure, layers, lookup_layout, warehouse
from fhirlake.sources.report import write_report
from fhirlake.sources.tables import read_table, read_tables, table_path


# The date stamped on written reports; it is a parameter of the report, not a
# column of any result.
REPORT_DATE = "2025-04-01"


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _flat(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return read_tables(spark, folder)


# --- views ---------------------------------------------------------------


def dedupe_patients(spark: SparkSession, folder: str) -> DataFrame:
    (patients,) = _t(spark, folder, "patients")
    return views.dedupe_patients(patients)


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.patient_summary(*_t(spark, folder, "patients", "conditions", "encounters", "observations"))


def diabetes_cohort(spark: SparkSession, folder: str) -> DataFrame:
    (conditions,) = _t(spark, folder, "conditions")
    return views.diabetes_cohort(conditions)


def a1c_trend(spark: SparkSession, folder: str) -> DataFrame:
    return views.a1c_trend(*_t(spark, folder, "observations", "conditions"))


# --- analyses ------------------------------------------------------------


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.condition_prevalence(*_t(spark, folder, "patients", "conditions"))


def encounter_volume_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounter_volume_by_year(*_t(spark, folder, "encounters"))


def encounter_volume_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounter_volume_pivot(*_t(spark, folder, "encounters"))


def avg_labs_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.avg_labs_by_condition(*_t(spark, folder, "observations", "conditions"))


def encounter_rate_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounter_rate_by_condition(*_t(spark, folder, "conditions", "encounters"))


def demographic_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.demographic_breakdown(*_t(spark, folder, "patients"))


def emergency_rate_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.emergency_rate_by_year(*_t(spark, folder, "encounters"))


def diabetic_a1c_stats(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.diabetic_a1c_stats(*_t(spark, folder, "observations", "conditions"))


def high_utilizers(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.high_utilizers(*_t(spark, folder, "patients", "encounters"))


def labs_per_encounter(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.labs_per_encounter(*_t(spark, folder, "encounters", "observations"))


def cohort_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cohort_utilization(*_t(spark, folder, "patients", "conditions", "encounters"))


def postal_area_diabetes_rate(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.postal_area_diabetes_rate(*_t(spark, folder, "patients", "conditions"))


def latest_a1c_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_a1c_per_patient(*_t(spark, folder, "observations", "conditions"))


def a1c_trend_slope(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.a1c_trend_slope(*_t(spark, folder, "observations", "conditions"))


def encounter_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounter_count_distribution(*_t(spark, folder, "encounters"))


def condition_onsets_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.condition_onsets_by_year(*_t(spark, folder, "conditions"))


def lab_volume_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lab_volume_by_month(*_t(spark, folder, "observations"))


def emergency_frequent_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.emergency_frequent_visitors(*_t(spark, folder, "encounters"))


def lab_panel_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lab_panel_by_cohort(*_t(spark, folder, "observations", "conditions"))


# --- approximate analyses --------------------------------------------------


def approx_condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_condition_prevalence(*_t(spark, folder, "patients", "conditions"))


def approx_lab_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_lab_quantiles(*_t(spark, folder, "observations"))


def approx_high_utilizer_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_high_utilizer_threshold(*_t(spark, folder, "encounters"))


def approx_distinct_patients_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_patients_by_year(*_t(spark, folder, "encounters"))


# --- quality -------------------------------------------------------------


def dq_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_completeness(_flat(spark, folder))


def dq_referential_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_referential_integrity(_flat(spark, folder))


def dq_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_value_ranges(_flat(spark, folder))


def dq_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_duplicate_keys(_flat(spark, folder))


def dq_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_row_counts(_flat(spark, folder))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """The long report; its nested JSON document is written alongside."""
    report = checkpointed(quality.dq_report(_flat(spark, folder)))
    write_report(report, fresh_dir(spark, "report"), REPORT_DATE)
    return report


def dq_status_tally(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_status_tally(quality.dq_report(_flat(spark, folder)))


def dq_encounter_links(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dq_encounter_links(_flat(spark, folder))


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_rows(_flat(spark, folder))


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_rows(_flat(spark, folder))


def out_of_range_labs(spark: SparkSession, folder: str) -> DataFrame:
    (observations,) = _t(spark, folder, "observations")
    return quality.out_of_range_labs(observations)


# --- bundle lines ----------------------------------------------------------




def _bundles(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return jobs.read_bundle_lines(spark, table_path(folder, "bundles"))


def explode_resources(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.explode_resources(_bundles(spark, folder))


def flatten_patients(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_patients(_bundles(spark, folder))


def flatten_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_conditions(_bundles(spark, folder))


def flatten_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_encounters(_bundles(spark, folder))


def flatten_observations(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_observations(_bundles(spark, folder))


def bundle_resource_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bundle_ops.bundle_resource_type_counts(_bundles(spark, folder))


def quarantine_bad_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Bad lines with their reason; the full rows also go to a quarantine table."""
    bad = bundle_ops.quarantine_bad_bundles(_bundles(spark, folder), keep_body=True)
    path = fresh_dir(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("line_id", "source_file", "reason")


def dedupe_resent_bundles(spark: SparkSession, folder: str) -> DataFrame:
    return bundle_ops.dedupe_resent_bundles(_bundles(spark, folder))


def upsert_patient_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the patients table, merge the bundle batch into it, read it back."""
    (patients,) = _t(spark, folder, "patients")
    path = fresh_dir(spark, "patients")
    patients.write.mode("overwrite").parquet(path)
    return jobs.replace_patients(spark, path, _bundles(spark, folder))


def bundle_ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "ingest")
    return jobs.ingest_bundles(
        _bundles(spark, folder), f"{root}/tables", quarantine_path=f"{root}/quarantine"
    )


def ehr_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    root = fresh_dir(spark, "batch")
    return jobs.batch_run(spark, _bundles(spark, folder), root, REPORT_DATE)


def quality_report_run(spark: SparkSession, folder: str) -> DataFrame:
    report, _ = jobs.quality_report(spark, folder, fresh_dir(spark, "report"), REPORT_DATE)
    return report


def quality_report_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """The quality report after the flat tables and after each day of bundle lines."""
    return jobs.quality_by_load(spark, _flat(spark, folder), _bundles(spark, folder), fresh_dir(spark, "quality"))


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return jobs.load_and_describe(spark, _flat(spark, folder), fresh_dir(spark, "warehouse"))


# An ad hoc question over the warehouse: A1c results per cohort flag and year,
# joining a view to a loaded table.
SAMPLE_WAREHOUSE_SQL = """
SELECT t.is_diabetic, substr(t.effective_date, 1, 4) AS year,
       count(*) AS n_results, min(t.a1c_value) AS lowest_a1c, max(t.a1c_value) AS highest_a1c,
       count(DISTINCT p.patient_id) AS n_patients
FROM v_a1c_trend t
JOIN patients p ON p.patient_id = t.patient_id
GROUP BY t.is_diabetic, substr(t.effective_date, 1, 4)
"""


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    location = fresh_dir(spark, "warehouse")
    warehouse.load_warehouse(spark, _flat(spark, folder), location)
    warehouse.create_views(spark)
    return warehouse.warehouse_sql(spark, SAMPLE_WAREHOUSE_SQL)


def warehouse_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Store the flat tables, merge the bundle lines into them, and answer from the stored views in a new session."""
    location = fresh_dir(spark, "layers")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    layers.store_warehouse(spark, _flat(spark, folder), location, database)
    layers.merge_batch(spark, _bundles(spark, folder), location, database)
    return layers.patient_overview(configure(spark.newSession()), database)


def constrained_warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per table and outcome of a load that enforces the declared keys."""
    location = fresh_dir(spark, "keys")
    return jobs.load_with_keys(spark, _flat(spark, folder), location, location.rsplit("/", 1)[-1].replace("-", "_"))


def patient_version_history(spark: SparkSession, folder: str) -> DataFrame:
    (patients,) = _t(spark, folder, "patients")
    return history.patient_versions(patients, _bundles(spark, folder))


RELEASE_SECRET = "spark.fhirlake.release.secret"
RELEASE_YEAR = 2024


def deidentified_release(spark: SparkSession, folder: str) -> DataFrame:
    """The released patients; the secret comes from the session's settings, and without one each release has its own."""
    secret = spark.conf.get(RELEASE_SECRET, None) or secrets.token_hex(32)
    return jobs.release_tables(spark, _flat(spark, folder), fresh_dir(spark, "release"), secret, RELEASE_YEAR)


def observation_lookup_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lab results for lookups by three columns; per column, the share of files that a lookup reads."""
    (observations,) = _t(spark, folder, "observations")
    location = fresh_dir(spark, "lookups")
    name = lookup_layout.store_for_lookups(spark, observations, location, location.rsplit("/", 1)[-1].replace("-", "_"))
    return lookup_layout.lookup_costs(spark.table(name))


def analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.run_analyses(_flat(spark, folder), fresh_dir(spark, "analytics"))


def assemble_bundles(spark: SparkSession, folder: str) -> DataFrame:
    lines = jobs.export_bundles(_flat(spark, folder), fresh_dir(spark, "bundles"))
    return lines.select("patient_id", "bundle")


# Catalog database of the patient-bucketed layout, apart from the warehouse's.
CLUSTERED_DATABASE = "clustered_by_patient"


def cluster_by_patient(spark: SparkSession, folder: str, buckets: int = 8) -> DataFrame:
    prof = jobs.cluster_tables(
        spark, _flat(spark, folder), fresh_dir(spark, "clustered"), buckets, CLUSTERED_DATABASE
    )
    return prof.select("table_name", "n_rows", "n_patient_ids")


def diabetes_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.diabetes_risk_scores(*_t(spark, folder, "patients", "conditions", "observations"))


def emergency_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.emergency_risk_scores(*_t(spark, folder, "patients", "conditions", "encounters", "observations"))


def condition_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return cooccurrence.condition_cooccurrence(*_t(spark, folder, "conditions"))


def lab_unit_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lab_unit_mix(*_t(spark, folder, "observations"))


def encounter_status_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.encounter_status_by_class(*_t(spark, folder, "encounters"))


def observation_status_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.observation_status_by_code(*_t(spark, folder, "observations"))


def a1c_control_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return care.a1c_control_by_cohort(*_t(spark, folder, "observations", "conditions"))


def condition_prevalence_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return care.condition_prevalence_by_code(*_t(spark, folder, "patients", "conditions"))


def inpatient_readmission_rate(spark: SparkSession, folder: str) -> DataFrame:
    return care.inpatient_readmission_rate(*_t(spark, folder, "encounters"))


def lab_results_per_encounter_class_and_code(spark: SparkSession, folder: str) -> DataFrame:
    return care.lab_results_per_encounter_class_and_code(*_t(spark, folder, "encounters", "observations"))


def emergency_free_survival(spark: SparkSession, folder: str) -> DataFrame:
    return care.emergency_free_survival(*_t(spark, folder, "conditions", "encounters"))


def matched_diabetes_controls(spark: SparkSession, folder: str) -> DataFrame:
    return matching.matched_diabetes_controls(*_t(spark, folder, "patients", "conditions", "encounters"))


def erase_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Store the five tables, then erase every patient whose id ends in 0, in place of actual requests."""
    location = fresh_dir(spark, "erasure")
    database = location.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE `{database}` LOCATION '{location}'")
    for name in erasure.STORED:
        read_table(spark, folder, name).write.saveAsTable(warehouse.qualified(database, name))
    requests = read_table(spark, folder, "patients").where(F.col("patient_id").endswith("0")).select("patient_id")
    return erasure.erase_patients(spark, requests, database)


def repair_lab_links(spark: SparkSession, folder: str) -> DataFrame:
    """The encounter found for each unlinked lab result; the observations with these links are written as a table."""
    encounters, observations = _t(spark, folder, "encounters", "observations")
    return jobs.repair_lab_links(encounters, observations, fresh_dir(spark, "observations"))
