SELECT 'patients' AS object_name, 'table' AS kind, CAST(count(*) AS BIGINT) AS n_rows FROM patients
UNION ALL SELECT 'conditions', 'table', CAST(count(*) AS BIGINT) FROM conditions
UNION ALL SELECT 'encounters', 'table', CAST(count(*) AS BIGINT) FROM encounters
UNION ALL SELECT 'observations', 'table', CAST(count(*) AS BIGINT) FROM observations
UNION ALL SELECT 'v_patient_summary', 'view', CAST(count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) FROM patients
UNION ALL SELECT 'v_diabetes_cohort', 'view', CAST(count(*) AS BIGINT) FROM (
    SELECT DISTINCT patient_id
    FROM conditions
    WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
)
UNION ALL SELECT 'v_a1c_trend', 'view', CAST(count(*) AS BIGINT) FROM observations WHERE loinc_code = '4548-4'
