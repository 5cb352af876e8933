WITH c AS (
    SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(*) AS n_rows,
           count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM patients
    UNION ALL SELECT 'patients', 'gender', count(*), count(*) FILTER (WHERE gender IS NULL) FROM patients
    UNION ALL SELECT 'patients', 'birth_date', count(*), count(*) FILTER (WHERE birth_date IS NULL) FROM patients
    UNION ALL SELECT 'conditions', 'patient_id', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM conditions
    UNION ALL SELECT 'conditions', 'snomed_code', count(*), count(*) FILTER (WHERE snomed_code IS NULL) FROM conditions
    UNION ALL SELECT 'conditions', 'onset_date', count(*), count(*) FILTER (WHERE onset_date IS NULL) FROM conditions
    UNION ALL SELECT 'encounters', 'patient_id', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM encounters
    UNION ALL SELECT 'encounters', 'encounter_class', count(*), count(*) FILTER (WHERE encounter_class IS NULL) FROM encounters
    UNION ALL SELECT 'encounters', 'encounter_start', count(*), count(*) FILTER (WHERE encounter_start IS NULL) FROM encounters
    UNION ALL SELECT 'observations', 'patient_id', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM observations
    UNION ALL SELECT 'observations', 'loinc_code', count(*), count(*) FILTER (WHERE loinc_code IS NULL) FROM observations
    UNION ALL SELECT 'observations', 'value', count(*), count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM observations
    UNION ALL SELECT 'observations', 'effective_date', count(*), count(*) FILTER (WHERE effective_date IS NULL) FROM observations
),
p AS (
    SELECT *, CAST((2 * 10000 * null_count + greatest(n_rows, 1)) // (2 * greatest(n_rows, 1)) AS DOUBLE)
                  / 100.0 AS null_pct
    FROM c
)
SELECT table_name, column_name, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(null_count AS BIGINT) AS null_count, null_pct,
       CASE WHEN null_pct < 5 THEN 'PASS' WHEN null_pct < 20 THEN 'WARN' ELSE 'FAIL' END AS status
FROM p
