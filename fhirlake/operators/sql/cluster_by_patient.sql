SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_patient_ids
FROM patients
UNION ALL
SELECT 'conditions', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM conditions
UNION ALL
SELECT 'encounters', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM encounters
UNION ALL
SELECT 'observations', CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM observations
