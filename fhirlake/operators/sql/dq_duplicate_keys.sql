WITH c AS (
    SELECT 'patients' AS table_name, 'patient_id' AS key_column, count(*) AS n_rows,
           count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS n_keys
    FROM patients
    UNION ALL
    SELECT 'conditions', 'condition_id', count(*),
           count(DISTINCT condition_id) + max(CASE WHEN condition_id IS NULL THEN 1 ELSE 0 END)
    FROM conditions
    UNION ALL
    SELECT 'encounters', 'encounter_id', count(*),
           count(DISTINCT encounter_id) + max(CASE WHEN encounter_id IS NULL THEN 1 ELSE 0 END)
    FROM encounters
    UNION ALL
    SELECT 'observations', 'observation_id', count(*),
           count(DISTINCT observation_id) + max(CASE WHEN observation_id IS NULL THEN 1 ELSE 0 END)
    FROM observations
)
SELECT table_name, key_column, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_rows - coalesce(n_keys, 0) AS BIGINT) AS duplicate_ids,
       CASE WHEN n_rows - coalesce(n_keys, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
