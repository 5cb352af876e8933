SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM patients
UNION ALL SELECT 'conditions', CAST(count(*) AS BIGINT) FROM conditions
UNION ALL SELECT 'encounters', CAST(count(*) AS BIGINT) FROM encounters
UNION ALL SELECT 'observations', CAST(count(*) AS BIGINT) FROM observations
