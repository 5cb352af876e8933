WITH parent AS (SELECT DISTINCT patient_id FROM patients)
SELECT 'conditions' AS table_name, condition_id AS row_id, patient_id
FROM conditions t
WHERE NOT EXISTS (SELECT 1 FROM parent p WHERE p.patient_id IS NOT DISTINCT FROM t.patient_id)
UNION ALL
SELECT 'encounters', encounter_id, patient_id
FROM encounters t
WHERE NOT EXISTS (SELECT 1 FROM parent p WHERE p.patient_id IS NOT DISTINCT FROM t.patient_id)
UNION ALL
SELECT 'observations', observation_id, patient_id
FROM observations t
WHERE NOT EXISTS (SELECT 1 FROM parent p WHERE p.patient_id IS NOT DISTINCT FROM t.patient_id)
