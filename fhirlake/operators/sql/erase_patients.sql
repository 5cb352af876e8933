WITH ids AS (
    SELECT DISTINCT patient_id AS id FROM patients WHERE patient_id LIKE '%0'
),
texts AS (
    SELECT patient_id AS t FROM patients
    UNION SELECT patient_id FROM conditions
    UNION SELECT patient_id FROM encounters
    UNION SELECT patient_id FROM observations
    UNION SELECT body FROM bundles
),
parts AS (
    SELECT t, t AS part FROM texts
    UNION SELECT t, unnest(regexp_extract_all(t, '[A-Za-z0-9-]+')) FROM texts
),
gone AS (
    SELECT DISTINCT t FROM parts JOIN ids ON part = id
),
lost_encounters AS (
    SELECT encounter_id FROM encounters WHERE patient_id IN (FROM gone)
    EXCEPT
    SELECT encounter_id FROM encounters WHERE patient_id IS NULL OR patient_id NOT IN (FROM gone)
),
flagged AS (
    SELECT 'patients' AS table_name, patient_id AS t, NULL AS encounter_id FROM patients
    UNION ALL SELECT 'conditions', patient_id, NULL FROM conditions
    UNION ALL SELECT 'encounters', patient_id, NULL FROM encounters
    UNION ALL SELECT 'observations', patient_id, encounter_id FROM observations
    UNION ALL SELECT 'bundles', body, NULL FROM bundles
)
SELECT table_name,
       count(*) AS n_rows,
       count(*) FILTER (WHERE t IN (FROM gone)) AS n_erased,
       count(*) FILTER (WHERE coalesce(t NOT IN (FROM gone), true) AND encounter_id IN (FROM lost_encounters)) AS n_unlinked
FROM flagged
GROUP BY table_name
