SELECT 'patients' AS table_name, patient_id AS key_value, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT (patient_id, gender, birth_date, race, postal_code)) AS BIGINT) AS n_versions
FROM patients GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'conditions', condition_id, count(*),
       count(DISTINCT (condition_id, patient_id, snomed_code, condition_display, onset_date,
                       clinical_status))
FROM conditions GROUP BY condition_id HAVING count(*) > 1
UNION ALL
SELECT 'encounters', encounter_id, count(*),
       count(DISTINCT (encounter_id, patient_id, encounter_class, encounter_start, status))
FROM encounters GROUP BY encounter_id HAVING count(*) > 1
UNION ALL
SELECT 'observations', observation_id, count(*),
       count(DISTINCT (observation_id, patient_id, encounter_id, loinc_code, lab_display, value, unit,
                       effective_date, status))
FROM observations GROUP BY observation_id HAVING count(*) > 1
