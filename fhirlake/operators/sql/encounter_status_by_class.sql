SELECT encounter_class, status, CAST(count(*) AS BIGINT) AS n_encounters,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS n_patients
FROM encounters
GROUP BY encounter_class, status
