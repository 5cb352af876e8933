SELECT CAST(n_encounters AS BIGINT) AS n_encounters, CAST(count(*) AS BIGINT) AS n_patients
FROM (
    SELECT patient_id, count(*) AS n_encounters
    FROM encounters
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
)
GROUP BY n_encounters
ORDER BY n_encounters
