SELECT patient_id, n_encounters, gender, race
FROM (
    SELECT patient_id, count(*) AS n_encounters, quantile_cont(count(*), 0.9) OVER () AS busy_from
    FROM encounters
    GROUP BY patient_id
)
JOIN patients USING (patient_id)
WHERE n_encounters >= busy_from
ORDER BY n_encounters DESC, patient_id, gender NULLS FIRST, race NULLS FIRST
LIMIT 20
