SELECT patient_id, substr(encounter_start, 1, 4) AS year, CAST(count(*) AS BIGINT) AS ed_visits
FROM encounters
WHERE patient_id IS NOT NULL AND encounter_start IS NOT NULL AND encounter_class = 'emergency'
GROUP BY 1, 2
HAVING count(*) >= 4
