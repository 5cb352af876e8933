WITH visits AS (
    SELECT DISTINCT patient_id, encounter_id, try_cast(left(encounter_start, 10) AS DATE) AS day
    FROM encounters
    WHERE encounter_id IS NOT NULL AND regexp_full_match(left(encounter_start, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
lost AS (
    SELECT row_number() OVER () AS n, observation_id, patient_id,
           CASE WHEN regexp_full_match(left(effective_date, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_cast(left(effective_date, 10) AS DATE) END AS day
    FROM observations o
    WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = o.encounter_id)
)
SELECT observation_id, lost.patient_id, encounter_id AS new_encounter_id, CAST(lost.day - visits.day AS INTEGER) AS days_after
FROM lost
LEFT JOIN visits ON visits.patient_id = lost.patient_id AND lost.day - visits.day BETWEEN 0 AND 7
QUALIFY row_number() OVER (PARTITION BY n ORDER BY visits.day DESC, encounter_id) = 1
