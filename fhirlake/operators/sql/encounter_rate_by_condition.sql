-- The mean over condition records is the number of (record, encounter) pairs per record that has any.
WITH pairs AS (
    SELECT condition_display, count(*) AS visits
    FROM conditions JOIN encounters USING (patient_id)
    GROUP BY condition_display
),
records AS (
    SELECT condition_display, count(*) AS n
    FROM conditions
    WHERE patient_id IN (SELECT patient_id FROM encounters WHERE patient_id IS NOT NULL)
    GROUP BY condition_display
)
SELECT pairs.condition_display,
       CAST((200 * visits + n) // (2 * n) AS DOUBLE) / 100.0 AS avg_encounters_per_patient
FROM pairs JOIN records ON pairs.condition_display IS NOT DISTINCT FROM records.condition_display
ORDER BY avg_encounters_per_patient DESC, pairs.condition_display ASC NULLS FIRST
LIMIT 8
