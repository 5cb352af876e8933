WITH pc AS (
    SELECT DISTINCT patient_id, condition_display
    FROM conditions
    WHERE patient_id IS NOT NULL AND condition_display IS NOT NULL
)
SELECT a.condition_display AS display_a, b.condition_display AS display_b,
       CAST(count(*) AS BIGINT) AS n_patients
FROM pc a
JOIN pc b ON a.patient_id = b.patient_id AND a.condition_display < b.condition_display
GROUP BY 1, 2
