WITH n AS (SELECT count(*) AS total FROM patients)
SELECT condition_display,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS patients_affected,
       CAST((2 * 1000 * count(DISTINCT patient_id) + nullif((SELECT total FROM n), 0))
            // (2 * nullif((SELECT total FROM n), 0)) AS DOUBLE) / 10.0 AS prevalence_pct
FROM conditions
WHERE condition_display IS NOT NULL
GROUP BY condition_display
ORDER BY patients_affected DESC, condition_display ASC
LIMIT 10
