WITH cohort AS (
    SELECT DISTINCT patient_id
    FROM conditions
    WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
      AND patient_id IS NOT NULL
),
g AS (
    SELECT patient_id, count(*) AS n_results,
           max(effective_date) AS latest_date,
           arg_max(value, (effective_date, value)) AS latest_value
    FROM observations
    WHERE loinc_code = '4548-4' AND patient_id IS NOT NULL AND effective_date IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value)
    GROUP BY patient_id
)
SELECT g.patient_id, CAST(g.n_results AS BIGINT) AS n_results, g.latest_date, g.latest_value,
       CAST(CASE WHEN c.patient_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_diabetic
FROM g
LEFT JOIN cohort c ON g.patient_id = c.patient_id
