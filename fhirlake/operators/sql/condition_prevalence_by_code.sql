WITH size AS (SELECT nullif(count(*), 0) AS n FROM patients)
SELECT snomed_code,
       count(DISTINCT patient_id) AS patients_affected,
       CAST((2000 * count(DISTINCT patient_id) + any_value(n)) // (2 * any_value(n)) AS DOUBLE) / 10 AS prevalence_pct,
       count(DISTINCT condition_display) AS n_displays,
       coalesce(list_sort(list(DISTINCT condition_display) FILTER (WHERE condition_display IS NOT NULL)), []) AS displays
FROM conditions, size
WHERE snomed_code IS NOT NULL
GROUP BY snomed_code
