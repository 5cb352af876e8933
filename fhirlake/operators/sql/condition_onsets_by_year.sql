SELECT substr(onset_date, 1, 4) AS year, condition_display,
       CAST(count(*) AS BIGINT) AS n_conditions,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS n_patients
FROM conditions
WHERE onset_date IS NOT NULL
GROUP BY 1, 2
