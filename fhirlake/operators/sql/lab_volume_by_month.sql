SELECT substr(effective_date, 1, 7) AS month, loinc_code,
       CAST(count(*) AS BIGINT) AS n_results,
       CAST(count(DISTINCT patient_id) AS BIGINT) AS n_patients,
       CAST(count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS BIGINT) AS n_missing_value
FROM observations
WHERE length(effective_date) >= 7
GROUP BY 1, 2
