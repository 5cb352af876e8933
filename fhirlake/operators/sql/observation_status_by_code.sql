SELECT loinc_code, status, CAST(count(*) AS BIGINT) AS n_results,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND NOT isnan(value)) AS BIGINT) AS n_valued
FROM observations
GROUP BY loinc_code, status
