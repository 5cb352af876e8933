WITH diabetic AS (
    SELECT patient_id FROM conditions
    WHERE regexp_matches(condition_display, '[dD][iI][aA][bB][eE][tT][eE][sS]') AND patient_id IS NOT NULL
),
results AS (
    SELECT if(coalesce(patient_id IN (FROM diabetic), false), 'Diabetic', 'Non-diabetic') AS group_,
           loinc_code, unit,
           if(isnan(value), NULL, value) AS v,
           CAST(round(v * 1000000.0) AS HUGEINT) AS millionths
    FROM observations
)
SELECT group_, loinc_code, unit,
       count(*) AS n,
       count(v) AS n_values,
       CAST(sign(sum(millionths)) AS DOUBLE)
           * CAST((2 * abs(sum(millionths)) + count(v) * 10000) // (nullif(count(v), 0) * 20000) AS DOUBLE) / 100.0 AS avg_value,
       min(v) AS min_value,
       max(v) AS max_value
FROM results
GROUP BY group_, loinc_code, unit
