WITH latest AS (
    SELECT patient_id, effective_date, value
    FROM observations
    WHERE loinc_code = '4548-4' AND patient_id IS NOT NULL AND effective_date IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY effective_date DESC, value DESC) = 1
)
SELECT CASE WHEN patient_id IN (SELECT patient_id FROM conditions
                                WHERE condition_display ILIKE '%diabetes%' AND patient_id IS NOT NULL)
            THEN 'Diabetic' ELSE 'Non-diabetic' END AS group_,
       left(effective_date, 4) AS year,
       count(*) AS n_patients,
       count(*) FILTER (WHERE value < 7) AS n_controlled,
       CAST((2000 * count(*) FILTER (WHERE value < 7) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS controlled_pct
FROM latest
GROUP BY ALL
