-- Values are summed as whole millionths, so that the mean rounds half up exactly.
WITH results AS (
    SELECT coalesce(patient_id IN (
               SELECT patient_id FROM conditions
               WHERE patient_id IS NOT NULL
                 AND regexp_matches(condition_display, '[dD][iI][aA][bB][eE][tT][eE][sS]')
           ), false) AS in_cohort,
           lab_display,
           unit,
           CASE WHEN NOT isnan(value) THEN CAST(round(value * 1e6) AS HUGEINT) END AS micro
    FROM observations
    WHERE lab_display = 'Glucose' OR lab_display = 'Hemoglobin A1c'
)
SELECT if(in_cohort, 'Diabetic', 'Non-diabetic') AS group_,
       lab_display,
       unit,
       sign(sum(micro)) * CAST((abs(sum(micro)) + 5000 * count(micro)) // (10000 * nullif(count(micro), 0)) AS DOUBLE) / 100.0
           AS avg_value,
       count(*) AS n
FROM results
GROUP BY in_cohort, lab_display, unit
ORDER BY lab_display, group_
