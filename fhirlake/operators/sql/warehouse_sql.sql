WITH v_a1c_trend AS (
    WITH cohort AS (
        SELECT DISTINCT patient_id
        FROM conditions
        WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                 'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
          AND patient_id IS NOT NULL
    )
    SELECT o.patient_id, o.effective_date,
           CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS a1c_value,
           CAST(CASE WHEN d.patient_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_diabetic
    FROM observations o
    LEFT JOIN cohort d ON o.patient_id = d.patient_id
    WHERE o.loinc_code = '4548-4'
)
SELECT t.is_diabetic, substr(t.effective_date, 1, 4) AS year,
       CAST(count(*) AS BIGINT) AS n_results, min(t.a1c_value) AS lowest_a1c,
       max(t.a1c_value) AS highest_a1c, CAST(count(DISTINCT p.patient_id) AS BIGINT) AS n_patients
FROM v_a1c_trend t
JOIN patients p ON p.patient_id = t.patient_id
GROUP BY t.is_diabetic, substr(t.effective_date, 1, 4)
