WITH cohort AS (
    SELECT DISTINCT patient_id
    FROM conditions
    WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
      AND patient_id IS NOT NULL
),
areas AS (
    SELECT DISTINCT postal_area, patient_id
    FROM (
        SELECT substr(regexp_replace(postal_code, '^[ \t\n\r\f]+|[ \t\n\r\f]+$', '', 'g'), 1, 3)
                   AS postal_area,
               patient_id
        FROM patients
    )
    WHERE regexp_full_match(postal_area, '[0-9]{3}') AND patient_id IS NOT NULL
),
g AS (
    SELECT a.postal_area, count(*) AS n_patients, count(c.patient_id) AS n_diabetic
    FROM areas a
    LEFT JOIN cohort c ON a.patient_id = c.patient_id
    GROUP BY a.postal_area
)
SELECT postal_area,
       CAST(n_patients AS BIGINT) AS n_patients,
       CAST(n_diabetic AS BIGINT) AS n_diabetic,
       CAST((2 * 1000 * n_diabetic + n_patients) // (2 * n_patients) AS DOUBLE) / 10.0
           AS diabetic_pct
FROM g
