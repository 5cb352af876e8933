WITH cohort AS (
    SELECT DISTINCT patient_id
    FROM conditions
    WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
      AND patient_id IS NOT NULL
),
rows AS (
    SELECT o.patient_id, CASE WHEN isnan(o.value) THEN NULL ELSE o.value END AS v
    FROM observations o
    WHERE o.loinc_code = '4548-4' AND o.patient_id IN (SELECT patient_id FROM cohort)
),
a AS (
    SELECT sum(CAST(round(v * 1000000.0) AS HUGEINT)) AS s, count(v) AS nv,
           CAST(round(min(v) * 1000000.0) AS HUGEINT) AS lo,
           CAST(round(max(v) * 1000000.0) AS HUGEINT) AS hi,
           count(DISTINCT patient_id) AS np
    FROM rows
)
SELECT CAST(sign(s) AS DOUBLE) * CAST((2 * abs(s) + nv * 10000) // (2 * nullif(nv, 0) * 10000) AS DOUBLE)
           / 100.0 AS avg_a1c,
       CAST(sign(lo) AS DOUBLE) * CAST((2 * abs(lo) + 10000) // 20000 AS DOUBLE) / 100.0 AS min_a1c,
       CAST(sign(hi) AS DOUBLE) * CAST((2 * abs(hi) + 10000) // 20000 AS DOUBLE) / 100.0 AS max_a1c,
       CAST(np AS BIGINT) AS diabetic_patients_with_a1c
FROM a
