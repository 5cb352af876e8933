WITH rules(rule, lo, hi, expected_range) AS (
    VALUES ('Hemoglobin A1c', 4.0, 14.0, '4.0–14.0'),
           ('Glucose', 60, 400, '60–400'),
           ('Creatinine', 0.4, 5.0, '0.4–5.0'),
           ('Hemoglobin', 7.0, 18.0, '7.0–18.0'),
           ('BUN', 5, 80, '5–80')
)
SELECT o.observation_id, o.patient_id, o.lab_display, o.value, r.rule, r.expected_range
FROM observations o
JOIN rules r ON contains(lower(o.lab_display), lower(r.rule))
WHERE o.value IS NOT NULL AND NOT isnan(o.value) AND (o.value < r.lo OR o.value > r.hi)
