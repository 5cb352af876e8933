WITH rules(lab, lo, hi, expected_range) AS (
    VALUES ('Hemoglobin A1c', 4.0, 14.0, '4.0–14.0'),
           ('Glucose', 60, 400, '60–400'),
           ('Creatinine', 0.4, 5.0, '0.4–5.0'),
           ('Hemoglobin', 7.0, 18.0, '7.0–18.0'),
           ('BUN', 5, 80, '5–80')
),
c AS (
    SELECT r.lab, r.expected_range, count(*) AS n_checked,
           count(*) FILTER (WHERE o.value IS NOT NULL AND NOT isnan(o.value)
                            AND (o.value < r.lo OR o.value > r.hi)) AS out_of_range
    FROM rules r
    JOIN observations o ON contains(lower(o.lab_display), lower(r.lab))
    GROUP BY r.lab, r.expected_range
),
p AS (
    SELECT *, CAST((2 * 10000 * out_of_range + n_checked) // (2 * n_checked) AS DOUBLE) / 100.0 AS oor_pct
    FROM c
)
SELECT lab, expected_range, CAST(n_checked AS BIGINT) AS n_checked,
       CAST(out_of_range AS BIGINT) AS out_of_range, oor_pct,
       CASE WHEN oor_pct = 0 THEN 'PASS' WHEN oor_pct < 2 THEN 'WARN' ELSE 'FAIL' END AS status
FROM p
