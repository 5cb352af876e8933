WITH cohort AS (
    SELECT DISTINCT patient_id
    FROM conditions
    WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
      AND patient_id IS NOT NULL
),
r AS (
    SELECT patient_id, effective_date,
           CAST(date_diff('day', DATE '1970-01-01', try_strptime(effective_date, '%Y-%m-%d')::DATE)
                AS HUGEINT) AS x,
           CAST(round(CASE WHEN isnan(value) THEN NULL ELSE value END * 1000000.0) AS HUGEINT) AS y
    FROM observations
    WHERE loinc_code = '4548-4' AND patient_id IS NOT NULL
      AND value IS NOT NULL AND NOT isnan(value)
      AND regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      AND try_strptime(effective_date, '%Y-%m-%d') IS NOT NULL
),
s AS (
    SELECT patient_id, count(*) AS n, min(effective_date) AS first_date,
           max(effective_date) AS last_date,
           sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM r
    GROUP BY patient_id
)
SELECT s.patient_id, CAST(s.n AS BIGINT) AS n_results, s.first_date, s.last_date,
       CAST(s.n * s.sxy - s.sx * s.sy AS DOUBLE) / CAST(s.n * s.sxx - s.sx * s.sx AS DOUBLE)
           * 365.25 / 1000000.0 AS slope_per_year,
       CAST(CASE WHEN c.patient_id IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS is_diabetic
FROM s
LEFT JOIN cohort c ON s.patient_id = c.patient_id
WHERE s.first_date <> s.last_date
