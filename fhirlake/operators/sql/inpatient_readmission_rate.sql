WITH admissions AS (
    SELECT DISTINCT patient_id, try_cast(left(encounter_start, 10) AS DATE) AS day
    FROM encounters
    WHERE encounter_class = 'inpatient' AND patient_id IS NOT NULL
      AND regexp_full_match(left(encounter_start, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
judged AS (
    SELECT day, EXISTS (SELECT 1 FROM admissions b
                        WHERE b.patient_id = a.patient_id AND b.day > a.day AND b.day <= a.day + 30) AS again
    FROM admissions a
    WHERE day IS NOT NULL
)
SELECT strftime(day, '%Y') AS year,
       count(*) AS n_admissions,
       count(*) FILTER (WHERE again) AS n_readmitted,
       CAST((2000 * count(*) FILTER (WHERE again) + count(*)) // (2 * count(*)) AS DOUBLE) / 10 AS readmission_pct
FROM judged
GROUP BY ALL
