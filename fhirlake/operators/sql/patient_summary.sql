WITH p AS (
    SELECT patient_id, gender, birth_date, race, postal_code
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY patient_id
                                  ORDER BY gender NULLS FIRST, birth_date NULLS FIRST,
                                           race NULLS FIRST, postal_code NULLS FIRST) AS rn
        FROM patients
    )
    WHERE rn = 1
),
c AS (SELECT patient_id, count(DISTINCT condition_id) AS n FROM conditions
      WHERE patient_id IS NOT NULL GROUP BY patient_id),
e AS (SELECT patient_id, count(DISTINCT encounter_id) AS n FROM encounters
      WHERE patient_id IS NOT NULL GROUP BY patient_id),
o AS (SELECT patient_id, count(DISTINCT observation_id) AS n FROM observations
      WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT p.patient_id, p.gender, p.birth_date, p.race, p.postal_code,
       CAST(coalesce(c.n, 0) AS BIGINT) AS condition_count,
       CAST(coalesce(e.n, 0) AS BIGINT) AS encounter_count,
       CAST(coalesce(o.n, 0) AS BIGINT) AS lab_count
FROM p
LEFT JOIN c ON p.patient_id = c.patient_id
LEFT JOIN e ON p.patient_id = e.patient_id
LEFT JOIN o ON p.patient_id = o.patient_id
