SELECT patient_id, gender, birth_date, race, postal_code, n_source_rows
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY patient_id
                              ORDER BY gender NULLS FIRST, birth_date NULLS FIRST,
                                       race NULLS FIRST, postal_code NULLS FIRST) AS rn,
           count(*) OVER (PARTITION BY patient_id) AS n_source_rows
    FROM patients
)
WHERE rn = 1
