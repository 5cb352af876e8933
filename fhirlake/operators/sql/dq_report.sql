WITH dq_row_counts AS (
    SELECT 'patients' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM patients
    UNION ALL SELECT 'conditions', CAST(count(*) AS BIGINT) FROM conditions
    UNION ALL SELECT 'encounters', CAST(count(*) AS BIGINT) FROM encounters
    UNION ALL SELECT 'observations', CAST(count(*) AS BIGINT) FROM observations
),
dq_completeness AS (
    WITH c AS (
        SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(*) AS n_rows,
               count(*) FILTER (WHERE patient_id IS NULL) AS null_count FROM patients
        UNION ALL SELECT 'patients', 'gender', count(*), count(*) FILTER (WHERE gender IS NULL) FROM patients
        UNION ALL SELECT 'patients', 'birth_date', count(*), count(*) FILTER (WHERE birth_date IS NULL) FROM patients
        UNION ALL SELECT 'conditions', 'patient_id', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM conditions
        UNION ALL SELECT 'conditions', 'snomed_code', count(*), count(*) FILTER (WHERE snomed_code IS NULL) FROM conditions
        UNION ALL SELECT 'conditions', 'onset_date', count(*), count(*) FILTER (WHERE onset_date IS NULL) FROM conditions
        UNION ALL SELECT 'encounters', 'patient_id', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM encounters
        UNION ALL SELECT 'encounters', 'encounter_class', count(*), count(*) FILTER (WHERE encounter_class IS NULL) FROM encounters
        UNION ALL SELECT 'encounters', 'encounter_start', count(*), count(*) FILTER (WHERE encounter_start IS NULL) FROM encounters
        UNION ALL SELECT 'observations', 'patient_id', count(*), count(*) FILTER (WHERE patient_id IS NULL) FROM observations
        UNION ALL SELECT 'observations', 'loinc_code', count(*), count(*) FILTER (WHERE loinc_code IS NULL) FROM observations
        UNION ALL SELECT 'observations', 'value', count(*), count(*) FILTER (WHERE value IS NULL OR isnan(value)) FROM observations
        UNION ALL SELECT 'observations', 'effective_date', count(*), count(*) FILTER (WHERE effective_date IS NULL) FROM observations
    ),
    p AS (
        SELECT *, CAST((2 * 10000 * null_count + greatest(n_rows, 1)) // (2 * greatest(n_rows, 1)) AS DOUBLE)
                      / 100.0 AS null_pct
        FROM c
    )
    SELECT table_name, column_name, CAST(n_rows AS BIGINT) AS n_rows,
           CAST(null_count AS BIGINT) AS null_count, null_pct,
           CASE WHEN null_pct < 5 THEN 'PASS' WHEN null_pct < 20 THEN 'WARN' ELSE 'FAIL' END AS status
    FROM p
),
dq_referential_integrity AS (
    WITH parent AS (SELECT DISTINCT patient_id FROM patients),
    c AS (
        SELECT 'conditions' AS table_name, count(*) AS n_rows,
               count(*) FILTER (WHERE NOT EXISTS (
                   SELECT 1 FROM parent p WHERE p.patient_id IS NOT DISTINCT FROM t.patient_id))
                   AS orphan_records
        FROM conditions t
        UNION ALL
        SELECT 'encounters', count(*),
               count(*) FILTER (WHERE NOT EXISTS (
                   SELECT 1 FROM parent p WHERE p.patient_id IS NOT DISTINCT FROM t.patient_id))
        FROM encounters t
        UNION ALL
        SELECT 'observations', count(*),
               count(*) FILTER (WHERE NOT EXISTS (
                   SELECT 1 FROM parent p WHERE p.patient_id IS NOT DISTINCT FROM t.patient_id))
        FROM observations t
    ),
    p AS (
        SELECT *, CAST((2 * 10000 * orphan_records + greatest(n_rows, 1)) // (2 * greatest(n_rows, 1))
                       AS DOUBLE) / 100.0 AS orphan_pct
        FROM c
    )
    SELECT table_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(orphan_records AS BIGINT) AS orphan_records,
           orphan_pct,
           CASE WHEN orphan_pct = 0 THEN 'PASS' WHEN orphan_pct < 1 THEN 'WARN' ELSE 'FAIL' END AS status
    FROM p
),
dq_value_ranges AS (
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
),
dq_duplicate_keys AS (
    WITH c AS (
        SELECT 'patients' AS table_name, 'patient_id' AS key_column, count(*) AS n_rows,
               count(DISTINCT patient_id) + max(CASE WHEN patient_id IS NULL THEN 1 ELSE 0 END) AS n_keys
        FROM patients
        UNION ALL
        SELECT 'conditions', 'condition_id', count(*),
               count(DISTINCT condition_id) + max(CASE WHEN condition_id IS NULL THEN 1 ELSE 0 END)
        FROM conditions
        UNION ALL
        SELECT 'encounters', 'encounter_id', count(*),
               count(DISTINCT encounter_id) + max(CASE WHEN encounter_id IS NULL THEN 1 ELSE 0 END)
        FROM encounters
        UNION ALL
        SELECT 'observations', 'observation_id', count(*),
               count(DISTINCT observation_id) + max(CASE WHEN observation_id IS NULL THEN 1 ELSE 0 END)
        FROM observations
    )
    SELECT table_name, key_column, CAST(n_rows AS BIGINT) AS n_rows,
           CAST(n_rows - coalesce(n_keys, 0) AS BIGINT) AS duplicate_ids,
           CASE WHEN n_rows - coalesce(n_keys, 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
    FROM c
)
SELECT 'row_counts' AS section, table_name, CAST(NULL AS VARCHAR) AS subject, n_rows,
       CAST(NULL AS BIGINT) AS n_bad, CAST(NULL AS DOUBLE) AS pct,
       CAST(NULL AS VARCHAR) AS expected_range, CAST(NULL AS VARCHAR) AS status
FROM dq_row_counts
UNION ALL
SELECT 'completeness', table_name, column_name, n_rows, null_count, null_pct, NULL, status
FROM dq_completeness
UNION ALL
SELECT 'referential_integrity', table_name, 'patient_id', n_rows, orphan_records, orphan_pct, NULL, status
FROM dq_referential_integrity
UNION ALL
SELECT 'value_ranges', 'observations', lab, n_checked, out_of_range, oor_pct, expected_range, status
FROM dq_value_ranges
UNION ALL
SELECT 'duplicate_keys', table_name, key_column, n_rows, duplicate_ids, NULL, NULL, status
FROM dq_duplicate_keys
