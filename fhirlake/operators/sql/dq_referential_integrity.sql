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
