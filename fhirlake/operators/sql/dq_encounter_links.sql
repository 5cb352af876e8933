WITH parent AS (SELECT DISTINCT encounter_id FROM encounters),
c AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM parent p WHERE p.encounter_id IS NOT DISTINCT FROM t.encounter_id))
               AS orphan_records,
           count(*) FILTER (WHERE t.encounter_id IS NULL) AS n_null
    FROM observations t
),
p AS (
    SELECT *, CAST((2 * 10000 * orphan_records + greatest(n_rows, 1)) // (2 * greatest(n_rows, 1))
                   AS DOUBLE) / 100.0 AS orphan_pct
    FROM c
)
SELECT CAST(n_rows AS BIGINT) AS n_rows, CAST(orphan_records AS BIGINT) AS orphan_records,
       CAST(n_null AS BIGINT) AS n_null, orphan_pct,
       CASE WHEN orphan_pct = 0 THEN 'PASS' WHEN orphan_pct < 1 THEN 'WARN' ELSE 'FAIL' END AS status
FROM p
