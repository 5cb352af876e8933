WITH u AS (
    SELECT loinc_code, unit, count(*) AS n_results, count(DISTINCT patient_id) AS n_patients
    FROM observations
    GROUP BY loinc_code, unit
),
t AS (
    SELECT loinc_code, sum(n_results) AS code_results, count(*) AS n_units
    FROM u
    GROUP BY loinc_code
)
SELECT u.loinc_code, u.unit, CAST(u.n_results AS BIGINT) AS n_results,
       CAST(u.n_patients AS BIGINT) AS n_patients, CAST(t.n_units AS BIGINT) AS n_units,
       CAST((2 * 1000 * u.n_results + t.code_results) // (2 * t.code_results) AS DOUBLE) / 10.0
           AS share_pct
FROM u
JOIN t ON u.loinc_code IS NOT DISTINCT FROM t.loinc_code
