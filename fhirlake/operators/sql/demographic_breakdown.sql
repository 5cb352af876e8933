WITH n AS (SELECT count(*) AS total FROM patients)
SELECT race, gender,
       CAST(count(*) AS BIGINT) AS n,
       CAST((2 * 1000 * count(*) + (SELECT total FROM n)) // (2 * (SELECT total FROM n)) AS DOUBLE)
           / 10.0 AS pct
FROM patients
GROUP BY race, gender
ORDER BY n DESC
