SELECT substr(encounter_start, 1, 4) AS year,
       CAST(count(*) FILTER (WHERE encounter_class = 'emergency') AS BIGINT) AS ed_visits,
       CAST(count(*) AS BIGINT) AS total_encounters,
       CAST((2 * 1000 * count(*) FILTER (WHERE encounter_class = 'emergency') + count(*))
            // (2 * count(*)) AS DOUBLE) / 10.0 AS ed_rate_pct
FROM encounters
WHERE encounter_start IS NOT NULL
GROUP BY 1
ORDER BY year
