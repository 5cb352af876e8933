SELECT substr(encounter_start, 1, 4) AS year,
       encounter_class,
       CAST(count(*) AS BIGINT) AS encounter_count
FROM encounters
WHERE encounter_start IS NOT NULL
GROUP BY 1, 2
ORDER BY year, encounter_count DESC
