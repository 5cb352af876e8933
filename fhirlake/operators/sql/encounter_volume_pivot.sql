SELECT substr(encounter_start, 1, 4) AS year,
       CAST(count(*) FILTER (WHERE encounter_class = 'ambulatory') AS BIGINT) AS ambulatory,
       CAST(count(*) FILTER (WHERE encounter_class = 'emergency') AS BIGINT) AS emergency,
       CAST(count(*) FILTER (WHERE encounter_class = 'inpatient') AS BIGINT) AS inpatient,
       CAST(count(*) FILTER (WHERE encounter_class = 'wellness') AS BIGINT) AS wellness
FROM encounters
WHERE encounter_start IS NOT NULL AND encounter_class IS NOT NULL
GROUP BY 1
ORDER BY year
