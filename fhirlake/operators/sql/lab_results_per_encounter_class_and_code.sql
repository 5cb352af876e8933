WITH sizes AS (
    SELECT encounter_class, count(DISTINCT encounter_id) AS encounters
    FROM encounters
    GROUP BY encounter_class
)
SELECT e.encounter_class, o.loinc_code, s.encounters,
       count(DISTINCT o.observation_id) AS labs_ordered,
       count(DISTINCT o.observation_id) / s.encounters AS labs_per_encounter
FROM observations o
JOIN encounters e ON e.encounter_id = o.encounter_id
JOIN sizes s ON s.encounter_class IS NOT DISTINCT FROM e.encounter_class
GROUP BY e.encounter_class, o.loinc_code, s.encounters
