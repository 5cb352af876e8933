-- Distinct visits and distinct lab results per class are counted apart, then put side by side.
WITH visits AS (
    SELECT encounter_class, count(DISTINCT encounter_id) AS n_visits
    FROM encounters
    GROUP BY ALL
),
results AS (
    SELECT encounter_class, count(DISTINCT observation_id) AS n_results
    FROM observations JOIN encounters USING (encounter_id)
    GROUP BY ALL
)
SELECT visits.encounter_class,
       n_visits AS encounters,
       coalesce(n_results, 0) AS labs_ordered,
       CAST((20 * coalesce(n_results, 0) + n_visits) // (2 * nullif(n_visits, 0)) AS DOUBLE) / 10.0 AS labs_per_encounter
FROM visits
LEFT JOIN results ON visits.encounter_class IS NOT DISTINCT FROM results.encounter_class
ORDER BY labs_per_encounter DESC
