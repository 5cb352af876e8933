WITH onset AS (
    SELECT condition_display, patient_id, min(try_cast(regexp_extract(onset_date, '^\d{4}-\d{2}-\d{2}') AS DATE)) AS start
    FROM conditions
    WHERE condition_display IS NOT NULL AND patient_id IS NOT NULL
    GROUP BY ALL
),
visit AS (
    SELECT patient_id, encounter_class, try_cast(regexp_extract(encounter_start, '^\d{4}-\d{2}-\d{2}') AS DATE) AS visited
    FROM encounters
),
followed AS (
    SELECT condition_display, patient_id,
           min(visited - start) FILTER (WHERE encounter_class = 'emergency') AS event_day,
           max(visited - start) AS last_day
    FROM onset JOIN visit USING (patient_id)
    WHERE visited > start
    GROUP BY ALL
),
event AS (
    SELECT condition_display, event_day AS day, count(*) AS n_events
    FROM followed WHERE event_day IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT e.*, (SELECT count(*) FROM followed f
                 WHERE f.condition_display = e.condition_display AND coalesce(f.event_day, f.last_day) >= e.day) AS n_at_risk
    FROM event e
)
SELECT condition_display, CAST(day AS INTEGER) AS day, n_at_risk, n_events,
       product(1 - n_events / n_at_risk) OVER (PARTITION BY condition_display ORDER BY day) AS emergency_free
FROM counted
