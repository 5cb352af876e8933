WITH mentions AS (
    SELECT patient_id, false AS diabetic FROM patients
    UNION ALL
    SELECT patient_id, true FROM conditions
    WHERE regexp_matches(condition_display, '[dD][iI][aA][bB][eE][tT][eE][sS]')
      AND patient_id IN (SELECT patient_id FROM patients)
),
people AS (
    SELECT patient_id, if(bool_or(diabetic), 'Diabetic', 'Non-diabetic') AS group_
    FROM mentions
    WHERE patient_id IS NOT NULL
    GROUP BY patient_id
),
sized AS (SELECT *, count(*) OVER (PARTITION BY group_) AS n_patients FROM people)
SELECT group_, encounter_class,
       count(*) AS n_encounters,
       any_value(n_patients) AS n_patients,
       CAST((200 * count(*) + any_value(n_patients)) // (2 * any_value(n_patients)) AS DOUBLE) / 100.0
           AS encounters_per_patient
FROM encounters JOIN sized USING (patient_id)
GROUP BY group_, encounter_class
