-- Rows per analysis: the number of distinct groups, up to the length of the two top lists.
SELECT 'condition_prevalence' AS analysis, least(10, count(DISTINCT condition_display)) AS n_rows FROM conditions
UNION ALL
SELECT 'encounter_volume_by_year', count(DISTINCT (substr(encounter_start, 1, 4), encounter_class))
FROM encounters WHERE encounter_start IS NOT NULL
UNION ALL
SELECT 'encounter_volume_pivot', count(DISTINCT substr(encounter_start, 1, 4))
FROM encounters WHERE encounter_class IS NOT NULL
UNION ALL
SELECT 'avg_labs_by_condition', count(DISTINCT (lab_display, unit, coalesce(patient_id IN (
    SELECT patient_id FROM conditions
    WHERE patient_id IS NOT NULL AND regexp_matches(condition_display, '[dD][iI][aA][bB][eE][tT][eE][sS]')), false)))
FROM observations WHERE lab_display IN ('Glucose', 'Hemoglobin A1c')
UNION ALL
SELECT 'encounter_rate_by_condition', least(8, count(DISTINCT row(condition_display)))
FROM conditions WHERE patient_id IN (SELECT patient_id FROM encounters WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'demographic_breakdown', count(DISTINCT (race, gender)) FROM patients
