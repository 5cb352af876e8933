SELECT patient_id,
       effective_date,
       if(isnan(value), NULL, value) AS a1c_value,
       CAST(coalesce(patient_id IN (
           SELECT patient_id FROM conditions
           WHERE patient_id IS NOT NULL
             AND regexp_matches(condition_display, '[dD][iI][aA][bB][eE][tT][eE][sS]')
       ), false) AS INTEGER) AS is_diabetic
FROM observations
WHERE loinc_code = '4548-4'
ORDER BY patient_id NULLS FIRST, effective_date NULLS FIRST
