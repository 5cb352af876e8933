SELECT DISTINCT patient_id
FROM conditions
WHERE contains(translate(condition_display, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'), 'diabetes')
