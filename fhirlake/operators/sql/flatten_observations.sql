WITH lines AS (
    SELECT line_id, received_at, CAST(body AS JSON) AS doc
    FROM bundles
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
ent AS (
    SELECT line_id, received_at,
           unnest(json_extract(doc, '$.entry[*]')) AS e,
           unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS entry_index
    FROM lines
    WHERE json_type(doc, '$.entry') = 'ARRAY'
),
res AS (
    SELECT line_id, received_at, CAST(entry_index AS INTEGER) AS entry_index,
           json_extract(e, '$.resource') AS r
    FROM ent
),
kv AS (
    SELECT *, CASE WHEN json_type(r) = 'OBJECT'
                   THEN list_zip(json_keys(r), json_extract(r, '$.*')) END AS kv
    FROM res
)
SELECT json_extract_string(list_filter(kv, lambda x: x[1] = 'id')[-1][2], '$') AS observation_id,
       string_split(json_extract_string(list_filter(kv, lambda x: x[1] = 'subject')[-1][2], '$.reference'), '/')[-1] AS patient_id,
       string_split(json_extract_string(list_filter(kv, lambda x: x[1] = 'encounter')[-1][2], '$.reference'), '/')[-1] AS encounter_id,
       json_extract_string(list_filter(kv, lambda x: x[1] = 'code')[-1][2], '$.coding[0].code') AS loinc_code,
       json_extract_string(list_filter(kv, lambda x: x[1] = 'code')[-1][2], '$.coding[0].display') AS lab_display,
       TRY_CAST(json_extract_string(list_filter(kv, lambda x: x[1] = 'valueQuantity')[-1][2], '$.value') AS DOUBLE) AS value,
       json_extract_string(list_filter(kv, lambda x: x[1] = 'valueQuantity')[-1][2], '$.unit') AS unit,
       nullif(substr(json_extract_string(list_filter(kv, lambda x: x[1] = 'effectiveDateTime')[-1][2], '$'), 1, 10), '') AS effective_date,
       json_extract_string(list_filter(kv, lambda x: x[1] = 'status')[-1][2], '$') AS status
FROM kv
WHERE json_extract_string(list_filter(kv, lambda x: x[1] = 'resourceType')[-1][2], '$') = 'Observation'
