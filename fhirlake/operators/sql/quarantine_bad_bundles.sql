SELECT line_id, source_file, reason
FROM (
    SELECT line_id, source_file,
           CASE
               WHEN regexp_full_match(body, '\s*') THEN 'blank'
               WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
               WHEN coalesce(json_extract_string(body, '$.resourceType') = 'Bundle', false) = false
                   THEN 'not_bundle'
               WHEN coalesce(json_type(body, '$.entry'), 'NULL') = 'NULL'
                    OR (json_type(body, '$.entry') = 'ARRAY' AND json_array_length(body, '$.entry') = 0)
                   THEN 'no_entries'
           END AS reason
    FROM bundles
)
WHERE reason IS NOT NULL
