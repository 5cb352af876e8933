SELECT line_id, source_file, received_at, n_copies
FROM (
    SELECT line_id, source_file, received_at,
           count(*) OVER (PARTITION BY body) AS n_copies,
           row_number() OVER (PARTITION BY body ORDER BY received_at, line_id) AS rn
    FROM bundles
)
WHERE rn = 1
