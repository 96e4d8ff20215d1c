-- Current files whose path ends in .py and whose listed size is 500..50000 bytes.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY listed_at DESC, entry_id DESC) AS rn
        FROM tree_entries
    ) WHERE rn = 1
)
SELECT repo_id, path, entry_id, size_bytes
FROM cur
WHERE kind = 'file' AND suffix(path, '.py') AND size_bytes BETWEEN 500 AND 50000
