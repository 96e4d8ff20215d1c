-- The first 30 eligible files with content of each repository, fewer path components first,
-- then the components in code-point order.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY listed_at DESC, entry_id DESC) AS rn
        FROM tree_entries
    ) WHERE rn = 1
), eligible AS (
    SELECT repo_id, path, entry_id FROM cur
    WHERE kind = 'file' AND suffix(path, '.py') AND size_bytes BETWEEN 500 AND 50000 AND content IS NOT NULL
), ranked AS (
    SELECT repo_id, path, entry_id,
           CAST(row_number() OVER (
               PARTITION BY repo_id
               ORDER BY len(string_split(path, '/')), string_split(path, '/')
           ) AS INTEGER) AS file_rank
    FROM eligible
)
SELECT * FROM ranked WHERE file_rank <= 30
