-- One row per (repo_id, path): the listing with the latest listed_at, then the larger entry_id.
SELECT repo_id, path, entry_id, kind, size_bytes, content, listed_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY listed_at DESC, entry_id DESC) AS rn
    FROM tree_entries
) WHERE rn = 1
