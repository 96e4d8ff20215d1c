-- Current file rows with the name, address and stars of their repository's latest crawl.
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY listed_at DESC, entry_id DESC) AS rn
        FROM tree_entries
    ) WHERE rn = 1
), cat AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) AS rn FROM repo_snapshots
    ) WHERE rn = 1
)
SELECT f.repo_id, f.path, f.entry_id, c.full_name AS repo, c.html_url AS repo_url, c.stars
FROM cur f JOIN cat c ON f.repo_id = c.repo_id
WHERE f.kind = 'file'
