-- One row per repository: its crawl with the greatest crawled_at.
SELECT repo_id, full_name, html_url, language, stars, size_kb, topics, is_fork, default_branch, created_at, crawled_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) AS rn
    FROM repo_snapshots
) WHERE rn = 1
