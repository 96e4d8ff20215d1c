-- Every (search, repository) pair whose latest crawl meets the search's criteria.
WITH cat AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY crawled_at DESC) AS rn FROM repo_snapshots
    ) WHERE rn = 1
)
SELECT s.query_idx, c.repo_id, c.full_name, c.stars
FROM cat c JOIN search_specs s ON lower(c.language) = s.language
WHERE c.stars > s.min_stars
  AND (s.max_size_kb IS NULL OR c.size_kb < s.max_size_kb)
  AND (s.topic IS NULL OR len(list_filter(coalesce(c.topics, []), lambda t: lower(t) = lower(s.topic))) > 0)
  AND NOT coalesce(c.is_fork, false)
