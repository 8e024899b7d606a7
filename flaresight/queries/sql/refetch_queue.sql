WITH wanted AS (
    SELECT url, count(*) AS n_links, min(collected_at) AS first_collected_at
    FROM post_links
    WHERE url IS NOT NULL AND url NOT IN (
        SELECT url FROM post_pages WHERE html IS NOT NULL AND http_status IN (200, 404))
    GROUP BY url
)
SELECT url, n_links, first_collected_at,
       count(DISTINCT fetch_id) AS n_attempts, max(fetched_at) AS last_attempt_at
FROM wanted LEFT JOIN post_pages USING (url)
GROUP BY ALL
