WITH latest AS (
    SELECT * FROM post_pages
    WHERE html IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC)
)
SELECT link_id, url, fetch_id, http_status, html FROM post_links LEFT JOIN latest USING (url)
