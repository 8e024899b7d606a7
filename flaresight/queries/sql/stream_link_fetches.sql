SELECT link_id, fetch_id, (epoch_us(fetched_at) - epoch_us(collected_at)) // 1000000 AS wait_seconds
FROM post_links JOIN post_pages USING (url)
WHERE html IS NOT NULL AND epoch_us(fetched_at) - epoch_us(collected_at) BETWEEN 0 AND 86400000000
QUALIFY 1 = row_number() OVER (PARTITION BY link_id ORDER BY fetched_at, fetch_id)
